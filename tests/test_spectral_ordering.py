"""Fourier kernels against hand cases and a direct DFT; global positions against a sort."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import spectral
from fleetspark.operators.ordering import every_nth, ordered_slice, with_global_position


def test_principal_short_series_unchanged():
    for x in ([5.0], [1.0, 2.0], [3.0, 1.0, 2.0]):
        assert np.allclose(spectral.principal_kernel(np.array(x)), x)


def test_principal_keeps_dc_only():
    assert np.allclose(spectral.principal_kernel(np.array([1.0, 2.0, 3.0, 4.0])), 2.5)


def test_principal_cosine_cases():
    t = np.arange(10)
    x = 5 + np.cos(2 * np.pi * t / 10)
    assert np.allclose(spectral.principal_kernel(x), x)          # three bins kept: the whole signal
    t = np.arange(8)
    x = 5 + np.cos(2 * np.pi * t / 8)
    expected = 5 + 0.5 * np.cos(2 * np.pi * t / 8)               # one twin of the pair is cut
    assert np.allclose(spectral.principal_kernel(x), expected)


def test_principal_missing_is_null():
    assert spectral.principal_kernel(np.array([1.0, np.nan, 3.0, 4.0])) is None


def _local_peaks(values):
    """Runs of equal values higher than both neighbours, each at its middle."""
    edges = [0, *[i for i in range(1, len(values)) if values[i] != values[i - 1]], len(values)]
    runs = list(zip(edges, edges[1:]))
    return [(a + b - 1) // 2 for a, b in runs[1:-1] if values[a] > values[a - 1] and values[a] > values[b]]


def _peak_reconstructed(x, mirror):
    n = len(x)
    spec = np.fft.fft(x)
    kept = np.zeros(n, dtype=complex)
    for p in _local_peaks(np.abs(spec[: n // 2])):
        kept[p] = spec[p]
        kept[n - 1 - p if mirror == "shifted" else n - p] = np.conj(spec[p])
    return np.fft.ifft(kept).real


def test_peaks_of_runs_and_ends(spark):
    cases = {1: [3, 1, 2, 2, 2, 1, 5], 2: [5, 4, 3], 3: [1, 3, 3, 4], 4: [0, 2, 1, 1, 3, 3, 0], 5: [7], 6: [0, 0, 0]}
    rows = [(unit, 0, k, float(m)) for unit, values in cases.items() for k, m in enumerate(values)]
    df = spark.createDataFrame(rows, "unit long, signal int, k long, m double").repartition(4)
    found = {(r["unit"], r["k"]) for r in spectral._peaks(df).collect()}
    assert found == {(unit, k) for unit, values in cases.items() for k in _local_peaks(values)} == {(1, 3), (4, 1), (4, 4)}


def _dft(x):
    n = len(x)
    k = np.arange(n)
    return np.array([np.sum(x * np.exp(-2j * np.pi * kk * k / n)) for kk in k])


def test_spectrum_jobs_match_direct_dft(spark):
    rng = np.random.default_rng(3)
    rows = []
    series = {}
    for unit, n in ((1, 37), (2, 12), (3, 2)):
        x = rng.normal(10, 1, n).round(3)
        series[unit] = x
        rows += [(unit, c + 1, float(v)) for c, v in enumerate(x)]
    rows.append((1, 5, float(series[1][4])))       # an exact repeat of a reading counts once
    df = spark.createDataFrame(rows, "unit_id bigint, time_in_cycles bigint, t24 double").repartition(3)
    spec = {(r["unit_id"], r["bin"]): r["magnitude"] for r in spectral.magnitude_spectrum(df, ["t24"]).collect()}
    for unit, x in series.items():
        mags = np.abs(_dft(x))
        for k in range(1, (len(x) - 1) // 2 + 1):
            assert spec[(unit, k)] == pytest.approx(mags[k], rel=1e-9)
        assert not any(key[0] == unit for key in spec) or len(x) >= 3
    rec = {(r["unit_id"], r["time_in_cycles"]): r["principal_recon_t24"]
           for r in spectral.principal_reconstruction(df, ["t24"]).collect()}
    for unit, x in series.items():
        expected = spectral.principal_kernel(x)
        for c, v in enumerate(expected):
            assert rec[(unit, c + 1)] == pytest.approx(v, rel=1e-12)
    top = spectral.principal_frequencies(df, ["t24"]).where("unit_id = 1").orderBy("rank").collect()
    assert len(top) == min(37 * 30 // 100, 18)
    assert [r["magnitude"] for r in top] == sorted([r["magnitude"] for r in top], reverse=True)


def test_array_reconstruction_from_sql(spark):
    spectral.register_sql_functions(spark)
    from fleetspark.session import ship_package
    ship_package(spark)
    got = spark.sql("SELECT principal_reconstruction(array(1D, 2D, 3D, 4D)) AS r").first()["r"]
    assert np.allclose(got, 2.5)


def test_global_position_matches_python_sort(spark):
    rng = np.random.default_rng(11)
    rows = [(int(rng.integers(0, 20)), float(rng.integers(0, 5))) for _ in range(500)]
    rows += [(3, None), (3, None), (4, float("nan"))]
    df = spark.createDataFrame(rows, "a bigint, b double").repartition(7)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = [(r["position"], r["a"], r["b"]) for r in with_global_position(df, order).orderBy("position").collect()]
    key = lambda r: (r[0], -math.inf if r[1] is None else (math.inf if r[1] != r[1] else r[1]))
    expected = sorted(rows, key=key)
    assert [g[0] for g in got] == list(range(len(rows)))
    assert [key((g[1], g[2])) for g in got] == [key(e) for e in expected]
    thin = every_nth(df, order, 60).orderBy("position").collect()
    assert [r["position"] for r in thin] == list(range(0, len(rows), 60))
    by_key = every_nth(df, order, 7, key=["a"]).orderBy("position").collect()
    assert [(r["position"], key((r["a"], r["b"]))) for r in by_key] == [(i, key(expected[i])) for i in range(0, len(rows), 7)]
    head = ordered_slice(df, order, 10, 5).orderBy("position").collect()
    assert [r["position"] for r in head] == list(range(5, 15))


def _canon(df, keys):
    rows = []
    for r in df.collect():
        d = r.asDict()
        rows.append(tuple((k, None if v is None else (round(v, 6) if isinstance(v, float) else v))
                          for k, v in sorted(d.items())))
    return sorted(rows, key=lambda t: tuple(str(x) for x in t))


@pytest.fixture(scope="module")
def mixed_series(spark):
    """Made-up series of many lengths: with a gap, constant, with a cycle read twice; one is long."""
    rng = np.random.default_rng(21)
    series, rows = {}, []
    for unit, n in enumerate((1, 2, 3, 4, 5, 7, 16, 17, 41, 64, 3001), start=1):
        noisy = rng.normal(9000, 2, n).round(2)
        other = np.full(n, 521.7) if n % 2 else rng.normal(0, 1, n)
        if n == 41:
            other[4] = np.nan
        series[unit] = {"t24": noisy, "t50": other}
        rows += [(unit, 3 * c + 1, float(noisy[c]), float(other[c])) for c in range(n)]
    unit, cycle, a, b = rows[-1]
    rows[-1:] = [(unit, cycle, a - 1, b), (unit, cycle, a + 1, b)]
    df = spark.createDataFrame(rows, "unit_id bigint, time_in_cycles bigint, t24 double, t50 double")
    return series, df.repartition(5).cache()


@pytest.fixture(params=[(spectral.WHOLE_ROWS, spectral.SERIES_ROWS), (2, spectral.SERIES_ROWS), (2, 2), (10, 50)],
                ids=["whole", "by signal", "spread", "mixed"])
def whole_rows(request, monkeypatch):
    """Up to how many rows a unit's series stay in one task, all together or each by itself."""
    monkeypatch.setattr(spectral, "WHOLE_ROWS", request.param[0])
    monkeypatch.setattr(spectral, "SERIES_ROWS", request.param[1])


@pytest.mark.usefixtures("whole_rows")
@pytest.mark.parametrize("job, expected", [
    (spectral.principal_reconstruction, spectral.principal_kernel),
    (spectral.peak_reconstruction, lambda x: _peak_reconstructed(x, "shifted")),
    (lambda df, cols: spectral.peak_reconstruction(df, cols, mirror="conjugate"), lambda x: _peak_reconstructed(x, "conjugate")),
])
def test_reconstructions_equal_numpy_at_any_length(mixed_series, job, expected):
    series, df = mixed_series
    got = job(df, ["t24", "t50"]).orderBy("unit_id", "time_in_cycles").toPandas()
    for unit, signals in series.items():
        own = got[got["unit_id"] == unit]
        assert list(own["time_in_cycles"]) == [3 * c + 1 for c in range(len(signals["t24"]))]
        for i, x in enumerate(signals.values()):
            values = own.iloc[:, 2 + i]
            if np.isnan(x).any():
                assert values.isna().all()
            elif i == 1 and len(x) % 2 and expected is not spectral.principal_kernel:
                assert (values == 0).all()      # a constant series has no peaks; NumPy's round-off may show some
            else:
                assert np.allclose(values, expected(x), rtol=0, atol=1e-8)


@pytest.mark.usefixtures("whole_rows")
def test_newest_values_and_arrays_equal_the_rows(mixed_series):
    series, df = mixed_series
    cols = ["t24", "t50"]
    newest = {r["unit_id"]: r for r in spectral.principal_reconstruction(df, cols, only_last=True).collect()}
    arrays = {r["unit_id"]: r for r in spectral.reconstructed_arrays(df, cols).collect()}
    assert newest.keys() == arrays.keys() == series.keys()
    for unit, signals in series.items():
        assert arrays[unit]["n"] == len(signals["t24"])
        for name, x in signals.items():
            expected = spectral.principal_kernel(x)
            if expected is None:
                assert arrays[unit][f"principal_recon_{name}"] is newest[unit][f"principal_recon_{name}"] is None
                continue
            assert np.allclose(arrays[unit][f"principal_recon_{name}"], expected, rtol=0, atol=1e-8)
            assert newest[unit][f"principal_recon_{name}"] == pytest.approx(expected[-1], abs=1e-8)


@pytest.mark.usefixtures("whole_rows")
def test_kept_columns_stand_beside_their_own_cycles(mixed_series):
    series, df = mixed_series
    rows = spectral.principal_reconstruction(df.where("unit_id > 7"), ["t24"], keep=["t50"]).collect()
    assert len(rows) == sum(len(x["t24"]) for unit, x in series.items() if unit > 7)
    for r in rows:
        expected = series[r["unit_id"]]["t50"][(r["time_in_cycles"] - 1) // 3]
        assert r["t50"] == pytest.approx(expected, nan_ok=True)


@pytest.mark.usefixtures("whole_rows")
def test_spectra_equal_numpy_at_any_length(mixed_series):
    series, df = mixed_series
    for step in (1, 3):
        got = {}
        for r in spectral.magnitude_spectrum(df, ["t24", "t50"], step=step).collect():
            got.setdefault((r["unit_id"], r["sensor"]), {})[r["bin"]] = (r["n"], r["magnitude"])
        for unit, signals in series.items():
            for name, x in signals.items():
                thin = x[::step]
                bins = range(1, (len(thin) - 1) // 2 + 1)
                own = got.get((unit, name), {})
                assert sorted(own) == list(bins) and all(n == len(thin) for n, _ in own.values())
                if np.isnan(thin).any():
                    assert all(m is None for _, m in own.values())
                elif own:
                    assert np.allclose([own[k][1] for k in bins], np.abs(np.fft.fft(thin))[list(bins)], rtol=1e-9, atol=1e-7)
    constant = spectral.spectrum_peaks(df, ["t50"]).where("unit_id = 11")
    assert constant.count() == 0


def test_bins_are_the_same_however_series_are_spread(mixed_series, monkeypatch):
    _, df = mixed_series
    for job in (spectral.spectrum_peaks, spectral.principal_frequencies):
        found = []
        for limit, longer in ((spectral.WHOLE_ROWS, spectral.SERIES_ROWS), (20, 20), (20, spectral.SERIES_ROWS)):
            monkeypatch.setattr(spectral, "WHOLE_ROWS", limit)
            monkeypatch.setattr(spectral, "SERIES_ROWS", longer)
            found.append(job(df, ["t24", "t50"]).drop("magnitude").collect())
            monkeypatch.undo()
        assert len(found[0]) > 500 and sorted(found[0]) == sorted(found[1]) == sorted(found[2])


def test_units_of_usual_length_are_shuffled_once(mixed_series):
    _, df = mixed_series
    for job in (spectral.principal_reconstruction, spectral.peak_reconstruction, spectral.magnitude_spectrum,
                spectral.spectrum_peaks, spectral.principal_frequencies, spectral.reconstructed_arrays):
        plan = job(df, ["t24", "t50"])._jdf.queryExecution().executedPlan().toString()
        assert plan.split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 1


def test_empty_table_has_no_series(spark):
    df = spark.createDataFrame([], "unit_id bigint, time_in_cycles bigint, t24 double")
    for job in (spectral.principal_reconstruction, spectral.peak_reconstruction, spectral.magnitude_spectrum,
                spectral.spectrum_peaks, spectral.principal_frequencies, spectral.reconstructed_arrays):
        assert job(df, ["t24"]).count() == 0


def test_exact_quantiles_match_numpy(spark):
    from fleetspark.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(2)
    a = rng.integers(0, 50, 3000).astype(float)
    b = rng.normal(0, 1, 3000)
    rows = [(float(x), float(y)) for x, y in zip(a, b)] + [(None, float("nan"))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(6)
    got = exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.75, 1.0])
    for name, values in (("a", a), ("b", b)):
        for p in (0.0, 0.25, 0.5, 0.75, 1.0):
            assert got[(name, p)] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)
    empty = spark.createDataFrame([(None,)], "a double")
    assert exact_quantiles(empty, ["a"], [0.5]) == {("a", 0.5): None}


def test_principal_at_full_percent_is_identity():
    rng = np.random.default_rng(9)
    for n in (4, 7, 30):
        x = rng.normal(5, 1, n)
        assert np.allclose(spectral.principal_kernel(x, 100), x)


def _unpartitioned_windows(plan):
    """Yield the child plans of Window nodes without a partition specification."""
    stack = [plan]
    while stack:
        node = stack.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.getClass().getSimpleName() == "Window" and node.partitionSpec().isEmpty():
            yield children[0]
        stack.extend(children)


def test_global_positions_use_no_unpartitioned_window(spark):
    df = spark.createDataFrame([(i % 7, float(i)) for i in range(200)], "a bigint, b double").repartition(5)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    for out in (with_global_position(df, order), every_nth(df, order, 10)):
        plan = out._jdf.queryExecution().optimizedPlan()
        assert not list(_unpartitioned_windows(plan))


def test_approx_quartiles_rank_guarantee(spark):
    from fleetspark.operators.profile import approx_quartiles
    rng = np.random.default_rng(17)
    # Made-up skewed values with heavy ties, plus missing values that must not count.
    values = np.concatenate([rng.exponential(3, 4000).round(1), np.full(1000, 2.0)])
    rows = [(float(v),) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double").repartition(4)
    out = approx_quartiles(df, ["x"]).first()
    n = len(values)
    assert out["n"] == n
    for p, q in ((0.25, out["q25"]), (0.5, out["q50"]), (0.75, out["q75"])):
        assert np.sum(values <= q) >= (p - 0.01) * n
        assert np.sum(values >= q) >= (1 - p - 0.01) * n
