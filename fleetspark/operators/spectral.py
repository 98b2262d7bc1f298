"""Fourier denoising and spectra of per-unit signal series.

Each unit's series (one value per distinct cycle, ascending) is an independent signal. A unit
with up to ``WHOLE_ROWS`` rows is shuffled once and transformed as it is, many units to a task.
A longer unit's signals are dealt over tasks, each series whole, as blocks of bytes. Series of more
than ``SERIES_ROWS`` values are themselves spread over tasks (``operators.fft``); choosing their bins
and putting them together are joins, sorts and aggregates, which move many times the series' size.
All three ways give the same values.

- principal: keep the floor(percent * n / 100) bins of largest magnitude (rounded to 6
  decimals; ties to smaller min(k, n - k), then smaller k), bin 0 eligible, zero the rest,
  invert, keep the real part. Keeping 0 bins returns the series unchanged.
- peak: among the first n div 2 magnitudes, a peak is higher than both neighbours (a flat run
  counts once, at its middle); keep X_p and put conj(X_p) at bin n - 1 - p ("shifted" mirror)
  or n - p ("conjugate").
- A null or NaN anywhere in a series makes that series' output null.

Series are real, so bins k and n - k mirror each other and only the first half is computed.
A series is shifted by its mean (a constant one by its value) before the transform and bin 0
is set right afterwards. This keeps round-off small beside the signal's changes, and a
constant series has magnitudes of exactly 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.operators.fft import dft
from fleetspark.operators.labels import per_cycle_rows
from fleetspark.operators.ordering import running_totals, with_global_position
from fleetspark.session import cut_lineage, ship_package

SERIES = ["unit", "signal"]  # a series is one signal (its place in the list of columns) of one unit
WHOLE_ROWS = 1 << 16  # a task takes the series of units with up to so many rows whole: 7 MB for 14 signals
SERIES_ROWS = 1 << 23  # a task takes one series of up to so many values whole: 64 MB, and some ten times that to transform it


# ---------------------------------------------------------------- units whose series fit a task

def _by_length(df: DataFrame, by: str) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """The rows of units with up to ``WHOLE_ROWS`` rows, with up to ``SERIES_ROWS``, and with more; None where there are no such units."""
    df = df.where(F.col(by).isNotNull())
    long = cut_lineage(df.groupBy(by).agg(F.count("*").alias("_rows")).where(F.col("_rows") > WHOLE_ROWS))
    if long.isEmpty():
        return df, None, None

    def rows_of(units):
        return None if units.isEmpty() else df.join(F.broadcast(units.select(by)), by, "left_semi")
    return (df.join(F.broadcast(long.select(by)), by, "left_anti"), rows_of(long.where(F.col("_rows") <= SERIES_ROWS)),
            rows_of(long.where(F.col("_rows") > SERIES_ROWS)))


def _each_unit(df: DataFrame, cols: list[str], by: str, order: str, per_cycle: bool, make: Callable, schema: str,
               keep: list[str] = []) -> DataFrame:
    """Call ``make`` with each unit's rows (unit, cycle, kept columns), sorted, and the array (cycle, signal) of its values.

    Dealing the rows by unit first lets the per-cycle means and the transform do without further shuffles.
    """
    ship_package(df.sparkSession)
    rows = df.repartition(by)
    base = per_cycle_rows(rows, list(dict.fromkeys([*cols, *keep])), by, order) if per_cycle else rows
    base = base.select(F.col(by).cast("long").alias("unit"), F.col(order).cast("long").alias("cycle"), *keep,
                       *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])

    def unit(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("cycle", "ascending")], null_placement="at_start"))
        return make(rows, np.column_stack([rows.column(f"x{i}").to_numpy() for i in range(len(cols))]))

    return base.groupBy("unit").applyInArrow(unit, schema)


def _half_spectrum(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bins 0 .. n div 2 of each column, and their magnitudes."""
    centre = np.where(x.min(axis=0) == x.max(axis=0), x[0], x.mean(axis=0))
    bins = np.fft.rfft(x - centre, axis=0)
    bins[0] += centre * len(x)
    return bins, np.sqrt(bins.real ** 2 + bins.imag ** 2)


def _strongest_kept(percent: int, x: np.ndarray) -> np.ndarray:
    n = len(x)
    count = n * percent // 100
    if count == 0:
        return x
    bins, magnitude = _half_spectrum(x)
    k = np.arange(len(bins))
    twins = np.where((k == 0) | (2 * k == n), 1, 2)
    order = np.argsort(-np.round(magnitude, 6), axis=0, kind="stable")
    ranked = twins[order]
    share = np.empty_like(magnitude)
    np.put_along_axis(share, order, np.clip(count - (np.cumsum(ranked, axis=0) - ranked), 0, ranked), axis=0)
    return np.fft.irfft(bins * (share / twins[:, None]), n, axis=0)


def _peaks_kept(mirror: str, x: np.ndarray) -> np.ndarray:
    n = len(x)
    bins, magnitude = _half_spectrum(x)
    kept = np.zeros(x.shape, dtype=complex)
    for i in range(x.shape[1]):
        peaks = _local_maxima(magnitude[:n // 2, i])
        kept[peaks, i] = bins[peaks, i]
        kept[n - peaks - (1 if mirror == "shifted" else 0), i] = np.conj(bins[peaks, i])
    return np.fft.ifft(kept, axis=0).real


def _local_maxima(m: np.ndarray) -> np.ndarray:
    """Places of interior local maxima; a flat run counts once, at its middle."""
    edges = np.r_[0, np.flatnonzero(m[1:] != m[:-1]) + 1, len(m)]
    runs = m[edges[:-1]] if len(m) else m
    inner = np.flatnonzero((runs[1:-1] > runs[:-2]) & (runs[1:-1] > runs[2:])) + 1
    return (edges[inner] + edges[inner + 1] - 1) // 2


def _without_gaps(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Series with missing values set to 0, and which they are."""
    missing = np.isnan(x).any(axis=0)
    return np.where(missing, 0.0, x), missing


def _rows_with_values(rebuilt: Callable, names: list[str], keep: list[str], only_last: bool, rows: pa.Table, x: np.ndarray) -> pa.Table:
    x, missing = _without_gaps(x)
    y = rebuilt(x)
    first = len(y) - 1 if only_last else 0
    out = rows.select(["unit", "cycle", *keep]).slice(first)
    for i, name in enumerate(names):
        out = out.append_column(name, pa.array(y[first:, i], mask=np.full(len(y) - first, missing[i])))
    return out


def _arrays_of_values(rebuilt: Callable, names: list[str], rows: pa.Table, x: np.ndarray) -> pa.Table:
    x, missing = _without_gaps(x)
    y = rebuilt(x)
    arrays = {name: pa.array([None if missing[i] else y[:, i]], pa.list_(pa.float64())) for i, name in enumerate(names)}
    return pa.table({"unit": rows.column("unit")[:1], "n": pa.array([len(x)]), **arrays})


def _rows_of_bins(choose: Callable, gaps_too: bool, step: int, rows: pa.Table, x: np.ndarray) -> pa.Table:
    """The positive bins that ``choose`` picks from each series' magnitudes, in its order."""
    x, missing = _without_gaps(x[::step])
    n = len(x)
    magnitude = _half_spectrum(x)[1][1:(n - 1) // 2 + 1]
    found = [choose(magnitude[:, i], n) if gaps_too or not missing[i] else np.zeros(0, dtype=int) for i in range(x.shape[1])]
    counts = [len(f) for f in found]
    signal, place = np.repeat(np.arange(len(found)), counts), np.concatenate(found)
    return pa.table({"unit": np.full(len(place), rows.column("unit")[0].as_py()), "n": np.full(len(place), n),
                     "signal": signal.astype(np.int32), "k": place + 1,
                     "m": pa.array(magnitude[place, signal], mask=missing[signal]),
                     "place": np.concatenate([np.arange(c) for c in counts])})


_BINS_SCHEMA = "unit long, n long, signal int, k long, m double, place long"


def _every_bin(m: np.ndarray, n: int) -> np.ndarray:
    return np.arange(len(m))


def _peak_bins(m: np.ndarray, n: int) -> np.ndarray:
    return _local_maxima(m)


def _strongest_bins(percent: int, m: np.ndarray, n: int) -> np.ndarray:
    return np.argsort(-np.round(m, 6), kind="stable")[:n * percent // 100]


# ---------------------------------------------------------------- units of which each series fits a task

_BLOCKS_SCHEMA = "unit long, signal int, block long, cycles array<long>, x binary"


def _values(df: DataFrame, cols: list[str], by: str, order: str, per_cycle: bool) -> DataFrame:
    """Rows (unit, cycle, x0, x1, ...), one x for each signal."""
    base = per_cycle_rows(df, cols, by, order) if per_cycle else df
    return base.select(F.col(by).cast("long").alias("unit"), F.col(order).cast("long").alias("cycle"),
                       *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])


def _each_series(df: DataFrame, cols: list[str], by: str, order: str, per_cycle: bool, make: Callable, schema: str) -> DataFrame:
    """Call ``make`` with each series' blocks in order and its values, an array of one column."""
    ship_package(df.sparkSession)

    def series(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        return make(blocks, np.frombuffer(b"".join(blocks.column("x").to_pylist()))[:, None])

    blocks = _values(df, cols, by, order, per_cycle).orderBy("unit", "cycle").mapInArrow(_in_blocks, _BLOCKS_SCHEMA)
    return blocks.groupBy("unit", "signal").applyInArrow(series, schema)


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows as blocks of one signal each, numbered in the order of the rows. The first signal's blocks have the cycles."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        unit = batch.column("unit").to_numpy()
        starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]][:len(unit)])
        for start, end in zip(starts, [*starts[1:], len(unit)]):
            cycle, *xs = [c.slice(start, end - start) for c in batch.columns[1:]]
            width = len(xs)
            yield pa.RecordBatch.from_pydict({
                "unit": np.full(width, unit[start]), "signal": np.arange(width, dtype=np.int32), "block": np.full(width, block),
                "cycles": pa.ListArray.from_arrays(np.r_[0, np.full(width, len(cycle))].astype(np.int32), cycle),
                "x": [x.to_numpy(zero_copy_only=False).tobytes() for x in xs]})
            block += 1


def _blocks_of_values(rebuilt: Callable, only_last: bool, blocks: pa.Table, x: np.ndarray) -> pa.Table:
    x, missing = _without_gaps(x)
    ends = np.cumsum(pc.binary_length(blocks.column("x")).to_numpy()) // x.itemsize
    parts = [None if missing[0] else part.tobytes() for part in np.split(rebuilt(x)[:, 0], ends[:-1])]
    out = blocks.set_column(blocks.schema.get_field_index("x"), "x", pa.array(parts, pa.binary()))
    return out.slice(len(out) - 1) if only_last else out


def _rows_of_blocks(names: list[str], only_last: bool, blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by("signal")
    cycles = blocks.column("cycles").combine_chunks().flatten()
    out = {"unit": np.full(len(cycles), blocks.column("unit")[0].as_py()), "cycle": cycles}
    for name, x in zip(names, blocks.column("x").to_pylist()):
        out[name] = pa.nulls(len(cycles), pa.float64()) if x is None else np.frombuffer(x)
    return pa.table(out).slice(len(cycles) - 1 if only_last else 0)


def _rebuilt_series(df: DataFrame, cols: list[str], by: str, order: str, per_cycle: bool, names: list[str], rebuilt: Callable,
                    only_last: bool) -> DataFrame:
    """Rows (unit, cycle, rebuilt signals)."""
    blocks = _each_series(df, cols, by, order, per_cycle, partial(_blocks_of_values, rebuilt, only_last), _BLOCKS_SCHEMA)
    schema = ", ".join(["unit long", "cycle long", *[f"`{c}` double" for c in names]])

    def together(blocks: pa.Table) -> pa.Table:
        return _rows_of_blocks(names, only_last, blocks)
    return blocks.groupBy("unit", "block").applyInArrow(together, schema).withColumnsRenamed({"unit": by, "cycle": order})


def _bins_of_series(choose: Callable, gaps_too: bool, step: int, blocks: pa.Table, x: np.ndarray) -> pa.Table:
    found = _rows_of_bins(choose, gaps_too, step, blocks, x)
    signal = np.full(len(found), blocks.column("signal")[0].as_py(), dtype=np.int32)
    return found.set_column(found.schema.get_field_index("signal"), "signal", pa.array(signal))


def _array_of_series(rebuilt: Callable, blocks: pa.Table, x: np.ndarray) -> pa.Table:
    x, missing = _without_gaps(x)
    y = pa.array([None if missing[0] else rebuilt(x)[:, 0]], pa.list_(pa.float64()))
    return pa.table({"unit": blocks.column("unit")[:1], "signal": blocks.column("signal")[:1], "n": pa.array([len(x)]), "y": y})


# ---------------------------------------------------------------- rows from units of any length

def _rebuilt_rows(df: DataFrame, cols: list[str], by: str, order: str, per_cycle: bool, prefix: str, keep: list[str],
                  rebuilt: Callable, spread: Callable, only_last: bool = False) -> DataFrame:
    """Rows (unit, cycle, kept columns, rebuilt signals): ``rebuilt`` is for series that fit a task, ``spread`` for the others."""
    short, long, longest = _by_length(df, by)
    names = [f"{prefix}{c}" for c in cols]
    types = {c: "double" if per_cycle else df.schema[c].dataType.simpleString() for c in keep}
    schema = ", ".join(["unit long", "cycle long", *[f"`{c}` {t}" for c, t in types.items()], *[f"`{c}` double" for c in names]])
    make = partial(_rows_with_values, rebuilt, names, keep, only_last)
    out = _each_unit(short, cols, by, order, per_cycle, make, schema, keep).withColumnsRenamed({"unit": by, "cycle": order})

    def by_series(rows, per_cycle):
        return _rebuilt_series(rows, cols, by, order, per_cycle, names, rebuilt, only_last)
    for rows, way in ((long, by_series), (longest, spread)):
        if rows is None:
            continue
        if keep:
            rows = cut_lineage(per_cycle_rows(rows, list(dict.fromkeys([*cols, *keep])), by, order) if per_cycle else rows)
            rest = way(rows, False)
            same = [rows[by] == rest[by], rows[order].eqNullSafe(rest[order])]
            rest = rows.join(rest, same).select(rows[by], rows[order], *[rows[c] for c in keep], *[rest[c] for c in names])
        else:
            rest = way(rows, per_cycle)
        out = out.unionByName(rest)
    return out


# ---------------------------------------------------------------- series spread over tasks, and their spectra

def _numbered(df: DataFrame, cols: list[str], by: str, order: str, per_cycle: bool, step: int) -> tuple[DataFrame, DataFrame]:
    """Rows (unit, cycle, t, x), x an array of all signals, and one row per unit.

    A unit's row has the series' length ``n``, the number of rows of all units before it
    (``start``), and for each signal its ``centre`` and whether a value is ``missing``.
    """
    sort = [F.col("unit"), F.col("cycle")]
    rows = with_global_position(_values(df, cols, by, order, per_cycle), sort)
    if step > 1:
        starts = rows.groupBy("unit").agg(F.min("position").alias("start"))
        kept = rows.join(starts, "unit").where((F.col("position") - F.col("start")) % step == 0)
        rows = with_global_position(kept.drop("position", "start"), sort)
    xs = [F.col(f"x{i}") for i in range(len(cols))]
    units = rows.groupBy("unit").agg(
        F.count("*").alias("n"), F.min("position").alias("start"),
        F.array(*[F.when(F.min(x) == F.max(x), F.min(x)).otherwise(F.avg(x)) for x in xs]).alias("centre"),
        F.array(*[F.bool_or(x.isNull() | F.isnan(x)) for x in xs]).alias("missing"))
    units = cut_lineage(units)
    rows = rows.join(units.select("unit", "start"), "unit").select(
        "unit", "cycle", (F.col("position") - F.col("start")).alias("t"), F.array(*xs).alias("x"))
    return rows, units


def _spectra(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Bins k = 0 .. n div 2 of all series: (unit, k, re, im, magnitude) and the unit's columns."""
    shifted = F.zip_with("x", "centre", lambda x, c: F.coalesce(F.nanvl(x - c, F.lit(0.0)), F.lit(0.0)))
    series = rows.join(units, "unit").select("unit", "n", "t", shifted.alias("re"),
                                             F.transform("x", lambda _: F.lit(0.0)).alias("im"))
    whole = F.zip_with("re", "centre", lambda r, c: r + c * F.col("n"))
    bins = dft(series, half=True).drop("n").join(units, "unit")
    bins = bins.withColumn("re", F.when(F.col("k") == 0, whole).otherwise(F.col("re")))
    return cut_lineage(bins.withColumn("magnitude", F.zip_with("re", "im", lambda r, i: F.sqrt(r * r + i * i))))


def _by_signal(bins: DataFrame, *keep: str) -> DataFrame:
    """One row per unit, bin and signal; series with missing values are left out."""
    return (bins.select("unit", "k", *keep, "missing", F.posexplode("magnitude").alias("signal", "m"))
            .where(~F.col("missing")[F.col("signal")]).drop("missing"))


def _positive() -> Column:
    return (F.col("k") >= 1) & (2 * F.col("k") < F.col("n"))


def _rounded(magnitude: Column) -> Column:
    return F.bround(magnitude, 6)


def _signal_name(cols: list[str]) -> Column:
    return F.array(*[F.lit(c) for c in cols])[F.col("signal")]


# ---------------------------------------------------------------- reconstructions

def _weighted(bins: DataFrame, percent: int) -> DataFrame:
    """Multiply every bin by how many of it and its mirror bin are among the strongest.

    The weakest bin kept is found for each series in one sort of all magnitudes: a series' bins
    count n together, so its ranks start after those of the units and signals before it.
    """
    count = F.floor(F.col("n") * percent / 100)
    twins = F.when((F.col("k") == 0) | (2 * F.col("k") == F.col("n")), 1).otherwise(2).cast("long")
    ranked = running_totals(
        bins.select("unit", "n", "start", "k", F.size("magnitude").alias("width"), twins.alias("twins"),
                    F.posexplode("magnitude").alias("signal", "m")).withColumn("m", _rounded(F.col("m"))),
        [F.col("start"), F.col("signal"), F.col("m").desc(), F.col("k")], ["twins"])
    rest = count - (F.col("twins_total") - F.col("twins") - F.col("width") * F.col("start") - F.col("signal") * F.col("n"))
    weakest = (ranked.withColumn("rest", rest).where((F.col("rest") > 0) & (F.col("rest") <= F.col("twins")))
               .groupBy("unit").agg(F.array_sort(F.collect_list(F.struct("signal", "m", "k", "rest"))).alias("weakest")))

    def share(m, last):
        m = _rounded(m)
        kept = (m > last["m"]) | ((m == last["m"]) & (F.col("k") < last["k"]))
        return (F.when(kept, twins).when((m == last["m"]) & (F.col("k") == last["k"]), last["rest"])
                .otherwise(0).cast("double"))
    shares = bins.join(weakest, "unit").withColumn("share", F.zip_with("magnitude", "weakest", share))
    return shares.select("unit", "n", "k", F.zip_with("re", "share", lambda v, s: v * s).alias("re"),
                         F.zip_with("im", "share", lambda v, s: v * s).alias("im"))


def _inverted(spectrum: DataFrame) -> DataFrame:
    """Real part of the inverse transform of (unit, n, k, re, im): (unit, t, y)."""
    mirrored = spectrum.select("unit", "n", F.col("k").alias("t"), "re", F.transform("im", lambda v: -v).alias("im"))
    return dft(mirrored).select("unit", F.col("k").alias("t"), F.transform("re", lambda v: v / F.col("n")).alias("y"))


def _newest(spectrum: DataFrame, width: int) -> DataFrame:
    """The last value of each inverse transform, which is a sum over the bins and needs no transform."""
    angle = F.lit(2 * math.pi) * F.col("k") / F.col("n")
    terms = [F.sum(F.col("re")[i] * F.cos(angle) + F.col("im")[i] * F.sin(angle)) / F.first("n") for i in range(width)]
    return spectrum.groupBy("unit").agg((F.first("n") - 1).alias("t"), F.array(*terms).alias("y"))


def _put_back(rows: DataFrame, units: DataFrame, values: DataFrame, cols: list[str], by: str, order: str, prefix: str) -> DataFrame:
    """Values (unit, t, y) beside their cycles; series without values stay as they are."""
    joined = rows.join(units.select("unit", "missing"), "unit").join(values, ["unit", "t"], "left")
    value = F.coalesce("y", "x")
    return joined.select(F.col("unit").alias(by), F.col("cycle").alias(order),
                         *[F.when(~F.col("missing")[i], value[i]).alias(f"{prefix}{c}") for i, c in enumerate(cols)])


def principal_reconstruction(df: DataFrame, cols: list[str], by: str = "unit_id",
                             order: str = "time_in_cycles", percent: int = 30,
                             per_cycle: bool = True, only_last: bool = False,
                             prefix: str = "principal_recon_", keep: list[str] = []) -> DataFrame:
    """Adds ``principal_recon_<col>`` per (unit, cycle); ``only_last`` keeps each unit's newest cycle.

    ``keep`` names further columns to return, with their means if ``per_cycle``.
    """
    def spread(long, per_cycle):
        return _principal_spread(long, cols, by, order, percent, per_cycle, only_last, prefix)
    return _rebuilt_rows(df, cols, by, order, per_cycle, prefix, keep, partial(_strongest_kept, percent), spread, only_last)


def _principal_spread(df, cols, by, order, percent, per_cycle, only_last, prefix):
    rows, units = _numbered(df, cols, by, order, per_cycle, 1)
    spectrum = _weighted(_spectra(rows, units), percent)
    if only_last:
        last = rows.join(units.select("unit", (F.col("n") - 1).alias("t")), ["unit", "t"], "left_semi")
        return _put_back(last, units, _newest(spectrum, len(cols)), cols, by, order, prefix)
    return _put_back(rows, units, _inverted(spectrum), cols, by, order, prefix)


def peak_reconstruction(df: DataFrame, cols: list[str], by: str = "unit_id",
                        order: str = "time_in_cycles", mirror: str = "shifted",
                        per_cycle: bool = True, prefix: str = "peak_recon_", keep: list[str] = []) -> DataFrame:
    """Adds ``peak_recon_<col>`` per (unit, cycle) from the spectral peaks of each series; ``keep`` as above."""
    def spread(long, per_cycle):
        return _peaks_spread(long, cols, by, order, mirror, per_cycle, prefix)
    return _rebuilt_rows(df, cols, by, order, per_cycle, prefix, keep, partial(_peaks_kept, mirror), spread)


def _peaks_spread(df, cols, by, order, mirror, per_cycle, prefix):
    rows, units = _numbered(df, cols, by, order, per_cycle, 1)
    bins = _spectra(rows, units)
    peaks = _peaks(_by_signal(bins.where(F.col("k") < F.floor(F.col("n") / 2))))
    chosen = bins.join(peaks.groupBy("unit", "k").agg(F.collect_set("signal").alias("signals")), ["unit", "k"], "left")

    def only_peaks(name, sign):
        return F.transform(name, lambda v, i: F.when(F.array_contains("signals", i), v * sign).otherwise(0.0)).alias(name)
    twin = F.col("n") - F.col("k") - (1 if mirror == "shifted" else 0)
    mirrored = chosen.where(F.col("signals").isNotNull()).select("unit", "n", twin.alias("k"), only_peaks("re", 1), only_peaks("im", -1))
    spectrum = chosen.select("unit", "n", "k", only_peaks("re", 1), only_peaks("im", 1)).unionByName(mirrored)
    return _put_back(rows, units, _inverted(spectrum), cols, by, order, prefix)


# ---------------------------------------------------------------- spectra as rows

def _positions_in_series(df: DataFrame, order: list[Column]) -> DataFrame:
    ranked = with_global_position(df, [*[F.col(c) for c in SERIES], *order])
    starts = ranked.groupBy(*SERIES).agg(F.min("position").alias("_first"))
    return ranked.join(starts, SERIES).withColumn("place", F.col("position") - F.col("_first")).drop("position", "_first")


def _peaks(magnitudes: DataFrame) -> DataFrame:
    """Interior local maxima of (unit, signal, k, m) in bin order; a flat run counts once, at its middle.

    A run of equal magnitudes starts where the value differs from that of the bin before. Runs
    are numbered within their series, and each is compared with the runs beside it.
    """
    before = magnitudes.select(*SERIES, (F.col("k") + 1).alias("k"), F.col("m").alias("_before"))
    starts = (magnitudes.join(before, [*SERIES, "k"], "left")
              .where(F.col("_before").isNull() | (F.col("m") != F.col("_before"))).select(*SERIES, "k", "m", "_before"))
    runs = _positions_in_series(starts, [F.col("k")])
    after = runs.select(*SERIES, (F.col("place") - 1).alias("place"), F.col("k").alias("_next"), F.col("m").alias("_after"))
    return (runs.where(F.col("m") > F.col("_before")).join(after, [*SERIES, "place"]).where(F.col("m") > F.col("_after"))
            .select(*SERIES, F.floor((F.col("k") + F.col("_next") - 1) / 2).cast("long").alias("k")))


def _as_rows(found: DataFrame, cols: list[str], *extra: str) -> DataFrame:
    return found.select(F.col("unit").alias("unit_id"), _signal_name(cols).alias("sensor"), *[c for c in extra if c == "n"],
                        F.col("k").alias("bin"), (F.col("k") / F.col("n")).alias("frequency"),
                        F.col("m").alias("magnitude"), *[c for c in extra if c != "n"])


def _found_bins(df: DataFrame, cols: list[str], by: str, order: str, step: int, per_cycle: bool, choose: Callable,
                spread: Callable, gaps_too: bool = False) -> DataFrame:
    """Rows (unit, n, signal, k, m, place): ``choose`` is for series that fit a task, ``spread`` gets the spectra of the others."""
    short, long, longest = _by_length(df, by)
    found = _each_unit(short, cols, by, order, per_cycle, partial(_rows_of_bins, choose, gaps_too, step), _BINS_SCHEMA)
    if long is not None:
        found = found.unionByName(_each_series(long, cols, by, order, per_cycle, partial(_bins_of_series, choose, gaps_too, step), _BINS_SCHEMA))
    if longest is not None:
        rest = spread(_spectra(*_numbered(longest, cols, by, order, per_cycle, step)).where(_positive()))
        found = found.unionByName(rest, allowMissingColumns=True)
    return found


def magnitude_spectrum(df: DataFrame, cols: list[str], by: str = "unit_id", order: str = "time_in_cycles",
                       step: int = 1, per_cycle: bool = True) -> DataFrame:
    """Unscaled |X_k| at k = 1 .. (n - 1) div 2 per unit and column (null when the series has gaps)."""
    def spread(bins):
        found = bins.select("unit", "n", "k", "missing", F.posexplode("magnitude").alias("signal", "m"))
        return found.withColumn("m", F.when(~F.col("missing")[F.col("signal")], F.col("m"))).drop("missing")
    return _as_rows(_found_bins(df, cols, by, order, step, per_cycle, _every_bin, spread, gaps_too=True), cols, "n")


def spectrum_peaks(df: DataFrame, cols: list[str], by: str = "unit_id", order: str = "time_in_cycles",
                   step: int = 1, per_cycle: bool = True) -> DataFrame:
    """Local maxima of each magnitude spectrum (end bins never count; flat runs once, at the middle)."""
    def spread(bins):
        magnitudes = _by_signal(bins, "n")
        return magnitudes.join(_peaks(magnitudes), [*SERIES, "k"], "left_semi")
    return _as_rows(_found_bins(df, cols, by, order, step, per_cycle, _peak_bins, spread), cols)


def principal_frequencies(df: DataFrame, cols: list[str], by: str = "unit_id", order: str = "time_in_cycles",
                          percent: int = 30, step: int = 1, per_cycle: bool = True) -> DataFrame:
    """The floor(percent * n / 100) strongest positive bins (rounded magnitudes, ties to smaller bin)."""
    def spread(bins):
        ranked = _positions_in_series(_by_signal(bins, "n"), [_rounded(F.col("m")).desc(), F.col("k")])
        return ranked.where(F.col("place") < F.floor(F.col("n") * percent / 100))
    strongest = _found_bins(df, cols, by, order, step, per_cycle, partial(_strongest_bins, percent), spread)
    return _as_rows(strongest.withColumn("rank", (F.col("place") + 1).cast("int")), cols, "rank")


# ---------------------------------------------------------------- array form, callable from SQL

def principal_kernel(x: np.ndarray, percent: int = 30) -> np.ndarray | None:
    """Principal reconstruction of one series held in memory."""
    if np.isnan(x).any():
        return None
    n = len(x)
    m = (n * percent) // 100
    if m == 0:
        return x.astype(float)
    spec = np.fft.fft(x)
    mags = np.round(np.abs(spec), 6)
    k = np.arange(n)
    order = np.lexsort((k, np.minimum(k, n - k), -mags))
    kept = np.zeros(n, dtype=complex)
    kept[order[:m]] = spec[order[:m]]
    return np.fft.ifft(kept).real


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def principal_reconstruction_array(series: pd.Series) -> pd.Series:
    """Principal reconstruction (30%) of each array; null or NaN inside gives null."""
    out = []
    for arr in series:
        if arr is None:
            out.append(None)
            continue
        x = np.array([np.nan if v is None else v for v in arr], dtype=float)
        rec = principal_kernel(x, 30)
        out.append(None if rec is None else rec.tolist())
    return pd.Series(out, dtype=object)


def register_sql_functions(spark) -> None:
    """Make ``principal_reconstruction(array<double>)`` callable from SQL."""
    ship_package(spark)
    spark.udf.register("principal_reconstruction", principal_reconstruction_array)


def reconstructed_arrays(df: DataFrame, cols: list[str], by: str = "unit_id", order: str = "time_in_cycles",
                         prefix: str = "principal_recon_") -> DataFrame:
    """One row per unit: its number of cycles ``n`` and each column's principal reconstruction as an array.

    A column with a missing value is null. The arrays of long units are put together from their series, or
    from the rows of their reconstruction, so only the finished row of such a unit is ever in one place.
    """
    names = [f"{prefix}{c}" for c in cols]
    short, long, longest = _by_length(df, by)
    schema = ", ".join(["unit long", "n long", *[f"`{c}` array<double>" for c in names]])
    rebuilt = partial(_strongest_kept, 30)
    out = _each_unit(short, cols, by, order, True, partial(_arrays_of_values, rebuilt, names), schema).withColumnRenamed("unit", by)
    if long is not None:
        series = _each_series(long, cols, by, order, True, partial(_array_of_series, rebuilt), "unit long, signal int, n long, y array<double>")
        arrays = [F.first(F.when(F.col("signal") == i, F.col("y")), ignorenulls=True).alias(c) for i, c in enumerate(names)]
        out = out.unionByName(series.groupBy(F.col("unit").alias(by)).agg(F.first("n").alias("n"), *arrays))
    if longest is not None:
        rows = _principal_spread(longest, cols, by, order, 30, True, False, prefix)
        packed = rows.groupBy(by).agg(F.array_sort(F.collect_list(F.struct(order, *names))).alias("_rows"))
        out = out.unionByName(packed.select(by, F.size("_rows").cast("long").alias("n"), *[
            F.when(F.col("_rows")[0][c].isNotNull(), F.col("_rows")[c]).alias(c) for c in names]))
    return out
