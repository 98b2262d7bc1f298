"""Discrete Fourier transforms of many series of any lengths in one plan.

Series are rows (unit, n, t, re, im): every unit has its own length n, t runs from 0, and
``re`` and ``im`` are arrays with one number for each of the unit's signals. The transform of
any length uses Bluestein's algorithm: with c(t) = exp(-i pi t^2 / n),

    X_k = c(k) * sum_t (x_t c(t)) * conj(c(k - t)),

a circular convolution whose length M is a power of two of at least 2n - 1. Its transforms are
split by M = N1 * N2 (the four-step method): short transforms over the rows that share
t mod N1, a twiddle factor, then short ones over the rows that share the first output index.
The inverse transform of the convolution can start from the groups in which the forward one
ends, so the whole job takes three shuffles. A group holds about sqrt(M) rows, so a
long series is spread over many tasks and a task never holds a whole one. Groups that lie in
one Arrow batch are transformed together, which keeps short series cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import ship_package

_STEP_SCHEMA = "unit long, n long, part long, place long, re array<double>, im array<double>"


def dft(series: DataFrame, half: bool = False) -> DataFrame:
    """Rows (unit, n, t, re, im) to (unit, n, k, re, im) for k = 0 .. n - 1, or up to n div 2 if ``half``.

    Values left out count as zeros, but rows must exist for t = 0 .. n div 2.
    """
    ship_package(series.sparkSession)
    bits = F.greatest(F.length(F.bin(2 * F.col("n") - 2)), F.lit(1))
    parts = F.pow(F.lit(2.0), F.floor((bits - 1) / 2)).cast("long")
    steps = series.select("unit", "n", (F.col("t") % parts).alias("part"),
                          F.floor(F.col("t") / parts).cast("long").alias("place"), "re", "im")
    for kernel in (_chirped, _convolved, partial(_unchirped, half)):
        steps = (steps.repartition("unit", "part").sortWithinPartitions("unit", "part")
                 .mapInArrow(partial(_transformed, kernel), _STEP_SCHEMA))
    return steps.select("unit", "n", F.col("place").alias("k"), "re", "im")


def _chirped(grid, n, part, n1, n2):
    """Transforms over the values at t = part, part + n1, ... and over the chirp they are convolved with."""
    m = n1 * n2
    t = part + n1 * np.arange(n2)
    lag = np.where(t < n, t, m - t)
    chirp = np.where(lag < n, np.conj(_chirp(np.minimum(lag, n - 1), n)), 0)
    grid = np.concatenate([grid * np.where(t < n, np.conj(chirp), 0)[..., None], chirp[..., None]], axis=2)
    k = np.broadcast_to(np.arange(n2), t.shape)
    return k, part, np.fft.fft(grid, axis=1) * _turn(-part * k, m)


def _convolved(grid, n, part, n1, n2):
    """The product of both transforms, and the first half of its inverse."""
    spectrum = np.fft.fft(grid, axis=1)
    j = np.broadcast_to(np.arange(n1), grid.shape[:2])
    return j, part, np.fft.ifft(spectrum[..., :-1] * spectrum[..., -1:], axis=1) * _turn(part * j, n1 * n2)


def _unchirped(half, grid, n, part, n1, n2):
    """The second half of the inverse, and the chirp that turns it into the spectrum."""
    k = part + n1 * np.arange(n2)
    wanted = k < (n // 2 + 1 if half else n)
    return np.where(wanted, 0, -1), k, np.fft.ifft(grid, axis=1) * _chirp(np.where(wanted, k, 0), n)[..., None]


def _chirp(t, n):
    return np.exp(-1j * np.pi * (t * t % (2 * n)) / n)


def _turn(steps, m):
    return np.exp(2j * np.pi * (steps % m) / m)[..., None]


def _transformed(kernel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply one step to all groups (unit, part) of a sorted partition.

    A kernel takes a grid (group, place, signal) with each group's n and part as columns. It
    returns each value's next part (below 0: not wanted), its place in there, and the values.
    """
    for unit, n, part, place, values in _whole_groups(batches):
        first = np.flatnonzero(_starts(unit, part))
        group = np.cumsum(_starts(unit, part)) - 1
        bits = np.maximum(np.frexp((2 * n[first] - 2).astype(float))[1], 1)
        for size in np.unique(bits):
            n1 = 1 << ((int(size) - 1) // 2)
            n2 = (1 << int(size)) // n1
            alike = bits == size
            rows = alike[group]
            grid = np.zeros((alike.sum(), n1 if kernel is _convolved else n2, values.shape[1]), dtype=complex)
            grid[(np.cumsum(alike) - 1)[group[rows]], place[rows]] = values[rows]
            heads = first[alike]
            parts, places, out = kernel(grid, n[heads, None], part[heads, None], n1, n2)
            wanted = parts >= 0
            keys = [np.broadcast_to(column, wanted.shape)[wanted]
                    for column in (unit[heads, None], n[heads, None], parts, places)]
            out = out[wanted]
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), _lists(out.real), _lists(out.imag)],
                                             names=["unit", "n", "part", "place", "re", "im"])


def _starts(unit, part):
    return np.r_[True, (unit[1:] != unit[:-1]) | (part[1:] != part[:-1])]


def _whole_groups(batches):
    """The rows of a sorted partition as arrays, never cut within a group."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(name).to_numpy() for name in ("unit", "n", "part", "place")]
        numbers = [batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("re", "im")]
        rows.append(numbers[0] + 1j * numbers[1])
        starts = _starts(rows[0], rows[2])
        starts[0] = bool(held) and (held[-1][0][-1], held[-1][2][-1]) != (rows[0][0], rows[2][0])
        if starts.any():
            last = np.flatnonzero(starts)[-1]
            held.append([column[:last] for column in rows])
            yield [np.concatenate(columns) for columns in zip(*held)]
            held = []
            rows = [column[last:] for column in rows]
        held.append(rows)
    if held:
        yield [np.concatenate(columns) for columns in zip(*held)]


def _lists(values: np.ndarray) -> pa.ListArray:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, np.ascontiguousarray(values).ravel())
