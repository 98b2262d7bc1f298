"""Gradient-boosted regression trees on compact blocks of rows.

A fit first replaces every feature value by the number of its bin, of up to 32, and packs the rows
into blocks of one byte a value, which Spark keeps in memory. Each level of each tree is then one
Spark job: tasks add up the residuals per node, feature and bin, and the driver, which sees only
these sums, picks the splits. Residuals are rounded to whole multiples of a small unit, so the sums
are exact and the same rows give the same model in any order and on any number of tasks.
"""

from __future__ import annotations

import json
import math
from collections.abc import Generator, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.session import ship_package

BINS = 32
BIN_ROWS = 50_000  # about so many rows, picked by their values, tell where the bins lie
BLOCK_ROWS = 1 << 14
# A row adds _ONE plus its residual in whole units, so one sum holds both the count and the residuals of a block's rows.
_MOST_UNITS, _ONE = (1 << 24) - 1, float(1 << 39)
_STORED_EVERY = 4  # rounds after which the blocks are stored anew with their current residuals
# Rows that keep a task of a fit busy for longer than it takes to start one, up to so many tasks. Every task of the
# hundreds of jobs in a fit reports to the driver, so larger tables get more rows a task before they get more tasks.
ROWS_PER_TASK, USUAL_TASKS, MOST_ROWS_PER_TASK = 50_000, 48, 500_000


# Boosted trees read so many rows in about 0.2 s, and starting a task takes up to half of that.
MOST_BLOCK_ROWS_PER_TASK = 2_000_000


def task_count(rows: int) -> int:
    """Over how many tasks a fit spreads so many rows."""
    return max(1, min(-(-rows // ROWS_PER_TASK), USUAL_TASKS), -(-rows // MOST_ROWS_PER_TASK))


def _block_task_count(rows: int, cores: int) -> int:
    """One task a core, if they have enough to do; the trees don't depend on it."""
    return max(1, min(-(-rows // ROWS_PER_TASK), cores), -(-rows // MOST_BLOCK_ROWS_PER_TASK))


@dataclass
class Tree:
    """A full tree in level order: a row goes left where its bin of ``feature`` is at most ``cut``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray  # of the leaves, from left to right


@dataclass
class BoostedTreesModel:
    features: list[str]
    bounds: list[list[float]]  # upper bounds of each feature's bins but the last
    trees: list[Tree]

    def transform(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        ship_package(df.sparkSession)
        schema = T.StructType([*df.schema.fields, T.StructField(name, T.DoubleType())])
        return df.mapInArrow(partial(_with_predictions, self, name), schema)

    def save(self, spark: SparkSession, path: str) -> None:
        trees = [{"feature": t.feature.tolist(), "cut": t.cut.tolist(), "value": t.value.tolist()} for t in self.trees]
        text = json.dumps({"features": self.features, "bounds": self.bounds, "trees": trees})
        spark.createDataFrame([(text,)], "model string").coalesce(1).write.mode("overwrite").json(f"{path}/boosted_trees")

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTreesModel:
        stored = json.loads(spark.read.schema("model string").json(f"{path}/boosted_trees").first()["model"])
        trees = [Tree(np.array(t["feature"]), np.array(t["cut"]), np.array(t["value"], dtype=float)) for t in stored["trees"]]
        return BoostedTreesModel(stored["features"], stored["bounds"], trees)


@dataclass
class BoostedTrees:
    """Settings of a fit. The first tree predicts the label itself, each later one moves towards it by 2 * ``stepSize``
    of the mean residual, the slope of the squared error."""

    features: list[str]
    label: str
    seed: int = 42
    maxIter: int = 100
    stepSize: float = 0.05
    maxDepth: int = 3
    minInstancesPerNode: int = 5
    minInfoGain: float = 0.0
    featureSubsetStrategy: str = "all"  # or the share of the features that each split chooses from
    subsamplingRate: float = 1.0
    _rng: np.random.Generator = field(init=False, repr=False, default=None)

    def fit(self, train: DataFrame) -> BoostedTreesModel:
        return fit_together([(self, train)])[0]

    def _grow(self, k: int, unit: float) -> Generator[tuple, np.ndarray, Tree]:
        """Asks for the sums of each level of tree ``k`` and returns the tree."""
        width = len(self.features)
        chosen = width if self.featureSubsetStrategy == "all" else math.ceil(float(self.featureSubsetStrategy) * width)
        feature, cut = np.zeros(0, dtype=int), np.zeros(0, dtype=int)
        value, open_ = np.zeros(1), np.ones(1, dtype=bool)
        for level in range(self.maxDepth):
            subsets = np.sort(self._rng.permuted(np.tile(np.arange(width), (1 << level, 1)), axis=1)[:, :chosen], axis=1)
            wanted = np.unique(subsets[open_])
            count, total = yield Tree(feature, cut, value), wanted, level, unit, (self.seed, k, self.subsamplingRate)
            best, where, means = self._best_splits(count, total * unit, wanted, subsets)
            if level == 0:
                value = means[:, 2]
            split = open_ & (best > max(self.minInfoGain, 0.0))
            # A node that isn't split sends all its rows to the left.
            feature, cut = np.r_[feature, np.where(split, where[0], 0)], np.r_[cut, np.where(split, where[1], BINS)]
            value = np.where(split[:, None], means[:, :2], value[:, None]).ravel()
            open_ = np.repeat(split, 2)
            if not split.any():
                break
        return Tree(feature, cut, value * (1.0 if k == 0 else 2 * self.stepSize))

    def _best_splits(self, count, total, wanted, subsets):
        """Each node's greatest gain, the feature and bin that give it, and the means left, right and in the whole node."""
        n, s = np.cumsum(count, axis=2), np.cumsum(total, axis=2)
        all_n, all_s = n[:, :, -1:], s[:, :, -1:]
        rest_n, rest_s = all_n - n, all_s - s
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (s * s / n + rest_s * rest_s / rest_n - all_s * all_s / all_n) / all_n
        allowed = (n >= self.minInstancesPerNode) & (rest_n >= self.minInstancesPerNode) & (n > 0) & (rest_n > 0)
        allowed &= np.array([[f in subset for subset in subsets.tolist()] for f in wanted.tolist()])[:, :, None]
        gain = np.where(allowed, gain, -1.0).transpose(1, 0, 2).reshape(count.shape[1], -1)
        place = gain.argmax(axis=1)
        node = np.arange(len(place))
        f, b = place // BINS, place % BINS
        mean = lambda s, n: s / np.maximum(n, 1)
        means = np.stack([mean(s[f, node, b], n[f, node, b]), mean(rest_s[f, node, b], rest_n[f, node, b]),
                          mean(all_s[f, node, 0], all_n[f, node, 0])], axis=1)
        return gain[node, place], (wanted[f], b), means


@dataclass
class _Prepared:
    """A fit's rows, the bounds of their bins, and the middle and unit of their labels."""

    rows: DataFrame
    count: int
    bounds: list[np.ndarray]
    middle: float
    unit: float


def _prepared(settings: BoostedTrees, train: DataFrame) -> _Prepared:
    rows = train.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(settings.features)],
                        F.col(settings.label).cast("double").alias("y"))
    count, low, high = rows.agg(F.count("y"), F.min("y"), F.max("y")).first()
    if not count:
        raise ValueError("no rows to fit")
    bounds = _bin_bounds(rows, count, len(settings.features))
    return _Prepared(rows.where("y is not null"), count, bounds, (low + high) / 2, max(high - low, 1e-9) / _MOST_UNITS)


def fit_together(fits: list[tuple[BoostedTrees, DataFrame]]) -> list[BoostedTreesModel]:
    """Fit several models, each on its own rows. A level of all their trees is one Spark job, so many fits start no more jobs than one.

    Rows are packed once for fits on the same table, features and label.
    """
    spark = fits[0][1].sparkSession
    ship_package(spark)
    sharing = {}
    for i, (settings, train) in enumerate(fits):
        sharing.setdefault((id(train), *settings.features, settings.label), []).append(i)
    sharing = list(sharing.values())
    with ThreadPoolExecutor(8) as pool:
        tables = list(pool.map(lambda members: _prepared(*fits[members[0]]), sharing))
    packed = [t.rows.mapInArrow(partial(_packed, j, t.bounds, t.middle), "place int, codes binary, residual binary") for j, t in enumerate(tables)]
    prepared = [t for _, t in sorted(((i, t) for members, t in zip(sharing, tables) for i in members), key=lambda pair: pair[0])]
    tasks = _block_task_count(sum(p.count for p in prepared), spark.sparkContext.defaultParallelism)
    blocks = reduce(DataFrame.union, packed).repartition(tasks).rdd.flatMap(partial(_unpacked, sharing)).persist(StorageLevel.MEMORY_AND_DISK)
    for settings, _ in fits:
        settings._rng = np.random.default_rng(settings.seed)
    trees, stored, older = [[] for _ in fits], 0, None
    try:
        for k in range(max(settings.maxIter for settings, _ in fits)):
            recent = [t[stored:] for t in trees]
            if k - stored == _STORED_EVERY:
                older, blocks = blocks, blocks.map(partial(_moved_on, recent)).persist(StorageLevel.MEMORY_AND_DISK)
                recent, stored = [[] for _ in fits], k
            growing = {i: settings._grow(k, prepared[i].unit) for i, (settings, _) in enumerate(fits) if k < settings.maxIter}
            sums = dict.fromkeys(growing)
            while sums:
                levels = {}
                for i, found in sums.items():
                    try:
                        levels[i] = growing[i].send(found)
                    except StopIteration as grown:
                        trees[i].append(grown.value)
                sums = _summed(blocks, recent, levels) if levels else {}
            if older is not None:
                older.unpersist()
                older = None
    finally:
        blocks.unpersist()
    for (first, *_), p in zip(trees, prepared):
        first.value = first.value + p.middle
    return [BoostedTreesModel(list(settings.features), [b.tolist() for b in p.bounds], t) for (settings, _), p, t in zip(fits, prepared, trees)]


def _summed(blocks, recent: list[list[Tree]], levels: dict[int, tuple]) -> dict[int, np.ndarray]:
    """For each fit that grows a level, the counts and residuals of its rows by wanted feature, node and bin."""
    sums = {i: np.zeros((2, len(wanted), 1 << level, BINS)) for i, (_, wanted, level, *_) in levels.items()}
    for i, part in blocks.mapPartitions(partial(_bin_sums, recent, levels)).collect():
        sums[i] += np.frombuffer(part).reshape(sums[i].shape)
    return sums


def _bin_bounds(rows: DataFrame, count: int, width: int) -> list[np.ndarray]:
    """Bounds between bins of about equal size, each midway between two values."""
    cols = [f"x{i}" for i in range(width)]
    share = min(1.0, BIN_ROWS / count)
    picked = rows.where(F.pmod(F.xxhash64(*cols, "y"), F.lit(1 << 30)) < math.ceil(share * (1 << 30))).select(*cols).toArrow()
    bounds = []
    for c in cols:
        values, times = np.unique(picked.column(c).to_numpy(), return_counts=True)
        if np.isnan(values).any():
            raise ValueError("a feature has missing values")
        ends = np.cumsum(times)[:-1]
        if len(ends) >= BINS:
            goals = np.arange(1, BINS) * (len(picked) / BINS)
            after = np.clip(np.searchsorted(ends, goals), 1, len(ends) - 1)
            ends = np.unique(np.where(goals - ends[after - 1] <= ends[after] - goals, after - 1, after))
        else:
            ends = np.arange(len(ends))
        bounds.append((values[ends] + values[ends + 1]) / 2)
    return bounds


def _codes(columns: list[np.ndarray], bounds: list) -> np.ndarray:
    if any(np.isnan(x).any() for x in columns):
        raise ValueError("a feature has missing values")
    return np.stack([np.searchsorted(b, x).astype(np.uint8) for b, x in zip(bounds, columns)])


def _packed(place: int, bounds: list[np.ndarray], middle: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0

    def block():
        table = pa.Table.from_batches(held)
        for at in range(0, len(table), BLOCK_ROWS):
            *xs, y = [c.to_numpy() for c in table.slice(at, BLOCK_ROWS).columns]
            yield pa.RecordBatch.from_pydict({"place": pa.array([place], pa.int32()), "codes": [_codes(xs, bounds).tobytes()], "residual": [(y - middle).tobytes()]})

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield from block()
            held, rows = [], 0
    if rows:
        yield from block()


def _unpacked(sharing: list[list[int]], row) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A block for each fit on the table at this place."""
    residual = np.frombuffer(row["residual"])
    codes = np.frombuffer(row["codes"], dtype=np.uint8).reshape(-1, len(residual))
    return ((fit, codes, residual) for fit in sharing[row["place"]])


def _nodes(codes: np.ndarray, tree: Tree) -> np.ndarray:
    """Where each row ends up in the last level of the tree, counted from the left."""
    depth = (len(tree.feature) + 1).bit_length() - 1
    node = np.zeros(codes.shape[1], dtype=np.uint8 if depth <= 8 else np.uint16)
    features, cuts = tree.feature.tolist(), tree.cut.tolist()  # plain numbers, or each comparison would widen the codes
    for level in range(depth):
        right = np.zeros(len(node), dtype=bool)
        for j in range(1 << level):
            f, cut = features[(1 << level) - 1 + j], cuts[(1 << level) - 1 + j]
            if cut < BINS:
                right |= (node == j) & (codes[f] > cut)
        node = node * 2 + right
    return node


def _moved_on(recent: list[list[Tree]], block: tuple[int, np.ndarray, np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    fit, codes, residual = block
    for tree in recent[fit]:
        residual = residual - np.take(tree.value, _nodes(codes, tree), mode="clip")  # no place is outside; clipping saves the check
    return fit, codes, residual


def _bin_sums(recent: list[list[Tree]], levels: dict[int, tuple], blocks: Iterator) -> Iterator[tuple[int, bytes]]:
    """Counts and residuals, in units, of a task's rows by wanted feature, node and bin, for each fit that has rows there."""
    out = {}
    for block in blocks:
        fit = block[0]
        if fit not in levels:
            continue
        _, codes, residual = _moved_on(recent, block)
        sums = _block_sums(codes, residual, block[2], *levels[fit])
        count = np.rint(sums / _ONE)
        found = np.stack([count, sums - count * _ONE])
        out[fit] = out[fit] + found if fit in out else found
    for fit, found in out.items():
        yield fit, found.tobytes()


def _block_sums(codes: np.ndarray, residual: np.ndarray, stored: np.ndarray, tree: Tree, wanted: np.ndarray, level: int, unit: float,
                draw: tuple) -> np.ndarray:
    nodes = 1 << level
    weight = _ONE + np.clip(np.rint(residual / unit), -_MOST_UNITS, _MOST_UNITS)
    if draw[2] < 1:
        weight = np.where(_drawn(codes, stored, *draw), weight, 0.0)
    node = _nodes(codes, tree).astype(np.int64)
    sums = np.empty((len(wanted), nodes, BINS))
    if nodes <= 8:  # two features at a time: their bins together number few enough to stay close to the processor
        node *= BINS * BINS
        for i in range(0, len(wanted), 2):
            a, b = wanted[i], wanted[min(i + 1, len(wanted) - 1)]
            both = np.bincount(node + (codes[a].astype(np.uint16) * BINS + codes[b]), weight, nodes * BINS * BINS).reshape(nodes, BINS, BINS)
            sums[i] = both.sum(axis=2)
            if i + 1 < len(wanted):
                sums[i + 1] = both.sum(axis=1)
    else:
        node *= BINS
        for i, f in enumerate(wanted):
            sums[i] = np.bincount(node + codes[f], weight, nodes * BINS).reshape(nodes, BINS)
    return sums


def _drawn(codes: np.ndarray, residual: np.ndarray, seed: int, k: int, share: float) -> np.ndarray:
    """Which rows a tree learns from, by a number made from their bins, the seed and the tree's place."""
    mixed = np.full(len(residual), (seed * 1_000_003 + k + 1) & 0xFFFFFFFF, dtype=np.uint64)
    for values in [*codes, residual.view(np.uint64)]:
        mixed = (mixed ^ values) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(11)) < share * (1 << 53)


def _with_predictions(model: BoostedTreesModel, name: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in model.features]
        codes = _codes(columns, model.bounds)
        prediction = np.zeros(batch.num_rows)
        for tree in model.trees:
            prediction += tree.value[_nodes(codes, tree)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prediction)], names=[*batch.schema.names, name])
