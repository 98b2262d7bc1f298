"""Link documents whose word-shingle sets have a high Jaccard similarity, exactly.

1. Every text becomes a set of hashed shingles; equal sets are one set from here on.
2. Shingles are dealt to shards by hash and counted. Only shingles of two or more sets can
   be part of an overlap, so a set with too few of those has no partner and goes.
3. The rest order their shared shingles from rare to common. By the prefix filter, similar
   sets share one of their first few; all sets with such a shingle meet in a block that is
   named after the smallest of them.
4. Blocks are searched by T-occurrence: find the sets that occur in at least T of the
   query's inverted lists. The lists' merge leaves out the longest ones, which are only
   probed for candidates (DivideSkip). First each block's name-giver is the query, then
   whatever it did not link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.counting import counter_rows, summed_counters
from fleetspark.llm.kernels import mix, shingles, text_chunks
from fleetspark.llm.rows import document_key, text_or_empty
from fleetspark.session import cut_lineage

COUNTERS = 1 << 18
#: A shingle, or a set, found in more than one of this many documents counts as frequent.
FREQUENT = 1000
#: Sets of one block that a task holds at a time, both as queries and as data.
BLOCK_SETS = 1000
#: Shingles in those sets, so that a part of long texts holds fewer of them.
BLOCK_SHINGLES = 1_000_000
#: Weight of a list's length against its probe when lists are left out of the merge.
PROBE_WEIGHT = 0.0085


def _set_keys(texts: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and order-free hash of each text's shingle set."""
    sizes = np.bincount(texts, minlength=rows)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 18)).astype(np.int64)


def _upper_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The upper 48 bits of hashes in two parts: enough to tell shingles apart, and a quarter less to shuffle."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32), ((hashes >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: id, set size and set key; and per task: how often each shingle counter was hit."""
    def scan(batches):
        hits = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                texts, hashes = shingles(data, offsets, size)
                sizes, keys = _set_keys(texts, hashes, end - row)
                hits += np.bincount(_counter(hashes), minlength=COUNTERS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(sizes, pa.int64()), pa.array(keys),
                     pa.nulls(end - row, pa.int32()), pa.nulls(end - row, pa.list_(pa.int64()))],
                    ["id", "n", "key", "slice", "counts"])
        numbers, counts = counter_rows(hits)
        none = len(numbers)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(none, id_type), pa.nulls(none, pa.int64()),
             pa.nulls(none, pa.int64()), numbers, counts], ["id", "n", "key", "slice", "counts"])

    from pyspark.sql.pandas.types import to_arrow_type
    id_type = to_arrow_type(docs.schema["id"].dataType)
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, n long, key long, slice int, counts array<long>")


def shared_shingles(docs: DataFrame, size: int, frequent: np.ndarray, skip: dict[int, object], shards: int) -> DataFrame:
    """Shingles that two or more distinct sets contain, as (key, n, token, uses).

    ``frequent`` marks counters of very common shingles: those are spread over all shards and
    not counted. ``skip`` names for very common sets the one document that speaks for them.
    """
    many = np.iinfo(np.int32).max

    def deal(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, end, data, offsets in text_chunks(batch.column(1)):
                texts, hashes = shingles(data, offsets, size)
                sizes, keys = _set_keys(texts, hashes, end - row)
                may_speak = np.ones(end - row, bool)
                for k in np.flatnonzero(np.isin(keys, list(skip))) if skip else ():
                    may_speak[k] = skip[int(keys[k])] == ids[row + int(k)].as_py()
                may_speak = np.flatnonzero(may_speak)
                speaks = np.zeros(end - row, bool)
                speaks[may_speak[np.unique(keys[may_speak], return_index=True)[1]]] = True
                texts, hashes = texts[speaks[texts]], hashes[speaks[texts]]
                spread = np.where(frequent[_counter(hashes)], mix(hashes ^ keys.view(np.uint64)[texts]), hashes)
                shard = ((spread & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                texts, hashes, shard = texts[order], hashes[order], shard[order]
                starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.zeros(0, np.int64)
                owner_new = np.r_[True, (shard[1:] != shard[:-1]) | (texts[1:] != texts[:-1])] if len(shard) else np.zeros(0, bool)
                owners = np.flatnonzero(owner_new)
                runs = np.diff(np.r_[owners, len(shard)]).astype(np.int32)
                by_shard = np.r_[np.searchsorted(owners, starts), len(owners)].astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(by_shard, pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard[starts]), lists(keys[texts[owners]]), lists(sizes[texts[owners]].astype(np.int32)), lists(runs),
                     *(pa.ListArray.from_arrays(np.r_[starts, len(shard)].astype(np.int32), pa.array(part)) for part in _upper_bits(hashes))],
                    ["shard", "keys", "sizes", "runs", "high", "low"])

    def count(batches):
        parts = [[batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (1, 2, 3, 4, 5)] for batch in batches]
        if not parts:
            return
        keys, sizes, runs, high, low = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        tokens = (high.astype(np.int64) << 32) | (low.view(np.uint16).astype(np.int64) << 16)
        owner = np.repeat(np.arange(len(keys), dtype=np.int32), runs)
        order = np.lexsort((keys[owner], tokens))
        tokens, owner = tokens[order], owner[order]
        new_token = np.r_[True, tokens[1:] != tokens[:-1]]
        new = new_token | np.r_[True, keys[owner[1:]] != keys[owner[:-1]]]
        tokens, owner, new_token = tokens[new], owner[new], new_token[new]
        uses = np.diff(np.r_[np.flatnonzero(new_token), len(tokens)])
        uses = np.repeat(uses, uses)
        uses[frequent[_counter(tokens.view(np.uint64))]] = many
        for first in range(0, len(tokens), 1 << 18):
            part = slice(first, first + (1 << 18))
            shared = uses[part] > 1
            at = owner[part][shared]
            yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array(sizes[at]), pa.array(tokens[part][shared]),
                                              pa.array(uses[part][shared].astype(np.int32))], ["key", "n", "token", "uses"])

    dealt = docs.mapInArrow(deal, "shard int, keys array<long>, sizes array<int>, runs array<int>, high array<int>, low array<short>")
    return dealt.repartition(shards, "shard").mapInArrow(count, "key long, n int, token long, uses int")


class InvertedLists:
    """Sets by token, searched for those that occur in at least T lists of a query."""

    def __init__(self, tokens: np.ndarray, owners: np.ndarray):
        order = np.lexsort((owners, tokens))
        tokens, self._owners = tokens[order], owners[order]
        self._starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]]) if len(tokens) else np.zeros(0, np.int64)
        self._tokens = tokens[self._starts]
        self._ends = np.r_[self._starts[1:], len(tokens)].astype(np.int64)

    def occurring(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Owners in at least ``least`` of the query's lists, and in how many (DivideSkip).

        The longest lists cannot alone lift a set to the threshold T: a candidate must occur in
        at least T - L of the short lists, which are merged; the L long ones are probed for
        those candidates by binary search.
        """
        at = np.searchsorted(self._tokens, query)
        inside = at < len(self._tokens)
        at, query = at[inside], query[inside]
        at = at[self._tokens[at] == query]
        if len(at) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = self._ends[at] - self._starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        skipped = min(least - 1, int(least / (PROBE_WEIGHT * math.log2(lengths.max() + 1) + 1)))
        split = len(at) - skipped
        merged = np.concatenate([self._owners[self._starts[k] : self._ends[k]] for k in at[:split]])
        found, counts = np.unique(merged, return_counts=True)
        keep = counts >= least - skipped
        found, counts = found[keep], counts[keep]
        for k in at[split:] if len(found) else ():
            owners = self._owners[self._starts[k] : self._ends[k]]
            place = np.searchsorted(owners, found)
            counts = counts + (owners[np.minimum(place, len(owners) - 1)] == found)
        keep = counts >= least
        return found[keep], counts[keep]


def _block_links(percent: int):
    """Links of the asking sets, without those between sets that earlier links of the block have already joined."""
    def links(table: pa.Table) -> pa.Table:
        keys, n, asks = (table[c].to_numpy() for c in ("key", "n", "asks"))
        lists = table["tokens"].combine_chunks()
        lengths, tokens = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        ends = np.cumsum(lengths)
        data = np.repeat(~asks, lengths)
        index = InvertedLists(tokens[data], np.repeat(np.arange(len(keys)), lengths)[data])
        a, b = [], []
        group = np.unique(keys, return_inverse=True)[1]
        for q in np.flatnonzero(asks):
            least = max(1, -(-percent * int(n[q]) // 100))
            found, common = index.occurring(tokens[ends[q] - lengths[q] : ends[q]], least)
            near = 100 * common >= percent * (n[q] + n[found] - common)
            found = found[near]
            met, first = np.unique(group[found], return_index=True)
            first = first[met != group[q]]
            a.append(np.full(len(first), keys[q]))
            b.append(keys[found[first]])
            group[np.isin(group, met)] = group[q]
        return pa.table({"a": pa.array(np.concatenate(a) if a else [], pa.int64()),
                         "b": pa.array(np.concatenate(b) if b else [], pa.int64())})
    return links


def search_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links between the asking sets of each block and all its sets.

    ``members`` has block, key, n, tokens, asks. A large block is cut into parts; every part of
    the queries meets every part of the data, so no group holds more than about ``BLOCK_SETS`` sets or
    ``BLOCK_SHINGLES`` shingles of each. Rows arrive dealt by block; the parts are dealt anew, or one task
    would search all parts of a large block.
    """
    shares = lambda rows: F.ceil(F.greatest(F.sum(rows) / BLOCK_SETS, F.sum(rows * F.col("n")) / BLOCK_SHINGLES)).cast("int")
    parts = members.groupBy("block").agg(shares(F.lit(1)).alias("data_parts"), shares(F.col("asks").cast("int")).alias("query_parts"))
    members = members.join(parts.where("query_parts > 0"), "block")
    part = lambda of: F.pmod(F.xxhash64("key"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    data = members.select("block", part("data_parts").alias("data_part"), every("query_parts").alias("query_part"),
                          "key", "n", "tokens", F.lit(False).alias("asks"))
    queries = members.where("asks").select("block", every("data_parts").alias("data_part"), part("query_parts").alias("query_part"),
                                           "key", "n", "tokens", "asks")
    part_of_block = ["block", "data_part", "query_part"]
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return data.unionByName(queries).repartition(tasks, *part_of_block).groupBy(*part_of_block).applyInArrow(_block_links(percent), "a long, b long")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                 percent: int = 75) -> DataFrame:
    """Components of documents linked by a shingle-set Jaccard similarity of at least ``percent`` %.

    Returns per row: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    Shingles are ``size`` consecutive words with A-Z lower-cased; a shorter text has its whole
    word sequence as one. Texts without words (null, empty, blank) have no shingles and link
    with nothing. Repeated rows come back repeatedly. Null ids never name a component unless
    all its ids are null. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    described = cut_lineage(describe_sets(texts, size))
    sets = described.where("slice is null").select("id", "n", "key")

    total = sets.count()
    hits = summed_counters(described, COUNTERS)
    usual = hits.sum() / COUNTERS
    frequent = hits > usual + 4 * math.sqrt(usual) + max(100, total / FREQUENT)
    common_sets = (sets.where("n > 0").groupBy("key").agg(F.count("*").alias("uses"), F.min("id").alias("id"))
                   .where(F.col("uses") > max(100, total / FREQUENT)).collect())
    speakers = {r["key"]: r["id"].asDict() if isinstance(r["id"], Row) else r["id"] for r in common_sets}
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokens = shared_shingles(texts, size, frequent, speakers, shards)

    overlap = F.ceil(F.col("n") * percent / 100).cast("int")
    partners = cut_lineage(
        tokens.groupBy("key", "n").agg(F.collect_set(F.struct("uses", "token")).alias("shared"))
        .where(F.size("shared") >= overlap)
        .select("key", "n", F.col("shared"), (F.size("shared") - overlap + 1).alias("prefix"))
        .select("key", "n", "prefix", F.transform(F.array_sort("shared"), lambda s: s["token"]).alias("tokens")))
    leading = partners.select("key", F.explode(F.slice("tokens", 1, F.col("prefix"))).alias("token"))
    blocks = leading.groupBy("token").agg(F.min("key").alias("block"), F.count("*").alias("uses")).where("uses > 1")
    routes = cut_lineage(leading.join(blocks, "token").select("block", "key").distinct())
    members = routes.join(partners.select("key", "n", "tokens"), "key")

    first = cut_lineage(search_blocks(members.withColumn("asks", F.col("key") == F.col("block")), percent))
    linked = first.select(F.col("a").alias("block"), F.col("b").alias("key"), F.lit(True).alias("linked"))
    rest = members.join(linked, ["block", "key"], "left").withColumn(
        "asks", F.col("linked").isNull() & (F.col("key") != F.col("block"))).drop("linked")
    roots = connected_components(first.union(search_blocks(rest, percent)))

    named = sets.where("n > 0").groupBy("key").agg(F.min("id").alias("least"))
    named = named.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    component = named.groupBy("root").agg(F.min("least").alias("component_id"))
    by_key = named.select("key", "root").join(component, "root").select("key", "component_id")
    return (sets.join(by_key, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """All columns of one document per group of linked ones, that with the smallest id.

    Rows that share an id but not a text are different documents, and rows delivered twice are
    kept once. Documents without words are linked with nothing, so all of them stay.
    """
    keyed = docs.select(F.struct("*").alias("row"), document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    groups = link_similar(keyed, "doc", "text", size, percent)
    first = groups.where(F.col("doc") == F.col("component_id")).select("doc")
    # Keys of one type, nullability included: a cast in the join would have the texts shuffled again for dropDuplicates.
    rows = keyed.select("row", F.col("doc").cast(first.schema["doc"].dataType).alias("doc"))
    return rows.join(first.distinct().hint("shuffle_hash"), "doc", "left_semi").dropDuplicates(["doc"]).select("row.*")
