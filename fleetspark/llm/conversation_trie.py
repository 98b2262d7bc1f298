"""Prefix trie of conversations, built from vertical bitmaps.

Conversations are cut into blocks. In a block, every (position, turn) has a bitmap of the
conversations with that turn there. A depth-first walk intersects a node's bitmap with those of
the next position: each intersection that is not empty is a child, its bits are the child's
members, and those that have no further turn end there. Blocks know nodes by a hash of all turns
down to them, so their parts of a node add up, and a beginning that very many conversations share
reaches the shuffle once for each block.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.rows import text_or_empty
from fleetspark.session import cut_lineage

#: Turns from which on a block is complete.
BLOCK_TURNS = 1 << 16
NODE_COLUMNS = ("block long, node int, parent int, depth long, key binary, least long, n_convs long, bytes long, "
                "inner boolean, ends array<long>")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _numbers(bits: int) -> list[int]:
    """Positions of the set bits, ascending."""
    data = np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little")).tolist()


def block_nodes(ids: list[int], conversations: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """All nodes of a block as rows of ``NODE_COLUMNS``, parents first.

    ``ids`` are ascending; a conversation is its turns' digests and sizes in bytes.
    """
    postings, ended = defaultdict(int), defaultdict(int)
    for k, turns in enumerate(conversations):
        ended[len(turns)] |= 1 << k
        for position, turn in enumerate(turns):
            postings[position, turn] |= 1 << k
    rows = []
    waiting = [((1 << len(ids)) - 1, 0, -1, b"", 0)]
    while waiting:
        members, depth, parent, key, size = waiting.pop()
        node = len(rows)
        ends = members & ended[depth] if depth in ended else 0
        rest = members ^ ends
        rows.append((ids[0], node, parent, depth, key, ids[(members & -members).bit_length() - 1], members.bit_count(), size,
                     rest > 0, [ids[k] for k in _numbers(ends)]))
        while rest:
            turn = conversations[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            waiting.append((child, depth + 1, node, hashlib.blake2b(key + turn[0], digest_size=16).digest(), turn[1]))
    return rows


def _walk_blocks(most: int):
    """Cut rows sorted by conversation and turn into blocks of up to ``most`` whole conversations and list their nodes."""
    schema = pa.schema([("block", pa.int64()), ("node", pa.int32()), ("parent", pa.int32()), ("depth", pa.int64()), ("key", pa.binary()),
                        ("least", pa.int64()), ("n_convs", pa.int64()), ("bytes", pa.int64()), ("inner", pa.bool_()), ("ends", pa.list_(pa.int64()))])

    def done(ids, conversations):
        rows = block_nodes(ids, conversations)
        for first in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[first : first + 10_000]), schema)], schema=schema)

    def walk(batches):
        ids, conversations, turns = [], [], 0
        for batch in batches:
            for conversation, digest, size in zip(*(batch.column(c).to_pylist() for c in ("id", "digest", "bytes"))):
                if not ids or ids[-1] != conversation:
                    if len(ids) >= most or turns >= BLOCK_TURNS:
                        yield from done(ids, conversations)
                        ids, conversations, turns = [], [], 0
                    ids.append(conversation)
                    conversations.append([])
                if digest is not None:
                    conversations[-1].append((digest, size))
                    turns += 1
        if ids:
            yield from done(ids, conversations)

    return walk


def _subtree_sums(table: pa.Table) -> pa.Table:
    """Add up a block's own leaves and savings over subtrees, and name each node's parent by its least member."""
    table = table.sort_by("node")
    parent, conv_id = table["parent"].to_pylist(), table["conv_id"].to_pylist()
    owned = table["owned"].to_pylist()
    leaves, saved = table["leaf"].to_pylist(), table["saving"].to_pylist()
    children = [0] * len(parent)
    for k in range(len(parent) - 1, 0, -1):
        above = parent[k]
        leaves[above] += leaves[k]
        saved[above] += saved[k]
        children[above] += owned[k]
    return pa.table({
        "key": table["key"], "depth": table["depth"], "conv_id": table["conv_id"], "n_convs": table["n_convs"],
        "parent_conv_id": pa.array([None if p < 0 else conv_id[p] for p in parent], pa.int64()),
        "n_children": pa.array(children, pa.int64()), "n_leaves": pa.array(leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64())})


def _end_digests(batches):
    """SHA-256 of each node's comma-joined ends, read in ascending order; only the digest in progress is held."""
    def row():
        return pa.RecordBatch.from_arrays([pa.array(k, t) for k, t in zip(zip(*found), (pa.binary(), pa.string()))], ["key", "ends_sha256"])

    found, key, digest = [], None, None
    for batch in batches:
        for node, conversation in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if node != key:
                if digest:
                    found.append((key, digest.hexdigest()))
                key, digest = node, hashlib.sha256(b"%d" % conversation)
            else:
                digest.update(b",%d" % conversation)
        if len(found) >= 10_000:
            yield row()
            found = []
    if digest:
        found.append((key, digest.hexdigest()))
    if found:
        yield row()


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn",
                role_col: str = "role", text_col: str = "text", block: int = 2048) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has a row per turn; ``ids`` may name conversations that count although they have no
    turns. Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes below or the node itself), saved_tokens (for each node of the subtree,
    the bytes of its last text times its members but one: what a cache of beginnings saves), and
    ends_sha256, the digest of the ascending ids that end there.

    Null roles and texts count as empty. Turns of one conversation are ordered by ``order_col``, nulls
    first, then by a digest of role and text; repeated rows are turns of their own. Ids are whole
    numbers; rows without one belong to no conversation. ``block`` conversations share bitmaps. Other columns are ignored. Without
    conversations there are no nodes.
    """
    role, text = text_or_empty(role_col), text_or_empty(text_col)
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"), F.col(order_col).alias("place"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"), F.octet_length(text).alias("bytes"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(id_col).cast("long").alias("id")).distinct(), allowMissingColumns=True)
    ordered = rows.where("id is not null").repartition("id").sortWithinPartitions("id", F.col("place").asc_nulls_first(), "digest")
    local = cut_lineage(ordered.select("id", "digest", "bytes").mapInArrow(_walk_blocks(block), NODE_COLUMNS))

    whole = local.groupBy("key").agg(
        F.min("least").alias("conv_id"), F.sum("n_convs").alias("all_convs"), F.max("inner").alias("any_inner"))
    owned = F.col("least") == F.col("conv_id")
    shared = local.drop("ends", "inner").join(whole, "key").select(
        "block", "node", "parent", "depth", "key", "conv_id", F.col("all_convs").alias("n_convs"), owned.cast("long").alias("owned"),
        F.when(owned & ~F.col("any_inner"), 1).otherwise(0).cast("long").alias("leaf"),
        F.when(owned, (F.col("all_convs") - 1) * F.col("bytes")).otherwise(0).alias("saving"))
    parts = shared.groupBy("block").applyInArrow(
        _subtree_sums, "key binary, depth long, conv_id long, n_convs long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long")
    ends = (local.select("key", F.explode("ends").alias("id")).repartition("key").sortWithinPartitions("key", "id")
            .mapInArrow(_end_digests, "key binary, ends_sha256 string"))
    same = ("depth", "conv_id", "n_convs", "parent_conv_id", "ends_sha256")
    summed = ("n_children", "n_leaves", "saved_tokens")
    nodes = parts.unionByName(ends, allowMissingColumns=True).groupBy("key").agg(
        *[F.max(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in summed])
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", *summed, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
