"""Fingerprints of documents as Merkle trees over sections, paragraphs and pieces of paragraphs.

A fingerprint is text: the root, then the tree's leaves. Equal roots mean equal texts; from
the leaves every inner node can be computed again, so two fingerprints show how alike the
texts are and which paragraphs differ, without the texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.kernels import NOT_BLANK, RangeHasher, text_chunks, word_ranges

#: Usual number of words in a piece, and a quarter of the most. Pieces end at words with a certain hash, so that
#: they stay the same beside an edit.
PIECE_WORDS = 16
LEAF = 8


def _node(children: bytes) -> bytes:
    return hashlib.blake2b(children, digest_size=16).digest()


def fingerprint_texts(column: pa.Array) -> list[str]:
    """Fingerprint of every text of a column.

    Sections are separated by blank lines, paragraphs by line ends. The root covers every byte
    by the hashes of the leaves, which join each piece's bytes with the white space behind it.
    """
    out = []
    for _, _, data, offsets in text_chunks(column):
        hasher = RangeHasher(data)
        starts, ends, firsts = word_ranges(NOT_BLANK[data], offsets)
        number = np.arange(len(starts))
        ending = hasher.of(starts, ends) % np.uint64(PIECE_WORDS) == 0
        opening = np.isin(number, firsts)  # each text counts its words anew
        since = number - np.maximum.accumulate(np.where(ending | opening, number, 0)) if len(number) else number
        ending |= (since > 0) & (since % (4 * PIECE_WORDS) == 0)
        lines = np.flatnonzero(data == 10) + 1
        cuts = np.unique(np.r_[offsets[:-1], lines, starts[1:][ending[:-1] & ~opening[1:]]])
        cuts = cuts[cuts < len(data)]
        leaves = hasher.of(cuts, np.r_[cuts[1:], len(data)])
        full = leaves.astype(">u8").tobytes()
        new_line = np.isin(cuts, lines)
        blank = new_line & (data[cuts] == 10)
        bounds = np.searchsorted(cuts, offsets).tolist()
        for a, b in zip(bounds, bounds[1:]):
            if a == b:
                out.append(_node(b"").hex() + ":")
                continue
            marks = np.flatnonzero(new_line[a:b]).tolist()
            edges = [0, *[m for m in marks if m], b - a]
            paragraphs = [full[8 * (a + x) : 8 * (a + y)] for x, y in zip(edges, edges[1:])]
            gaps = [bool(blank[a + x]) for x in edges[:-1]]
            sections = [[p for p, _ in group] for _, group in groupby(_numbered(paragraphs, gaps), key=lambda x: x[1])]
            root = _node(b"".join(_node(b"".join(map(_node, s))) for s in sections))
            out.append(root.hex() + ":" + "/".join("-".join("".join(p[k : k + 4].hex() for k in range(0, len(p), 8)) for p in s) for s in sections))
    return out


def _numbered(paragraphs: list[bytes], blank: list[bool]) -> list[tuple[bytes, int]]:
    """Paragraphs with the number of their section; a blank line starts a new one."""
    section, out = 0, []
    for paragraph, gap in zip(paragraphs, blank):
        section += gap
        out.append((paragraph, section))
    return out


def _leaves(part: str) -> list[str]:
    return [part[k : k + LEAF] for k in range(0, len(part), LEAF)]


def likeness(a: str, b: str) -> float:
    """Share of leaves that two fingerprints have in common, from 0 to 1; 1 only for equal roots."""
    (root_a, _, tree_a), (root_b, _, tree_b) = a.partition(":"), b.partition(":")
    if root_a == root_b:
        return 1.0
    left, right = (Counter(_leaves(t.replace("/", "").replace("-", ""))) for t in (tree_a, tree_b))
    total = left.total() + right.total()
    return min(2 * (left & right).total() / total, 1 - 1 / (total + 1)) if total else 0.0


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers of the paragraphs of the first text that the second does not have; sections with an equal branch are skipped."""
    there = b.partition(":")[2].split("/")
    branches, paragraphs = set(there), {p for s in there for p in s.split("-")}
    out, number = [], 0
    for section in a.partition(":")[2].split("/"):
        own = section.split("-")
        if section not in branches:
            out += [number + k for k, p in enumerate(own) if p not in paragraphs]
        number += len(own)
    return out


def with_fingerprints(docs: DataFrame, texts: dict[str, str], alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace text columns by their fingerprints and compare fingerprints with each other.

    ``texts`` names for each new fingerprint column the text column it comes from, ``alike`` for
    each new likeness column the two fingerprint columns to compare. All other columns are kept; a
    new column replaces one of its name. A null text counts as empty. Equal texts have equal fingerprints, whatever
    stands beside them; repeated rows come back repeatedly.
    """
    alike = alike or {}
    new = {n.lower() for n in [*texts, *alike]}
    rest = [c for c in docs.columns if c not in texts.values() and c.lower() not in new]
    source = docs.select(F.struct(*rest).alias("rest") if rest else F.lit(0).alias("rest"), *[F.col(c).cast("string").alias(f"text{k}") for k, c in enumerate(texts.values())])

    def scan(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                prints = {name: fingerprint_texts(part.column(k + 1)) for k, name in enumerate(texts)}
                near = [pa.array(map(likeness, prints[a], prints[b]), pa.float64()) for a, b in alike.values()]
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(p, pa.string()) for p in prints.values()], *near], ["rest", *texts, *alike])

    columns = [f"rest {source.schema['rest'].dataType.simpleString()}", *[f"`{n}` string" for n in texts], *[f"`{n}` double" for n in alike]]
    out = source.mapInArrow(scan, ", ".join(columns))
    return out.select(*[F.col("rest").getField(c).alias(c) for c in rest], *texts, *alike)
