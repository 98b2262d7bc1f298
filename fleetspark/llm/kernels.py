"""NumPy kernels over whole batches of texts: word boundaries, substring hashes and shingle sets.

Texts stay UTF-8 bytes. A hash of any byte range comes from prefix sums of a
polynomial over random byte weights, modulo 2**64, so every word or fixed-length
string of a batch is hashed in a handful of vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: blank and the controls from tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"
#: Texts are processed together up to this many bytes; a longer text forms a chunk of its own.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_weights = np.random.RandomState(20240229).randint(1, 2**63 - 1, size=256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def fold_ascii() -> np.ndarray:
    """Byte table that maps A-Z to a-z and leaves the rest."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


FOLD = fold_ascii()


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class RangeHasher:
    """Hashes of arbitrary byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_weights[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of every range of ``length`` bytes, by its start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n] + np.uint64(length))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, end row, bytes of the run, offsets of its texts in them).
    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_ranges(part_of_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the index of its first word (one more entry at the end).

    ``part_of_word`` marks the bytes that words consist of. Words never run on from one text to the next.
    """
    inside = np.zeros(len(part_of_word) + 2, bool)
    inside[1:-1] = part_of_word
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(part_of_word))]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def bytes_in(separators: bytes) -> np.ndarray:
    """Table that marks every byte but the separators."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


NOT_BLANK = bytes_in(BLANKS)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, as (text number, hash) sorted by text, then hash.

    Words are runs of non-blank bytes with A-Z lower-cased. A text with fewer than ``size``
    words has its whole word sequence as one shingle; a text without words has none.
    """
    data = FOLD[data]
    starts, ends, firsts = word_ranges(NOT_BLANK[data], offsets)
    words = RangeHasher(data).of(starts, ends)
    counts = np.diff(firsts)
    texts = np.repeat(np.arange(len(counts)), counts)
    rest = firsts[1:][texts] - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        step = np.zeros(len(words), np.uint64)
        step[: len(words) - k] = words[k:] if k else words
        total = total * np.uint64(_BASE) + np.where(rest > k, step, np.uint64(0))
    heads = (rest >= size) | ((counts < size)[texts] & (np.arange(len(words)) == firsts[:-1][texts]))
    texts, total = texts[heads], mix(total[heads] + np.minimum(rest[heads], size).astype(np.uint64))
    order = np.lexsort((total, texts))
    texts, total = texts[order], total[order]
    new = np.ones(len(total), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (total[1:] != total[:-1])
    return texts[new], total[new]
