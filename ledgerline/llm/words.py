"""Vectorised word and shingle hashing over Arrow text columns.

Words are the maximal runs of bytes other than space and \\t \\n \\v \\f \\r, with
A-Z lower-cased. All functions work on whole texts in blocks of about a
megabyte, so memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SHINGLE_WORDS = 5

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACE] = 0
    return values


_VALUES = _byte_values()


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least `size` of them."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, BLOCK + 4096), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset where each starts (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_starts(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and for each text the index of its first word (with a final total)."""
    spaces = (values == 0)[data]
    first = ~spaces
    first[1:] &= spaces[:-1]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[inner] = ~spaces[inner]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each text the index of its first word.

    `values` has a number for every byte: equal ones count as the same sign, and
    those with 0 stand between words.
    """
    data, offsets = text_bytes(texts)
    starts, firsts = word_starts(data, offsets, values)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(starts, low + BLOCK)))
        high = starts[stop] if stop < len(starts) else len(data)
        terms = values[data[low:high]]
        terms *= powers(_BASE, high - low)[: high - low]
        inside = starts[at:stop] - low
        sums = np.add.reduceat(terms, inside)
        sums *= powers(_INVERSE, high - low)[inside]
        out[at:stop] = mixed(sums)
        at = stop
    return out, firsts


def shingle_hashes(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` words of every text, and for each text the index of its first one.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    words, firsts = word_hashes(texts)
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    weights = powers(0xD6E8FEB86659FD93, size + 1)
    for k in range(size):
        rolled += padded[k : k + len(words)] * weights[k + 1]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for text in short:
        own = words[firsts[text] : firsts[text + 1]]
        rolled[firsts[text]] = (own * weights[1 : len(own) + 1]).sum(dtype=np.uint64) + _U(len(own))
    source = np.repeat(firsts[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    return mixed(rolled[source]), bounds


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    shingles, bounds = shingle_hashes(texts, size)
    for low, high in zip(bounds[:-1], bounds[1:]):
        own = np.sort(shingles[low:high])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def slices(batch: pa.RecordBatch, column: str, limit: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together hold about `limit` bytes (one row at least)."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop
