"""Encoding texts piece by piece, each different piece once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from ledgerline.llm.words import BLOCK, mixed, powers, text_bytes

#: Bytes of pieces and ids that a worker remembers before it starts anew.
REMEMBERED = 48 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(starts, low + BLOCK)))
        high = starts[stop] if stop < len(starts) else len(data)
        terms = _VALUES[data[low:high]] * powers(_BASE, high - low)[: high - low]
        inside = starts[at:stop] - low
        out[at:stop] = np.add.reduceat(terms, inside) * powers(_INVERSE, high - low)[inside]
        at = stop
    return mixed(out)


class RememberedPieces:
    """Finds the ids of pieces of text, and asks `segment` only for pieces it does not know yet.

    Subclasses say where texts may be cut (`cuts`) and how new pieces are encoded
    (`segment`: the ids of all given pieces in a row, their counts, and a number
    for each piece that is kept with it).
    """

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.notes = np.zeros(0, np.uint32), np.zeros(0)

    def released_after(self, groups: Iterable[Iterable[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
        """The batches of all groups in turn; after the last one, what was remembered is released."""
        try:
            yield from chain.from_iterable(groups)
        finally:
            self.forget()

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        ids, sizes, notes = self.segment(pieces)
        starts = np.cumsum(sizes) - sizes + len(self.ids)
        keys = np.concatenate([self.keys, keys])
        by = np.argsort(keys)
        self.keys, self.ids = keys[by], np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, starts])[by]
        self.sizes = np.concatenate([self.sizes, sizes])[by]
        self.notes = np.concatenate([self.notes, notes])[by]

    def encode(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """The ids of all texts in a row, `upto` (where each text's ids end, from 0), and the pieces.

        Pieces come as `starts` (offsets into `data`), `known` (their places in
        the memory) and `firsts` (each text's first piece, with a final total).
        """
        data, offsets = text_bytes(texts)
        starts = self.cuts(data, offsets)
        keys, first, piece = np.unique(span_hashes(data, starts), return_index=True, return_inverse=True)
        if self.keys.nbytes * 4 + self.ids.nbytes > REMEMBERED:
            self.forget()
        known = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = known < len(self.keys)
        new[inside] = self.keys[known[inside]] != keys[inside]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        if new.any():
            raw = data.tobytes()
            pieces = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            self._learn(keys[new], pieces)
            known = np.searchsorted(self.keys, keys)
        known = known[piece]
        sizes = self.sizes[known]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[known] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        firsts = np.searchsorted(starts, offsets)
        return {"ids": ids, "upto": bounds[firsts], "data": data, "starts": starts, "ends": ends, "known": known, "firsts": firsts, "bounds": bounds}
