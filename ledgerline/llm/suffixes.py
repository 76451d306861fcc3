"""Sampled suffixes of texts and hashes of their byte strings, in vectorised form.

Of every `LONG`-byte string, the `CORE`-byte string with the smallest hash is its
anchor. Equal strings have the same anchor at the same place, so an index of the
anchors' suffixes finds every repeat while it holds about one suffix in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ledgerline.llm.words import mixed, powers

LONG = 400
CORE = 160

_U = np.uint64
_BASE = 0xBF58476D1CE4E5B9 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = mixed(np.arange(1001, 1257, dtype=np.uint64))
_PLACE = 22


class Hashes:
    """Hashes of any byte strings of `data` (up to four megabytes) from sums of its prefixes."""

    def __init__(self, data: np.ndarray):
        terms = _VALUES[data] * powers(_BASE, len(data) + 1)[: len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.shift = powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def every(self, size: int) -> np.ndarray:
        """The hash of the `size` bytes from each place on."""
        count = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:-size]) * self.shift[:count]) if count > 0 else np.zeros(0, np.uint64)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` values, from minima of blocks' heads and tails."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, ~_U(0))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    heads = np.minimum.accumulate(blocks, 1).reshape(-1)
    tails = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(tails[:count], heads[width - 1 : width - 1 + count])


def pieces(offsets: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray]]:
    """Cut texts (bytes between offsets) into parts of about `limit` bytes that together hold every long string once.

    Yields the part's bounds and the starts of long strings in it, none of which crosses texts.
    """
    at, text = int(offsets[0]) if len(offsets) else 0, 0
    while text < len(offsets) - 1:
        begin, starts = at, []
        while text < len(offsets) - 1 and at - begin < limit:
            stop = int(offsets[text + 1])
            until = min(stop - LONG + 1, begin + limit)
            if until > at:
                starts.append(np.arange(at, until))
            if stop - LONG + 1 > begin + limit:
                at = until
                break
            text, at = text + 1, stop
        end = min(at + LONG - 1, int(offsets[text + 1])) if text < len(offsets) - 1 else at
        yield begin, end, np.concatenate(starts) if starts else np.zeros(0, np.int64)


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of the long strings that begin at `starts`: hashes, places, and each one's first and last string."""
    hashes = Hashes(data)
    if len(starts) == 0:
        none = np.zeros(0, np.int64)
        return hashes, none, none, none
    cores = hashes.every(CORE)
    marked = (cores >> _U(_PLACE) << _U(_PLACE)) | np.arange(len(cores), dtype=np.uint64)
    place = (smallest(marked, LONG - CORE + 1)[starts] & _U((1 << _PLACE) - 1)).astype(np.int64)
    change = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    last = np.append(change[1:], len(starts)) - 1
    return hashes, place[change], starts[change], starts[last]
