"""A context-mixing range coder for token ids, with many blocks coded side by side.

Three predictors give the chances of the next id: order 2 and order 1 each name
the id that last followed the same two ids or one id, and order 0 knows how
often each id occurs in the whole run. Each time in a row that order 2 or
order 1 was right halves what it leaves to the others; order 0 has the rest. The
mixture drives a 48-bit range coder that puts out words of 24 bits.

Each block of `BLOCK_IDS` ids starts anew, with its own checksum, so it can be read
by itself. Blocks are numpy lanes: one step codes the next id of every block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
#: A power of two.
CONTEXT_SLOTS = 512

_FREQUENCY = 16  # bits of the order-0 frequencies
_WORD = 24  # bits of a word, and of the sum of all chances
_ALL = 1 << _WORD
#: How often a predictor can halve what it leaves. Twice this is what `_WORD` has more than `_FREQUENCY`.
_HALVINGS = 4
#: Steps whose chances `encode` works out at once.
_STEPS = 32


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to a sum of 2**16, each 1 at least."""
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    counts = counts[known]
    if len(known) >= 1 << _FREQUENCY:
        raise ValueError("more than 65,535 distinct ids in a run")
    spare = (1 << _FREQUENCY) - len(known)
    scaled = 1 + (counts * spare) // counts.sum()
    scaled[np.argmax(scaled)] += (1 << _FREQUENCY) - scaled.sum()
    return known, scaled


class _Model:
    """The predictors of all lanes; symbols are places in the list of distinct ids.

    `seen` holds for each context the symbol that last followed it, and above its
    16 bits how often in a row that was the one before. Arrays have a row for order 1
    and one for order 2. Of all chances, order 2 has the lowest, then order 1, then order 0.
    """

    def __init__(self, scaled: np.ndarray, lanes: int):
        self.width = scaled.astype(np.int64) << (_WORD - _FREQUENCY)
        self.start = np.cumsum(self.width) - self.width
        self.seen = np.zeros(2 * lanes * CONTEXT_SLOTS, np.int32)
        self.base = np.arange(2 * lanes).reshape(2, lanes) * CONTEXT_SLOTS

    def places(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where `seen` has the contexts of the last symbols and those before them."""
        return (np.stack([last, last + before * 37], -2) & (CONTEXT_SLOTS - 1)) + self.base

    def learn(self, places: np.ndarray, found: np.ndarray, right: np.ndarray, symbols: np.ndarray) -> None:
        self.seen[places] = np.where(right, found + (1 << 16), symbols)

    @staticmethod
    def halvings(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often order 1, order 2 and both together halve what they leave."""
        each = np.minimum(found >> 16, _HALVINGS)
        one, two = each[..., 0, :], each[..., 1, :]
        return one, two, one + two


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes], list[int]]:
    """Code ids in blocks: the distinct ids, their frequencies, each block's bytes, and the checksums."""
    if len(ids) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), [], []
    known, scaled = frequencies(ids)
    lanes, count = -(-len(ids) // BLOCK_IDS), min(len(ids), BLOCK_IDS)
    symbols = np.zeros(lanes * count, np.int32)
    place = np.zeros(known[-1] + 1, np.int32)
    place[known] = np.arange(len(known))
    symbols[: len(ids)] = place[ids]
    steps = np.zeros((count + 2, lanes), np.int32)
    steps[2:] = symbols.reshape(lanes, count).T
    model = _Model(scaled, lanes)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, _ALL * _ALL)
    begin = np.arange(lanes) * (count + 2)
    out, end = np.zeros(lanes * (count + 2), np.uint32), begin.copy()
    for k in range(0, count, _STEPS):
        own = steps[k + 2 : k + 2 + _STEPS]
        places = model.places(steps[k + 1 : k + 1 + len(own)], steps[k : k + len(own)])
        found, right = np.empty(places.shape, np.int32), np.empty(places.shape, bool)
        for i, now in enumerate(own):
            model.seen.take(places[i], out=found[i], mode="clip")
            np.equal(found[i] & 0xFFFF, now, out=right[i])
            model.learn(places[i], found[i], right[i], now)
        start, width = _chances(model, own, found, right)
        for i in range(len(own)):
            unit = span >> _WORD
            low += unit * start[i]
            span = unit * width[i]
            ready = np.flatnonzero(span < _ALL)
            some, at = low[ready], end[ready]
            out[at] = some >> _WORD
            end[ready] = at + 1
            low[ready] = (some & (_ALL - 1)) << _WORD
            span[ready] <<= _WORD
    out[end], out[end + 1] = low >> _WORD, low & (_ALL - 1)
    _carry(out)
    words = out.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:]
    blocks = [words[a : b + 2].tobytes() for a, b in zip(begin.tolist(), end.tolist())]
    return known, scaled, blocks, _checksums(np.ascontiguousarray(ids, "<u4"), blocks)


def _checksums(ids: np.ndarray, blocks: list[bytes]) -> list[int]:
    """The CRC-32 of each block's ids and bytes."""
    return [zlib.crc32(block, zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS])) for i, block in enumerate(blocks)]


def _chances(model: _Model, symbols: np.ndarray, found: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the symbols' intervals start and how wide they are, of 2**24."""
    one, two, both = model.halvings(found)
    taken = _ALL - (_ALL >> both)
    start, width = (model.start.take(symbols) >> both) + taken, model.width.take(symbols) >> both
    by_two = right[..., 1, :] & (two > 0)
    at = np.nonzero(right[..., 0, :] & (one > 0) & ~by_two)
    start[at] = _ALL - (_ALL >> two[at])
    width[at] = taken[at] - start[at]
    at = np.nonzero(by_two)
    start[at] = 0
    width[at] = _ALL - (_ALL >> two[at])
    return start, width


def _carry(words: np.ndarray) -> None:
    """Add what is above 24 bits in a word to the word before it."""
    over = np.flatnonzero(words >> _WORD)
    while len(over):
        words[over] &= _ALL - 1
        words[over - 1] += 1
        over = over[words[over - 1] >> _WORD > 0] - 1


def decode(known: np.ndarray, scaled: np.ndarray, blocks: list[bytes], checks: list[int], count: int) -> np.ndarray:
    """The `count` ids that `encode` was given; fails on a block whose checksum differs."""
    lanes = len(blocks)
    if lanes == 0:
        return np.zeros(0, np.uint32)
    sizes = np.array([len(x) // 3 for x in blocks])
    words = np.zeros((sizes.sum(), 4), np.uint8)
    words[:, 1:] = np.frombuffer(b"".join(blocks), np.uint8).reshape(-1, 3)
    words = words.view(">u4").reshape(-1).astype(np.int64)
    model = _Model(scaled, lanes)
    symbol_at = np.repeat(np.arange(len(known), dtype=np.int32), scaled)
    next_word = np.cumsum(sizes) - sizes
    code, span = (words[next_word] << _WORD) | words[next_word + 1], np.full(lanes, _ALL * _ALL)
    next_word += 2
    steps = np.zeros((min(count, BLOCK_IDS) + 2, lanes), np.int32)
    for k in range(2, len(steps)):
        places = model.places(steps[k - 1], steps[k - 2])
        found = model.seen.take(places, mode="clip")
        named = found & 0xFFFF
        _, two, both = model.halvings(found)
        unit = span >> _WORD
        spot = np.minimum(code / unit, _ALL - 1).astype(np.int64)
        taken = _ALL - (_ALL >> both)
        symbols = symbol_at.take((spot - taken << both) >> (_WORD - _FREQUENCY), mode="clip")
        start, width = (model.start.take(symbols) >> both) + taken, model.width.take(symbols) >> both
        at = np.flatnonzero(spot < taken)
        first = _ALL - (_ALL >> two[at])
        by_two = spot[at] < first
        symbols[at] = np.where(by_two, named[1, at], named[0, at])
        start[at], width[at] = np.where(by_two, 0, first), np.where(by_two, first, taken[at] - first)
        code -= unit * start
        span = unit * width
        model.learn(places, found, named == symbols, symbols)
        steps[k] = symbols
        ready = np.flatnonzero(span < _ALL)
        at = next_word[ready]
        code[ready] = (code[ready] << _WORD) | words.take(at, mode="clip")
        next_word[ready] = at + 1
        span[ready] <<= _WORD
    ids = known[steps[2:].T.reshape(-1)[:count]].astype("<u4")
    for i, (own, check) in enumerate(zip(_checksums(ids, blocks), checks)):
        if own != check:
            raise ValueError(f"block {i} is damaged: its checksum differs")
    return ids
