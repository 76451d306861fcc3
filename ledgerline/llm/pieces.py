"""SentencePiece encoding with the N best segmentations, and decoding.

A forward Viterbi pass over the lattice of vocabulary pieces gives the best
score up to every position. A backward A* search uses these scores as exact
estimates of what is left, so it finds complete segmentations in order of their
score and follows no path that leads to none of them.

A BPE model has no probabilities, only the order in which its pieces were merged.
A piece's probability is taken to fall with its rank, and a segmentation's score is
the logarithm of all its pieces' probabilities. The best segmentation is thus the
likeliest one. It uses the model's own ids and no more pieces than the tokenizer's
merging does, but where that merging takes a detour it differs.

No piece reaches across the start of a word, so words are segmented apart, each
different one once. The best segmentations of a document differ from the first
only in the words whose second-best score is closest to their best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.remembered import RememberedPieces, span_hashes
from ledgerline.llm.words import powers, slices

#: Words of up to this many bytes are segmented many at a time.
SHORT = 48
#: Bytes of the words segmented at a time; the lattice takes some hundred times as much.
TOGETHER = 1 << 18
#: How much worse than the rarest piece a single byte is.
BYTE_PENALTY = 10.0
#: A piece's probability falls with its rank to this power. Small powers favour few pieces, however rare.
FALL = 0.5
#: Scores are multiples of 1 / STEPS, so that sums are exact and equally good segmentations tie.
STEPS = 1 << 16

_U = np.uint64


class PieceLattice(RememberedPieces):
    """Segments texts with a SentencePiece model file; `notes` hold how far the second-best segmentation is behind."""

    def __init__(self, model: bytes):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        self.pieces: dict[bytes, tuple[int, float]] = {}
        byte_ids = {}
        self.text = [b""] * processor.get_piece_size()
        for number in range(processor.get_piece_size()):
            name = processor.id_to_piece(number)
            if processor.is_byte(number):
                byte_ids[int(name[1:-1], 16)] = number
                self.text[number] = bytes([int(name[1:-1], 16)])
            elif not (processor.is_control(number) or processor.is_unknown(number) or processor.is_unused(number)):
                self.text[number] = name.replace("▁", " ").encode()
                self.pieces[self.text[number]] = number, 0.0
        total = math.log(sum(rank**-FALL for rank in range(1, len(self.pieces) + 1)) or 1)
        for rank, (name, (number, _)) in enumerate(sorted(self.pieces.items(), key=lambda x: x[1][0]), 1):
            self.pieces[name] = number, -round((FALL * math.log(rank) + total) * STEPS) / STEPS
        worst = min((score for _, score in self.pieces.values()), default=0.0) - BYTE_PENALTY
        for byte in range(256):
            self.pieces.setdefault(bytes([byte]), (byte_ids.get(byte, processor.unk_id()), worst))
        self.lengths = sorted({len(x) for x in self.pieces})
        names = sorted(self.pieces, key=len)
        starts = np.cumsum([0, *map(len, names)])[:-1]
        keys = span_hashes(np.frombuffer(b"".join(names), np.uint8), starts)
        by = np.argsort(keys)
        self.piece_keys = keys[by]
        self.piece_ids = np.array([self.pieces[x][0] for x in names], np.int32)[by]
        self.piece_scores = np.array([self.pieces[x][1] for x in names])[by]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(keys >> _U(44)).astype(np.int64)] = True

    @staticmethod
    def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words start: at each text and at each blank after something else."""
        first = np.zeros(len(data), bool)
        first[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(first)

    def forget(self) -> None:
        super().forget()
        self.found: dict[tuple[bytes, int], list] = {}

    def forward(self, word: bytes) -> list[float]:
        """The best score of a segmentation of each prefix of `word`."""
        best = [0.0] + [float("-inf")] * len(word)
        for end in range(1, len(word) + 1):
            for length in self.lengths:
                if length > end:
                    break
                piece = self.pieces.get(word[end - length : end])
                if piece and best[end - length] + piece[1] > best[end]:
                    best[end] = best[end - length] + piece[1]
        return best

    def nbest(self, word: bytes, count: int) -> list[tuple[float, list[int]]]:
        """The `count` best segmentations of `word` (fewer if there are no more): scores and ids, best first."""
        best, out, made = self.forward(word), [], 0
        queue: list = [(-best[-1], 0, len(word), 0.0, None)]
        while queue and len(out) < count:
            _, _, end, after, path = heappop(queue)
            if end == 0:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                out.append((after, ids))
                continue
            for length in self.lengths:
                if length > end:
                    break
                piece = self.pieces.get(word[end - length : end])
                if piece:
                    made += 1
                    score = after + piece[1]
                    heappush(queue, (-(best[end - length] + score), -made, end - length, score, (piece[0], path)))
        return out

    def segment(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(x) for x in pieces])
        ids, counts, order = [np.zeros(0, np.uint32)], np.zeros(len(pieces), np.int64), []
        behind = np.full(len(pieces), np.inf)
        for k in np.flatnonzero(sizes > SHORT):
            found = self.nbest(pieces[k], 2)
            ids.append(np.array(found[0][1], np.uint32))
            counts[k] = len(ids[-1])
            order.append([k])
            behind[k] = found[0][0] - found[1][0] if len(found) > 1 else np.inf
        by = np.argsort(sizes, kind="stable")
        by = by[sizes[by] <= SHORT]
        at = 0
        while at < len(by):
            longest = -(-sizes[by[at]] // 4) * 4
            few = by[at : min(at + TOGETHER // longest, np.searchsorted(sizes[by], longest, side="right"))]
            found, counts[few], behind[few] = self._viterbi([pieces[i] for i in few], longest)
            ids.append(found)
            order.append(few)
            at += len(few)
        order = np.concatenate(order)
        starts = np.empty(len(pieces), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        bounds = np.cumsum(counts) - counts
        return np.concatenate(ids)[np.repeat(starts - bounds, counts) + np.arange(counts.sum())], counts, behind

    def _viterbi(self, words: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words' best segmentations in a row, their counts, and how far each is ahead of the second best."""
        rows = len(words)
        sizes = np.array([len(x) for x in words])
        data = np.frombuffer(b"".join(x.ljust(longest, b"\0") for x in words), np.uint8).reshape(rows, longest)
        best, second = np.full((longest + 1, rows), -np.inf), np.full((longest + 1, rows), -np.inf)
        best[0] = 0
        back_size, back_id = np.zeros((longest + 1, rows), np.int16), np.zeros((longest + 1, rows), np.int32)
        matches = {}
        for length in self.lengths:
            if length > longest:
                break
            windows = np.lib.stride_tricks.sliding_window_view(data, length, 1)
            spots = self._hash_windows(windows)
            likely = np.flatnonzero(self.maybe[(spots >> _U(44)).astype(np.int64)])
            keys = spots.reshape(-1)[likely] if spots.ndim == 1 else spots[likely]
            place = np.minimum(np.searchsorted(self.piece_keys, keys), len(self.piece_keys) - 1)
            real = self.piece_keys[place] == keys
            row, start = np.divmod(likely[real], longest - length + 1)
            order = np.argsort(start, kind="stable")
            cut = np.searchsorted(start[order], np.arange(longest - length + 2))
            matches[length] = row[order], place[real][order], cut
        for end in range(1, longest + 1):
            for length, (row, place, cut) in matches.items():
                if length > end:
                    break
                own = slice(cut[end - length], cut[end - length + 1])
                who, what = row[own], place[own]
                if len(who) == 0:
                    continue
                score = self.piece_scores[what]
                first, next_ = best[end - length, who] + score, second[end - length, who] + score
                old, old_second = best[end, who], second[end, who]
                ahead = first > old
                second[end, who] = np.where(ahead, np.maximum(old, next_), np.maximum(old_second, first))
                best[end, who] = np.where(ahead, first, old)
                back_size[end, who] = np.where(ahead, length, back_size[end, who])
                back_id[end, who] = np.where(ahead, self.piece_ids[what], back_id[end, who])
        each, at, columns, used = np.arange(rows), sizes.copy(), [], []
        while at.any():
            columns.append(back_id[at, each])
            used.append(at > 0)
            at = at - back_size[at, each]
        table, mask = np.stack(columns[::-1], 1).astype(np.uint32), np.stack(used[::-1], 1)
        return table[mask], mask.sum(1), best[sizes, each] - second[sizes, each]

    @staticmethod
    def _hash_windows(windows: np.ndarray) -> np.ndarray:
        from ledgerline.llm.remembered import _BASE, _VALUES
        from ledgerline.llm.words import mixed

        total = np.zeros(windows.shape[:2], np.uint64)
        steps = powers(_BASE, windows.shape[2])
        for k in range(windows.shape[2]):
            total += _VALUES[windows[:, :, k]] * steps[k]
        return mixed(total.reshape(-1))

    def variants(self, words: list[bytes], count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The `count` best ways to combine the words' own best segmentations: how far behind, and which of each word."""
        out: list = [(0.0, ())]
        for word in words:
            if (word, count) not in self.found:
                if len(self.found) > 50_000:
                    self.found.clear()
                self.found[word, count] = self.nbest(word, count)
            own = self.found[word, count]
            out = nsmallest(count, ((b + own[0][0] - s, x + (i,)) for b, x in out for i, (s, _) in enumerate(own)))
        return out


_lattices: dict[int, PieceLattice] = {}


def _prefixed(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))


def _lattice(model: bytes) -> PieceLattice:
    name = hash(model)
    if name not in _lattices:
        _lattices[name] = PieceLattice(model)
    return _lattices[name]


_EDIT = pa.struct([("at", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])
_VARIANT = pa.struct([("behind", pa.float64()), ("edits", pa.list_(_EDIT))])
_ENCODED = "ids array<int>, variants array<struct<behind: double, edits: array<struct<at: int, count: int, ids: array<int>>>>>"


def _encode(model: bytes, count: int, check: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for part in lattice.released_after(slices(batch, "text") for batch in batches):
            x = lattice.encode(_prefixed(part.column("text")))
            raw, behind, variants = x["data"], lattice.notes[x["known"]], []
            for low, high in zip(x["firsts"][:-1], x["firsts"][1:]):
                n = min(count - 1, high - low)
                near = low + (np.argpartition(behind[low:high], n - 1)[:n] if n else np.zeros(0, np.int64))
                near = np.sort(near[np.isfinite(behind[near])])
                words = [raw[x["starts"][i] : x["ends"][i]].tobytes() for i in near]
                own = []
                for late, chosen in lattice.variants(words, count)[1:]:
                    edits = [
                        {"at": int(x["bounds"][i] - x["bounds"][low]), "count": int(x["bounds"][i + 1] - x["bounds"][i]), "ids": lattice.found[word, count][k][1]}
                        for i, word, k in zip(near, words, chosen) if k
                    ]
                    own.append({"behind": late, "edits": edits})
                variants.append(own)
            ids = pa.ListArray.from_arrays(pa.array(x["upto"].astype(np.int32)), pa.array(x["ids"].astype(np.int32)))
            columns = {"doc_id": part.column("doc_id"), "ids": ids, "variants": pa.array(variants, pa.list_(_VARIANT))}
            if check:
                columns["decodes"] = pc.equal(_texts(lattice, ids), pc.fill_null(part.column("text"), ""))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _texts(lattice: PieceLattice, lists: pa.Array) -> pa.Array:
    """Decode lists of ids; null lists give null."""
    sizes = np.array([len(x) for x in lattice.text])
    raw, starts = np.frombuffer(b"".join(lattice.text), np.uint8), np.cumsum(sizes) - sizes
    ids = lists.flatten().to_numpy()
    upto = np.concatenate([[0], np.cumsum(sizes[ids])])
    data = raw[np.repeat(starts[ids] - upto[:-1], sizes[ids]) + np.arange(upto[-1])].tobytes()
    ends = upto[np.cumsum(lists.value_lengths().fill_null(0).to_numpy())].tolist()
    texts = [data[a + 1 : b].decode(errors="replace") for a, b in zip([0, *ends], ends)]
    return pc.if_else(pc.is_null(lists), None, pa.array(texts, pa.string()))


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _texts(_lattice(model), part.column("ids"))], ["doc_id", "text"])

    return run


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(documents: DataFrame, model_file: str, count: int = 3, check: bool = False) -> DataFrame:
    """Encode every text: `doc_id`, `ids` of the best segmentation, and `variants`, the next `count - 1` best.

    A variant says how far its score is `behind` the best, and its `edits`: from
    position `at`, `count` ids give way to `ids`. Blanks become part of the words
    they precede and one is put before each text, as the format has it. Signs
    without a piece become bytes. Null and empty texts have no ids. With `check`,
    `decodes` tells whether decoding the ids gives the text back.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    kind = f"doc_id long, {_ENCODED}" + ", decodes boolean" * check
    return texts.mapInArrow(_encode(_model(model_file), count, check), kind)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts (`doc_id`, `text`) of `doc_id` and `ids`; null ids give null."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(_model(model_file)), "doc_id long, text string")
