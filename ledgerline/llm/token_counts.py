"""Token counts of whole texts under a SentencePiece BPE model, long texts in overlapping chunks.

A long text is encoded chunk by chunk. Each chunk starts a little before the end of
the one before, at a boundary between two of its tokens. Tokens near a cut may be
wrong, so the two lists are joined at a token that both have at the same place.

That gives exactly the tokens of the whole text: merges are taken in one fixed
order, so a list of tokens is right if each two neighbours, encoded alone, give
themselves back. Neighbours within a chunk do, and with a common token at the joint
every two neighbours of the joined list come from one chunk. Where the overlap holds
no common token, it is widened, if need be to the start of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices, text_bytes

#: Texts of more bytes are encoded in chunks of this size.
CHUNK = 1 << 16
#: Bytes that a chunk shares with the one before at first.
OVERLAP = 256


class TokenCounter:
    """Counts the tokens that a SentencePiece BPE model without text normalisation gives."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        names = [self.processor.id_to_piece(x) for x in range(self.processor.get_piece_size())]
        self.sizes = np.array([1 if self.processor.is_byte(i) else len(x.replace("▁", " ").encode()) for i, x in enumerate(names)])

    def _bounds(self, text: bytes, start: int, stop: int) -> np.ndarray:
        """Where the tokens of `text[start:stop]` start and end, from the blank that the model puts before it.

        Within a text a line break stands between that blank and the chunk, or the
        blank would join the chunk's first letters and shift the tokens of a long run.
        """
        lead = b"\n" if start else b""
        ids = self.processor.encode(lead + text[start:stop])
        return np.cumsum(np.concatenate([[start - len(lead) - 1], self.sizes[ids]]))

    def count(self, text: bytes) -> int:
        """The number of tokens of a UTF-8 text."""
        if len(text) <= self.chunk:
            return len(self.processor.encode(text))
        text = text.replace("▁".encode(), b" ")  # The model knows no difference, but their sizes differ.
        stop = _sign_start(text, self.chunk)
        first = self._bounds(text, 0, stop)
        known, used = np.resize(first, 2 * len(first)), len(first)
        while stop < len(text):
            end, overlap = _sign_start(text, min(len(text), stop + self.chunk)), self.overlap
            while True:
                start = self._restart(text, known[:used], stop - overlap)
                new = self._bounds(text, start, end)
                joint = _joint(known[:used], new, start)
                if joint is not None:
                    break
                overlap *= 2
            kept, rest = joint[0], new[joint[1] :]
            used, stop = kept + len(rest), end
            if used > len(known):
                known = np.resize(known, 2 * used)
            known[kept:used] = rest
        return used - 1

    @staticmethod
    def _restart(text: bytes, known: np.ndarray, wanted: int) -> int:
        """The last boundary up to `wanted` that is also the start of a sign, or the text's start."""
        at = int(np.searchsorted(known, wanted, side="right")) - 1
        while at > 0 and text[known[at]] & 0xC0 == 0x80:
            at -= 1
        return max(int(known[at]), 0) if at > 0 else 0


def _sign_start(text: bytes, at: int) -> int:
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _joint(known: np.ndarray, new: np.ndarray, start: int) -> tuple[int, int] | None:
    """The places in both lists of their first common token from `start` on; None without one."""
    if start == 0:
        return 0, 0
    first = int(np.searchsorted(known, start))
    _, left, right = np.intersect1d(known[first:], new, assume_unique=True, return_indices=True)
    common = np.flatnonzero((np.diff(left) == 1) & (np.diff(right) == 1))
    return (first + int(left[common[0]]), int(right[common[0]])) if len(common) else None


_counters: dict[int, TokenCounter] = {}


def _count(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(model)
        if name not in _counters:
            _counters[name] = TokenCounter(model)
        counter = _counters[name]
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                raw = data.tobytes()
                counts = [counter.count(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                columns = [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """The size of every text: `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    `model_file` is a SentencePiece BPE model that does not normalise texts. No begin
    or end tokens are counted. Null texts count as empty. There is one row for every
    row of `documents`, repeated ones and those without a doc_id included; other
    columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _count(model), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
