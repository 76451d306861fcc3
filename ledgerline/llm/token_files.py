"""Token-id files: documents encoded in doc_id order, range-coded in checksummed blocks.

The files are Parquet tables whose rows are segments: runs of whole documents
with a few million ids, coded by `range_coder`. Each segment holds its
documents' ids and lengths, so it can be read by itself.

Encoding cuts texts before each blank between two words and between a word and
the sign after it, where no token can cross, and passes each different piece to
the tokenizer once.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import range_coder
from ledgerline.llm.remembered import RememberedPieces
from ledgerline.llm.words import slices

END_ID = 0
#: Bytes of text in a segment, unless one document has more.
SEGMENT_BYTES = 8 << 20
_SEGMENT = (
    "part int, before long, doc_ids array<long>, lengths array<long>, known binary, scaled binary, "
    "blocks array<binary>, checks array<long>"
)


class PieceEncoder(RememberedPieces):
    """Encodes texts with a byte-level BPE tokenizer, given by its file's content.

    A special token written out in a text counts as that token, as the library has it.
    None may contain a blank, or cutting texts at blanks could break it.
    """

    def __init__(self, content: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        special = {sign for x in self.tokenizer.get_added_tokens_decoder().values() for sign in x.content}
        if " " in special:
            raise ValueError("a special token contains a blank")
        self.signs = np.zeros(256, bool)
        self.signs[[ord(x) for x in set(string.punctuation) - special - {"'"}]] = True
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.bytes[number] = len(token)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start: at each text, at each blank after a visible ASCII sign or an accented Latin letter, and at signs after A-Z or a-z.

        Apostrophes (as in "it's") and the signs of special tokens start no piece.
        """
        first = np.zeros(len(data), bool)
        before = data[:-1]
        first[1:] = (data[1:] == 0x20) & (before > 0x20) & (before < 0x7F)
        first[2:] |= (data[2:] == 0x20) & (data[:-2] == 0xC3) & (before[1:] >= 0x80)
        first[1:] |= self.signs[data[1:]] & (((before | 0x20) - np.uint8(0x61)) < 26)
        first[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(first)

    def segment(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode pieces, some hundred joined in a text; token lengths in bytes show where each piece ends."""
        runs: list[list[bytes]] = [[]]
        for piece in pieces:
            if runs[-1] and (piece[0] != 0x20 or len(runs[-1]) == 256):
                runs.append([])
            runs[-1].append(piece)
        found = []
        for k in range(0, len(runs), 64):
            texts = [b"".join(x).decode() for x in runs[k : k + 64]]
            found += [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        upto = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum([len(x) for x in pieces])) + 1
        return ids, np.diff(upto, prepend=0), np.zeros(len(pieces))

    def with_ends(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `END_ID`, and the number of ids of each text."""
        found = self.encode(texts)
        lengths = np.diff(found["upto"])
        out = np.full(len(found["ids"]) + len(texts), END_ID, np.uint32)
        out[np.arange(len(found["ids"])) + np.repeat(np.arange(len(texts)), lengths)] = found["ids"]
        return out, lengths + 1


_encoders: dict[str, PieceEncoder] = {}


def _write(tokenizer: bytes):
    """Encode rows sorted by doc_id into segments. `tokenizer` is the tokenizer file's content.

    What a worker remembers serves its next tasks too, as most words come again there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        name = zlib.crc32(tokenizer)
        if name not in _encoders:
            _encoders[name] = PieceEncoder(tokenizer.decode())
        part, before = TaskContext.get().partitionId(), 0
        encoder = _encoders[name]
        for rows in (rows for batch in batches for rows in slices(batch, "text", SEGMENT_BYTES)):
            ids, lengths = encoder.with_ends(rows.column("text"))
            known, scaled, blocks, checks = range_coder.encode(ids)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part, "before": before, "doc_ids": rows.column("doc_id").to_pylist(),
                        "lengths": lengths.tolist(), "known": known.astype("<u4").tobytes(),
                        "scaled": scaled.astype("<u4").tobytes(), "blocks": blocks, "checks": checks,
                    }
                ],
                pa.schema([
                    ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("known", pa.binary()), ("scaled", pa.binary()),
                    ("blocks", pa.list_(pa.binary())), ("checks", pa.list_(pa.int64())),
                ]),
            )
            before += len(ids)

    return run


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode `doc_id` and `text` in ascending doc_id order and write the token files to the folder `path`.

    Null texts count as empty; every document ends with id 0. Rows that share a
    doc_id stand next to each other, rows without one come first.
    """
    with open(tokenizer_file, "rb") as file:
        tokenizer = file.read()
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(tokenizer), _SEGMENT).write.parquet(path)


def _ids(row: dict) -> np.ndarray:
    known, scaled = np.frombuffer(row["known"], "<u4"), np.frombuffer(row["scaled"], "<u4").astype(np.int64)
    return range_coder.decode(known, scaled, row["blocks"], row["checks"], sum(row["lengths"]))


def _read(summary: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, lengths = _ids(row), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                if summary:
                    last = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())
                else:
                    bounds = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                    last = pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32)))
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(lengths), last]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32" if summary else "ids"])

    return run


def read_token_files(spark: SparkSession, path: str, summary: bool = False) -> DataFrame:
    """Read token files: `doc_id`, `start` (ids of all documents before it), `n_tokens` and `ids`.

    With `summary`, `ids_crc32` stands in place of the ids: the CRC-32 of them
    as little-endian unsigned 32-bit integers. A damaged block fails the read.
    """
    rows = spark.read.parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    before, parts = 0, []
    for x in rows.groupBy("part").agg(F.sum(total).alias("ids")).orderBy("part").collect():
        parts.append((x["part"], before))
        before += x["ids"]
    parts = F.broadcast(spark.createDataFrame(parts, "part int, all_before long"))
    rows = rows.join(parts, "part").withColumn("start", F.col("before") + F.col("all_before"))
    kind = "ids_crc32 long" if summary else "ids array<int>"
    return rows.mapInArrow(_read(summary), f"doc_id long, start long, n_tokens long, {kind}")
