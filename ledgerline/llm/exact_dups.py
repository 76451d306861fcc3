"""Exact duplicates found by exchanging Golomb-coded fingerprints.

Texts are compared after removing white space. Every scan partition sorts the
short fingerprints of its texts and sends them, Rice-coded, to the owners of the
fingerprint ranges; owners answer with a bitmap of the fingerprints that another
partition also holds. Only the texts that this marks are then shuffled and
compared byte by byte. Equal texts are combined before the shuffle, so a text
that fills a third of the corpus costs no task more than the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.membership import join_groups, likely
from ledgerline.llm.store import saved
from ledgerline.llm.words import slices, text_bytes

#: Fingerprints that one owner decodes at a time, about 128 MB.
OWNER_LIMIT = 1 << 24
#: Fingerprint bits beyond log2 of the number of texts; a text is marked in vain with a probability of 2**-12.
SPARE_BITS = 12

_U = np.uint64
_BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def rice_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct unsigned integers by their gaps: count, remainder width, unary parts, remainders."""
    gaps = np.diff(values.astype(np.uint64), prepend=_U(0))
    gaps[1:] -= _U(1)
    mean = int(values[-1]) // len(values) if len(values) else 0
    width = max(0, mean.bit_length() - 1)
    ends = np.cumsum((gaps >> _U(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    rest = ((gaps[:, None] >> np.arange(width, dtype=np.uint64)) & _U(1)).astype(np.uint8)
    head = np.array([len(values), width, len(unary)], np.int64).tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def rice_decode(data: bytes) -> np.ndarray:
    """The integers that `rice_encode` was given."""
    count, width, bits = np.frombuffer(data, np.int64, 3).tolist()
    body = np.frombuffer(data, np.uint8, offset=24)
    cut = (bits + 7) // 8
    ends = np.flatnonzero(np.unpackbits(body[:cut], count=bits))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << _U(width)
    if width:
        rest = np.unpackbits(body[cut:], count=count * width).reshape(count, width)
        for k in range(width):
            gaps |= rest[:, k].astype(np.uint64) << _U(k)
    gaps[1:] += _U(1)
    return np.cumsum(gaps, dtype=np.uint64)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            full = ~_BLANK[data]
            ends = np.concatenate([[0], np.cumsum(full)])[offsets].tolist()
            plain = memoryview(np.ascontiguousarray(data[full]))
            sums = [hashlib.sha256(plain[a:b]).digest() for a, b in zip(ends[:-1], ends[1:])]
            chars = pc.fill_null(pc.cast(pc.utf8_length(part.column("text")), pa.int64()), 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), chars, pa.array(sums, pa.binary())], ["doc_id", "n_chars", "digest"]
            )


def _prints(digests: pa.Array, bits: int) -> np.ndarray:
    raw = np.frombuffer(b"".join(x[:8] for x in digests.to_pylist()), ">u8").astype(np.uint64)
    return raw >> _U(64 - bits)


def _send(owners: int, bits: int):
    """A partition's sorted distinct fingerprints, coded for each owner."""

    def run(rows: pa.Table) -> pa.Table:
        prints = np.unique(_prints(rows.column("digest"), bits))
        owner = (prints * _U(owners)) >> _U(bits)
        sent = [(int(o), rice_encode(prints[owner == o])) for o in np.unique(owner)]
        part = rows.column("part")[0].as_py()
        return pa.table(
            {
                "owner": pa.array([o for o, _ in sent], pa.int64()),
                "part": pa.array([part] * len(sent), pa.int64()),
                "prints": pa.array([x for _, x in sent], pa.binary()),
            }
        )

    return run


def _answer(rows: pa.Table) -> pa.Table:
    """For each sender a bitmap of its fingerprints that another sender also has."""
    sent = [rice_decode(x) for x in rows.column("prints").to_pylist()]
    known, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = [np.packbits(counts[np.searchsorted(known, x)] > 1).tobytes() for x in sent]
    return pa.table({"owner": rows.column("owner"), "part": rows.column("part"), "shared": pa.array(shared, pa.binary())})


def _suspects(owners: int, bits: int):
    """The documents of a partition whose fingerprint occurs again, there or elsewhere."""

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if rows.num_rows == 0:
            return pa.table({"doc_id": pa.array([], pa.int64()), "digest": pa.array([], pa.binary())})
        prints, at, counts = np.unique(_prints(rows.column("digest"), bits), return_inverse=True, return_counts=True)
        owner = (prints * _U(owners)) >> _U(bits)
        again = counts > 1
        for o, shared in zip(answers.column("owner").to_pylist(), answers.column("shared").to_pylist()):
            own = np.flatnonzero(owner == o)
            again[own] |= np.unpackbits(np.frombuffer(shared, np.uint8), count=len(own)).astype(bool)
        return rows.select(["doc_id", "digest"]).filter(pa.array(again[at]))

    return run


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once white space is removed.

    `documents` needs `doc_id` (integers that identify the rows) and `text`;
    other columns are ignored and a null text counts as empty. Of equal texts,
    the one with the most characters stays, then the one with the smallest
    doc_id; rows that share a doc_id stay or go together, and rows without one
    are all kept. Returns one row per
    document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the
    text without white space).
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    rows = texts.mapInArrow(_digests, "doc_id long, n_chars long, digest binary")
    rows = saved(rows.withColumn("part", F.spark_partition_id().cast("long")), "digests")
    count = rows.count()
    owners = max(texts.sparkSession.sparkContext.defaultParallelism, count // OWNER_LIMIT + 1)
    bits = min(40, count.bit_length() + SPARE_BITS)

    by_part = rows.select("part", "doc_id", "digest").groupBy("part")
    sent = by_part.applyInArrow(_send(owners, bits), "owner long, part long, prints binary")
    answers = sent.groupBy("owner").applyInArrow(_answer, "owner long, part long, shared binary")
    suspects = by_part.cogroup(answers.groupBy("part")).applyInArrow(_suspects(owners, bits), "doc_id long, digest binary")
    suspects = saved(suspects.distinct(), "suspects")

    plain = F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\f\r", "")
    same = likely(texts, suspects).join(suspects, "doc_id").select(
        "digest", plain.alias("plain"), "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars")
    )
    first = F.min(F.struct(-F.col("n_chars"), "doc_id"))
    groups = same.where(F.unhex(F.sha2("plain", 256)) == F.col("digest")).groupBy("digest", "plain")
    groups = groups.agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    groups = saved(groups.drop("plain"), "groups")

    out = join_groups(rows, groups, ["digest"], "group_size", "left")
    alone = F.col("group_size").isNull() | F.col("doc_id").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
