"""Near-duplicate embeddings by cross-polytope hashing after fast Hadamard rotations.

A vector's hash is the axis it points to most after a pseudo-random rotation,
made of sign flips and Hadamard transforms. Each table joins a few such hashes;
multiprobe puts a vector also into the bucket that it misses most narrowly.
Vectors that share a bucket and a label are compared in blocks of bounded size
by their exact cosine; a pair that meets in several buckets counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.store import saved
from ledgerline.llm.words import mixed

#: Vectors that a bucket should hold if they were spread evenly.
BUCKET_ROWS = 64
#: Vectors compared with each other at a time.
BLOCK_ROWS = 1024
TABLES = {1: 8, 2: 14, 3: 24, 4: 40}

_U = np.uint64


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row."""
    rows, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(rows, size)
        step *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Two bucket numbers for each vector and table: the nearest and the most narrowly missed."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    codes = np.zeros((len(vectors), tables, 2), np.uint64)
    each = np.arange(len(vectors))
    for table in range(tables):
        main, other, least = np.zeros(len(vectors), np.uint64), np.zeros(len(vectors), np.uint64), np.full(len(vectors), np.inf)
        for k in range(hashes):
            x = padded
            for turn in range(3):
                seeds = np.arange(size, dtype=np.uint64) + _U(((table * 16 + k) * 4 + turn + 1) << 32)
                x = _hadamard(x * np.where(mixed(seeds) >> _U(63), 1.0, -1.0))
            strength = np.abs(x)
            top = np.argpartition(-strength, 1, axis=1)[:, :2]
            swap = strength[each, top[:, 0]] < strength[each, top[:, 1]]
            top[swap] = top[swap][:, ::-1]
            gap = 1 - strength[each, top[:, 1]] / np.maximum(strength[each, top[:, 0]], 1e-300)
            axis = (top * 2 + (x[each[:, None], top] > 0)).astype(np.uint64)
            narrow = gap < least
            other = np.where(narrow, main, other) * _U(2 * size) + np.where(narrow, axis[:, 1], axis[:, 0])
            main = main * _U(2 * size) + axis[:, 0]
            least = np.minimum(least, gap)
        codes[:, table, 0], codes[:, table, 1] = main, other
    return codes.view(np.int64)


def _hash(tables: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            for size in np.unique(sizes[sizes > 0]):
                rows = batch.filter(pa.array(sizes == size))
                values = rows.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
                vectors = np.asarray(values, np.float64).reshape(-1, size)
                with np.errstate(all="ignore"):
                    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                good = np.isfinite(vectors).all(1)
                if good.any():
                    vectors, rows = vectors[good], rows.filter(pa.array(good))
                    codes = bucket_codes(vectors, tables, hashes).reshape(len(vectors), -1)
                    bounds = pa.array(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32))
                    raw = pa.array([x.tobytes() for x in vectors], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("vec_id"), rows.column("label"), raw, pa.ListArray.from_arrays(bounds, pa.array(codes.reshape(-1)))],
                        ["vec_id", "label", "vector", "codes"],
                    )

    return run


def _grouped(near: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row it is connected with."""
    root, left = np.full(len(near), -1), np.ones(len(near), bool)
    for i in range(len(near)):
        if left[i]:
            reached = np.zeros(len(near), bool)
            reached[i] = True
            edge = reached.copy()
            while edge.any():
                found = near[edge].any(0) & left & ~reached
                reached |= found
                edge = found
            root[reached], left = i, left & ~reached
    return root


def _compare(least: float):
    """Links within a block pair: for each vector how many count here, and a vector it is connected with."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        table, bucket, first, second = key[0].as_py(), key[2].as_py(), key[4].as_py(), key[5].as_py()
        by = rows.column("vec_id").to_numpy()
        raw = rows.column("vector").to_pylist()
        sizes = np.array([len(x) for x in raw])
        codes = np.array(rows.column("codes").to_pylist()).reshape(len(by), -1, 2)
        block = rows.column("block").to_numpy()
        near = np.zeros((len(by), len(by)), bool)
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            vectors = np.frombuffer(b"".join(raw[i] for i in own)).reshape(len(own), -1)
            near[np.ix_(own, own)] = vectors @ vectors.T >= least
        np.fill_diagonal(near, False)
        if first != second:
            near &= block[:, None] != block[None, :]
        counts = np.zeros(len(by), np.int64)
        a, b = np.nonzero(np.triu(near))
        for k in range(0, len(a), 1 << 16):
            x, y = codes[a[k : k + (1 << 16)]], codes[b[k : k + (1 << 16)]]
            earlier = np.zeros(len(x), bool)
            for t in range(table):
                earlier |= (x[:, t, :, None] == y[:, t, None, :]).any((1, 2))
            same = np.where((x[:, table, :, None] == y[:, table, None, :]).any(2), x[:, table], np.iinfo(np.int64).max)
            new = ~earlier & (same.min(1) == bucket)
            counts += np.bincount(a[k : k + (1 << 16)][new], minlength=len(by)) + np.bincount(b[k : k + (1 << 16)][new], minlength=len(by))
        linked = near.any(1)
        return pa.table({"vec_id": by[linked], "other": by[_grouped(near)[linked]], "links": counts[linked]})

    return run


def near_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Link embeddings of equal label whose cosine is `least` or more.

    `embeddings` has `vec_id` (unique integers), `embedding` and `label`; other
    columns are ignored. Returns one row per vector: `vec_id`, `n_links`,
    `component_id` (the smallest vec_id it is linked to, directly or not, itself
    included) and `kept` (whether that is the vector itself). Vectors without a
    label, and those that are null, empty, zero or hold null or non-finite
    components, link with nothing. Vectors of different lengths never link.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string"))
    usable = rows.where("label is not null and vec_id is not null and not exists(embedding, x -> x is null)")
    size = usable.count()
    hashes = min(4, max(1, round(np.log(max(size, 1) / BUCKET_ROWS) / np.log(128))))
    tables = TABLES[hashes]
    hashed = usable.mapInArrow(_hash(tables, hashes), "vec_id long, label string, vector binary, codes array<long>")
    hashed = saved(hashed, "vectors")

    spots = hashed.select("vec_id", "label", F.posexplode("codes").alias("place", "bucket"))
    spots = spots.select("vec_id", "label", F.floor(F.col("place") / 2).cast("int").alias("table"), "bucket")
    key = ["table", "label", "bucket"]
    counts = spots.groupBy(*key).count().where("count > 1")
    counts = saved(counts.withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")), "buckets")
    full = hashed.select("vec_id", "label", "vector", "codes", F.posexplode("codes").alias("place", "bucket"))
    full = full.withColumn("table", F.floor(F.col("place") / 2).cast("int")).drop("place").join(counts.drop("count"), key)
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least(x, F.col("block")).alias("first"), F.greatest(x, F.col("block")).alias("second")))
    full = full.withColumn("block", block).withColumn("pair", F.explode(pairs)).select(
        *key, "blocks", F.col("pair.first").alias("first"), F.col("pair.second").alias("second"), "vec_id", "vector", "codes", "block"
    )
    found = full.groupBy(*key, "blocks", "first", "second").applyInArrow(_compare(least), "vec_id long, other long, links long")
    found = saved(found, "links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")).distinct())
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    out = rows.select("vec_id").join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
