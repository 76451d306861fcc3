"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document is the set of its distinct five-word shingles. Each of several
signature orders sorts all documents by eight MinHash values; documents that
share a long prefix of those values stand next to each other. Documents that
agree on the first four values of an order share a bucket, and every link is
confirmed on the full shingle sets.

Neighbours in the sorted orders are tested first, at most three for each
document, which joins up large groups cheaply. Then all documents of a bucket
that are still in different groups are compared with each other. Where a bucket is
so crowded that this takes long, as with thousands of texts on one template, its
documents go into deeper buckets instead, which share eight values and then
sixteen, in as many more orders as it takes to miss no more pairs. What is still
crowded at the deepest level is compared all the same: it is cut into blocks, and
each pair of blocks is compared on its own. What these comparisons reject by the
parity of the shingles is certainly below the threshold. The lower the threshold,
the more orders there are, so that each level misses a pair at the threshold with a
probability of about one in seven thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.membership import join_groups, likely
from ledgerline.llm.store import saved
from ledgerline.llm.words import mixed, shingle_sets, slices

DEPTH = 8
#: MinHash values that documents of a bucket share.
SHARED = 4
#: Values that they share in the deeper levels for crowded buckets, left out where that takes over `MOST_ORDERS` orders.
DEEPER = (8, 16)
MOST_ORDERS = 400
#: A bucket is crowded if its documents have more than so many others in different groups, on average.
CROWDED = 2048
#: The probabilities that a pair at the threshold shares no bucket, and that its sketches differ too much.
NO_BUCKET, NO_SKETCH = 1 / 7000, 1e-5
#: MinHash values in a sketch, two bits of each.
SKETCH = 96
NEIGHBOURS = 32
FIRST_PASS = 3
#: Rows in a block of a crowded bucket.
BLOCK = 2048
#: Candidates that a comparison holds before it passes them on.
HELD = 1 << 19
#: Bytes of text that are put into deeper buckets at once.
SLICE = 1 << 18
#: 64-bit words of shingle parities for each document.
PARITY_WORDS = 16

_U = np.uint64
_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, orders array<long>, sketch array<long>, parity array<long>"


def orders_for(least: int, depth: int = SHARED) -> int:
    """How many orders a pair with a similarity of `least` percent needs to share `depth` values in one of them."""
    shared = (least / 100) ** depth
    needed = math.ceil(math.log(NO_BUCKET) / math.log1p(-shared)) if shared < 1 else 1
    return max(needed, SKETCH // DEPTH)


def most_different(least: int) -> int:
    """How many sketch values may differ in a pair with a similarity of `least` percent."""
    p, beyond = 0.75 * (1 - least / 100), 1.0
    for most in range(SKETCH):
        beyond -= math.comb(SKETCH, most) * p**most * (1 - p) ** (SKETCH - most)
        if beyond <= NO_SKETCH:
            return most
    return SKETCH


def _minima(sets: list[np.ndarray], count: int) -> np.ndarray:
    """The first `count` MinHash values of each non-empty set, one row per set."""
    out = np.empty((len(sets), count), np.uint64)
    if sets:
        values = np.concatenate(sets)
        starts = np.cumsum([0, *map(len, sets)])[:-1]
        for k, by in enumerate(mixed(np.arange(1, count + 1, dtype=np.uint64)) | _U(1)):
            out[:, k] = np.minimum.reduceat(values * by, starts)
    return mixed(out)


def _parities(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set, which of 64 * PARITY_WORDS slots hold an odd number of its values.

    Two sets differ in at least as many values as their slots do.
    """
    word, bit = values & _U(PARITY_WORDS - 1), _U(1) << ((values >> _U(32)) & _U(63))
    slots = [np.bitwise_xor.reduceat(np.where(word == _U(k), bit, _U(0)), starts) for k in range(PARITY_WORDS)]
    return np.stack(slots, 1).view(np.int64)


def _packed(values: np.ndarray, bits: int) -> np.ndarray:
    """Join the low `bits` bits of consecutive columns into 64-bit words, the first column highest."""
    per = 64 // bits
    values = values & _U((1 << bits) - 1)
    words = np.zeros((len(values), values.shape[1] // per), np.uint64)
    for k in range(per):
        words = (words << _U(bits)) | values[:, k::per]
    return words.view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))


def _sign(orders: int):
    """Signatures of documents for so many orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(shingle_sets(part.column("text")))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                if len(full) == 0:
                    minima = np.zeros((0, orders * DEPTH), np.uint64)
                    sums = np.zeros((0, 2), np.uint64)
                    parities = np.zeros((0, PARITY_WORDS), np.int64)
                else:
                    own = [sets[i] for i in full]
                    minima = _minima(own, orders * DEPTH)
                    values, starts = mixed(np.concatenate(own)), np.cumsum([0, *sizes[full]])[:-1]
                    sums = np.stack([np.add.reduceat(values, starts), np.add.reduceat(mixed(values), starts)], 1)
                    parities = _parities(values, starts)
                rows = np.searchsorted(full, np.arange(len(sets))).clip(max=max(len(full) - 1, 0))
                none = pa.array(sizes == 0)

                def column(values: pa.Array) -> pa.Array:
                    if len(full) == 0:
                        return pa.nulls(len(sets), values.type)
                    return pa.compute.if_else(none, pa.nulls(len(sets), values.type), values.take(pa.array(rows)))

                signed = [pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64))]
                signed += [_lists(_packed(minima, 16)), _lists(_packed(minima[:, :SKETCH] >> _U(16), 2)), _lists(parities)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), *map(column, signed)],
                    ["doc_id", "n_shingles", "set_a", "set_b", "orders", "sketch", "parity"],
                )

    return run


def _sign_deeper(depth: int, orders: int):
    """The buckets of documents with words that share `depth` MinHash values, one bucket for each order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = (mixed(np.arange(1, orders * depth + 1, dtype=np.uint64)) | _U(1)).reshape(orders, depth)
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                sets = list(shingle_sets(part.column("text")))
                full = np.flatnonzero([len(s) for s in sets])
                if len(full) == 0:
                    continue
                values = np.concatenate([sets[i] for i in full])
                starts = np.cumsum([0, *(len(sets[i]) for i in full)])[:-1]
                buckets = np.empty((len(full), orders), np.uint64)
                for k, own in enumerate(factors):
                    bucket = np.full(len(full), k, np.uint64)
                    for by in own:
                        bucket = mixed(bucket + np.minimum.reduceat(values * by, starts))
                    buckets[:, k] = bucket
                doc = part.column("doc_id").take(pa.array(full))
                yield pa.RecordBatch.from_arrays([doc, _lists(buckets.view(np.int64))], ["doc_id", "buckets"])

    return run


def _compared(least: int, sketch_words: int, nearest_only: bool):
    """Candidate pairs of different groups among rows sorted by their first column, the bucket or unit they are in.

    With `nearest_only` a row meets the `NEIGHBOURS` rows before it and gives the
    nearest; otherwise it meets all rows of its unit, which are kept across batches.
    """
    most = most_different(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            new = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(batch.num_columns)])
            rows = new if kept is None else np.concatenate([kept, new], 1)
            same = np.arange(rows.shape[1] - new.shape[1], rows.shape[1])
            unit, doc, group, size, *words = rows

            def told(found: list[np.ndarray]) -> pa.RecordBatch:
                later, earlier, differ = np.concatenate(found, 1)
                if nearest_only:
                    by = np.lexsort((differ, later))
                    by = by[np.concatenate([[True], np.diff(later[by]) != 0])] if len(by) else by
                    later, earlier, differ = later[by], earlier[by], differ[by]
                low, high = np.minimum(doc[later], doc[earlier]), np.maximum(doc[later], doc[earlier])
                return pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(differ)], ["a", "b", "differ"])

            found, held = [], 0
            for lag in range(1, min(NEIGHBOURS + 1, rows.shape[1]) if nearest_only else rows.shape[1]):
                same = same[same >= lag]
                same = same[unit[same] == unit[same - lag]]
                if len(same) == 0:
                    break
                later = same[group[same] != group[same - lag]]
                both = size[later] + size[later - lag]
                room = both * (100 - least) // (100 + least)
                fits = np.abs(size[later] - size[later - lag]) <= room
                later, room = later[fits], room[fits]
                differ = np.zeros(len(later), np.int64)
                for word in words[:sketch_words]:
                    x = (word[later] ^ word[later - lag]).view(np.uint64)
                    differ += np.bitwise_count((x | (x >> _U(1))) & _U(0x5555555555555555))
                near = differ <= most
                later, room, differ = later[near], room[near], differ[near]
                odd = np.zeros(len(later), np.int64)
                for word in words[sketch_words:]:
                    odd += np.bitwise_count((word[later] ^ word[later - lag]).view(np.uint64))
                near = odd <= room
                if near.any():
                    found.append(np.stack([later[near], later[near] - lag, differ[near]]))
                    held += len(found[-1][0])
                if held > HELD and not nearest_only:
                    yield told(found)
                    found, held = [], 0
            kept = rows[:, -NEIGHBOURS:] if nearest_only else rows[:, unit == unit[-1]]
            if found:
                yield told(found)

    return run


def _words(column: str, count: int) -> list[Column]:
    return [F.col(column)[k].alias(f"{column}_{k}") for k in range(count)]


def _in_buckets(signed: DataFrame, *columns: str) -> DataFrame:
    """Each document once for every order, with its `bucket` there and the `tail` that sorts it in the bucket."""
    keys = F.posexplode(F.expr("transform(sequence(0, size(orders) div 2 - 1), i -> struct(orders[2 * i] as head, orders[2 * i + 1] as tail))"))
    rows = signed.select("doc_id", "group", *columns, keys.alias("order_no", "key"))
    return rows.select(F.xxhash64("order_no", "key.head").alias("bucket"), "key.tail", "doc_id", "group", *columns)


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.min("differ").alias("differ"))


def _neighbours(signed: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b, differ) of documents that are close in some order."""
    by, count = ["bucket", "tail", "doc_id"], SKETCH // 32
    ordered = _in_buckets(signed, "n_shingles", "sketch").repartitionByRange(*by).sortWithinPartitions(*by)
    rows = ordered.select("bucket", "doc_id", "group", "n_shingles", *_words("sketch", count))
    return _distinct(rows.mapInArrow(_compared(least, count, True), "a long, b long, differ long"))


def _shared_buckets(rows: DataFrame) -> DataFrame:
    """The buckets that hold several groups: how large they are, how many rows a row `meets` on average, and their blocks.

    `rows` has `bucket`, `doc_id` and `group`. Groups larger than a block have
    blocks of their own; the other groups of the bucket share blocks.
    """
    large = F.col("rows") > BLOCK
    sizes = rows.groupBy("bucket", "group").agg(F.count("*").alias("rows"))
    buckets = sizes.groupBy("bucket").agg(
        F.sum("rows").alias("size"),
        F.count("*").alias("groups"),
        (F.sum("rows") - F.sum(F.col("rows").cast("double") * F.col("rows")) / F.sum("rows")).alias("meets"),
        F.ceil(F.coalesce(F.sum(F.when(~large, F.col("rows"))), F.lit(0)) / BLOCK).alias("shared"),
        F.collect_list(F.when(large, F.struct("group", F.ceil(F.col("rows") / BLOCK).alias("parts")))).alias("large"),
    )
    blocks = F.expr("""filter(concat(
        transform(sequence(0L, shared), p -> named_struct('pure', false, 'owner', 0L, 'part', p)),
        flatten(transform(large, x -> transform(sequence(1L, x.parts), p -> named_struct('pure', true, 'owner', x.group, 'part', p))))
    ), x -> x.part > 0)""")
    return saved(buckets.where("groups > 1").select("bucket", "size", "meets", "shared", "large", blocks.alias("blocks")), "buckets")


def _units(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """The units in which each document is compared, so that all documents of a bucket that are in different groups meet.

    A unit holds a bucket or two of its blocks. Blocks of one group do not meet each other.
    """
    placed = join_groups(rows, buckets.drop("meets"), ["bucket"], "size").withColumn("parts", F.expr("get(filter(large, x -> x.group = group), 0).parts"))
    placed = placed.withColumn("own", F.expr("""if(parts is null,
        named_struct('pure', false, 'owner', 0L, 'part', 1 + pmod(xxhash64(group), shared)),
        named_struct('pure', true, 'owner', group, 'part', 1 + pmod(xxhash64(doc_id), parts)))"""))
    placed = placed.withColumn("others", F.expr("filter(blocks, x -> x <> own and not (x.pure and own.pure and x.owner = own.owner))"))
    met = F.explode(F.expr("if(size(others) = 0, array(own), others)"))
    placed = placed.select("bucket", "doc_id", "group", "own", met.alias("met"))
    return placed.select(F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met")).alias("unit"), "doc_id", "group")


def _all_units(signed: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """The units of all buckets, with deeper buckets in place of crowded ones."""
    rows = saved(_in_buckets(signed).drop("tail"), "buckets")
    buckets = _shared_buckets(rows)
    units = []
    for depth in DEEPER:
        crowded = buckets.where(F.col("meets") > CROWDED)
        orders = orders_for(least, depth)
        if orders > MOST_ORDERS or crowded.isEmpty():
            break
        units.append(_units(rows, buckets.where(F.col("meets") <= CROWDED)))
        inside = saved(join_groups(rows, crowded.select("bucket", "size"), ["bucket"], "size").select("doc_id", "group").distinct(), "crowded")
        deeper = likely(texts, inside).mapInArrow(_sign_deeper(depth, orders), "doc_id long, buckets array<long>")
        rows = saved(deeper.join(inside, "doc_id").select(F.explode("buckets").alias("bucket"), "doc_id", "group"), "buckets")
        buckets = _shared_buckets(rows)
    return reduce(DataFrame.unionByName, [*units, _units(rows, buckets)])


def _unlinked(signed: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b, differ) of documents that share a bucket, are in different groups and may be similar."""
    units = _all_units(signed, texts, least)
    count = SKETCH // 32
    words = signed.select("doc_id", "n_shingles", *_words("sketch", count), *_words("parity", PARITY_WORDS))
    rows = units.join(words, "doc_id").select("unit", "doc_id", "group", *words.columns[1:])
    rows = rows.repartition("unit").sortWithinPartitions("unit")
    return _distinct(rows.mapInArrow(_compared(least, count, False), "a long, b long, differ long"))


def _nearest(pairs: DataFrame) -> DataFrame:
    """The `FIRST_PASS` nearest pairs of each document with smaller ones."""
    best = F.row_number().over(Window.partitionBy("b").orderBy("differ", F.xxhash64("a", "b")))
    return pairs.withColumn("place", best).where(F.col("place") <= FIRST_PASS).select("a", "b")


def _similar(least: int):
    """Keep pairs whose two texts, in consecutive rows, have the least similarity in percent. Repeated rows count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch, "text"):
                a, b = part.column("a").to_pylist(), part.column("b").to_pylist()
                out = []
                for pair, doc, own in zip(zip(a, b), part.column("doc_id").to_pylist(), shingle_sets(part.column("text"))):
                    if last is None or last[0] != pair:
                        last = (pair, doc, own)
                    elif last[1] != doc:
                        shared = len(np.intersect1d(last[2], own, assume_unique=True))
                        if 100 * shared >= least * (len(own) + len(last[2]) - shared):
                            out.append(pair)
                        last = (pair, doc, own)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def confirmed(pairs: DataFrame, documents: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of `least` percent or more."""
    sides = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), "a", "b")
    texts = likely(documents.select("doc_id", "text"), sides).join(sides, "doc_id").select("a", "b", "doc_id", "text")
    return texts.repartition("a", "b").sortWithinPartitions("a", "b", "doc_id").mapInArrow(_similar(least), "a long, b long")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose documents are not in one group."""
    for side in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}")), side, "left")
    return pairs.where(F.coalesce("in_a", "a") != F.coalesce("in_b", "b")).select("a", "b")


def near_duplicates(documents: DataFrame, least: int = 80) -> DataFrame:
    """Group documents linked by a shingle-set similarity of `least` percent or more.

    `documents` needs `doc_id` (unique integers) and `text`; other columns are
    ignored. Returns one row per document: `doc_id`, `n_shingles`,
    `component_id` (the smallest doc_id it is linked to, directly or not, itself
    included) and `kept` (whether that is the document itself). Null, empty and
    blank texts have no shingles and link with nothing. Rows without a doc_id
    come back as they are, kept and in no component.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = saved(texts.mapInArrow(_sign(orders_for(least)), _SIGNED), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    classes = saved(classes, "classes")
    firsts = classes.select(F.col("class_id").alias("doc_id"))
    firsts = saved(signed.join(firsts, "doc_id").withColumn("group", F.col("doc_id")), "firsts")

    pairs = saved(_nearest(_neighbours(firsts, least)), "pairs")
    links = saved(confirmed(pairs, texts, least), "links")
    groups = components(links)

    grouped = firsts.drop("group").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = saved(grouped.withColumn("group", F.coalesce("component", "doc_id")).drop("component"), "grouped")
    rest = saved(_unlinked(grouped, texts, least).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        pairs = saved(_nearest(rest), "pairs")
        links = links.unionByName(saved(confirmed(pairs, texts, least), "links"))
        groups = components(links)
        rest = saved(_apart(rest.join(pairs, ["a", "b"], "left_anti"), groups), "pairs")
        more = saved(confirmed(rest, texts, least), "links")
        if not more.isEmpty():
            groups = components(links.unionByName(more))
    groups = groups.withColumnRenamed("node", "class_id")
    named = saved(classes.join(groups, "class_id", "left").select(*same, "copies", F.coalesce("component", "class_id").alias("component_id")), "named")
    out = join_groups(signed.select("doc_id", *same), named, same, "copies", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
