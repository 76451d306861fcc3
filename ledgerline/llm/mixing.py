"""Mixing overlapping sources to target weights by min-cost flow.

Documents are added up by membership pattern, the set of sources they count
for. A flow routes the words of each pattern to the quotas of its sources; a
first copy costs nothing and each further copy more than the last, so text is
repeated only where a quota needs it, and evenly. The documents that get one
copy more are then chosen in a seeded order. The flow network has a few arcs
per pattern and is solved on the Spark driver; documents stay on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import saved
from ledgerline.llm.words import slices, text_bytes, word_starts

BUCKETS = 4096


def capped_targets(sizes: list[int], weights: list[float], most: int = 3) -> list[float]:
    """Share the sum of `sizes` by weight; no target exceeds `most` times its size, others take the excess."""
    left, open_, out = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def route(patterns: list[tuple[tuple, int]], quotas: dict, most: int = 3) -> dict[tuple[int, object], int]:
    """The cheapest flow of words from patterns (sources, words) to source quotas: {(pattern, source): words}.

    The c-th copy of a word costs c - 1, and each word is used `most` times at most.
    Augments along shortest paths, found by Dijkstra's algorithm on reduced costs.
    """
    graph: dict = {}

    def arc(a, b, room: int, cost: int) -> None:
        graph.setdefault(a, []).append([b, room, cost, len(graph.setdefault(b, []))])
        graph[b].append([a, 0, -cost, len(graph[a]) - 1])

    for i, (members, words) in enumerate(patterns):
        for copy in range(most):
            arc("from", ("pattern", i), words, copy)
        for source in members:
            if source in quotas:
                arc(("pattern", i), ("source", source), most * words, 0)
    for source, quota in quotas.items():
        arc(("source", source), "to", int(round(quota)), 0)
    height = dict.fromkeys(graph, 0)
    while "from" in graph and "to" in graph:
        far, back, queue, n = {"from": 0}, {}, [(0, 0, "from")], 0
        while queue:
            d, _, a = heappop(queue)
            if d > far[a]:
                continue
            for k, (b, room, cost, _) in enumerate(graph[a]):
                reach = d + cost + height[a] - height[b]
                if room and reach < far.get(b, float("inf")):
                    far[b], back[b], n = reach, (a, k), n + 1
                    heappush(queue, (reach, n, b))
        if "to" not in far:
            break
        for x in graph:
            height[x] += min(far.get(x, far["to"]), far["to"])
        steps, x = [], "to"
        while x != "from":
            steps.append(back[x])
            x = back[x][0]
        amount = min(graph[a][k][1] for a, k in steps)
        for a, k in steps:
            graph[a][k][1] -= amount
            graph[graph[a][k][0]][graph[a][k][3]][1] += amount
    flow = {}
    for i, (_, words) in enumerate(patterns):
        for b, room, _, _ in graph.get(("pattern", i), []):
            if b != "from" and most * words > room:
                flow[i, b[1]] = most * words - room
    return flow


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            _, firsts = word_starts(*text_bytes(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("sources"), pa.array(np.diff(firsts))], ["doc_id", "sources", "size"]
            )


def sized(documents: DataFrame) -> DataFrame:
    """The words of each document (`doc_id`, `sources`, `size`), saved for the steps that follow.

    `documents` needs `doc_id`, `text` and `sources`, an array of the names of the sources it counts for.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.array_sort(F.array_distinct("sources")).alias("sources"))
    return saved(rows.mapInArrow(_sizes, "doc_id long, sources array<string>, size long"), "sizes")


def _spot(seed: int) -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed))


def _bucket(spot: Column) -> Column:
    return F.pmod(spot, F.lit(BUCKETS)).cast("int")


def _chosen(sizes: DataFrame, quotas: dict[str | None, float], seed: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Where each document stands in the seeded order of its pattern, and the few that change sides.

    Of the documents that serve one source, the first ones (`more`) get one copy more than the others.
    """
    spark = sizes.sparkSession
    rows = sizes.withColumn("spot", _spot(seed)).withColumn("bucket", _bucket(F.col("spot")))
    by_bucket = saved(rows.groupBy("sources", "bucket").agg(F.sum("size").alias("words")), "buckets")
    totals = [(tuple(x["sources"] or ()), x["words"]) for x in by_bucket.groupBy("sources").agg(F.sum("words").alias("words")).collect()]
    totals.sort(key=lambda x: [(s is None, s or "") for s in x[0]])
    shares: dict[int, list] = {}
    for (i, source), words in sorted(route(totals, quotas, most).items(), key=lambda x: (x[0][0], x[0][1] is None, x[0][1] or "")):
        shares.setdefault(i, []).append((source, words))
    plan = []
    for i, own in shares.items():
        sources, words = totals[i]
        used, at = sum(x for _, x in own), 0.0
        for source, part in own:
            width = words * part / used
            copies = min(int(part / width + 1e-9), most)
            plan.append((list(sources), source, at, at + width, copies, max(0.0, part - copies * width)))
            at += width
    kind = "sources array<string>, source string, low double, high double, copies int, extra double"
    plan = spark.createDataFrame(plan, kind).groupBy("sources").agg(F.collect_list(F.struct("source", "low", "high", "copies", "extra")).alias("parts"))
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = by_bucket.select("sources", "bucket", F.coalesce(before, F.lit(0)).alias("start"))
    starts = saved(starts.join(F.broadcast(plan), "sources", "left"), "starts")

    along = Window.partitionBy("sources", "bucket").orderBy("spot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("size").over(along)).join(starts, ["sources", "bucket"], "left")
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    mine = F.element_at(F.filter("parts", lambda x: x["low"] <= middle), -1)
    placed = placed.withColumn("mine", mine).withColumn("more", middle < F.col("mine.low") + F.col("mine.extra"))
    placed = saved(placed.select("doc_id", "size", "sources", "mine", F.coalesce("more", F.lit(False)).alias("more")), "placed")

    # One document for each part changes sides, where that brings the part nearer to its quota.
    part = ["sources", "mine.source"]
    off = placed.where("size > 0 and mine is not null").groupBy(*part).agg(
        (F.max("mine.extra") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("off")
    )
    off = saved(off, "off")
    candidates = placed.where("size > 0").join(F.broadcast(off.withColumnRenamed("source", "own")), (placed["sources"] == off["sources"]) & F.col("mine.source").eqNullSafe(F.col("own")))
    gain = F.abs("off") - F.abs(F.abs("off") - F.col("size"))
    candidates = candidates.where(((F.col("off") > 0) != F.col("more")) & (gain > 0))
    flips = candidates.groupBy(placed["sources"], "own").agg(F.max(F.struct(gain, "doc_id"))["doc_id"].alias("doc_id"))
    flips = flips.where("doc_id is not null").select("doc_id", F.lit(True).alias("flip"))
    return placed, saved(flips, "flips")


def _copies(extra: Column, most: int) -> Column:
    """How often a document is taken, if `more` was decided for its place and `flip` for itself."""
    more = F.coalesce(extra != F.coalesce("flip", F.lit(False)), F.lit(False)).cast("int")
    return F.least(F.col("mine.copies") + more, F.lit(most))


def mix(sizes: DataFrame, quotas: dict[str | None, float], seed: int = 0, most: int = 3) -> DataFrame:
    """Choose documents and copies so that each source comes near its quota of words.

    `sizes` comes from `sized`. Returns `doc_id`, `size`, `sources`, `source`
    (whose quota the document serves, null if none) and `taken` (its words times
    its copies, `most` at most). A given seed always chooses the same documents.
    Sources without a quota, and documents without words, give nothing.
    """
    placed, flips = _chosen(sizes, quotas, seed, most)
    out = placed.join(F.broadcast(flips), "doc_id", "left")
    taken = F.coalesce(F.col("size") * _copies(F.col("more"), most), F.lit(0)).cast("long")
    return out.select("doc_id", "size", "sources", F.col("mine.source").alias("source"), taken.alias("taken"))


def repeated(documents: DataFrame, sources: Column, sizes: DataFrame, quotas: dict[str | None, float], seed: int = 0, most: int = 3) -> DataFrame:
    """The documents that `mix` takes, each as often as it takes it, without moving any text.

    The documents with one number of copies lie between two places of the seeded order.
    These few cut-off points go to every task, where a document's own doc_id tells its
    copies. `documents` needs doc_ids that are neither null nor repeated; `sources` is
    the array of a document's sources, as in `sizes`.
    """
    placed, flips = _chosen(sizes, quotas, seed, most)
    place = F.struct(_bucket(_spot(seed)).alias("bucket"), _spot(seed).alias("spot"), F.col("doc_id").cast("long").alias("doc_id"))
    runs = placed.where("size > 0 and mine is not null").groupBy("sources", "mine.source", "more").agg(
        F.first("mine").alias("mine"), F.min(place).alias("first"), F.max(place).alias("last")
    )
    runs = F.broadcast(runs.select(F.struct(*runs.columns).alias("_run")))
    changed = F.broadcast(flips.select(F.col("doc_id").alias("_changed"), "flip"))
    own = documents.select(F.struct(*documents.columns).alias("_row"), "doc_id", sources.alias("_sources")).where(F.col("_row.text").rlike(r"[^\x20\x09-\x0D]"))
    own = own.withColumn("_place", place)
    here = (F.col("_sources") == F.col("_run.sources")) & F.col("_place").between(F.col("_run.first"), F.col("_run.last"))
    found = own.join(runs, here).join(changed, F.col("doc_id") == F.col("_changed"), "left")
    found = found.select("_row", F.col("_run.mine").alias("mine"), F.col("_run.more").alias("more"), "flip")
    found = found.select("_row", _copies(F.col("more"), most).alias("_copies")).where("_copies > 0")
    return found.select("_row", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
