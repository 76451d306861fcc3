"""How quality filters interact: what each removes, in every order in which they can run.

For each part of the corpus and each range of document ids, every filter has a sorted
list of the ids that fail it. The lists are merged into unions, one for each set of
filters; each merge looks the ids of one list up in a union and so skips over the ids
between them. What a filter removes after others is its list without the union of
theirs, so the sizes for all orders come from one merge for each set and filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.membership import join_groups
from ledgerline.llm.store import saved

#: Document ids in a range; no list in a merge is longer.
RANGE = 4096
_SPACE = r"[\x20\x09-\x0D]+"
#: The filter of texts that an earlier document has too.
REPEATED = "E"


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Conditions under which a text fails: short, repetitive, in capitals, with markup signs."""
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100 > F.length(text).cast("long") * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def _merge(filters: int, outcomes: int):
    """For each set of filters and each further filter, count what that one removes after the set."""

    def lost(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The ids that are not among the others; both are sorted."""
        if not len(others):
            return ids
        return ids[others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for row in range(batch.num_rows):
                part = batch.column("part")[row].as_py()
                lists = [batch.column(f"fails_{k}")[row].values.to_numpy() for k in range(filters)]
                marked = [batch.column(f"outcome_{k}")[row].values for k in range(outcomes)]
                marked = [np.zeros(0, np.int64) if x is None else x.to_numpy() for x in marked]
                unions = {0: np.zeros(0, np.int64)}
                for group in range(1 << filters):
                    for k in range(filters):
                        if group >> k & 1:
                            continue
                        own = lost(lists[k], unions[group])
                        counts = [len(own) - len(lost(own, x)) for x in marked]
                        rows.append((part, group, k, len(own), *counts))
                        if group | 1 << k not in unions:
                            unions[group | 1 << k] = np.union1d(unions[group], own)
            names = ["part", "before", "filter", "removed", *(f"lost_{k}" for k in range(outcomes))]
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in rows], pa.schema(
                [("part", pa.string()), *((x, pa.int64()) for x in names[1:])]
            ))

    return run


def removed_after(documents: DataFrame, failing: dict[str, Column], outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each filter removes after each set of others, and the documents of every part.

    `documents` has `doc_id`, and `text` and `part` without nulls. `failing` names row conditions; the filter `REPEATED` joins them, which a document
    fails if one with a smaller doc_id has the same text, wherever that one is.
    `outcomes` has a `doc_id` and boolean columns. The first table has `part`, `before`
    (a bit for each filter of the set), `filter` (its number), `removed`, and `lost_<n>`,
    how many of these have outcome n; the second has `part` and `documents`.
    """
    names = [*failing, REPEATED]
    # A row without a doc_id is known by its text, under a negative number.
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseOR(F.expr("shiftleft(1L, 63)")))
    bits = sum((F.when(x, 1 << k).otherwise(0) for k, x in enumerate(failing.values())), F.lit(0))
    rows = saved(documents.select(own.alias("id"), "part", bits.alias("bits"), F.unhex(F.sha2("text", 256)).alias("digest")), "filtered")

    copies = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    repeated = join_groups(rows, copies, ["digest"], "rows").where("id > first")
    repeated = repeated.select("id", "part", F.lit(1 << len(failing)).alias("bits"))
    found = rows.select("id", "part", "bits").unionByName(repeated).groupBy("part", "id").agg(F.bit_or("bits").alias("bits"))

    span = F.floor(F.col("id") / RANGE).alias("span")
    lists = [F.sort_array(F.collect_list(F.when(F.col("bits").bitwiseAND(1 << k) != 0, F.col("id")))).alias(f"fails_{k}") for k in range(len(names))]
    found = saved(found.groupBy("part", span).agg(F.count("*").alias("documents"), *lists), "failing")
    kinds = [x for x in outcomes.columns if x != "doc_id"]
    marked = outcomes.select(F.col("doc_id").cast("long").alias("id"), *kinds).where("id is not null").groupBy(span).agg(
        *(F.sort_array(F.collect_set(F.when(F.col(x), F.col("id")))).alias(f"outcome_{k}") for k, x in enumerate(kinds))
    )
    counts = ", ".join(f"{x} long" for x in ["before", "filter", "removed", *(f"lost_{k}" for k in range(len(kinds)))])
    merged = found.join(marked, "span", "left").drop("span", "documents").mapInArrow(_merge(len(names), len(kinds)), f"part string, {counts}")
    sums = merged.groupBy("part", "before", "filter").agg(*(F.sum(x).alias(x) for x in merged.columns[3:]))
    return sums, found.groupBy("part").agg(F.sum("documents").alias("documents"))


def audit_orders(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of five filters in each of their 120 orders, for every language.

    Filters: A under 100 words, B fewer than 80 different words in 100, C more than 10
    capitals A-Z in 100 characters, D any of `#$%&*|`, E the text of a smaller doc_id.

    Returns for each `part` (the `lang`, empty where null), `filter_order` and `step`
    how many documents the filter of that step leaves (`kept`) and removes (`removed`),
    how many fail it that were gone before (`redundant`), how many fail no other
    (`unique_fails`), what it removes of good and toxic documents (`good_lost`,
    `toxic_lost`), and what it removes over all orders together (`shapley`).

    Null texts count as empty. Rows of one part with the same doc_id count as one
    document that fails what any of them fails; so do rows without a doc_id that have
    the same text. A label holds for a doc_id if any row of `labels` gives it.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    failing = text_filters(F.col("text"), F.col("words"))
    names = [*failing, REPEATED]
    outcomes = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    sums, totals = removed_after(texts, failing, outcomes)

    steps = [
        ("".join(names[k] for k in order), step + 1, order[step], sum(1 << k for k in order[:step]))
        for order in permutations(range(len(names)))
        for step in range(len(names))
    ]
    orders = documents.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    each = sums.join(F.broadcast(orders), ["filter", "before"]).join(F.broadcast(totals), "part")
    own, run = Window.partitionBy("part", "filter"), Window.partitionBy("part", "filter_order").orderBy("step")
    fails = F.max(F.when(F.col("step") == 1, F.col("removed"))).over(own)
    return each.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(run)).alias("kept"),
        "removed",
        (fails - F.col("removed")).alias("redundant"),
        F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(own).alias("unique_fails"),
        F.col("lost_0").alias("good_lost"),
        F.col("lost_1").alias("toxic_lost"),
        F.sum("removed").over(own).alias("shapley"),
    )
