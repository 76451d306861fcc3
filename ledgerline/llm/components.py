"""Connected components of a graph of links, by repeated contraction.

Each round every node moves to the neighbour that comes first in a fixed random
order, links are renamed and repeats dropped, so the graph shrinks by a constant
factor and no step handles a node's links or a component in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    `links` has columns `a` and `b` (integers, either order, repeats allowed).
    Returns `node` and `component`, the smallest node reachable from it. Links
    with a null end or from a node to itself are ignored; nodes without links
    do not appear.
    """
    ends = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    edges = saved(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    moves = None
    while not edges.isEmpty():
        first = F.expr("min_by(b, xxhash64(b))")
        step = edges.groupBy(F.col("a").alias("node")).agg(first.alias("near"))
        to = F.when(F.xxhash64("near") < F.xxhash64("node"), F.col("near")).otherwise(F.col("node"))
        step = saved(step.select("node", to.alias("root")), "moves")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moves = saved(
                moves.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")),
                "moves",
            )
        left = step.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        renamed = edges.join(left, "a").join(right, "b").where("to_a <> to_b")
        edges = saved(renamed.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    if moves is None:
        return links.sparkSession.createDataFrame([], "node long, component long")
    smallest = saved(moves.groupBy("root").agg(F.min("node").alias("component")), "roots")
    return moves.join(smallest, "root").select("node", "component")
