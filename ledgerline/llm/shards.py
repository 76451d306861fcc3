"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Documents fall on a ring by the hash of their doc_id, and each belongs to the
shard whose virtual node comes next. A shard takes only its share of the rows;
what is too much for it continues clockwise to the next shard with room. All
shards end up with equal counts (at most one apart), and a change of the number
of shards moves little more than the share of the new ones.

The ring is divided into 65,536 cells. Only the cells' row counts reach the
Spark driver, however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import saved
from ledgerline.llm.words import mixed

CELL_BITS = 16
VIRTUAL_NODES = 128


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The virtual nodes (cell, shard) in clockwise order."""
    nodes = []
    for shard in range(shards):
        spots = mixed(np.arange(1, virtual_nodes + 1, dtype=np.uint64) + np.uint64(shard << 32))
        nodes += [(int(x), shard) for x in spots >> np.uint64(64 - CELL_BITS)]
    return sorted(nodes)


def place(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal the rows of each cell to shards: (cell, first rank, shard, slot of that rank).

    Rows of a cell are ranked from 0. `slot` numbers the rows of a shard without gaps.
    """
    nodes, total = ring(shards), sum(counts.values())
    cells = [cell for cell, _ in nodes]
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    out, too_many = [], []

    def give(cell: int, rank: int, number: int, node: int) -> int:
        shard = nodes[node][1]
        taken = min(number, room[shard] - used[shard])
        if taken:
            out.append((cell, rank, shard, used[shard]))
            used[shard] += taken
        return taken

    for cell in sorted(counts):
        node = bisect_left(cells, cell) % len(nodes)
        taken = give(cell, 0, counts[cell], node)
        if taken < counts[cell]:
            too_many.append((cell, taken, counts[cell] - taken, node))
    onward = list(range(len(nodes)))  # for each node the next one that may have room, itself included

    def with_room(node: int) -> int:
        path = []
        while used[nodes[node][1]] == room[nodes[node][1]]:
            path.append(node)
            onward[node] = (node + 1) % len(nodes) if onward[node] == node else onward[node]
            node = onward[node]
        for x in path:
            onward[x] = node
        return node

    for cell, rank, number, node in too_many:
        while number:
            node = with_room(node)
            taken = give(cell, rank, number, node)
            rank, number = rank + taken, number - taken
    return out


def shard_rows(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into one of `shards` shards of equal row counts.

    `documents` needs `doc_id` and `text`; other columns are ignored. Returns
    `doc_id`, `size` (UTF-8 bytes of the text plus 16), `text_crc32`, `shard`
    and `slot` (the place in the shard, from 0). Null texts count as empty; rows
    without a doc_id fall on the ring by their text's checksum. Rows that repeat
    a doc_id get a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    spot = F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32")).otherwise(F.xxhash64("doc_id"))
    rows = rows.withColumn("spot", spot)
    rows = saved(rows.withColumn("cell", F.shiftrightunsigned("spot", 64 - CELL_BITS).cast("int")), "ring")
    counts = {x["cell"]: x["count"] for x in rows.groupBy("cell").count().collect()}

    rank = F.row_number().over(Window.partitionBy("cell").orderBy("spot", "doc_id", "text_crc32", "size")) - 1
    parts: dict[int, list] = {}
    for cell, first, shard, slot in place(counts, shards):
        parts.setdefault(cell, []).append((first, shard, slot))
    spark = documents.sparkSession
    dealt = spark.createDataFrame(list(parts.items()), "cell int, parts array<struct<first: long, shard: int, slot: long>>")
    out = rows.withColumn("rank", rank).join(F.broadcast(dealt), "cell")
    mine = F.element_at(F.filter("parts", lambda x: x["first"] <= F.col("rank")), -1)
    return out.withColumn("mine", mine).select(
        "doc_id", "size", "text_crc32", F.col("mine.shard").alias("shard"),
        (F.col("mine.slot") + F.col("rank") - F.col("mine.first")).alias("slot"),
    )
