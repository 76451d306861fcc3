"""Ranked lexical search: the best documents for each of many queries, exact to the last place.

Documents are reduced to the terms that some query has and put in an order that keeps
similar ones together. Each term's posting list, in that order, is cut into blocks of
neighbours, and a block stores, for each term queried beside it, the largest weight in
any of its documents. The sum of these over a query's terms is more than any document
of the block can score, so a block is skipped only if that sum is less than the score
of the query's last place so far. All other documents are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.store import saved
from ledgerline.llm.words import mixed, slices, word_hashes

#: Queries answered in one pass over the reduced documents; their terms go to every task.
QUERIES_A_PASS = 20_000
#: Queries whose terms share block summaries, and documents indexed at a time.
TILE, DOCUMENTS = 8, 2048
#: Neighbours of a posting list in one block.
BLOCK = 16
#: Bits of the key that tells which documents are similar.
PLANES = 24
#: Places for documents without a doc_id: after all others of the same score.
_NAMELESS = np.iinfo(np.int64).max

_U = np.uint64


def _letters() -> np.ndarray:
    """A value for every byte of a term, the same for A-Z and a-z; 0 for all that stands between terms."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    sign = np.ones(256, bool)
    sign[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
    values[sign] = 0
    return values


_VALUES = _letters()


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the different terms of every text."""
    for batch in batches:
        for part in slices(batch, "text"):
            found, firsts = word_hashes(part.column("text"), _VALUES)
            lists = [np.unique(found[a:b]).view(np.int64) for a, b in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays([part.column("query"), pa.array(lists, pa.list_(pa.int64()))], ["query", "terms"])


def _reduced(vocabulary: np.ndarray):
    """Count the terms of every text, and those of the vocabulary one by one."""
    sides = np.where(mixed(np.arange(1, len(vocabulary) + 1, dtype=np.uint64))[:, None] >> np.arange(PLANES, dtype=np.uint64) & _U(1), 1, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, firsts = word_hashes(part.column("text"), _VALUES)
                lengths = np.diff(firsts)
                place = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                own = vocabulary[place] == found
                text = np.repeat(np.arange(len(lengths)), lengths)[own]
                codes, counts = np.unique(text * len(vocabulary) + place[own], return_counts=True)
                text, terms = np.divmod(codes, len(vocabulary))
                bounds = np.searchsorted(text, np.arange(len(lengths) + 1))
                sums = np.concatenate([np.zeros((1, PLANES), np.int64), np.cumsum(sides[terms], axis=0)])
                near = (np.diff(sums[bounds], axis=0) > 0) @ (1 << np.arange(PLANES))
                upto = pa.array(bounds.astype(np.int32))
                columns = [part.column("doc_id"), pa.array(lengths), pa.array(near)]
                columns += [pa.ListArray.from_arrays(upto, pa.array(x.astype(np.int32))) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "near", "terms", "counts"])

    return run


class _Tile:
    """Some queries, their terms, and the best documents found for them so far."""

    def __init__(self, numbers: list[int], terms: list[np.ndarray], k: int):
        self.numbers, self.k = numbers, k
        self.terms = np.unique(np.concatenate(terms))
        self.asked = np.stack([np.isin(self.terms, x) for x in terms], 1).astype(float)
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in numbers]
        self.least = np.zeros(len(numbers))

    def search(self, ids: np.ndarray, order: np.ndarray, bounds: np.ndarray, document: np.ndarray, weight: np.ndarray) -> None:
        """Look through postings: `order` sorts them by term, `bounds` tells where each term's list starts and ends."""
        sizes = bounds[1][self.terms] - bounds[0][self.terms]
        upto = np.cumsum(sizes)
        if not len(sizes) or not upto[-1]:
            return
        rank = np.arange(upto[-1]) - np.repeat(upto - sizes, sizes)
        term = np.repeat(np.arange(len(sizes)), sizes)
        own = order[np.repeat(bounds[0][self.terms], sizes) + rank]
        who = document[own]
        weights = np.zeros((len(ids), len(self.terms)))
        weights[who, term] = weight[own]

        first = rank % BLOCK == 0
        starts, block = np.flatnonzero(first), np.cumsum(first) - 1
        most = np.maximum.reduceat(weights[who], starts) @ self.asked
        open_ = (most >= self.least) & (self.asked[term[starts]] > 0)
        posting, query = np.nonzero(open_[block])
        wanted = np.zeros((len(ids), len(self.numbers)), bool)
        wanted[who[posting], query] = True
        rows = np.flatnonzero(wanted.any(1))
        scores = np.where(wanted[rows], weights[rows] @ self.asked, 0)
        for query in np.flatnonzero((scores >= np.maximum(self.least, 1)).any(0)):
            self._add(query, ids[rows], scores[:, query])

    def _add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= max(self.least[query], 1)
        scores = np.concatenate([self.best[query][0], scores[good]])
        ids = np.concatenate([self.best[query][1], ids[good]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.best[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.least[query] = scores[best[-1]]


def _searched(queries: list[np.ndarray], weights: np.ndarray, documents: int, length: int, k: int):
    """Find the best k documents of a task for every query. Scores are whole numbers below 2**53, so doubles hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [_Tile(list(range(i, min(i + TILE, len(queries)))), queries[i : i + TILE], k) for i in range(0, len(queries), TILE)]
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                ids = part.column("doc_id").fill_null(_NAMELESS).to_numpy()
                sizes = part.column("terms").value_lengths().to_numpy()
                terms, counts = part.column("terms").flatten().to_numpy(), part.column("counts").flatten().to_numpy().astype(np.int64)
                document = np.repeat(np.arange(len(ids)), sizes)
                longer = 50 + 50 * part.column("length").to_numpy() * documents // length
                weight = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * longer[document]))
                order = np.argsort(terms, kind="stable")
                bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
                for tile in tiles:
                    tile.search(ids, order, (bounds[:-1], bounds[1:]), document, weight)
        for tile in tiles:
            for number, (scores, ids) in zip(tile.numbers, tile.best):
                names = pa.array(ids, mask=ids == _NAMELESS)
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int64()), names, pa.array(scores.astype(np.int64))], ["query", "doc_id", "score"])

    return run


def _one_pass(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = documents.sparkSession
    names = [x["item_id"] for x in items.select("item_id").distinct().collect()]
    numbered = F.broadcast(spark.createDataFrame(list(enumerate(names)), f"query long, item {items.schema['item_id'].dataType.simpleString()}"))
    texts = items.join(numbered, F.col("item_id").eqNullSafe(F.col("item"))).select("query", "text")
    queries = [np.zeros(0, np.uint64)] * len(names)
    for row in texts.mapInArrow(_terms, "query long, terms array<long>").collect():
        queries[row["query"]] = np.union1d(queries[row["query"]], np.array(row["terms"], np.int64).view(np.uint64))
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *queries]))
    queries = [np.searchsorted(vocabulary, x) for x in queries]

    kind = "doc_id long, length long, near long, terms array<int>, counts array<int>"
    reduced = saved(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_reduced(vocabulary), kind), "terms")
    total, length = reduced.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for term, count in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * x + 1))) for x in holding], np.int64)

    similar = reduced.where("size(terms) > 0").repartitionByRange("near", "doc_id").sortWithinPartitions("near", "doc_id")
    found = similar.mapInArrow(_searched(queries, weights, total, length, k), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(numbered, "query").select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The `k` documents that score highest for each item: `item_id`, `rank` (from 1), `doc_id` and `score`.

    `documents` has `doc_id` and `text`, `items` has `item_id` and `text`. Terms are runs
    of letters, digits and non-ASCII signs, with A-Z as a-z. With N documents that have
    a term, L terms in all of them together, n in one and df documents that hold the
    term, a term that occurs tf times in a document adds

        floor(1000 ln((2N + 2) / (2df + 1))) * (10**9 tf div (1000 tf + 20 (50 + 50nN div L)))

    to the score of every item that has it. Documents with score 0 are left out; equal
    scores rank by doc_id, rows without one last. Each row of `documents` is ranked by
    itself. Rows of `items` with one item_id (or none) are one item with the terms of all.
    """
    passes = max(1, -(-items.count() // QUERIES_A_PASS))
    found = None
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        part = _one_pass(documents, some.select("item_id", "text"), k)
        found = part if found is None else found.unionByName(part)
    return found
