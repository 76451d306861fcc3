"""Language identification with bit-sliced n-gram filters.

For each language the four-byte n-grams that many of its documents hold go into
a Bloom filter. The filters are sliced by bit: one table row holds a bit for
every language, so two look-ups return all languages that contain an n-gram.
The hits of each language over a whole text, less the false ones its filter is
expected to give, decide. The table's size is fixed, whatever is learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import mixed, slices, text_bytes

UNKNOWN = "und"
GRAM = 4
SLOT_BITS = 18
#: Labelled documents of each language to learn from, on average.
LEARN_FROM = 2000
#: N-grams of a language: held by this share of its documents, and by this share of the rate of any other language.
LEAST_SHARE, LEAST_OF_OTHERS = 0.02, 0.2
#: N-grams kept for each language, the most frequent first.
MOST_GRAMS = 20_000
#: A text with a lower score is in none of the learned languages. Held-out documents score 0.5 or more, sentences in other languages 0.25 or less.
LEAST_SCORE = 0.35

_U = np.uint64
_LETTERS = np.full(256, 0x20, np.uint64)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, padded with blanks and with other signs as blanks; and where each text's start."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " " * GRAM, "")
    data, offsets = text_bytes(padded)
    letters = _LETTERS[data]
    out = np.zeros(len(letters), np.uint64)
    for k in range(GRAM):
        out[: len(out) - k] |= letters[k:] << _U(8 * k)
    return out, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a language hold each n-gram; n-gram 0 counts the documents."""
    total: dict[str, list] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            grams, offsets = _grams(part.column("text"))
            for lang, low, high in zip(part.column("lang").to_pylist(), offsets[:-1], offsets[1:]):
                total.setdefault(lang, []).append(np.append(np.unique(grams[low:high]), _U(0)))
                if len(total[lang]) > 200:
                    yield from _told(lang, total.pop(lang))
    for lang, found in total.items():
        yield from _told(lang, found)


def _told(lang: str, found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    grams, counts = np.unique(np.concatenate(found), return_counts=True)
    columns = [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)]
    yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "docs"])


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    spread = mixed(grams)
    return (spread >> _U(64 - SLOT_BITS)).astype(np.int64), (spread & _U((1 << SLOT_BITS) - 1)).astype(np.int64)


def learn(labelled: DataFrame, learn_from: int = LEARN_FROM) -> dict:
    """Learn from `doc_id`, `text` and `lang`: the languages, the sliced table and each filter's error rate.

    About `learn_from` documents of each language are read, chosen by the hash of
    their doc_id. At most 64 languages fit into a table.
    """
    known = labelled.where("lang is not null")
    counts = {x["lang"]: x["count"] for x in known.groupBy("lang").count().collect()}
    langs = sorted(counts, key=lambda x: (-counts[x], x))
    if len(langs) > 64:
        raise ValueError(f"{len(langs)} languages are labelled; a table holds 64")
    table = np.zeros(1 << SLOT_BITS, np.uint8 if len(langs) <= 8 else np.uint64)
    if langs:
        share = F.coalesce(*(F.when(F.col("lang") == x, F.lit(learn_from / n)) for x, n in counts.items()))
        chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        found = chosen.select("text", "lang").mapInArrow(_count, "lang string, gram long, docs long")
        found = found.groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
        rows = found.where("gram = 0").collect()
        of = F.coalesce(*(F.when(F.col("lang") == x["lang"], F.lit(x["docs"])) for x in rows)) if rows else F.lit(1)
        rated = found.where("gram <> 0").withColumn("rate", F.col("docs") / of).where(F.col("rate") >= LEAST_SHARE)
        by_gram = rated.groupBy("gram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("rate", "lang")).alias("all"))
        kept = by_gram.select("gram", F.explode(F.filter("all", lambda x: x["rate"] >= LEAST_OF_OTHERS * F.col("top"))).alias("x"))
        place = F.row_number().over(Window.partitionBy("x.lang").orderBy(F.desc("x.rate"), "gram"))
        kept = kept.withColumn("place", place).where(F.col("place") <= MOST_GRAMS).select("gram", F.col("x.lang").alias("lang")).toPandas()
        for lang, grams in kept.groupby("lang")["gram"]:
            for slots in _slots(grams.to_numpy().view(np.uint64)):
                table[slots] |= table.dtype.type(1 << langs.index(lang))
    filled = [float(((table >> table.dtype.type(i)) & table.dtype.type(1)).mean()) for i in range(len(langs))]
    return {"langs": langs, "table": table, "errors": np.array([x * x for x in filled])}


def _predict(model: dict, carried: list[str]):
    langs, table, errors = model["langs"], model["table"], model["errors"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                silent = pc.invert(part.column("_lettered"))
                grams, offsets = _grams(part.column("text"))
                first, second = _slots(grams)
                masks = table[first] & table[second]
                masks[grams == _U(0x20202020)] = 0
                sizes = np.add.reduceat((grams != _U(0x20202020)).astype(np.int64), offsets[:-1]).clip(min=1)
                hits = [np.add.reduceat(((masks >> masks.dtype.type(i)) & masks.dtype.type(1)).astype(np.int64), offsets[:-1]) for i in range(len(langs))]
                shares = ((np.stack(hits, 1) / sizes[:, None] - errors) / (1 - errors)).clip(0, 1)
                best = shares.argmax(1)
                names = pa.array(np.array(langs, object)[best], pa.string())
                guess = [pc.if_else(silent, UNKNOWN, names), pc.if_else(silent, 0.0, pa.array(shares.max(1)))]
                yield pa.RecordBatch.from_arrays([*(part.column(x) for x in carried), *guess], [*carried, "lang_pred", "score"])

    return run


def predict(documents: DataFrame, model: dict, carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of every document: `lang_pred` and `score`, the share of its n-grams the language has.

    `documents` needs `text` and the columns to be `carried` into the result. The
    language is `und`, with score 0, where the text is null or has no letter, and
    everywhere if nothing was learned.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model["langs"]:
        return documents.select(*carried, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    texts = documents.select(*dict.fromkeys([*carried, "text"])).withColumn("_lettered", lettered)
    kinds = [f"`{x}` {documents.schema[x].dataType.simpleString()}" for x in carried]
    return texts.mapInArrow(_predict(model, list(carried)), ", ".join([*kinds, "lang_pred string", "score double"]))
