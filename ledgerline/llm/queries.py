"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_dups import exact_duplicates
from ledgerline.llm.filter_audit import audit_orders
from ledgerline.llm.language import learn, predict
from ledgerline.llm.mixing import capped_targets, mix, repeated, sized
from ledgerline.llm.near_dups import near_duplicates
from ledgerline.llm.pieces import encode_pieces
from ledgerline.llm.repeats import remove_repeats
from ledgerline.llm.reputation import judge_urls
from ledgerline.llm.search import ranked_search
from ledgerline.llm.shards import shard_rows
from ledgerline.llm.store import new_path
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.vectors import near_vectors

#: (verdict, host, path) of the curated URL rules.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SOURCE_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at a shingle similarity of 0.85."""
    return near_duplicates(_table(spark, folder, "documents"), 85)


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of them stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of all documents, with sources weighted 5, 2, 1 in turn."""
    documents = _table(spark, folder, "documents")
    return weighted_mix(documents)


def weighted_quotas(documents: DataFrame) -> tuple[DataFrame, list[tuple[str | None, int, float]]]:
    """The words of all documents, and the name, words and target of every source.

    Sources take the weights 5, 2 and 1 in turn, by code point with a null source last.
    """
    sizes = sized(documents.select("doc_id", "text", F.array("source").alias("sources")))
    totals = [(x["source"], x["words"]) for x in sizes.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("words")).collect()]
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(totals))]
    targets = capped_targets([words for _, words in totals], weights)
    return sizes, [(source, words, target) for (source, words), target in zip(totals, targets)]


def weighted_mix(documents: DataFrame) -> DataFrame:
    """Mix documents by source: `doc_id`, `size`, `source`, `source_size`, `target` and `taken`."""
    sizes, quotas = weighted_quotas(documents)
    known = sizes.sparkSession.createDataFrame(quotas, "own string, source_size long, target double")
    mixed = mix(sizes, {source: target for source, _, target in quotas}).withColumn("source", F.col("sources")[0])
    out = mixed.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("own")))
    return out.select("doc_id", "size", "source", "source_size", "target", "taken")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of that mix, each as often as it is taken."""
    sizes, quotas = weighted_quotas(documents)
    return repeated(documents, F.array("source"), sizes, {source: target for source, _, target in quotas})


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    rows = shard_rows(_table(spark, folder, "documents"), 40)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL, by curated rules and host reputation.

    A page's path holds the number of the document it shows; a page counts as
    bad if that document is labelled toxic or of low quality.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    shown = pages.select("url", F.regexp_extract("url", r"://[^/?#]*/(?:[^?#]*/)?(\d{1,18})", 1).alias("doc"))
    shown = shown.where("doc <> ''").select("url", F.col("doc").cast("long").alias("doc_id"))
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    return judge_urls(pages, shown.join(labels, "doc_id").select("url", bad.alias("bad")), URL_RULES)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of what language identification learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = learn(documents.where(~held_out()))
    return predict(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and tell, from the files, where each document's ids are.

    The tokenizer file is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
    """
    path = new_path(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path, summary=True)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.93."""
    return near_vectors(_table(spark, folder, "embeddings"), 0.93)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long passages that occur more than once."""
    return remove_repeats(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The best segmentation of every document into pieces, how far the next two are behind, and whether it decodes."""
    return encoded_digest(_table(spark, folder, "documents"))


def encoded_digest(documents: DataFrame) -> DataFrame:
    """Encode texts with `piece_bpe_32k.model` of the folder that TOKENIZER_DIR names, decode them and compare.

    Returns `doc_id`, `ids`, `n_pieces`, `behind` (of the second and third best
    segmentation) and `decodes`, whether decoding gives the text back.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(documents, model, count=3, check=True).select(
        "doc_id", "ids", F.size("ids").alias("n_pieces"), F.col("variants.behind").alias("behind"), "decodes"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document under `piece_bpe_32k.model` of the folder that TOKENIZER_DIR names."""
    return count_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of every language, in each order."""
    return audit_orders(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find those that hold its text."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
