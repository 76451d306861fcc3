"""From raw documents to training ids: identify languages, drop copies, mix sources, encode.

Each stage takes the documents that the one before kept and returns documents;
the last returns their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_dups import exact_duplicates
from ledgerline.llm.identity import identified
from ledgerline.llm.language import LEAST_SCORE, UNKNOWN, learn, predict
from ledgerline.llm.membership import without
from ledgerline.llm.near_dups import near_duplicates
from ledgerline.llm.queries import encoded_digest, mixed_documents
from ledgerline.llm.store import intermediate_tables, new_path, saved


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in a language that the labelled ones teach.

    Dropped are those without a letter and those that score less than `LEAST_SCORE`
    in every language. If no labelled text teaches anything, only a letter counts.
    Repeated rows become one first, and rows without a doc_id get a key, which all
    later stages rely on.
    """
    docs = identified(docs)
    model = learn(docs)
    if not model["table"].any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = predict(docs, model, tuple(docs.columns))
    return known.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return without(docs, saved(exact_duplicates(docs).where("not kept").select("doc_id"), "dropped"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without(docs, saved(near_duplicates(docs).where("not kept").select("doc_id"), "dropped"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document stands as often as the mix takes it."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, with the distance of the next-best segmentations."""
    return encoded_digest(docs)


STAGES = [
    ("language", identify_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, writing and rereading what each returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "-"))
        with intermediate_tables(spark):
            kept = stage(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return docs
