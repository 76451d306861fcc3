"""The stages from raw documents to training ids."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.language import LEAST_SCORE, learn, predict
from ledgerline.llm.queries import held_out


def test_only_texts_in_a_learned_language_stay(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    others = [(-1, "Это предложение написано на русском языке"), (-2, "Ez a mondat magyarul van írva"), (-3, "12 + 3"), (-4, None)]
    more = spark.createDataFrame(others, "doc_id long, text string")
    kept = corpus_pipeline.identify_languages(spark, docs.unionByName(more, allowMissingColumns=True), "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
    scores = predict(docs.where(held_out()), learn(docs.where(~held_out()))).where("lang_pred <> 'und'")
    assert scores.agg(F.min("score")).first()[0] >= LEAST_SCORE


def test_texts_with_letters_stay_if_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.identify_languages(spark, docs, "").collect()] == [1]


def test_repeated_rows_and_null_ids_go_through_all_stages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).where("text is not null")
    nameless = docs.where("doc_id % 3 = 1").withColumn("doc_id", F.lit(None).cast("long"))
    repeated = docs.where("doc_id % 3 = 0")
    rows = docs.where("doc_id % 3 <> 1").unionByName(repeated).unionByName(repeated).unionByName(nameless).unionByName(nameless)
    clash = docs.where("doc_id % 3 = 2").limit(1).withColumn("text", F.lit("the other text of this doc_id and of that"))
    got = corpus_pipeline.identified(rows.unionByName(clash))
    ids = [r["doc_id"] for r in got.collect()]
    texts = docs.where("doc_id % 3 = 1").select("text").distinct().count()
    assert None not in ids and len(set(ids)) == len(ids) == docs.where("doc_id % 3 <> 1").count() + texts + 1
    stages = corpus_pipeline.STAGES if "TOKENIZER_DIR" in os.environ else corpus_pipeline.STAGES[:-1]
    for _, stage in stages:
        rows = corpus_pipeline.saved(stage(spark, rows, ""), "stage")
    copies = rows.groupBy("doc_id").count().collect()
    assert max(r["count"] for r in copies) <= 3
    assert any(r["doc_id"] < 0 for r in copies) and all(r["doc_id"] is not None for r in copies)
