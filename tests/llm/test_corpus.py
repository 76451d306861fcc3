"""Languages, embeddings, mixing, shards, URL rules and the joins beneath them, on made-up rows."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.language import learn, predict
from ledgerline.llm.membership import join_groups, likely, without
from ledgerline.llm.mixing import capped_targets, mix, repeated, route, sized
from ledgerline.llm.queries import held_out
from ledgerline.llm.reputation import host_reputation, judge_urls
from ledgerline.llm.shards import place, shard_rows
from ledgerline.llm.vectors import near_vectors


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    guessed = predict(docs, learn(docs.where(~held_out())), ("doc_id", "lang")).where(held_out() & F.col("lang").isNotNull())
    right, total = guessed.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 200 and right >= 0.98 * total


def test_texts_without_letters_have_no_language(spark, documents):
    labelled = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(9)], "doc_id long, text string, lang string")
    rows = [(1, None), (2, ""), (3, "12 + 3 = 15!"), (4, "the mat"), (5, "é")]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict(documents(rows), learn(labelled)).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["und", "und", "und", "en", "en"] and got[3][1] == 0
    assert {r["lang_pred"] for r in predict(documents(rows), learn(labelled.limit(0))).collect()} == {"und"}


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 24))
    vectors = [(c + draw.normal(size=24) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.2, 0.3)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [], 1), (102, [0.0] * 24, 1), (103, [float("nan")] * 24, 1), (104, vectors[0], None), (105, [1.0, 2.0], 1)]
    odd.append((106, [None, *vectors[0][1:]], 0))
    got = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    links = {i: set() for i, *_ in rows + odd}
    for (a, x, s), (b, y, t) in itertools.combinations(rows, 2):
        if s == t and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
            links[a].add(b)
            links[b].add(a)

    def smallest(i):
        seen, queue = {i}, [i]
        while queue:
            new = links[queue.pop()] - seen
            seen |= new
            queue += new
        return min(seen)

    assert sum(map(len, links.values())) > 20
    assert {tuple(r) for r in got} == {(i, len(links[i]), smallest(i), smallest(i) == i) for i in links}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(9, 7), (5, 5), (200, None)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def test_joins_keep_every_partner(spark):
    rows = spark.createDataFrame([(i % 7 if i < 3000 else i,) for i in range(5000)] + [(None,)], "doc_id long")
    keys = spark.createDataFrame([(0,), (3500,), (99999,), (None,)], "doc_id long")
    assert likely(rows, keys).join(keys, "doc_id").count() == rows.join(keys, "doc_id").count() == 430
    assert without(rows, keys).count() == 5001 - 430
    groups = rows.groupBy("doc_id").count()
    joined = join_groups(rows, groups, ["doc_id"], "count", "left")
    assert joined.count() == 5001 and joined.where("doc_id < 7 and count < 400").count() == 0


def test_targets_and_routes():
    assert capped_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert capped_targets([10, 1000, 0], [5, 2, 1]) == pytest.approx([30, 980, 0])
    # Words that two sources share fill the quota that nothing else can.
    flow = route([(("a",), 100), (("a", "b"), 50)], {"a": 100, "b": 50})
    assert flow == {(0, "a"): 100, (1, "b"): 50}
    flow = route([(("a",), 100), (("a", "b"), 50)], {"a": 150, "b": 100})
    assert sum(x for (_, s), x in flow.items() if s == "b") == 100 and sum(flow.values()) == 250


def test_mix_comes_near_its_quotas(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice([["a"], ["a", "b"], ["b"], [None]])) for i in range(600)]
    sizes = sized(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"))
    quotas = {"a": 12_000, "b": 3000, None: 9000}
    got = mix(sizes, quotas, seed=1).collect()
    assert len(got) == 600 and all(r["taken"] <= 3 * r["size"] for r in got)
    for source, quota in quotas.items():
        assert sum(r["taken"] for r in got if r["source"] == source) == pytest.approx(quota, rel=0.02)
    assert sorted(mix(sizes, quotas, seed=1).select("doc_id", "taken").collect()) == sorted((r["doc_id"], r["taken"]) for r in got)


def test_shards_are_equal_and_few_rows_move(documents):
    rows = [(i, None if i % 9 == 0 else "é" * (i % 50)) for i in range(2003)] + [(5, "again"), (None, "no id")]
    got = shard_rows(documents(rows), 10).collect()
    for shard in range(10):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (200, 201)
    assert all(r["size"] == 16 + 2 * (r["doc_id"] % 50) for r in got if r["doc_id"] and r["doc_id"] % 9 and r["doc_id"] != 5)
    counts = dict.fromkeys(range(0, 65536, 4), 10)

    def where(shards):
        parts = {}
        for cell, first, shard, _ in place(counts, shards):
            parts.setdefault(cell, []).append((first, shard))
        return [max(x for x in parts[c] if x[0] <= k)[1] for c in counts for k in range(10)]

    moved = np.mean(np.array(where(40)) != np.array(where(41)))
    assert moved < 0.2


def test_url_rules_and_reputation(spark):
    urls = [
        "http://A.example.com/en/x?q", "http://www.example.com/en/", "https://b.net/es/1", "https://b.net/x", "no url", None,
        "http://example.com", "http://bad.org/1", "http://new.bad.org/2", "http://fine.org#/en/",
    ]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = [("http://bad.org/1", 1)] * 80 + [("http://fine.org/", 0)] * 80
    got = judge_urls(pages, spark.createDataFrame(outcomes, "url string, bad int"), rules).collect()
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got}
    assert got == {
        0: ("a.example.com", "/en/x", "example.com/en/", "block"), 1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("b.net", "/es/1", "net/es/", "block"), 3: ("b.net", "/x", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("example.com", "", None, "allow"), 7: ("bad.org", "/1", None, "block"), 8: ("new.bad.org", "/2", None, "block"),
        9: ("fine.org", "", None, "allow"),
    }
    empty = host_reputation(pages.select(F.lit("x.org").alias("host")), spark.createDataFrame([], "host string, bad int"))
    assert empty.first()["bad_share"] == 0


def test_only_planted_bad_hosts_are_blocked(spark):
    draw = random.Random(6)
    shares = {f"h{k}.site{k % 7}.org": 0.08 for k in range(60)} | {"spam.org": 0.6, "a.bad.co.uk": 0.5, "b.bad.co.uk": 0.5}
    seen = [(f"http://{host}/{k}", int(draw.random() < share)) for host, share in shares.items() for k in range(60)]
    pages = spark.createDataFrame([(k, f"https://{host}/x") for k, host in enumerate([*shares, "new.bad.co.uk", "new.org"])], "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(seen, "url string, bad int")).where("verdict = 'block'")
    assert {r["host"] for r in got.collect()} - {"new.bad.co.uk"} == {"spam.org", "a.bad.co.uk", "b.bad.co.uk"}
    assert judge_urls(pages.limit(0), spark.createDataFrame([], "url string, bad int")).count() == 0


def test_repeated_documents_follow_the_mix(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.choice([0, 1, 5, 40, 300]), draw.choice(["a", "b", None]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    sizes = sized(docs.select("doc_id", "text", F.array("source").alias("sources")))
    quotas = {"a": 150_000.0, "b": 20_000.0, None: 61_000.0}
    taken = {r["doc_id"]: r["taken"] // r["size"] for r in mix(sizes, quotas).where("taken > 0").collect()}
    got = repeated(docs, F.array("source"), sizes, quotas)
    assert got.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in got.groupBy("doc_id").count().collect()} == taken
    assert repeated(docs.limit(0), F.array("source"), sized(docs.limit(0).withColumn("sources", F.array("source"))), quotas).count() == 0
