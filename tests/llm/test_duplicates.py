"""Exact, near and passage duplicates against brute force on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import near_dups
from ledgerline.llm.exact_dups import exact_duplicates, rice_decode, rice_encode
from ledgerline.llm.near_dups import near_duplicates
from ledgerline.llm.repeats import remove_repeats

WORDS = [f"w{i}" for i in range(500)]
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE"), (905, "a b c"), (906, "é ü 漢字"), (907, "x" * 3000)]


def _texts():
    """Made-up texts: copies, close copies with few changed words, a shared passage, one very long text."""
    draw = random.Random(5)
    base = [" ".join(draw.choices(WORDS, k=120)) for _ in range(12)]
    passage = " ".join(draw.choices(WORDS, k=150))
    texts = [b for b in base for _ in range(draw.randint(1, 3))]
    for b in base:
        for changes in (1, 2, 4, 9):
            words = b.split()
            for _ in range(changes):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
            texts.append("  ".join(words))
    texts += [" ".join(draw.choices(WORDS, k=40)) + "\n" + passage + " tail" * draw.randint(0, 3) for _ in range(6)]
    texts.append(" ".join(draw.choices(WORDS, k=30_000)) + passage)
    draw.shuffle(texts)
    return list(enumerate(texts)) + ODD


def _shingles(text):
    words = [w.lower() if w.isascii() else w for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("least", [80, 85])
def test_near_duplicates_equal_all_pairs(documents, least):
    rows = _texts()
    sets, root = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicates(documents(rows), least).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("crowded", [near_dups.CROWDED, 50])
def test_all_edited_copies_of_one_text_are_linked(documents, monkeypatch, crowded):
    """Made-up texts: each copy is near the original only, and few copies stand next to it in any order."""
    monkeypatch.setattr(near_dups, "CROWDED", crowded)
    draw = random.Random(8)
    original = [f"o{i}" for i in range(200)]
    rows = [(0, " ".join(original))]
    for i in range(1, 4001):
        words = list(original)
        for third in (5, 70, 135):
            words[third + draw.randrange(60)] = f"new{draw.random()}"
        rows.append((i, " ".join(words)))
    base = _shingles(rows[0][1])
    near = {i for i, t in rows if 100 * len(base & _shingles(t)) >= 85 * len(base | _shingles(t))}
    assert len(near) > 3500
    linked = {r["doc_id"] for r in near_duplicates(documents(rows), 85).where("component_id = 0").collect()}
    assert len(near - linked) <= 4


def test_pairs_at_a_low_threshold_are_found(documents):
    draw, rows = random.Random(9), []
    for i in range(0, 600, 2):
        start = draw.choices(WORDS, k=151)
        rows += [(i + k, " ".join(start + [f"n{draw.random()}" for _ in range(49)])) for k in (0, 1)]
    a, b = _shingles(rows[0][1]), _shingles(rows[1][1])
    assert 100 * len(a & b) == 60 * len(a | b)
    got = near_duplicates(documents(rows), 60).where("not kept").collect()
    assert len(got) >= 299 and all(r["component_id"] == r["doc_id"] - 1 for r in got)


def test_texts_on_one_template_are_compared_in_deeper_buckets(spark, monkeypatch):
    """Made-up texts that share two thirds of their words, among them pairs that differ in one word."""
    draw, template, rows = random.Random(10), [f"t{i}" for i in range(135)], []
    for i in range(0, 3000, 2):
        own = [f"n{draw.random()}" for _ in range(65)]
        rows += [(i, " ".join(template + own)), (i + 1, " ".join(template + own[:-1]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    signed = texts.mapInArrow(near_dups._sign(near_dups.orders_for(85)), near_dups._SIGNED).withColumn("group", F.col("doc_id"))
    compared = []
    for crowded in (10_000, 100):
        monkeypatch.setattr(near_dups, "CROWDED", crowded)
        units = {}
        for unit, doc in near_dups._all_units(signed, texts, 85).select("unit", "doc_id").collect():
            units.setdefault(unit, set()).add(doc)
        compared.append(sum(len(own) ** 2 for own in units.values()))
        met = {doc for own in units.values() for doc in own if doc % 2 == 0 and doc + 1 in own}
        assert len(met) >= 1499
    assert compared[1] < compared[0] / 3


def test_blocks_of_a_crowded_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK", 10)
    # Bucket 1 has two groups larger than a block and small ones, bucket 2 two large ones, bucket 3 one group only.
    groups = {1: [100] * 35 + [200] * 12 + list(range(25)), 2: [100] * 15 + [200] * 15, 3: [5] * 30, 4: [1, 2]}
    rows = [(b, 1000 * b + i, g) for b, own in groups.items() for i, g in enumerate(own)]
    units = {}
    placed = spark.createDataFrame(rows, "bucket long, doc_id long, group long")
    for unit, doc, group in near_dups._units(placed, near_dups._shared_buckets(placed)).collect():
        units.setdefault(unit, []).append((doc, group))
    met = {(a, b) for own in units.values() for a, g in own for b, h in own if a < b and g != h}
    assert met == {(a, b) for x, a, g in rows for y, b, h in rows if x == y and a < b and g != h}
    assert max(map(len, units.values())) < 50


def test_exact_duplicates_equal_grouping_by_text(documents):
    rows = _texts()
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i))
    want = {
        (i, min(own)[1], len(own), i == min(own)[1], hashlib.sha256(plain.encode()).hexdigest())
        for plain, own in groups.items() for _, i in own
    }
    assert {tuple(r) for r in exact_duplicates(documents(rows)).collect()} == want


def test_rice_codes_round_trip():
    draw = np.random.default_rng(1)
    for top, count in ((1, 1), (10, 10), (1 << 40, 1), (1 << 40, 5000), (6000, 5000)):
        values = np.unique(draw.integers(0, top, count)).astype(np.uint64)
        assert (rice_decode(rice_encode(values)) == values).all()
        if top == 1 << 40 and count == 5000:
            assert len(rice_encode(values)) < 5 * len(values)


def test_repeated_passages_equal_brute_force(documents):
    rows = _texts()
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    got = {r["doc_id"]: r for r in remove_repeats(documents(rows)).collect()}
    assert len(got) == len(rows)
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k : k + 400]] > 1:
                gone[k : k + 400] = True
        left = bytes(np.frombuffer(b, np.uint8)[~gone])
        runs = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
        want = (len(b), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], got[i]["kept_sha256"]) == want
        assert got[i]["kept_text"] == left.decode(errors="replace")


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates, remove_repeats])
def test_an_empty_table_gives_no_rows(documents, operator):
    assert operator(documents([])).count() == 0
    assert operator(documents([(1, None)])).count() == 1
