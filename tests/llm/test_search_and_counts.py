"""Ranked search, token counts and the filter audit against plain versions, on rows made up for the tests."""

import itertools
import math
import os
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import search
from ledgerline.llm.filter_audit import audit_orders
from ledgerline.llm.search import ranked_search
from ledgerline.llm.token_counts import TokenCounter, count_tokens

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs, items, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    total, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    asked, out = {}, []
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    for item, terms in asked.items():
        scored = []
        for doc_id, counts in counted:
            m = 100 - 50 + (50 * sum(counts.values()) * total) // max(length, 1)
            score = 0
            for term in terms & set(counts):
                df = sum(1 for _, c in counted if term in c)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                score += weight * ((1_000_000_000 * counts[term]) // (1000 * counts[term] + 20 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        for rank, (score, nameless, doc_id) in enumerate(sorted(scored)[:k], 1):
            out.append((item, rank, None if nameless else doc_id, -score))
    return sorted(out, key=str)


def _corpus(size):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["Été", "ÉTÉ", "naïve", "漢字", "x-y", "a_b", "Don't"]
    rows = [(i, " ".join(draw.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=draw.choice([1, 3, 30, 200])))) for i in range(size)]
    return rows + [(size, None), (size + 1, ""), (size + 2, "!?"), (size + 3, "w1 " * 40_000), (size + 4, rows[0][1]), (None, rows[1][1]), (3, rows[3][1])]


ITEMS = [(1, "w1 W2 w40"), (2, "Été 漢字 y"), (3, None), (4, "nowhere"), (None, "w7 w7 w9"), (1, "w50"), (5, " ".join(f"w{k}" for k in range(60)))]


@pytest.mark.parametrize("passes", [1, 3])
def test_search_equals_scoring_every_document(spark, documents, monkeypatch, passes):
    monkeypatch.setattr(search, "QUERIES_A_PASS", -(-len(ITEMS) // passes))
    monkeypatch.setattr(search, "DOCUMENTS", 64)
    rows = _corpus(400)
    items = spark.createDataFrame([(i, t, 0) for i, t in ITEMS], "item_id long, text string, score int")
    got = sorted((tuple(r) for r in ranked_search(documents(rows), items, 7).collect()), key=str)
    assert got == _ranked(rows, ITEMS, 7)


def test_search_skips_blocks(monkeypatch):
    import numpy as np

    # Ten good documents come first; the rest hold the same term with less weight.
    tile = search._Tile([0], [np.array([0])], 10)
    scored = []
    monkeypatch.setattr(search._Tile, "_add", lambda self, query, ids, scores, add=search._Tile._add: (scored.append(len(ids)), add(self, query, ids, scores)))
    for weight, size in ((9.0, 10), (3.0, 64)):
        tile.search(np.arange(size), np.arange(size), (np.array([0]), np.array([size])), np.arange(size), np.full(size, weight))
    assert scored == [10] and tile.least[0] == 9


def test_search_without_documents_or_items(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search(documents(_corpus(9)).limit(0), items).count() == 0
    assert ranked_search(documents(_corpus(9)), items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunks_give_the_tokens_of_the_whole_text(model_file):
    with open(model_file, "rb") as file:
        counter = TokenCounter(file.read(), chunk=300, overlap=4)
    draw = random.Random(1)
    signs = ["-", "a", "e", " ", "  ", "漢", "字", "\U0001f600", "\0", "ñ", "<s>", "▁", "\n", "1", "th", "ing", "́"]
    texts = ["-" * 20_000, "a" * 20_000, " " * 9_000, "\U0001f600" * 4_000, "ab" * 9_000]
    for _ in range(400):
        own = draw.sample(signs, draw.choice([1, 2, 3, 8]))
        texts.append("".join(draw.choice(own) * draw.choice([1, 1, 1, draw.randint(1, 200)]) for _ in range(draw.randint(1, 200))))
    assert [counter.count(x.encode()) for x in texts] == [len(counter.processor.encode(x)) for x in texts]


def test_token_counts(spark, documents, model_file):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model_file)
    rows = [(1, "Hello  world"), (2, None), (3, ""), (4, "word " * 30_000), (None, "x"), (1, "Hello  world"), (5, "<s> </s>")]
    got = sorted((tuple(r) for r in count_tokens(documents(rows), model_file, 3).collect()), key=str)
    sizes = [(i, len((t or "").encode()), len(processor.encode(t or ""))) for i, t in rows]
    assert got == sorted(((*x, x[2] > 3) for x in sizes), key=str)
    assert count_tokens(documents(rows).limit(0), model_file).count() == 0


def _fails(text, seen):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)]
    return {x for x, y in zip("ABCDE", [*found, bool(re.search("[#$%&*|]", text)), text in seen]) if y}


def _audited(rows, labels):
    seen, parts = set(), {}
    for doc_id, text, lang in sorted(rows, key=lambda x: x[0]):
        parts.setdefault(lang or "", []).append((doc_id, _fails(text or "", seen)))
        seen.add(text or "")
    out, shares = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if name in x[1]], [x for x in left if name not in x[1]]
                failing = sum(name in f for _, f in docs)
                lost = [sum(labels.get(i, (0, 0))[k] for i, _ in gone) for k in (0, 1)]
                shares[part, name] += len(gone)
                out[part, order, step] = (len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in docs), *lost)
    return {(*k, *v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_equals_running_every_order(spark):
    draw = random.Random(8)
    texts = [None, "", "short", "SHOUT " * 120, "a $ b", " ".join(f"w{k}" for k in range(150)), " ".join(f"w{k}" for k in range(150)) + " #", "lorem " * 200]
    rows = [(i * 700, draw.choice(texts), draw.choice(["en", "de", None, ""])) for i in range(200)]
    labels = {i: (draw.randint(0, 1), draw.randint(0, 1)) for i, *_ in rows[::3]}
    docs = spark.createDataFrame([(*x, True, 1) for x in rows], "doc_id long, text string, lang string, words boolean, id int")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in audit_orders(docs, marks).collect()} == _audited(rows, labels)
    assert audit_orders(docs.limit(0), marks).count() == 0


def test_filter_audit_counts_repeated_rows_once(spark):
    rows = [(1, "same", "en"), (1, "same", "en"), (2, "same", "en"), (None, "own", "en"), (None, "own", "en")]
    got = audit_orders(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    first = got.where("filter_order = 'EABCD' and step < 3").orderBy("step").collect()
    assert [(r["kept"], r["removed"]) for r in first] == [(2, 1), (0, 2)]
