"""Token files and piece segmentation: exact round trips and brute-force comparison on made-up texts."""

import os

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import range_coder
from ledgerline.llm.pieces import PieceLattice, decode_pieces, encode_pieces
from ledgerline.llm.token_files import PieceEncoder, read_token_files, write_token_files

TEXTS = [
    (10, "a <|endoftext|> b<|endoftext|>  c"),
    (7, "Hello  world, it's a test."), (3, None), (5, ""), (1, " \n "), (9, "naïve café 漢字 \U0001f600 <|endoftext|>"),
    (2, "word " * 3000), (8, "y" * 5000), (4, "a  b  c\td "), (6, "Hello  world, it's a test."),
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, folder, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    write_token_files(documents(TEXTS), str(tmp_path / "ids"), os.path.join(folder, "byte_bpe_50k.json"))
    got, start = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect(), 0
    for row, (doc_id, text) in zip(got, sorted(TEXTS), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"], list(row["ids"])) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_words_are_tokenized_once_whatever_sign_follows(folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read())
    asked, segment = [], encoder.segment
    encoder.segment = lambda pieces: asked.extend(pieces) or segment(pieces)
    texts = ["a word, a word. a word!\n\n a word", "it's, they'll.x's <|endoftext|>, word<|endoftext|>.", "word_word--\n word) 1.5, a's"]
    ids, lengths = encoder.with_ends(pa.array(texts))
    assert [x for x in asked if x.startswith(b" word")] == [b" word", b" word<|endoftext|>."]
    tokenizer, ends = Tokenizer.from_file(path), np.cumsum(lengths)
    for text, start, end in zip(texts, ends - lengths, ends):
        assert ids[start:end].tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_range_coder_round_trips_and_notices_damage():
    draw = np.random.default_rng(2)
    for ids in ([], [5], [0] * 5000, draw.integers(0, 50_000, 5000), draw.zipf(1.4, 9000) % 50_000, [1, 2, 3, 4] * 1500):
        ids = np.array(ids, np.int64)
        known, scaled, blocks, checks = range_coder.encode(ids)
        assert (range_coder.decode(known, scaled, blocks, checks, len(ids)) == ids).all()
    assert sum(map(len, blocks)) < 1500
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(known, scaled, [blocks[0][:5] + b"\xff" + blocks[0][6:], *blocks[1:]], checks, len(ids))


def test_best_segmentations_equal_brute_force(folder):
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        lattice = PieceLattice(file.read())

    def every(word):
        if not word:
            return [(0.0, [])]
        starts = [(lattice.pieces[word[:k]], word[k:]) for k in range(1, len(word) + 1) if word[:k] in lattice.pieces]
        return [(score + s, [number, *ids]) for (number, score), rest in starts for s, ids in every(rest)]

    for word in (b" the", b" tion", b"  x\n", " éa".encode(), b" \xff\x00", b" thonre"):
        want = sorted(every(word), key=lambda x: -x[0])
        got = lattice.nbest(word, 5)
        assert [round(s, 3) for s, _ in got] == [round(s, 3) for s, _ in want[:5]]
        ids, _, behind = lattice.segment([word])
        gap = got[0][0] - got[1][0] if len(got) > 1 else np.inf
        assert ids.tolist() == got[0][1] and behind[0] == pytest.approx(gap)


def test_pieces_decode_to_the_text(documents, folder):
    model = os.path.join(folder, "piece_bpe_32k.model")
    encoded = encode_pieces(documents(TEXTS), model, count=3, check=True)
    assert all(r["decodes"] for r in encoded.select("decodes").collect())
    assert dict(map(tuple, decode_pieces(encoded, model).collect())) == {i: t or "" for i, t in TEXTS}
    row = next(r for r in encoded.collect() if r["doc_id"] == 7)
    assert 0 <= row["variants"][0]["behind"] <= row["variants"][1]["behind"]


def test_segmentations_are_no_longer_than_the_tokenizers(spark, data_root, folder):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    ids = {r["doc_id"]: r["ids"] for r in encode_pieces(docs, model).collect()}
    encoder = SentencePieceProcessor(model_file=model)
    assert all(len(ids[r["doc_id"]]) <= len(encoder.encode(r["text"] or "")) for r in docs.collect())


def test_long_runs_of_one_sign_are_segmented(folder):
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        lattice = PieceLattice(file.read())
    found = lattice.nbest(b" " + b"-" * 50_000, 3)
    assert len(found) == 3 and found[0][0] >= found[1][0] >= found[2][0] and len(found[0][1]) < 4_000
