"""Sentence pieces against the library that defines them."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from moatline.llm import piececodes

PARTS = ["  ", "▁", "a", "the", "in", "\n", " ", "é", "½", "漢", "🙂", "\x00", "<0x0A>", "<s>", "ing", "tion", "aa", "==", "//",
         "....", "0", "12", "⁇", "  \t", "e", "t", "h", "A", "​"]


@pytest.fixture(scope="module")
def pieces():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return path, piececodes.PieceTokenizer(path), sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_and_texts_equal_the_library(pieces, odd_texts):
    _, own, library = pieces
    rng = random.Random(5)
    for text in odd_texts + ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(4000)]:
        ids = np.frombuffer(own.encode(text), "<i4")
        assert ids.tolist() == library.encode(text or "")
        assert own.decode(ids) == library.decode(ids.tolist())


def test_any_ids_decode_like_the_library(pieces):
    _, own, library = pieces
    rng = random.Random(6)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259), rng.randrange(3)]) for _ in range(6)]
        assert own.decode(np.array(ids, "<i4")) == library.decode(ids)


def test_a_very_long_word_is_encoded(pieces):
    _, own, library = pieces
    for text in ("ab" * 100_000, " " * 100_000, "漢" * 50_000):
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text)


def test_memory_for_words_is_bounded(pieces, monkeypatch):
    _, own, library = pieces
    monkeypatch.setattr(piececodes, "REMEMBERED_BYTES", 5_000)
    text = " ".join(f"w{i}x" for i in range(3000))
    assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text)
    assert len(own.words) + len(own.rest) < 100


def test_rows_of_every_kind(spark, corpus, nothing, pieces):
    path, _, library = pieces
    rows = {r["doc_id"]: r for r in piececodes.encode_pieces(corpus.union(corpus), "doc_id", "text", path).collect()}
    for doc in corpus.collect():
        assert rows[doc["doc_id"]]["token_ids"] == library.encode(doc["text"] or "")
        assert rows[doc["doc_id"]]["decoded"] == library.decode(library.encode(doc["text"] or ""))
    assert piececodes.encode_pieces(nothing, "doc_id", "text", path).count() == 0
