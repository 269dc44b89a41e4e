"""Tokens, token files, shards and surrogates: exact round trips and laws."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moatline.llm import sharding, surrogates, tokenfiles, wordpieces
from moatline.session import run_dir

ODD = ["The  quick ΣΑΣ brownıİ's <|endoftext|>x", "don't we'll 'sfoo ½ ١٢", "x y z \x1c ́é", "🙂🙂 👨‍👩‍👧", "hahahahahaha aaaaaaaaa", "a  b   c \n\n  d\n"]


def path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return wordpieces.tokenizer_path(name)


def test_trie_encoding_equals_the_library(odd_texts):
    own, library = wordpieces.WordTokenizer(path("word_bpe_49k.json")), Tokenizer.from_file(path("word_bpe_49k.json"))
    texts = odd_texts + ODD
    for text, coded in zip(texts, own.encode(texts)):
        ids = np.frombuffer(coded, "<i4")
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_byte_encoding_equals_the_library(odd_texts):
    own = tokenfiles.ByteTokenizer(path("byte_bpe_50k.json"))
    for text in odd_texts + ODD:
        assert own.encode(text).tolist() == own.exact.encode(text or "", add_special_tokens=False).ids


def test_very_long_white_space_is_encoded():
    own = tokenfiles.ByteTokenizer(path("byte_bpe_50k.json"))
    for text in ("a" + " " * 1_200_000 + "word", "\n" * 1_200_000 + "word"):
        assert own.encode(text).tolist() == own.exact.encode(text, add_special_tokens=False).ids


def test_packed_ids_of_every_length_come_back():
    documents = [np.array(d, dtype="<u4") for d in ([], [5, 5, 5, 7], [70000, 3], range(300), range(65000, 66000))]
    keys, counts, ids = tokenfiles.unpack(tokenfiles.pack([3, 4, 9, 10, 11], documents))
    assert keys.tolist() == [3, 4, 9, 10, 11] and counts.tolist() == [len(d) for d in documents]
    assert ids.tolist() == np.concatenate(documents).tolist()


def test_token_files_return_all_documents_in_order(spark, corpus, nothing):
    folder, tokenizer = run_dir(spark, "test-tokens"), path("byte_bpe_50k.json")
    tokenfiles.write_token_files(corpus, "doc_id", "text", tokenizer, folder, file_tokens=500)
    rows = tokenfiles.read_token_files(spark, folder, "ids array<int>", lambda ids: (ids.tolist(),)).orderBy("file_id", "first").collect()
    library = Tokenizer.from_file(tokenizer)
    texts = {r["doc_id"]: r["text"] for r in corpus.collect()}
    assert [r["doc_id"] for r in rows] == sorted(texts)
    assert all(r["ids"] == library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0] for r in rows)


def test_documents_without_an_id_stand_first_in_token_files(spark):
    folder, tokenizer = run_dir(spark, "test-tokens"), path("byte_bpe_50k.json")
    texts = [(None if i % 2 else i - 20, f"text number {i % 30}") for i in range(80)]
    documents = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    tokenfiles.write_token_files(documents, "doc_id", "text", tokenizer, folder, file_tokens=12)
    rows = tokenfiles.read_token_files(spark, folder, "ids array<int>", lambda ids: (ids.tolist(),)).orderBy("file_id", "first").collect()
    wanted = documents.orderBy("doc_id", F.xxhash64("text")).collect()
    library = Tokenizer.from_file(tokenizer)
    assert [(r["doc_id"], r["ids"]) for r in rows] == [
        (r["doc_id"], library.encode(r["text"] or "", add_special_tokens=False).ids + [0]) for r in wanted]
    assert len({r["file_id"] for r in rows if r["doc_id"] is None}) > 2


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20000).withColumnRenamed("id", "doc_id").withColumn("text", F.lit("é"))
    rows = sharding.shard_documents(keys).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {16} and 0.8 < len(moved) / (20000 / 17) < 1.2
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in rows.groupby("shard"))
    assert rows["shard"].value_counts().between(1000, 1500).all() and set(rows["size"]) == {3}


def test_a_changed_weight_moves_rows_only_into_its_subtree(spark):
    tree = {"a": {"r": {0: 1.0, 1: 1.0}}, "b": {"r": {2: 1.0}, "s": {3: 2.0, 4: 0.0}}}
    more = {**tree, "b": {"r": {2: 1.0}, "s": {3: 4.0, 4: 0.0}}}
    keys = spark.range(8000)
    old, new = (sharding.assign_shards(keys, "id", t).toPandas().set_index("id") for t in (tree, more))
    moved = old[old["shard"] != new["shard"]].index
    assert len(moved) and set(new.loc[moved, "region"]) == {"b"} and 4 not in set(new["shard"])
    assert (old[old["region"] == "b"].index.isin(new[new["region"] == "b"].index)).all()


def test_odd_documents_have_a_shard(corpus, nothing):
    assert sharding.shard_documents(corpus).count() == corpus.count()
    assert sharding.shard_documents(nothing).count() == 0


def test_surrogates_keep_type_format_and_identity(spark, nothing):
    # Made-up people and numbers.
    texts = ["Call +1 (988) 555-2485 or +1 988 555 2485. Mr. John Smith, Frau Müller, г-жа Иванова", "a.b-C9@mail2.example.com, 10.0.0.1",
             "card 4111 1111 1111 1111", None, "", "no data 12, 3.5", "again a.b-C9@mail2.example.com"]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    first, second, card, null, empty, plain, again = (r["text"] for r in rows)
    one, two = first[5:22], first[26:41]
    assert one.startswith("+1 (") and "".join(filter(str.isdigit, one)) == "".join(filter(str.isdigit, two)) != "19885552485"
    assert "Mr. " in first and "Frau " in first and "г-жа " in first and not any(n in first for n in ("Smith", "Müller", "Иванова"))
    assert first.split("г-жа ")[1][0] in "АБВГДЗКЛМНРС"
    assert second.split(",")[0] == again.removeprefix("again ") != "a.b-C9@mail2.example.com"
    digits = [int(d) for d in card if d.isdigit()][::-1]
    assert len(digits) == 16 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert null is None and empty == "" and plain == texts[5]
    assert surrogates.replace_personal_data(nothing, "key").count() == 0


def test_one_person_keeps_one_name(spark):
    # Made-up people.
    texts = ["Mr. John Smith came. Mr Smith sat, John Smith spoke, and Smith's hat fell. Smithson stayed.",
             "Mr. Smith and Mr John Smith", "Mr. Peter Smith", "no Smith here"]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    first, surname = rows[0]["text"].split()[1:3]
    assert rows[0]["text"] == texts[0].replace("Smithson", "-").replace("John", first).replace("Smith", surname).replace("-", "Smithson", 1)
    assert rows[1]["text"] == f"Mr. {surname} and Mr {first} {surname}" and {first, surname}.isdisjoint({"John", "Smith"})
    assert rows[2]["text"].split()[2] == surname and rows[2]["text"].split()[1] not in (first, "Peter")
    assert [r["n_replaced"] for r in rows] == [4, 2, 1, 0] and rows[3]["text"] == texts[3]


def test_clashing_surrogates_are_drawn_again(spark):
    # More names than a first draw can tell apart.
    names = [f"Mr {a}{b}{c}" for a in "BCDFGHKLMNPRST" for b in "aeiou" for c in ("ck", "ld", "nn", "rt", "ss", "tz")]
    rows = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(names)), "doc_id long, text string"), "key").collect()
    assert len({r["text"] for r in rows}) == len(names) and not {r["text"] for r in rows} & set(names)


def test_a_host_of_very_many_parts_is_replaced(spark):
    # A made-up address.
    text = "write to x@a" + ".a" * 300_000 + " today"
    row = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    assert row["n_replaced"] == 1 and row["text"].endswith(" today") and "x@a.a" not in row["text"]


def test_remembered_words_are_bounded(odd_texts, monkeypatch):
    own, library = wordpieces.WordTokenizer(path("word_bpe_49k.json")), Tokenizer.from_file(path("word_bpe_49k.json"))
    monkeypatch.setattr(wordpieces, "REMEMBERED_BYTES", 5_000)
    for text in [*odd_texts, *(" ".join(f"w{i}x{k}" for i in range(20)) for k in range(20))]:
        ids = np.frombuffer(own.encode([text])[0], "<i4")
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert all(len(c) <= wordpieces.REMEMBERED_CHUNK for c in own.chunks)
    assert len(own.chunks) < 100
