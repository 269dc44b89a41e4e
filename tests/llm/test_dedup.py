"""Near duplicates and repeated passages against plain versions that compare everything."""

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from moatline.llm.graph import components
from moatline.llm.repeats import extend, remove_repeats
from moatline.llm.simhash import cut_segments, keep_one_each, near_duplicates, near_links, text_fingerprint

WORD = r"[^\x20\x09-\x0D]+"


def groups_of(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def plain_fingerprint(text):
    ws = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(ws[i:i + 4]) for i in range(max(1, len(ws) - 3))] if ws else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_version(odd_texts):
    assert [text_fingerprint(t) % 2 ** 64 for t in odd_texts] == [plain_fingerprint(t) for t in odd_texts]


def test_near_duplicates_link_all_pairs_within_the_distance(corpus, odd_texts):
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(corpus, "doc_id", "text").collect()}
    prints = [plain_fingerprint(t) for t in odd_texts]
    links = [(i, j) for i, j in combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert got == groups_of(range(len(prints)), links)
    assert got[0] == got[1] == got[2] == 0 and got[4] == got[5]


@pytest.mark.parametrize("count", [100, 10 ** 6, 10 ** 10])
def test_segment_radii_leave_no_gap(count):
    cut = cut_segments(count, 4)
    assert sum(n for _, n, _ in cut) == 64
    assert sum(r + 1 for *_, r in cut) == 5  # exceeding every radius takes more than 4 bits


def test_links_connect_random_fingerprints_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.int64)
    prints = sorted({int(b) ^ sum(1 << int(k) for k in rng.choice(62, n, replace=False)) for b in base for n in (0, 1, 2, 3, 5, 7)})
    df = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    links = [(i, j) for i, j in combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = groups_of(range(len(prints)), links)
    got = {r["node"]: r["component"] for r in components(near_links(df)).collect()}
    assert {n: got.get(n, n) for n in want} == want


def test_components_of_a_chain_a_star_and_no_edges(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 130)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(corpus, nothing):
    kept = keep_one_each(corpus)
    assert kept.columns == corpus.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 3, 4} <= ids and not ids & {1, 2, 5}
    assert keep_one_each(nothing).count() == 0


def test_repeats_match_a_plain_version(corpus, odd_texts, nothing):
    texts = [re.findall(WORD, t or "") for t in odd_texts]
    first = {}
    for i, ws in enumerate(texts):
        for n in range(len(ws) - 12):
            first.setdefault(tuple(ws[n:n + 13]), i)
    want = {}
    for i, ws in enumerate(texts):
        gone = {k for n in range(len(ws) - 12) if first[tuple(ws[n:n + 13])] < i for k in range(n, n + 13)}
        want[i] = (" ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone))
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(corpus).collect()}
    assert got == want
    assert want[5][2] == 70 and 0 < want[7][2] <= 70
    assert remove_repeats(nothing).count() == 0


def test_extension_compares_words_and_not_anchors():
    a, b = "a b c d e f".split(), "a b x d e f g".split()
    rows = [(1, 7, 0, " ".join(a).encode(), [0]), (2, 7, 0, " ".join(b).encode(), [4]), (3, 7, 0, b"z d e f g", [0, 9])]
    # "d e f" is in the first document, "e f g" only in the second; together they are the repeat "d e f g".
    assert list(extend(rows, 3, {})) == [(2, [7], 3, None), (3, [1, 10], 3, None), (3, [2, 11], 3, None)]


def test_a_passage_in_many_documents_is_searched_in_parts(spark):
    shared = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(i, f"own{i} {shared} end{i} more{i}") for i in range(-5, 40)] + [(7, f"own7 {shared} end7 more7")], "doc_id long, text string")
    for part_documents in (3, 1000):
        got = [(r["doc_id"], r["n_removed"]) for r in remove_repeats(df, part_documents=part_documents).collect()]
        assert sorted(got) == sorted([(i, 0 if i == -5 else 30) for i in range(-5, 40)] + [(7, 30)])
