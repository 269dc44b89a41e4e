"""Phrases against plain counting of every run of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moatline.llm import collocations


def plain_phrases(rows, longest, least):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    found = []
    for (lang, *words), a in frequent.items():
        inside = any(lang == p[0] and b == a and len(p) > len(words) + 1
                     and any(list(p[i:i + len(words)]) == words for i in range(1, len(p) - len(words) + 1)) for p, b in frequent.items())
        if not inside:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            found.append((lang, " ".join(words), a, *cuts[k], totals[lang], score))
    return sorted(found)


def mined(spark, rows, **limits):
    df = spark.createDataFrame(rows, "lang string, text string").withColumns({"block": F.lit(1), "number": F.lit("x"), "a": F.lit(0)})
    return sorted(map(tuple, collocations.mine_phrases(df, "text", "lang", **limits).collect()))


def test_equals_plain_counting(spark):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "É", "é", "a.b", "x,", "\ty", "", "end.\n", "漢"]
    rows = [(rng.choice(["en", "en", "fr", None]), " ".join(rng.choices(words, weights=range(14, 0, -1), k=rng.randrange(60)))) for _ in range(60)]
    rows += [("en", "New York City hall is open")] * 6 + [("en", None), (None, ""), ("one", "alone")]
    assert mined(spark, rows, least=5) == plain_phrases(rows, 5, 5)
    assert mined(spark, rows, longest=3, least=9) == plain_phrases(rows, 3, 9)


def test_no_phrases(spark):
    assert mined(spark, []) == [] and mined(spark, [("en", "too few words")]) == []


def test_dense_and_thin_tiles_count_alike(monkeypatch):
    rng = np.random.default_rng(1)
    numbers = np.where(rng.random(300_000) < 0.9, rng.zipf(1.3, 300_000) % 700, rng.integers(0, 2 ** 31 - 1, 300_000)).astype("<i4")
    pairs = [(a, b) for a, b in zip(numbers.tolist(), numbers[1:].tolist()) if a and b]
    found = Counter()
    monkeypatch.setattr(collocations, "WINDOW", 170_000)
    for window in collocations.windows(numbers):
        found.update(dict(zip(*(a.tolist() for a in collocations.count_pairs(window)))))
    assert found == {a << 32 | b: n for (a, b), n in Counter(pairs).items()}


def test_counted_pairs_are_small_and_whole(spark):
    rng = np.random.default_rng(2)
    numbers = (rng.zipf(1.3, 400_000) % 20_000).astype("<i4")
    blocks = spark.createDataFrame([(b, collocations.packed(part)) for b, part in enumerate(np.split(numbers, 2))], "block long, numbers binary")
    rows = collocations.pair_counts(blocks, 8).collect()
    found = Counter()
    for row in rows:
        steps, counts = collocations.unpacked(row["keys"], "<i8").reshape(2, -1).tolist()
        found.update({(row["block"], key): n for key, n in zip(np.cumsum(steps).tolist(), counts)})
    assert found == Counter((b, x << 32 | y) for b, part in enumerate(np.split(numbers, 2))
                            for x, y in zip(part[:-1].tolist(), part[1:].tolist()) if x and y)
    assert sum(len(row["keys"]) for row in rows) < 6 * len(found)


def test_long_texts_are_split_between_words(monkeypatch):
    text = "Some words, and more\tof them.\nEnd " * 30
    whole = [w for part in collocations.split_words(text) for w in part if w]
    monkeypatch.setattr(collocations, "SPLIT_BYTES", 7)
    assert [w for part in collocations.split_words(text) for w in part if w] == whole


@pytest.mark.parametrize("a, n, left, right", [(9 * 10 ** 14, 10 ** 15, 9 * 10 ** 14, 10 ** 15 - 7), (100, 10 ** 15, 100, 101)])
def test_scores_are_exact_beyond_64_bits(spark, a, n, left, right):
    df = spark.createDataFrame([(a, n, [left, a], [right, a])], "a long, n long, starts array<long>, ends array<long>")
    assert df.select(collocations.weakest_cut(2)["score"]).first()[0] == 1000 * a * n // (left * right)


def test_ranks_follow_score_count_and_text(spark):
    rows = [("en", p, a, 1, 1, 9, s) for p, a, s in [("b", 5, 7), ("a", 5, 7), ("é", 5, 7), ("c", 6, 7), ("d", 1, 9), ("e", 1, 1)]]
    top = collocations.top_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long"), 5)
    assert [r["phrase"] for r in top.orderBy("rank").collect()] == ["d", "c", "a", "b", "é"]
