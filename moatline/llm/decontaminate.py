"""Finding documents that hold benchmark items, with a BM25 index and block-max WAND.

The benchmark becomes an inverted index: each word lists the items that hold
it with their BM25 weights, as shares of the score that the item itself would
reach.  Every passage of every document is a query.  Passages overlap so far
that each item fits into one whole.  Items are numbered in blocks, and the index knows each
word's highest weight in each block.  A block whose highest weights for a
passage's words stay below the threshold is skipped; in the others, WAND walks
the words' lists in item order and passes over items that cannot reach the
threshold.  So every item above it is found.  A match counts when word runs of both the item's question and its answer occur
in the passage.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.llm.texts import explode_texts, read_table, stored

#: Share of an item's own score from which a passage is taken for a candidate.
MIN_SCORE = 0.6
#: Share of the word runs of question and answer that a passage must hold, and the length of these runs.
MIN_OVERLAP, RUN_WORDS = 0.6, 3
#: BM25 parameters.
K1, B = 1.2, 0.75
#: Items in an index (a larger benchmark is searched in several), and blocks of items in it.
INDEX_ITEMS, BLOCKS = 5_000, 64
#: ASCII characters that are not letters or digits part words.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(PLAIN).split() if text else []


def question_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's question and of its answer.

    The answer follows the last question mark, else it is the last sentence,
    else the last third of the words.
    """
    head, mark, tail = text.rpartition("?")
    if not mark or not plain_words(tail):
        parts = re.split(r"(?<=[.!?])\s+", text.strip())
        head, tail = " ".join(parts[:-1]), parts[-1]
    question, answer = plain_words(head), plain_words(tail)
    if not question or not answer:
        both = question + answer
        cut = max(1, len(both) - len(both) // 3)
        question, answer = both[:cut], both[cut:]
    return question, answer


def runs(ws: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(ws[i:] for i in range(size))))


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the part's word runs that the passage holds; 1 for an empty part."""
    wanted = runs(part, min(RUN_WORDS, len(part))) if part else set()
    return len(wanted & runs(passage, min(RUN_WORDS, len(part)))) / len(wanted) if wanted else 1.0


class Index:
    """The inverted index of ``items [(item_id, text)]``; ``idf`` gives the rarity of each word."""

    def __init__(self, items: list[tuple[int, str]], idf: dict[bytes, float], mean_words: float):
        self.ids = [i for i, _ in items]
        self.parts = [question_answer(t) for _, t in items]
        lists: dict[bytes, list[tuple[int, float]]] = {}
        longest = 1
        for number, (_, text) in enumerate(items):
            ws = plain_words(text)
            longest = max(longest, len(ws))
            counts = {w: ws.count(w) for w in dict.fromkeys(ws)}
            weight = {w: idf[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ws) / mean_words)) for w, n in counts.items()}
            whole = sum(weight.values())
            for w, value in weight.items():
                lists.setdefault(w, []).append((number, value / whole))
        self.terms = {w: i for i, w in enumerate(lists)}
        self.block_items = -(-len(items) // BLOCKS)
        #: The highest weight of each word in each block of items, and the word's entries there.
        self.tops = np.zeros((len(lists), -(-len(items) // self.block_items)), dtype=np.float32)
        self.entries: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for term, found in enumerate(lists.values()):
            for number, value in found:
                block = number // self.block_items
                self.entries.setdefault((term, block), []).append((number, value))
                self.tops[term, block] = max(self.tops[term, block], value)
        #: A passage has twice this many words, and the next one starts this many words later.
        self.step = max(16, longest)

    def search(self, terms: list[int], block: int, threshold: float) -> list[tuple[int, float]]:
        """All items of a block whose weights for ``terms`` add up to ``threshold`` or more (WAND)."""
        found = []
        lists = [(self.entries[t, block], float(self.tops[t, block])) for t in terms if (t, block) in self.entries]
        places = [0] * len(lists)
        while True:
            order = sorted((entries[places[i]][0], i) for i, (entries, _) in enumerate(lists) if places[i] < len(entries))
            bounds = accumulate(lists[i][1] for _, i in order)
            pivot = next((item for (item, _), bound in zip(order, bounds) if bound >= threshold - 1e-4), None)
            if pivot is None:
                return found
            score = 0.0
            for item, i in order:
                entries = lists[i][0]
                while places[i] < len(entries) and entries[places[i]][0] < pivot:
                    places[i] += 1
                if places[i] < len(entries) and entries[places[i]][0] == pivot:
                    score += entries[places[i]][1]
                    places[i] += 1
            if score >= threshold:
                found.append((pivot, score))

    def matches(self, texts: list[str | None]) -> tuple[list[int], dict[str, list]]:
        """Verified matches in whole texts: the text's number, and the item with its best figures."""
        rows, out = [], {"item_id": [], "score": [], "question_overlap": [], "answer_overlap": []}
        get = self.terms.get
        for row, text in enumerate(texts):
            ws = plain_words(text)
            ids = np.array([get(w, -1) for w in ws], dtype=np.int64)
            at = np.flatnonzero(ids >= 0)
            if not len(at):
                continue
            # Each word belongs to the passage that starts in its step, and to the one before.
            width = len(self.terms)
            keys = np.unique(np.concatenate([at // self.step, np.maximum(at // self.step - 1, 0)]) * width
                             + np.concatenate([ids[at], ids[at]]))
            passage, term = keys // width, keys % width
            starts = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
            reach = np.add.reduceat(self.tops[term], starts)
            best: dict[int, tuple[float, float, float]] = {}
            for n, block in np.argwhere(reach >= MIN_SCORE - 1e-4).tolist():
                p = int(passage[starts[n]])
                own = term[starts[n]:np.searchsorted(passage, p, "right")].tolist()
                for item, score in self.search(own, block, MIN_SCORE):
                    words = ws[p * self.step:(p + 2) * self.step]
                    shares = [overlap(part, words) for part in self.parts[item]]
                    if min(shares) >= MIN_OVERLAP:
                        best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, *shares))
            for item, figures in sorted(best.items()):
                rows.append(row)
                for name, value in zip(out, (self.ids[item], *figures)):
                    out[name].append(value)
        return rows, out


def benchmark_indexes(benchmark: DataFrame, index_items: int = INDEX_ITEMS):
    """Indexes over all of ``benchmark(item_id, text)``, each of a bounded number of items.

    Word statistics cover the whole benchmark.  Items without words or id are left out.
    """
    def distinct_terms(texts):
        found = [sorted(set(plain_words(t))) for t in texts]
        return [i for i, ws in enumerate(found) for _ in ws], {
            "term": [w for ws in found for w in ws], "n_words": [len(plain_words(t)) for t, ws in zip(texts, found) for _ in ws]}

    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    terms = stored(explode_texts(items, ["item_id"], "text", "term binary, n_words long", lambda: distinct_terms), "benchmark-terms")
    total, mean_words = terms.select("item_id", "n_words").distinct().agg(F.count(F.lit(1)), F.avg("n_words")).first()
    if not total:
        return
    blocks = -(-total // index_items)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    rarity = terms.groupBy("term").agg(F.ln(1 + (total - F.count(F.lit(1)) + 0.5) / (F.count(F.lit(1)) + 0.5)).alias("idf"))
    for number in range(blocks):
        own = terms.where(block == number).select("term").distinct()
        idf = {bytes(t): v for t, v in rarity.join(own, "term").collect()}
        texts = sorted((i, t) for i, t in items.where(block == number).collect() if plain_words(t))
        if texts:
            yield Index(texts, idf, mean_words)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds; clean documents give none.

    Columns: ``doc_id``, ``item_id``, ``score`` (share of the item's own BM25
    score), ``question_overlap`` and ``answer_overlap``.
    """
    schema = "item_id long, score double, question_overlap double, answer_overlap double"
    found = None
    for index in benchmark_indexes(benchmark):
        part = explode_texts(documents, ["doc_id"], "text", schema, lambda index=index: index.matches)
        found = part if found is None else found.unionAll(part)
    if found is None:
        return documents.sparkSession.createDataFrame([], f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {schema}")
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    A document without an id is told apart by its text.
    """
    # Structs are equal when their fields are, nulls included.
    key = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.md5("text")).alias("digest"))
    leaks = find_leaks(documents.select(key.alias("doc_id"), "text"), benchmark)
    leaks = stored(leaks.select(F.col("doc_id").alias("_leak")).distinct(), "leaks")
    return documents.join(leaks, key == F.col("_leak"), "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
