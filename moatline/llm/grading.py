"""Expected quality grades of documents by ordinal regression on hashed text.

Grades are ordered: 0 is toxic, 1 is junk, 2 is good.  One weight for each
hashed text feature gives a document's score, and ordered thresholds cut the
score into grades (a cumulative-link model)::

    P(grade <= k) = 1 / (1 + exp(score - threshold[k]))

From it follow the expected grade and the probability of the top grade, by
which documents are selected.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.llm.texts import read_table

GRADES = 3
#: Hash buckets of text features.
BUCKETS = 1 << 20
#: Labelled documents from which the model is fitted (those with the lowest id hashes).
SAMPLE_ROWS = 12_000
#: Features that get a weight, for each border between grades: those that tell most about the lower side.
BORDER_FEATURES = 200
#: Probability of the top grade from which a document is selected.
SELECT_FROM = 0.5

#: Runs of letters, and runs of other visible characters, of lower-cased UTF-8 text.
PIECES = re.compile(rb"[a-z\x80-\xff]+|[^\sa-z\x80-\xff]+")
#: Lengths of word beginnings that count as features, besides whole words.
STEMS = (4, 5)
SHOUTED = re.compile(rb"\b[A-Z]{3,}\b")


def features(text: str | None) -> set[bytes]:
    """The distinct features of a text; a null or empty text has none.

    Words, their beginnings, and two marks: many words in capitals, and many
    words that repeat the one before.
    """
    if not text:
        return set()
    raw = text.encode()
    found = set(PIECES.findall(raw.lower()))
    found.update([piece[:n] + b"*" for n in STEMS for piece in found if len(piece) > n])
    if len(SHOUTED.findall(raw)) * 40 > len(raw):
        found.add(b"<shouted>")
    ws = raw.split()
    if sum(map(eq, ws, ws[1:])) > max(4, len(ws) // 8):
        found.add(b"<doubled>")
    return found


def bucket(feature: bytes) -> int:
    return crc32(feature) % BUCKETS


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade <= k)`` for all grades but the last, one row per score."""
        return 1 / (1 + np.exp(np.clip(scores[:, None] - self.thresholds, -60, 60)))


def telling_features(index: np.ndarray, owner: np.ndarray, grades: np.ndarray, count: int) -> np.ndarray:
    """Which buckets tell most about the lower side of a border between grades.

    At each border the grade below it is compared with all grades above.
    """
    chosen = np.zeros(BUCKETS, dtype=bool)
    for border in range(GRADES - 1):
        low, high = (np.bincount(index[side[owner]], minlength=BUCKETS) for side in (grades == border, grades > border))
        n_low, n_high = max(1, (grades == border).sum()), max(1, (grades > border).sum())
        gain = low * np.log((low + 0.5) / n_low / ((high + 0.5) / n_high))
        best = np.argsort(-gain, kind="stable")[:count]
        chosen[best[gain[best] > 0]] = True
    return chosen


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 250, rate: float = 0.1,
        penalty: float = 1e-5) -> OrdinalModel:
    """Maximum-likelihood weights and thresholds by gradient steps (Adam) with an L2 penalty.

    ``rows`` hold each document's distinct buckets.
    """
    index = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    telling = telling_features(index, owner, grades, BORDER_FEATURES)[index]
    index, owner = index[telling], owner[telling]
    used, index = np.unique(index, return_inverse=True)
    cuts = GRADES - 1
    #: Weights, the first threshold, and the logarithms of the gaps between thresholds.
    values = np.r_[np.zeros(len(used)), -2.0, np.zeros(cuts - 1)]
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:len(used)], np.exp(values[len(used) + 1:])
        thresholds = values[len(used)] + np.r_[0, np.cumsum(gaps)]
        scores = np.bincount(owner, weights[index], minlength=len(rows))
        below = OrdinalModel(weights, thresholds).at_most(scores)
        edges = np.c_[np.zeros(len(rows)), below, np.ones(len(rows))]
        n = np.arange(len(rows))
        chance = np.maximum(edges[n, grades + 1] - edges[n, grades], 1e-12)
        slope = edges * (1 - edges)
        pull = (slope[n, grades + 1] - slope[n, grades]) / chance / max(1, len(rows))
        by_cut = np.array([(np.where(grades == k, slope[:, k + 1], 0) - np.where(grades == k + 1, slope[:, k + 1], 0))
                           / chance for k in range(cuts)]).sum(axis=1) / max(1, len(rows))
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        slopes = np.r_[np.bincount(index, pull[owner], minlength=len(used)) + penalty * weights,
                       -by_gap[0], -by_gap[1:] * gaps]
        mean = 0.9 * mean + 0.1 * slopes
        square = 0.99 * square + 0.01 * slopes ** 2
        values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = values[:len(used)]
    return OrdinalModel(weights, values[len(used)] + np.r_[0, np.cumsum(np.exp(values[len(used) + 1:]))])


def hashed(text: Column) -> Column:
    """Each text's distinct feature buckets as packed 32-bit integers."""
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(np.array([*map(bucket, features(t.as_py()))], dtype="<i4")).tobytes() for t in texts],
                        pa.binary())
    return run(text)


def fit_labels(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit the model on ``labels(doc_id, quality, toxic)``; rows with a null in any of them are ignored."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    sample = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .select("doc_id", grade.alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "grade", hashed(F.col("text")).alias("buckets"))
            .toPandas().sort_values(["doc_id", "grade"]))
    return fit([np.frombuffer(b, "<i4") for b in rows["buckets"]], rows["grade"].to_numpy(dtype=np.int64))


def text_score(text: Column, model: OrdinalModel) -> Column:
    """Each text's score under the model."""
    used = np.flatnonzero(model.weights)
    weights = dict(zip(used.tolist(), model.weights[used].tolist()))

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([sum(sorted(weights[b] for b in weights.keys() & map(bucket, features(t.as_py()))))
                         for t in texts], pa.float64())
    return run(text)


def grade_documents(documents: DataFrame, labels: DataFrame, select_from: float = SELECT_FROM) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_probability`` and ``kept`` for every document.

    A null or empty text has no features and gets the grade of a score of 0.
    Without labels all thresholds stay at their start and all texts score 0.
    """
    model = fit_labels(documents, labels)
    score = F.col("_score")
    reach = [1 / (1 + F.exp(F.lit(float(t)) - score)) for t in model.thresholds]  # P(grade > k)
    return (documents.select("doc_id", text_score(F.col("text"), model).alias("_score"))
            .select("doc_id", functools.reduce(Column.__add__, reach).alias("expected_grade"),
                    reach[-1].alias("top_probability"))
            .withColumn("kept", F.col("top_probability") >= select_from))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document with a model fitted on the labelled ones."""
    return grade_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
