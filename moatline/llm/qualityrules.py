"""Keeping or rejecting documents by rules learned from labelled text statistics.

Sequential covering: on part of the labelled rows, one conjunction of
thresholds is grown after another, always adding the condition that gains most
information about bad documents.  Each conjunction is then pruned on the rest
of the rows, and kept only if nearly all it rejects there is bad.  The result
is an ordered decision list that reads as plain Spark conditions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.llm.texts import read_table, words

#: Labelled documents from which rules are learned (those with the lowest id hashes).
SAMPLE_ROWS = 20_000
#: Share of bad documents that a rule must reach on rows it was not grown from.
MIN_PRECISION = 0.95
#: Fixed limits: too few words, or over half of the words in repeated three-word runs.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_marks")
#: Statistics that conditions can use, as ratios of the counts.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "dup_lines_per_line": ("n_dup_lines", "n_lines"), "repeated_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"), "upper_per_char": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


def repeated_words(ids: np.ndarray, width: int = 3) -> int:
    """Words inside runs of ``width`` words that occur twice or more."""
    if len(ids) <= width:
        return 0
    runs = ids[:len(ids) - width + 1].astype(np.int64)
    for i in range(1, width):
        runs = np.unique(runs * (int(ids.max()) + 1) + ids[i:len(ids) - width + 1 + i], return_inverse=True)[1]
    covered = np.zeros(len(ids) + 1, dtype=np.int64)
    first = np.flatnonzero(np.bincount(runs)[runs] > 1)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + width, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def count_text(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; all are 0 for a null or empty one."""
    if not text:
        return (0,) * len(COUNTS)
    ws = words(text)
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in ws], dtype=np.int64)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    raw = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    continued = int(raw[0x80:0xC0].sum())  # bytes after the first of a character
    space = int(raw[9:14].sum() + raw[32])
    return (len(ws), int(raw.sum()) - continued - space, int(raw[list(b"#*$%&|<>")].sum()), len(lines) - len(set(lines)),
            repeated_words(ids), len(lines), len(number), int(raw[65:91].sum()), int(raw[list(b"!?;:=@~^")].sum()))


def text_counts(text: Column) -> Column:
    """Struct column of the ``COUNTS`` of a text column."""
    kind = pa.struct([(name, pa.int64()) for name in COUNTS])

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def run(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(kind))
    return run(text)


def ratio(counts: Column, name: str) -> Column:
    """A statistic of ``RATIOS`` as a Spark expression; 0 where nothing is counted."""
    part, whole = RATIOS[name]
    return F.when(counts[whole] > 0, counts[part] / counts[whole]).otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def expression(self, counts: Column) -> Column:
        value = ratio(counts, self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: dict[str, np.ndarray], count: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(count, dtype=bool), *(c.holds(rows) for c in rule)])


def grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the greatest information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < 4 and (inside & ~bad).any() and (inside & bad).any():
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        best = (0.0, None)
        for name, values in rows.items():
            for threshold in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, 33))):
                for above in (True, False):
                    # Step just past the bad value, so that it is covered itself.
                    condition = Condition(name, above, float(np.nextafter(threshold, -np.inf) if above else threshold))
                    now = inside & condition.holds(rows)
                    p, n = (now & bad).sum(), (now & ~bad).sum()
                    gain = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))) if p else 0.0
                    if gain > best[0]:
                        best = (gain, condition)
        if best[1] is None:
            break
        condition = widen(best[1], rows, inside & ~bad)
        rule, inside = (*rule, condition), inside & condition.holds(rows)
    return rule


def widen(condition: Condition, rows: dict[str, np.ndarray], good: np.ndarray) -> Condition:
    """Move the threshold halfway to the nearest good row that the condition leaves out."""
    outside = rows[condition.statistic][good & ~condition.holds(rows)]
    if not len(outside):
        return condition
    nearest = outside.max() if condition.above else outside.min()
    return Condition(condition.statistic, condition.above, float((condition.threshold + nearest) / 2))


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = MIN_PRECISION) -> list[Rule]:
    """The decision list that rejects bad rows; every third row is held out for pruning."""
    held = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    while (left & bad & ~held).sum() >= 5:
        part = left & ~held
        rule = grow({k: v[part] for k, v in rows.items()}, bad[part])
        check = left & held

        def worth(r: Rule) -> float:
            hit = covered(r, rows, len(bad)) & check
            p, n = (hit & bad).sum(), (hit & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        hit = covered(rule, rows, len(bad))
        if not rule or worth(rule) < 2 * min_precision - 1:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rejects(rules: list[Rule], counts: Column) -> Column:
    """The decision list as an ordered conditional expression: true where a rule rejects."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        hit = F.lit(True)
        for condition in rule:
            hit = hit & condition.expression(counts)
        verdict = F.when(hit, F.lit(True)).otherwise(verdict)
    return verdict


def rules_from_labels(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from ``labels(doc_id, quality)``; quality 0 is bad, null is ignored.

    Without labels of both kinds there are no rules.
    """
    sample = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    counted = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
               .select("doc_id", "quality", text_counts(F.col("text")).alias("c")))
    rows = (counted.select("doc_id", "quality", *[ratio(F.col("c"), n).alias(n) for n in RATIOS])
            .toPandas().sort_values(["doc_id", "quality"]))
    order = np.random.default_rng(0).permutation(len(rows))
    rows = rows.iloc[order]
    return learn_rules({n: rows[n].to_numpy(dtype=float) for n in RATIOS}, rows["quality"].to_numpy() == 0)


def base_fails(counts: Column) -> Column:
    """The fixed limits on length and repetition."""
    return ((counts["n_words"] < MIN_WORDS)
            | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]))


def judge_documents(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every document.

    Null and empty texts have no words and fail; an empty table gives no rows.
    """
    rules = rules_from_labels(documents, labels, sample_rows)
    c = F.col("_counts")
    return (documents.select("doc_id", text_counts(F.col("text")).alias("_counts"))
            .select("doc_id", *[c[n].alias(n) for n in COUNTS[:5]], base_fails(c).alias("base_failed"),
                    (~base_fails(c) & ~rejects(rules, c)).alias("kept"), *[c[n].alias(n) for n in COUNTS[5:]]))


def keep_good(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that pass, with all their columns."""
    rules = rules_from_labels(documents, labels, sample_rows)
    c = F.col("_text_counts")
    return (documents.withColumn("_text_counts", text_counts(F.col("text")))
            .where(~base_fails(c) & ~rejects(rules, c)).drop("_text_counts"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the labelled ones."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
