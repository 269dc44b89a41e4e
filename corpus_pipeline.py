"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/folder/with/documents.parquet")

Each stage takes ``(spark, docs, data_dir)`` and gets all documents that the
stage before it kept, written as Parquet and read again, so a lost executor
never repeats an earlier stage.  All stages but the last return the columns of
``documents``; the last returns each document's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.llm.decontaminate import drop_leaks
from moatline.llm.qualityrules import keep_good
from moatline.llm.secretscan import redact
from moatline.llm.simhash import keep_one_each
from moatline.llm.texts import read_table, stored
from moatline.llm.wordpieces import encode_ids, tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the length and repetition limits or the learned rules reject."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts."""
    return redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return (encode_ids(docs, "doc_id", "text", tokenizer_path("word_bpe_49k.json"))
            .withColumn("n_tokens", F.size("token_ids")))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` in ``data_dir`` and return the token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
