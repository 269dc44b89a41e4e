"""Relational database sink.

Rows are appended with Spark's JDBC writer in batched inserts.  Each task opens
its own connection, so the number of partitions bounds the concurrent
connections; ``max_connections`` caps it to protect the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = 200


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_rows: int = BATCH_ROWS, max_connections: int = 8) -> None:
    """Append ``df`` to ``table`` at ``url`` in inserts of ``batch_rows`` rows."""
    writer = (df.repartition(max_connections).write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", batch_rows).option("isolationLevel", "READ_COMMITTED"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table back through JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
