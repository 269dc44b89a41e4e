"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the greatest row by ``order`` (a list of descending sort columns).

    Written as ``row_number`` over a window partitioned by the key.  The
    window needs the rows of one key together; callers pass keys that are
    fine-grained (a ticker and a statement date), so no key holds a large
    share of the rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def max_by_struct(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key with the values of the row that has the greatest ``order_cols``.

    Uses ``max`` of a struct whose leading fields are the ordering columns, an
    ordinary aggregate with a map-side partial step, so a key that holds a
    large share of all rows (a ticker polled all day) is reduced on each
    partition before the shuffle.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order_cols + value_cols])).alias("_m")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_m")[c].alias(c) for c in order_cols + value_cols])


def consecutive_ids(df: DataFrame, order: list[str], start: Column | int = 0,
                    partitions: int | None = None, name: str = "seq") -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order`` (plus ``start``) without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row's index
    within its partition comes from ``monotonically_increasing_id``.  That
    numbered table is written once to a new folder under the session's shared
    folder and read back, so the per-partition counts and the rows they offset
    come from the same materialised partitions (and a lost executor cannot
    renumber them); the counts, one row per partition, are summed into
    offsets and broadcast back.  ``order`` must be a unique key so the
    numbering is deterministic.
    """
    from moatline.session import run_dir

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    staged = run_dir(spark, "numbered")
    ranged.write.parquet(staged)
    ranged = spark.read.parquet(staged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (start_col + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + 1)
                        .cast("bigint"))
            .drop("_pid", "_local", "_before"))

