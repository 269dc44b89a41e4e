"""Tables of jobs in Spark's catalog: replaced tables behind views, and idempotent appends.

Parquet has no transactions, so a replaced table is never overwritten in
place.  A job writes the new rows to a folder of their own, checks them, and
then points the table's view at that folder.  Readers see the old rows until
then, and a job that fails leaves them as they were.  A job that replaces
several tables publishes them after the last one is written.

Append-only tables (bronze, raw archive, run log) are partitioned by fetch
date.  :meth:`Catalog.append_new` appends only rows whose key is not stored
yet, so a rerun, a retried task or a replayed stream batch adds nothing twice.
"""

from __future__ import annotations

from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from moatline.operators.checks import reconcile_load


class Catalog:
    """The tables of one warehouse: files under ``root``, names in Spark's catalog.

    Table ``silver/fundamentals`` is ``<prefix>silver.fundamentals`` in SQL.
    Without a ``prefix``, a digest of ``root`` keeps apart the warehouses that
    share a catalog.  Names of replaced tables last as long as the catalog:
    across sessions with a persistent one, else until the session ends.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = f"w{crc32(self.root.encode()):08x}_" if prefix is None else prefix

    def name(self, table: str) -> str:
        """The SQL name of a table."""
        layer, _, rest = table.partition("/")
        return f"{self.prefix}{layer}.{rest.replace('/', '_').replace('-', '_')}"

    def _location(self, table: str) -> str | None:
        """The folder of a declared table; None for a view or an unknown name."""
        if not self.spark.catalog.tableExists(self.name(table)):
            return None
        about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").collect()}
        return None if about.get("Type") == "VIEW" else about["Location"]

    # -- replaced tables --------------------------------------------------------------

    def stage(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
        """Write the rows of a new, unpublished version of ``table`` and return their folder."""
        path = f"{self.root}/{table}/version-{uuid4().hex}"
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, versions: dict[str, str]) -> None:
        """Point the names of tables at their staged folders; only names change, no rows are moved."""
        for table, path in versions.items():
            name = self.name(table)
            if self._location(table):  # a declared table keeps its columns and moves to the new folder
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
            else:
                self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.partition('.')[0]}")
                self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")

    def full_refresh(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                     expected_rows: int | None = None) -> DataFrame:
        """Stage, reconcile the stored row count, then publish one table."""
        path = self.stage(df, table, partition_by)
        stored = self.spark.read.parquet(path)
        if expected_rows is not None:
            reconcile_load(stored, expected_rows, table)
        self.publish({table: path})
        return stored

    def exists(self, table: str) -> bool:
        return self._is_view(table) or self._stored(table) is not None

    def read(self, table: str, schema=None) -> DataFrame:
        """The current rows of a replaced table, or of an append table.

        With ``schema``, an append table that has no rows yet reads as empty.
        """
        if self._is_view(table):
            return self.spark.table(self.name(table))
        stored = self._stored(table)
        if stored is None and schema is not None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.folder(table)) if stored is None else stored

    def _is_view(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table)) and self._location(table) is None

    # -- append tables ----------------------------------------------------------------

    def folder(self, table: str) -> str:
        """Where the rows of an append table lie."""
        return self._location(table) or f"{self.root}/{table}"

    def _stored(self, table: str) -> DataFrame | None:
        """The rows of an append table; None before the first append.  No job runs."""
        try:
            return self.spark.read.parquet(self.folder(table))
        except AnalysisException:
            return None

    def recover(self, table: str) -> None:
        """Tell the catalog about the partitions that appends added to a declared table."""
        if self._location(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
            self.spark.catalog.refreshTable(self.name(table))

    def touched_partitions(self, stored: DataFrame, new: DataFrame, partition_by: list[str]) -> DataFrame:
        """``stored`` between the least and greatest partition value of ``new``.

        The two values are constants of the scan's partition filter, so only
        the folders between them are read.
        """
        for col in partition_by:
            low, high = new.agg(F.min(col), F.max(col)).first()
            stored = stored.filter(F.col(col).between(F.lit(low), F.lit(high)))
        return stored

    def append_new(self, df: DataFrame, table: str, key: list[str], partition_by: list[str]) -> None:
        """Append rows of ``df`` whose ``key`` is not stored yet.

        The stored table is filtered to the partitions the new rows touch
        before the anti-join, so a daily batch reads a few folders, not the
        whole history.
        """
        fresh, stored = df, self._stored(table)
        if stored is not None:
            stored = self.touched_partitions(stored, df, partition_by)
            fresh = df.join(stored.select(*partition_by, *key).distinct(), [*partition_by, *key], "left_anti")
        # Rebalance on the partition columns so each date is written by few
        # tasks (few files), while adaptive execution splits a very large date.
        fresh = fresh.select(*df.columns).hint("rebalance", *partition_by)
        fresh.write.mode("append").partitionBy(*partition_by).parquet(self.folder(table))
