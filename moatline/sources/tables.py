"""Reading the input tables.

Inputs are Parquet tables, one folder or file per table under a data folder.
Only the columns a plan uses are read: Catalyst prunes the scan and pushes
filters into it, so callers simply select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

INPUT_TABLES = (
    "listing_pages", "ticker_lists", "api_responses", "profiles", "income_statements",
    "balance_sheets", "cashflow_statements", "ratios_ttm", "daily_prices",
)

STATEMENT_TABLES = ("income_statements", "balance_sheets", "cashflow_statements")
LANDED_TABLES = ("profiles",) + STATEMENT_TABLES + ("ratios_ttm",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``name.parquet`` or ``name`` in any store that Spark reads."""
    base = f"{data_dir.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{base}.parquet")
    except AnalysisException:
        return spark.read.parquet(base)


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).profiles``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
