"""The warehouse: three layers, the declared bronze tables, and loading landed history into them.

Each bronze table is declared once, as the columns, types, text lengths and
required values that its rows must have.  The declaration creates the table
in Spark's catalog, and :func:`load_declared` checks rows against it, since
Parquet tables enforce neither required values nor keys.

A reset gives each table a new folder under the warehouse root.  The folders
of dropped tables stay on disk until their owner removes them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moatline.operators.checks import conform_schema, reconcile_load
from moatline.session import run_dir
from moatline.sources.tables import Tables

LAYERS = ("bronze", "silver", "gold")

#: Which response and which element of it a fetched row came from; null for rows loaded from older history.
_ORIGIN = "response_id bigint, pos int"
_FETCHED = "load_ts timestamp_ntz not null, fmp_fetch_date date not null"
_STATEMENT = f"{_ORIGIN}, ticker varchar(20) not null, statement_date date, fiscal_year varchar(20), period varchar(20)"

#: Bronze table columns and, for tables that grow by date, the partition column.
BRONZE_TABLES = {
    "sp500_tickers": ("ticker varchar(20) not null, company_name varchar(255), source varchar(100) not null, "
                      "load_date date not null, load_ts timestamp_ntz not null", None),
    "profile": (f"{_ORIGIN}, ticker varchar(20) not null, company_name varchar(255), sector varchar(255), industry varchar(255), "
                "current_price decimal(18,4), market_cap bigint, beta decimal(18,6), country varchar(100), "
                "currency varchar(50), website varchar(500), ceo varchar(255), ipo_date date, is_etf boolean, "
                f"is_actively_trading boolean, {_FETCHED}", "fmp_fetch_date"),
    "income_statement": (f"{_STATEMENT}, revenue bigint, gross_profit bigint, operating_income bigint, net_income bigint, "
                         "eps decimal(18,6), weighted_avg_shares_diluted bigint, reported_currency varchar(20), "
                         f"{_FETCHED}", "fmp_fetch_date"),
    "balance_sheet": (f"{_STATEMENT}, cash_and_short_term_investments bigint, total_assets bigint, total_debt bigint, "
                      f"net_debt bigint, total_equity bigint, reported_currency varchar(20), {_FETCHED}", "fmp_fetch_date"),
    "cashflow": (f"{_STATEMENT}, operating_cash_flow bigint, capital_expenditure bigint, free_cash_flow bigint, "
                 f"net_income bigint, reported_currency varchar(20), {_FETCHED}", "fmp_fetch_date"),
    "ratios_ttm": (f"{_ORIGIN}, ticker varchar(20) not null, pe_ratio decimal(18,6), pb_ratio decimal(18,6), "
                   "ps_ratio decimal(18,6), current_ratio decimal(18,6), debt_to_equity decimal(18,6), "
                   "gross_margin decimal(18,6), operating_margin decimal(18,6), net_margin decimal(18,6), "
                   f"roe decimal(18,6), roa decimal(18,6), {_FETCHED}", "fmp_fetch_date"),
    "api_run_log": ("log_id bigint not null, run_ts timestamp_ntz not null, ticker string, "
                    "endpoint_name string not null, request_url varchar(1000), http_status_code int, "
                    "success_flag boolean not null, error_message varchar(2000), response_id bigint, run_date date", "run_date"),
}

#: Landed history and the bronze table that holds it.
HISTORY = {"profile": "profiles", "income_statement": "income_statements", "balance_sheet": "balance_sheets",
           "cashflow": "cashflow_statements", "ratios_ttm": "ratios_ttm"}


def provision_tables(spark: SparkSession, root: str, mode: str = "ensure", prefix: str = "") -> list[str]:
    """Create missing schemas (``<prefix>bronze`` etc.) and bronze tables; return the table names.

    ``mode`` is ``ensure`` (create only what is missing) or ``reset`` (drop
    and recreate every bronze table, empty).
    """
    if mode not in ("ensure", "reset"):
        raise ValueError("mode must be 'ensure' or 'reset'")
    root = root.rstrip("/")
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION '{root}/{layer}'")
    names = []
    for table, (columns, partition) in BRONZE_TABLES.items():
        name = f"{prefix}bronze.{table}"
        if mode == "reset":
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(f"DROP TABLE IF EXISTS {prefix}bronze.quarantine_{table}")
        folder = f"{table}-{uuid4().hex[:12]}" if mode == "reset" else table
        parts = f" PARTITIONED BY ({partition})" if partition else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{parts} LOCATION '{root}/bronze/{folder}'")
        names.append(name)
    return names


def load_declared(rows: DataFrame, table: str, root: str, prefix: str = "", key: list[str] | None = None) -> DataFrame:
    """Append ``rows`` to a declared bronze table and return one row that tells what was loaded.

    Rows that break the declaration go to ``bronze.quarantine_<table>`` with
    their broken columns.  The job fails when the table has not grown by
    exactly the accepted rows.
    """
    spark, name = rows.sparkSession, f"{prefix}bronze.{table}"
    columns, partition = BRONZE_TABLES[table]
    checked = conform_schema(rows, StructType.fromDDL(columns), key)
    good = F.size("broken_columns") == 0
    source_rows, accepted = checked.agg(F.count(F.lit(1)), F.count_if(good)).first()
    before = spark.table(name).count()
    loaded = checked.filter(good).select(*spark.table(name).columns)
    if partition:
        loaded = loaded.hint("rebalance", partition)  # few files a date; a very large date is split
    loaded.write.insertInto(name)
    reconcile_load(spark.table(name), before + accepted, name)
    if accepted < source_rows:
        quarantine = f"{prefix}bronze.quarantine_{table}"
        location = f"{root.rstrip('/')}/bronze/quarantine_{table}-{uuid4().hex[:12]}"
        writer = checked.filter(~good).write.mode("append")
        (writer if spark.catalog.tableExists(quarantine) else writer.option("path", location)).saveAsTable(quarantine)
    counted = [F.lit(n).cast("bigint").alias(c) for n, c in (
        (source_rows, "source_rows"), (accepted, "loaded"), (source_rows - accepted, "rejected"))]
    return spark.table(name).agg(F.countDistinct("ticker").alias("tickers"), F.min("fmp_fetch_date").alias("first_fetch"),
                                 F.max("fmp_fetch_date").alias("last_fetch")).select(
        F.lit(table).alias("table_name"), *counted, "tickers", "first_fetch", "last_fetch")


def reload_history(tables: Tables, root: str, prefix: str = "") -> DataFrame:
    """Reset the warehouse and load all landed history into its bronze tables; one row a table."""
    provision_tables(tables.spark, root, "reset", prefix)
    result = None
    for table, source in HISTORY.items():
        row = load_declared(getattr(tables, source), table, root, prefix)
        result = row if result is None else result.unionAll(row)
    return result


def reset_warehouse(spark: SparkSession, data_dir: str, root: str | None = None, prefix: str = "") -> DataFrame:
    """Recreate the bronze tables under ``root`` and reload the landed history into them.

    The member and run-log tables stay empty until their own jobs run.
    """
    return reload_history(Tables(spark, data_dir), root or run_dir(spark, "warehouse"), prefix)
