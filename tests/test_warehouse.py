"""Declared tables: what a row must hold, quarantine, counts, and columns shared with the landing jobs."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql.types import StructType

from moatline.operators import landing as L
from moatline.operators.checks import ReconcileError, conform_schema
from moatline.plans import warehouse as W
from moatline.sources.tables import Tables

NOW = dt.datetime(2026, 3, 1)


def test_rows_are_checked_against_the_declaration(spark):
    declared = StructType.fromDDL("id bigint not null, name varchar(3), price decimal(5,2), extra int")
    rows = [("1", "abc", 1.5), ("x", "abcd", 2.0), (None, None, 1e9), ("4", "é漢x", None), ("4", "", 0.0)]
    df = spark.createDataFrame(rows, "id string, name string, price double")
    assert [r["broken_columns"] for r in conform_schema(df, declared).collect()] == [[], ["id", "name"], ["id", "price"], [], []]
    keyed = conform_schema(df, declared, ["id"])
    assert keyed.columns == ["id", "name", "price", "extra", "broken_columns"]
    assert sorted(r["broken_columns"] for r in keyed.filter("id = 4").collect()) == [["id"], ["id"]]


def test_bad_rows_are_kept_apart_with_their_broken_columns(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    W.provision_tables(spark, root, "reset", "w1_")
    day = NOW.date()
    rows = [("AAA", "T" * 256, NOW, day), (None, "no ticker", NOW, day), ("BBB", "T" * 255, NOW, day), ("BBB", "again", NOW, day), ("CCC ", None, NOW, day)]
    df = spark.createDataFrame(rows, "ticker string, company_name string, load_ts timestamp_ntz, fmp_fetch_date date")
    for run in (1, 2):
        row = W.load_declared(df, "profile", root, "w1_").first()
        assert (row["source_rows"], row["loaded"], row["rejected"], row["tickers"]) == (5, 3, 2, 2)
        assert spark.table("w1_bronze.profile").count() == 3 * run
    kept = {tuple(r["broken_columns"]) for r in spark.table("w1_bronze.quarantine_profile").collect()}
    assert kept == {("company_name",), ("ticker",)}
    W.provision_tables(spark, root, "reset", "w1_")
    assert spark.table("w1_bronze.profile").count() == 0 and not spark.catalog.tableExists("w1_bronze.quarantine_profile")


def test_a_differing_row_count_fails_the_load(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="warehouse-")
    W.provision_tables(spark, root, "reset", "w2_")
    df = spark.createDataFrame([("A", NOW, NOW.date())], "ticker string, load_ts timestamp_ntz, fmp_fetch_date date")
    reconcile = W.reconcile_load
    monkeypatch.setattr(W, "reconcile_load", lambda stored, expected, table: reconcile(stored.limit(0), expected, table))
    with pytest.raises(ReconcileError):
        W.load_declared(df, "ratios_ttm", root, "w2_")


def test_declared_tables_have_the_columns_that_landing_stores(spark, small_dir):
    responses = Tables(spark, small_dir).api_responses
    for table, land in L.LANDERS.items():
        declared = StructType.fromDDL(W.BRONZE_TABLES[table][0])
        landed = L.accepted(land(responses, NOW)).schema
        assert set(declared.names) == set(landed.names)
        kinds = {f.name: "string" if f.dataType.simpleString().startswith("varchar") else f.dataType.simpleString() for f in declared}
        assert kinds == {f.name: f.dataType.simpleString() for f in landed}


def test_a_reset_gives_the_same_rows_again(spark, small_dir):
    root = tempfile.mkdtemp(prefix="warehouse-")
    first, second = (sorted(map(tuple, W.reset_warehouse(spark, small_dir, root, "w3_").collect())) for _ in range(2))
    assert first == second and len(first) == 5
    assert {r["namespace"] for r in spark.sql("SHOW SCHEMAS").collect()} >= {"w3_bronze", "w3_silver", "w3_gold"}
