"""Edge cases of checks, landing limits and growth across a missing year."""

import datetime as dt
import json

import pytest

from moatline.operators import checks as C
from moatline.operators import landing as L
from moatline.operators import silver as S
from moatline.functions.text import normalize_ticker
from test_snapshot_valuation import responses_frame


def test_keep_first_after_normalising(spark):
    rows = spark.createDataFrame([("BRK.B", "First", 1), ("brk-b", "Second", 2)], "raw string, name string, pos int")
    normalised = rows.select(normalize_ticker("raw").alias("ticker"), "name", "pos")
    first, removed = C.dedup_keep_first(normalised, "ticker", ["pos"])
    assert [(r["ticker"], r["name"]) for r in first.collect()] == [("BRK-B", "First")]
    assert removed.first()["removed"] == 1


def test_require_columns_names_the_missing_one():
    with pytest.raises(C.CheckFailed, match="Security"):
        C.require_columns(["Symbol", "Sector"])
    C.require_columns(["Security", "Symbol"])


def test_empty_and_null_checks(spark):
    with pytest.raises(C.CheckFailed):
        C.check_not_empty(spark.createDataFrame([], "ticker string"))
    with pytest.raises(C.CheckFailed):
        C.check_not_null(spark.createDataFrame([("A",), (None,)], "ticker string"), "ticker")


def test_reconcile_reports_both_counts(spark):
    stored = spark.createDataFrame([(1,), (2,)], "x int")
    with pytest.raises(C.ReconcileError, match="stored 2 rows, expected 3"):
        C.reconcile_load(stored, 3, "bronze.sp500_tickers")
    assert C.reconcile_load(stored, 2) == 2


def test_long_ticker_is_quarantined(spark):
    # Made-up profile reply for an over-long symbol.
    body = json.dumps([{"companyName": "X", "price": 1.0}])
    api = responses_frame(spark, [("A" * 21, "profile", 200, body), ("OK", "profile", 200, body)])
    rows = {r["ticker"]: r["reasons"] for r in L.land_profiles(api, dt.datetime(2027, 1, 1)).collect()}
    assert rows["A" * 21] == ["ticker longer than 20"] and rows["OK"] == []


def test_growth_is_null_after_a_missing_year(spark):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("ticker", "string"), ("fiscal_year", "int"), ("period", "string"), ("revenue", "bigint"),
        ("net_income", "bigint"), ("eps", "decimal(18,6)"), ("free_cash_flow", "bigint")])
    merged = spark.createDataFrame([("X", 2019, "FY", 100, 10, None, 5), ("X", 2021, "FY", 150, 12, None, 6),
                                    ("X", 2022, "FY", 300, -12, None, 6), ("X", 2018, "FY", 50, 1, None, 1)], cols)
    out = {r["fiscal_year"]: r for r in S.growth_metrics(merged).collect()}
    assert out[2021]["revenue_yoy"] is None
    assert out[2022]["revenue_yoy"] == pytest.approx(1.0)
    assert out[2022]["net_income_yoy"] == pytest.approx(-2.0)
    assert out[2021]["revenue_cagr_3y"] == pytest.approx((150 / 50) ** (1 / 3) - 1)
    assert out[2022]["revenue_cagr_3y"] == pytest.approx((300 / 100) ** (1 / 3) - 1)
    assert out[2019]["revenue_cagr_3y"] is None and out[2022]["net_income_cagr_3y"] is None
