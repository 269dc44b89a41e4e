"""The company snapshot against its one recorded output row, and the valuation formulas."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moatline.functions import valuation as V
from moatline.operators.snapshot import SNAPSHOT_COLUMNS, company_snapshot

# The recorded snapshot row for one large company, in column order.
GOLDEN = {
    "Ticker": "AAPL", "Company_Name": "Apple Inc.", "Sector": "Technology", "Industry": "Consumer Electronics",
    "Current_Price": 294.3, "Market_Cap": 4322488870800, "Shares_Outstanding": 15004697000,
    "Revenue": 416161000000, "Gross_Profit": 195201000000, "Operating_Income": 133050000000,
    "Net_Income": 112010000000, "EPS": 7.49, "Weighted_Avg_Shares_Diluted": 15004697000,
    "Operating_Cash_Flow": 111482000000, "Free_Cash_Flow": 98767000000, "Capital_Expenditure": -12715000000,
    "Cash_And_Short_Term_Investments": 54697000000, "Total_Debt": 112377000000, "Net_Debt": 76443000000,
    "Total_Equity": 73733000000, "PE_Ratio": 35.500603136308804, "Price_to_Book": 40.65474366284475,
    "Price_to_Sales": 9.574848753106712, "Current_Ratio": 1.07035746912159, "Debt_to_Equity": 0.7954756740006198,
    "Gross_Margin": 0.47862405358827936, "Operating_Margin": 0.32643396050876966,
    "Net_Margin": 0.2715188219084622, "ROE": 1.5191298333175105, "ROA": 0.3117962593356549,
}


def golden_payloads():
    """Five provider payloads rebuilt from the recorded row (total assets back-solved from ROA)."""
    g = GOLDEN
    return {
        "profile": [{"companyName": g["Company_Name"], "sector": g["Sector"], "industry": g["Industry"],
                     "price": g["Current_Price"], "marketCap": g["Market_Cap"]}],
        "income": [{"revenue": g["Revenue"], "grossProfit": g["Gross_Profit"],
                    "operatingIncome": g["Operating_Income"], "netIncome": g["Net_Income"], "eps": g["EPS"],
                    "weightedAverageShsOutDil": g["Weighted_Avg_Shares_Diluted"]}],
        "cashflow": [{"operatingCashFlow": g["Operating_Cash_Flow"], "freeCashFlow": g["Free_Cash_Flow"],
                      "capitalExpenditure": g["Capital_Expenditure"]}],
        "balance": [{"cashAndShortTermInvestments": g["Cash_And_Short_Term_Investments"],
                     "totalDebt": g["Total_Debt"], "netDebt": g["Net_Debt"],
                     "totalStockholdersEquity": g["Total_Equity"], "totalAssets": 359241000000}],
        "ratios": [{"priceToEarningsRatioTTM": g["PE_Ratio"], "priceToBookRatioTTM": g["Price_to_Book"],
                    "priceToSalesRatioTTM": g["Price_to_Sales"], "currentRatioTTM": g["Current_Ratio"],
                    "debtToEquityRatioTTM": g["Debt_to_Equity"], "grossProfitMarginTTM": g["Gross_Margin"],
                    "operatingProfitMarginTTM": g["Operating_Margin"], "netProfitMarginTTM": g["Net_Margin"]}],
    }


RESPONSE_SCHEMA = ("response_id long, run_id long, run_ts timestamp_ntz, received_ts timestamp_ntz, ticker string, "
                   "endpoint_name string, request_url string, http_status_code int, body string, error_message string")


def responses_frame(spark, rows):
    import datetime as dt
    base = dt.datetime(2026, 7, 1, 12)
    full = [(i, 1, base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i), t, ep, f"u?symbol={t}", st, b, None)
            for i, (t, ep, st, b) in enumerate(rows)]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


def test_golden_row(spark):
    rows = [("AAPL", ep, 200, json.dumps(body)) for ep, body in golden_payloads().items()]
    out = company_snapshot(responses_frame(spark, rows)).collect()
    assert len(out) == 1
    assert [c for c, _ in SNAPSHOT_COLUMNS] == list(GOLDEN)
    got = out[0].asDict()
    for col, expected in GOLDEN.items():
        assert got[col] == pytest.approx(expected, rel=1e-15) if isinstance(expected, float) else got[col] == expected, col


def test_all_calls_failed_gives_a_row_of_nulls(spark):
    rows = [(" aapl ", ep, st, b) for ep, st, b in
            [("profile", None, None), ("income", 500, "x"), ("balance", 200, "[]"), ("cashflow", 200, "{}"),
             ("ratios", 403, "")]]
    out = company_snapshot(responses_frame(spark, rows)).collect()
    assert len(out) == 1
    row = out[0].asDict()
    assert row["Ticker"] == "AAPL"
    assert all(v is None for k, v in row.items() if k != "Ticker")


def test_latest_ok_wins_and_fallbacks(spark):
    # Made-up replies: an older good profile, a newer profile whose element 0 is not an object.
    rows = [("X", "profile", 200, json.dumps([{"name": "Old", "companyName": "", "mktCap": 5, "marketCap": 0}])),
            ("X", "income", 200, json.dumps([{"netIncome": 10, "weightedAverageShsOut": 7,
                                               "weightedAverageShsOutDil": 0}, {"netIncome": 99}])),
            ("X", "balance", 200, json.dumps([{"totalStockholdersEquity": 0, "totalEquity": -5,
                                                "totalAssets": 0}])),
            ("X", "profile", 200, json.dumps(["not an object"]))]
    row = company_snapshot(responses_frame(spark, rows)).first().asDict()
    assert row["Company_Name"] is None and row["Market_Cap"] is None
    assert row["Shares_Outstanding"] == 7 and row["Net_Income"] == 10 and row["Total_Equity"] == -5
    assert row["ROE"] == -2.0 and row["ROA"] is None


@pytest.mark.parametrize("ni,eq,expected", [(10, 0, None), (None, 5, None), (0, 5, 0.0), (-10, -5, 2.0)])
def test_roe_cases(spark, ni, eq, expected):
    body_i = json.dumps([{"netIncome": ni}])
    body_b = json.dumps([{"totalStockholdersEquity": eq}])
    row = company_snapshot(responses_frame(spark, [("Z", "income", 200, body_i), ("Z", "balance", 200, body_b)])).first()
    assert row["ROE"] == expected


def _values(spark, rows, *exprs):
    df = spark.createDataFrame(rows, "fcf long, net_debt long, shares long, price double")
    return df.select(*exprs).collect()


def test_dcf_golden_values(spark):
    g = GOLDEN
    rows = [(g["Free_Cash_Flow"], g["Net_Debt"], g["Weighted_Avg_Shares_Diluted"], g["Current_Price"])]
    r = _values(spark, rows, V.value_per_share("fcf", "net_debt", "shares").alias("v"),
                V.implied_growth("fcf", "net_debt", "shares", "price").alias("ig"))[0]
    assert round(r["v"], 6) == 94.882591
    assert round(r["ig"], 6) == 0.336411
    assert round((r["v"] - g["Current_Price"]) / r["v"], 6) == -2.101728


def test_dcf_perpetuity_check(spark):
    r = _values(spark, [(100, 0, 1, 1.0)], V.value_per_share("fcf", "net_debt", "shares", g=0.025).alias("v"))[0]
    assert r["v"] == pytest.approx(102.5 / 0.075, rel=1e-12)


def test_dcf_null_conditions(spark):
    rows = [(0, 0, 1, 1.0), (-5, 0, 1, 1.0), (100, 0, 0, 1.0), (100, None, 1, 1.0), (100, 0, 1, 1e9)]
    out = _values(spark, rows, V.value_per_share("fcf", "net_debt", "shares").alias("v"),
                  V.implied_growth("fcf", "net_debt", "shares", "price").alias("ig"))
    assert [r["v"] is None for r in out] == [True, True, True, True, False]
    assert all(r["ig"] is None for r in out)
    bad_rate = _values(spark, [(100, 0, 1, 1.0)], V.value_per_share("fcf", "net_debt", "shares", r=0.02).alias("v"))
    assert bad_rate[0]["v"] is None


@settings(max_examples=25, deadline=None)
@given(fcf=st.integers(1, 10**11), net_debt=st.integers(-10**11, 10**11), shares=st.integers(1, 10**10),
       g=st.floats(-0.45, 0.95))
def test_reverse_dcf_round_trip(spark, fcf, net_debt, shares, g):
    """Valuing at the implied growth returns the price; likewise for the implied discount rate."""
    df = spark.createDataFrame([(fcf, net_debt, shares)], "fcf long, net_debt long, shares long")
    price = df.select(V.value_per_share("fcf", "net_debt", "shares", g=g).alias("p")).first()["p"]
    if price is None or price <= 0:
        return
    df = df.withColumn("price", F.lit(price))
    ig = df.select(V.implied_growth("fcf", "net_debt", "shares", "price").alias("ig")).first()["ig"]
    assert ig is not None and math.isclose(ig, g, rel_tol=1e-6, abs_tol=1e-9)
    back = df.select(V.value_per_share("fcf", "net_debt", "shares", g=ig).alias("v")).first()["v"]
    assert math.isclose(back, price, rel_tol=1e-6)
    r = df.select(V.implied_discount_rate("fcf", "net_debt", "shares", "price").alias("r")).first()["r"]
    if r is not None:
        again = df.select(V.value_per_share("fcf", "net_debt", "shares", r=r).alias("v")).first()["v"]
        assert math.isclose(again, price, rel_tol=1e-6)
