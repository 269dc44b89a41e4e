"""Betas and portfolio risk against hand-made prices."""

import datetime as dt
from statistics import stdev

import pytest

from moatline.operators.risk import betas, portfolio_risk

START = dt.date(2026, 1, 1)


def closes(spark, rows):
    return spark.createDataFrame([(t, START + dt.timedelta(days=d), c, r) for t, d, c, r in rows],
                                 "ticker string, price_date date, close double, daily_return double")


def test_beta_needs_enough_days_and_a_moving_index(spark):
    prices = closes(spark, [("A", d, 1.0, 0.02 * d + 0.5) for d in range(4)] + [("B", 0, 1.0, 0.1), ("B", 1, 1.0, None)])
    index = spark.createDataFrame([(START + dt.timedelta(days=d), 0.01 * d) for d in range(4)], "price_date date, index_return double")
    still = index.selectExpr("price_date", "0.3D AS index_return")
    assert {r["ticker"]: (r["days"], r["beta"]) for r in betas(prices, index, 3).collect()} == {"A": (4, pytest.approx(2)), "B": (1, None)}
    assert {r["beta"] for r in betas(prices, still, 1).collect()} == {None}


def test_days_without_a_close_count_as_unmoved_and_shares_sum_to_one(spark):
    rows = [("A", 0, 10.0, None), ("A", 1, 12.0, 0.2), ("A", 2, 6.0, -0.5), ("B", 1, 5.0, 0.1), ("A", -400, 90.0, 0.3), ("X", 9, 1.0, 0.4)]
    picks = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    got = {r["ticker"]: r for r in portfolio_risk(picks, closes(spark, rows)).collect()}
    assert {t: (r["closes"], r["max_drawdown"]) for t, r in got.items()} == {"A": (3, 0.5), "B": (1, 0.0), "C": (0, None)}
    assert [got[t]["volatility"] for t in "ABC"] == pytest.approx([stdev([0, 0.2, -0.5]), stdev([0, 0.1, 0]), 0])
    assert sum(r["risk_share"] for r in got.values()) == pytest.approx(1)
    alone = portfolio_risk(picks, closes(spark, rows[:1])).collect()
    assert {(r["volatility"], r["risk_share"]) for r in alone} == {(None, None)}
