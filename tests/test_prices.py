"""Prices: corrections, prices as of a date, the member index, and the backtest against one run per date."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from moatline.operators import prices as P
from moatline.plans import markets
from moatline.plans.reports import Gold
from moatline.sources.tables import LANDED_TABLES, Tables


def day(text):
    return dt.date.fromisoformat(text)


def feed(spark, rows):
    return spark.createDataFrame([(t, day(d), c, dt.datetime.fromisoformat(ts)) for t, d, c, ts in rows],
                                 "ticker string, price_date date, close double, load_ts timestamp_ntz"
                                 ).withColumn("close", F.col("close").cast("decimal(18,4)"))


def test_a_correction_replaces_a_close_and_its_return(spark):
    rows = [("a.b", "2026-01-02", 10.0, "2026-01-02"), (" A-B", "2026-01-05", 50.0, "2026-01-05"), ("A-B", "2026-01-05", 11.0, "2026-01-07"),
            ("A-B", "2026-01-06", 0.0, "2026-01-06"), ("A-B", "2026-01-07", None, "2026-01-07"), ("A-B", "2026-01-08", 22.0, "2026-01-08"),
            ("A-B", "2026-01-08", 21.0, "2026-01-08"), ("A-B", "2026-01-08", 21.0, "2026-01-08"), (None, "2026-01-08", 1.0, "2026-01-08")]
    got = [(str(r["price_date"]), float(r["close"]), r["daily_return"]) for r in P.daily_closes(feed(spark, rows)).orderBy("price_date").collect()]
    assert got == [("2026-01-02", 10.0, None), ("2026-01-05", 11.0, pytest.approx(0.1)), ("2026-01-08", 21.0, pytest.approx(21 / 11 - 1))]


def test_a_price_is_the_latest_up_to_its_date_and_not_too_old(spark):
    closes = P.daily_closes(feed(spark, [("A", "2024-01-02", 5.0, "2024-01-02"), ("A", "2026-01-02", 7.0, "2026-01-02"), ("B", "2026-01-01", 9.0, "2026-01-01")]))
    asked = [("A", "2024-01-01"), ("A", "2024-01-02"), ("A", "2025-01-01"), ("A", "2025-01-02"), ("A", "2026-01-02"), ("C", "2026-01-02"), ("A", None)]
    wanted = spark.createDataFrame([(t, d and day(d)) for t, d in asked], "ticker string, on date")
    got = {(r["ticker"], r["on"] and str(r["on"])): r["price"] for r in P.prices_as_of(closes, wanted, "on").collect()}
    assert got == dict(zip(asked, [None, 5.0, 5.0, None, 7.0, None, None]))


def test_the_index_follows_members_from_the_next_day_and_survives_a_total_loss(spark):
    members = spark.createDataFrame([(day(d), t) for d, t in [("2026-01-02", "A"), ("2026-01-02", "B"), ("2026-01-06", "C")]], "snapshot_date date, ticker string")
    rows = [("A", "2026-01-02", 0.5), ("A", "2026-01-05", 0.1), ("B", "2026-01-05", 0.3), ("C", "2026-01-05", 0.9), ("B", "2026-01-06", -0.5),
            ("C", "2026-01-07", -1.0), ("C", "2026-01-08", 0.2), ("A", "2026-01-08", 0.7), ("C", "2026-01-09", None)]
    closes = spark.createDataFrame([(t, day(d), r) for t, d, r in rows], "ticker string, price_date date, daily_return double")
    got = [(r["members"], r["index_return"], r["index_level"]) for r in P.member_index_returns(members, closes).orderBy("price_date").collect()]
    assert got == [(2, pytest.approx(0.2), pytest.approx(120)), (1, -0.5, pytest.approx(60)), (1, -1.0, 0.0), (1, 0.2, 0.0)]


def test_backtest_equals_one_run_per_date(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    closes = P.daily_closes(t.daily_prices).persist()
    price = {}
    for r in closes.collect():
        price.setdefault(r["ticker"], []).append((r["price_date"], float(r["close"])))

    def price_on(ticker, on):
        known = [p for p in price.get(ticker, []) if p[0] <= on and (on - p[0]).days <= 365]
        return max(known)[1] if known else None

    result = {r["as_of"]: r for r in markets.screen_backtest(spark, folder, 60).collect()}
    assert len(result) >= 5 and sum(r["picks"] for r in result.values()) > 0
    for as_of in sorted(result)[2::2]:
        g = Gold(spark, folder, as_of=as_of)
        picked = {r["ticker"] for r in P.G.watchlist(g.candidates, g.profiles).collect()}
        gains = {}
        for r in g.candidates.filter("ticker is not null").collect():
            one, two = price_on(r["ticker"], as_of), price_on(r["ticker"], as_of + dt.timedelta(days=60))
            if one and two:
                gains[r["ticker"]] = (two / one - 1, r["margin_of_safety"] is not None)
        valued = [g for g, ok in gains.values() if ok]
        chosen = [g for t, (g, _) in gains.items() if t in picked]
        row = result[as_of]
        assert (row["companies"], row["picks"], row["winners"]) == (len(valued), len(chosen), sum(g > 0 for g in chosen))
        assert row["company_return"] == (pytest.approx(sum(valued) / len(valued)) if valued else None)
        assert row["pick_return"] == (pytest.approx(sum(chosen) / len(chosen)) if chosen else None)


def test_later_fetches_change_no_earlier_date(spark, small_dir):
    t = Tables(spark, small_dir)
    closes = P.daily_closes(t.daily_prices)
    landed = {n: getattr(t, n) for n in LANDED_TABLES}
    early = {n: df.filter("fmp_fetch_date <= date'2026-03-31'") for n, df in landed.items()}
    whole = {r["as_of"]: r for r in P.screen_backtest(landed, closes).collect()}
    part = {r["as_of"]: r for r in P.screen_backtest(early, closes).collect()}
    assert len(part) == 3 and all(whole[d] == r for d, r in part.items())
