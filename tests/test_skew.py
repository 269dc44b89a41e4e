"""A key holding a third of all rows: results stay exact and reductions happen before the shuffle."""

import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from moatline.operators import gold as G
from moatline.operators import responses as R
from moatline.operators.snapshot import company_snapshot
from test_snapshot_valuation import responses_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hot_feed(spark, n=600):
    # Made-up polling feed: ticker HOT takes a third of all requests.
    rng = random.Random(7)
    rows = []
    for i in range(n):
        ticker = "HOT" if i % 3 == 0 else f"T{i % 40}"
        endpoint = "profile" if i % 2 == 0 else rng.choice(["income", "ratios"])
        status = 200 if i % 11 else 503
        body = json.dumps([{"price": round(1 + i / 100, 2), "marketCap": 1000 + i, "netIncome": i}])
        rows.append((ticker, endpoint, status, body))
    return responses_frame(spark, rows).repartition(6)


def test_hot_ticker_is_reduced_before_the_shuffle(spark):
    api = _hot_feed(spark)
    snap = company_snapshot(api)
    plan = _plan(snap)
    assert "partial_max" in plan
    hot = snap.filter("Ticker = 'HOT'").first()
    latest = (api.filter("ticker = 'HOT' AND endpoint_name = 'profile' AND http_status_code = 200")
              .orderBy(F.col("run_ts").desc(), F.col("response_id").desc()).first())
    assert hot["Current_Price"] == json.loads(latest["body"])[0]["price"]
    counts = {r["ticker"]: (r["failed"], r["requests"]) for r in R.ticker_request_counts(api).collect()}
    assert counts["HOT"][1] == 200
    assert "partial_count" in _plan(R.ticker_request_counts(api))


def test_salted_top_k_per_group_is_exact(spark):
    # Made-up candidates: one sector holds most companies.
    rows = [(f"C{i}", "Big" if i % 4 else f"S{i % 3}", random.Random(i).random(), i % 9) for i in range(400)]
    df = spark.createDataFrame(rows, "ticker string, sector string, margin_of_safety double, quality_score int")
    got = G.top_k_per_group(df, "sector", G.rank_order(), 7, salt_buckets=5)
    w = Window.partitionBy("sector").orderBy(*G.rank_order())
    want = df.withColumn("rank", F.row_number().over(w)).filter("rank <= 7")
    key = ["sector", "rank", "ticker"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == sorted(tuple(r) for r in want.select(*key).collect())
