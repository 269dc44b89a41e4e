"""Streaming jobs: stop and restart over a growing folder gives the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from moatline.operators import responses as R
from moatline.plans.storage import Catalog
from moatline.streaming import responses as S


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """The response table split into files in arrival order, with one copy moved to a later file."""
    api = spark.read.parquet(os.path.join(data_root, "sf0.01", "api_responses.parquet"))
    copy = api.orderBy("received_ts").limit(1)
    ordered = api.unionByName(copy).withColumn("_part", F.ntile(4).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("received_ts", "response_id")))
    parts = []
    for i in range(1, 5):
        folder = tempfile.mkdtemp(prefix=f"feed{i}-")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(folder)
        parts.append(folder)
    return api, parts


def _files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]


def _run_in_two_legs(spark, parts, start):
    source = tempfile.mkdtemp(prefix="source-")
    root = tempfile.mkdtemp(prefix="stream-")
    catalog = Catalog(spark, root)
    checkpoint = os.path.join(root, "_checkpoint")
    for leg in (parts[:2], parts[2:]):
        for i, folder in enumerate(leg):
            for f in _files(folder):
                os.link(f, os.path.join(source, f"{os.path.basename(folder)}-{i}.parquet"))
        stream = S.response_stream(spark, source, files_per_batch=1)
        start(stream, catalog, checkpoint).awaitTermination()
    return catalog


def test_raw_landing_survives_restart(spark, feed):
    api, parts = feed
    catalog = _run_in_two_legs(spark, parts, S.land_raw_stream)
    cols = ["response_id", "fetch_date", "ticker", "endpoint_name", "outcome", "http_status_code", "body"]
    got = spark_rows(catalog.read(S.RAW_TABLE), cols)
    expected = spark_rows(R.raw_archive_rows(api), cols)
    assert not diff_rows(got, expected)


def test_endpoint_health_equals_batch(spark, feed):
    api, parts = feed
    catalog = _run_in_two_legs(spark, parts, S.endpoint_health_stream)
    got = spark_rows(catalog.read(S.HEALTH_TABLE), S.HEALTH_COLUMNS)
    batch = (R.with_outcome(api).dropDuplicates(["response_id"])
             .groupBy(F.window("run_ts", "1 hour").start.alias("window_start"), "endpoint_name")
             .agg(F.count(F.lit(1)).alias("requests"),
                  *[F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "empty", "http_error", "error")]))
    assert not diff_rows(got, spark_rows(batch, S.HEALTH_COLUMNS))


def test_latest_prices_equal_batch(spark, feed):
    api, parts = feed
    catalog = _run_in_two_legs(spark, parts, S.latest_price_stream)
    got = spark_rows(catalog.read(S.PRICE_TABLE), S.PRICE_COLUMNS)
    assert not diff_rows(got, spark_rows(R.latest_prices(api), S.PRICE_COLUMNS))


def test_buy_signals_do_not_depend_on_the_order_of_arrival(spark, feed):
    api, parts = feed
    prices = R.profile_quotes(api).groupBy("ticker").agg(F.avg("price").alias("buy_price")).filter("ticker is not null")
    watched = prices.orderBy("ticker").limit(8).persist()
    results = []
    for order in (parts, [*parts[::-1], parts[0]]):  # in order; then backwards, with one file delivered again
        catalog = _run_in_two_legs(spark, order, lambda stream, cat, point: S.buy_signal_stream(stream, watched, cat, point))
        results.append(spark_rows(S.buy_signals(catalog), ["ticker", "buy_price", "first_signal_ts", "first_price", "lowest_price", "signals"]))
    quotes = R.profile_quotes(api).join(watched, "ticker").filter("price > 0 and price <= buy_price")
    batch = quotes.groupBy("ticker").agg(
        F.first("buy_price").alias("buy_price"), F.min("run_ts").alias("first_signal_ts"), F.min_by("price", F.struct("run_ts", "response_id")).alias("first_price"),
        F.min("price").alias("lowest_price"), F.countDistinct("response_id").alias("signals"))
    expected = spark_rows(batch, ["ticker", "buy_price", "first_signal_ts", "first_price", "lowest_price", "signals"])
    assert len(expected) and not diff_rows(results[0], expected) and not diff_rows(results[1], expected)
