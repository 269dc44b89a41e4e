"""Jobs that keep their tables in one folder, run more than once; and how requests are spread."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moatline.operators import silver as S
from moatline.plans import fetching as FX
from moatline.plans import jobs
from moatline.plans.storage import Catalog
from moatline.sources import http


@pytest.mark.parametrize("job", [jobs.land_profiles, jobs.land_income_statements, jobs.land_ratios_ttm])
def test_landing_again_adds_no_rows(spark, small_dir, tmp_path, job):
    first = job(spark, small_dir, root=str(tmp_path))
    rows = first.count()
    assert rows > 0
    assert job(spark, small_dir, root=str(tmp_path)).count() == rows
    assert job(spark, small_dir).exceptAll(first).isEmpty()


def test_requests_are_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    try:
        requests = spark.range(64).select(F.concat(F.lit("u"), "id").alias("url")).coalesce(1)
        sent = http.fetch(requests, lambda request, timeout: (200, str(os.getpid())), partitions=4)
        tasks = sent.select(F.spark_partition_id().alias("task"), "http_status_code").distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert len(tasks) > 1


def test_strict_fetch_fails_on_an_error_page(spark, tmp_path):
    urls = spark.createDataFrame([(1, "u")], "page_id long, url string")
    with pytest.raises(Exception, match="503 error"):
        FX.fetch_pages(Catalog(spark, str(tmp_path)), urls, lambda request, timeout: (503, "busy"), fail_on_error=True)


def test_pull_for_a_past_day_is_not_repeated(spark, tmp_path):
    # A made-up company, answered by a function instead of the network.
    universe = spark.createDataFrame([("ACME",)], "ticker string")
    catalog, day = Catalog(spark, str(tmp_path)), dt.date(2024, 3, 5)

    def pull():
        return FX.run_daily_pull(catalog, universe, lambda request, timeout: (200, '[{"symbol": "ACME"}]'), day,
                                 load_ts=dt.datetime(2024, 3, 6), clock=lambda: pd.Timestamp("2024-04-01 10:30"))
    stored = pull()["responses"].select("run_ts").distinct().collect()
    assert [r[0] for r in stored] == [dt.datetime(2024, 3, 5, 10, 30)]
    assert pull()["responses"].isEmpty()


def test_older_fetches_are_dropped_before_the_shuffle(spark, small_dir):
    latest = S.latest_profiles(spark.read.parquet(os.path.join(small_dir, "profiles.parquet")))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])
