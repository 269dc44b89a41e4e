"""Behaviour of the writing jobs: idempotent reruns, staged publication, merges."""

import datetime as dt
import json
import os
import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from moatline.operators import landing as L
from moatline.operators import silver as S
from moatline.operators.checks import CheckFailed
from moatline.operators.universe import first_in_order
from moatline.plans import fetching as FX
from moatline.plans import jobs
from moatline.plans.storage import Catalog
from moatline.sources.tables import Tables


def catalog(spark):
    return Catalog(spark, tempfile.mkdtemp(prefix="catalog-"))


@pytest.fixture(scope="module")
def odd_tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def test_landing_rerun_adds_nothing_and_counts_match(spark, odd_tables):
    cat = catalog(spark)
    api = odd_tables.api_responses
    ts = dt.datetime(2027, 1, 1)
    first = {r["table_name"]: (r["landed"], r["quarantined"]) for r in jobs.run_landing(cat, api, ts).collect()}
    assert first["raw_responses"][0] == api.select("response_id").distinct().count()
    assert first["income_statement"][0] == L.accepted(L.land_income_statements(api, ts)).count()
    stored = {name: cat.read(f"bronze/{name}").count() for name in jobs.LANDERS}
    second = {r["table_name"]: r["landed"] for r in jobs.run_landing(cat, api, ts).collect()}
    assert all(v == 0 for v in second.values())
    assert {name: cat.read(f"bronze/{name}").count() for name in jobs.LANDERS} == stored
    log = cat.read("bronze/api_run_log")
    assert log.count() == first["api_run_log"][0]
    key_values = {r[0] for r in api.select(F.regexp_extract("request_url", "apikey=([^&]*)", 1)).distinct().collect()}
    for row in log.select("request_url", "error_message").collect():
        for value in row:
            assert value is None or not any(k and k in value for k in key_values)


def test_first_landing_caches_no_bodies(spark, odd_tables, monkeypatch):
    api, cached = odd_tables.api_responses, []
    persist = type(api).persist
    monkeypatch.setattr(type(api), "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    jobs.run_landing(catalog(spark), api, F.col("run_ts"))
    assert cached and not any("body" in columns for columns in cached)


def test_landing_looks_at_the_type_of_a_number_once(spark, odd_tables):
    plan = L.land_balance_sheets(odd_tables.api_responses)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"schema_?of_?variant[^#]*_k_totalDebt#", plan, re.I)) == 1


def test_run_log_ids_continue(spark, odd_tables):
    cat = catalog(spark)
    api = odd_tables.api_responses
    cutoff = api.agg(F.expr("percentile_approx(run_ts, 0.5)")).first()[0]
    jobs.append_run_log(cat, api.filter(F.col("run_ts") <= cutoff))
    jobs.append_run_log(cat, api)
    jobs.append_run_log(cat, api)
    ids = [r[0] for r in cat.read("bronze/api_run_log").orderBy("log_id").select("log_id").collect()]
    assert ids == list(range(1, api.select("response_id").distinct().count() + 1))


def test_failed_member_load_keeps_previous_table(spark):
    cat = catalog(spark)
    # Made-up member pages.
    good = "<table><tr><th>Symbol</th><th>Security</th></tr><tr><td>aa.b</td><td> A Corp </td></tr>" \
           "<tr><td>AA-B</td><td>Again</td></tr><tr><td>ZZ</td><td>Z Inc</td></tr></table>"
    pages = spark.createDataFrame([(1, "u1", dt.datetime(2026, 1, 5), 200, good)],
                                  "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")
    out = jobs.run_member_load(cat, pages, run_ts=dt.datetime(2026, 1, 6))
    members = sorted((r["ticker"], r["company_name"]) for r in out["bronze/sp500_tickers"].collect())
    assert members == [("AA-B", "A Corp"), ("ZZ", "Z Inc")]
    assert out["reports/duplicates_removed"].first()[0] == 1
    empty = spark.createDataFrame([(2, "u2", dt.datetime(2026, 2, 5), 502, "<html>down</html>")], pages.schema)
    with pytest.raises(CheckFailed):
        jobs.run_member_load(cat, empty)
    assert sorted(r["ticker"] for r in cat.read("bronze/sp500_tickers").collect()) == ["AA-B", "ZZ"]


def test_keep_first_ignores_partitioning(spark):
    rows = [("BRK-B", i, f"name{i}") for i in range(50)] + [("X", 3, "x3"), ("X", 1, "x1")]
    df = spark.createDataFrame(rows, "ticker string, pos int, name string")
    for n in (1, 3, 7):
        out = {r["ticker"]: r["name"] for r in first_in_order(df.repartition(n), "ticker", ["pos"]).collect()}
        assert out == {"BRK-B": "name0", "X": "x1"}


def _pages_for(spark, snapshots):
    rows = []
    for i, (day, tickers) in enumerate(snapshots):
        cells = "".join(f"<tr><td>{t}</td><td>{t} Inc</td></tr>" for t in tickers)
        html = f"<table><tr><th>Symbol</th><th>Security</th></tr>{cells}</table>"
        rows.append((i, f"u{i}", dt.datetime.combine(day, dt.time(4)), 200, html))
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")


def test_profile_history_merge_equals_full_build(spark, odd_tables):
    profiles = odd_tables.profiles
    full = S.profile_history(profiles)
    dates = sorted(r[0] for r in profiles.select("fmp_fetch_date").distinct().collect())
    cuts = [dates[len(dates) // 3], dates[2 * len(dates) // 3], dates[-1]]
    cat, table, before = catalog(spark), "silver/profile_history", dt.date(1900, 1, 1)
    cat.full_refresh(full.limit(0), table)
    for cut in [*cuts, dates[-1]]:
        landed = profiles.filter((F.col("fmp_fetch_date") > F.lit(before)) & (F.col("fmp_fetch_date") <= F.lit(cut)))
        cat.full_refresh(S.merge_profile_history(cat.read(table), landed), table)
        before = cut if cut != dates[-1] else cuts[1]  # the last part is merged twice
    assert not diff_rows(spark_rows(cat.read(table), full.columns), spark_rows(full, full.columns))


def test_later_runs_merge_into_the_stored_history(spark, small_dir):
    root = tempfile.mkdtemp(prefix="warehouse-")
    for job in (jobs.members_scd2, jobs.profile_history_scd2, jobs.merge_statement_updates):
        first, again = job(spark, small_dir, root=root), job(spark, small_dir, root=root)
        assert first.count() and not diff_rows(spark_rows(again, first.columns), spark_rows(first, first.columns))


def test_merge_statement_updates_is_idempotent_and_batch_invariant(spark, odd_tables):
    current = odd_tables.income_statements
    ts = dt.datetime(2027, 1, 1)
    updates = L.accepted(L.land_income_statements(odd_tables.api_responses, ts)).drop("response_id", "pos")
    once = S.merge_statement_updates(current, updates)
    twice = S.merge_statement_updates(once, updates)
    cols = once.columns
    assert not diff_rows(spark_rows(twice, cols), spark_rows(once, cols))
    dates = sorted(r[0] for r in updates.select("fmp_fetch_date").distinct().collect())
    split = dates[len(dates) // 2]
    staged = S.merge_statement_updates(
        S.merge_statement_updates(current, updates.filter(F.col("fmp_fetch_date") <= split)),
        updates.filter(F.col("fmp_fetch_date") > split))
    assert not diff_rows(spark_rows(staged, cols), spark_rows(once, cols))


def test_landing_type_rules_and_quarantine(spark):
    from test_snapshot_valuation import responses_frame
    # Made-up statement and ratio bodies.
    income = json.dumps([{"date": "2025-12-31", "fiscalYear": "2025", "period": "FY", "revenue": 1.0E9,
                          "netIncome": 10.7, "eps": 1.2345675, "reportedCurrency": "USD"},
                         {"date": "2024-12-31", "fiscalYear": 2024, "revenue": 12345678901234567890123},
                         "not an object", {"date": "bad", "revenue": "5"}])
    ratios = json.dumps([{"priceToEarningsRatioTTM": 1e13, "currentRatioTTM": 1.5},
                         {"priceToEarningsRatioTTM": 12.3456785}])
    balance = json.dumps([{"totalStockholdersEquity": 0, "totalEquity": 20, "totalAssets": 40}])
    api = responses_frame(spark, [("abc", "income", 200, income), ("abc", "ratios", 200, ratios),
                                  ("abc", "balance", 200, balance)])
    inc = L.land_income_statements(api, dt.datetime(2027, 1, 1))
    rows = {r["pos"]: r for r in inc.collect()}
    assert set(rows) == {0, 1, 3}
    assert rows[0]["revenue"] == 10**9 and rows[0]["net_income"] is None and str(rows[0]["eps"]) == "1.234568"
    assert rows[0]["reasons"] == [] and rows[1]["fiscal_year"] == "2024" and rows[1]["reasons"]
    assert rows[3]["statement_date"] is None and rows[3]["revenue"] is None and rows[3]["ticker"] == "ABC"
    rat = {r["pos"]: r for r in L.land_ratios_ttm(api, dt.datetime(2027, 1, 1)).collect()}
    assert rat[0]["reasons"] and not rat[1]["reasons"]
    assert str(rat[1]["pe_ratio"]) == "12.345679"
    assert rat[1]["roe"] is None


def test_daily_pull_rerun_adds_no_second_success(spark):
    universe = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    marker = os.path.join(tempfile.mkdtemp(prefix="provider-"), "failed-once")

    def transport(request, timeout):
        # Made-up provider: BBB's income call times out the first time, everything else succeeds.
        if "income" in request["url"] and "BBB" in request["url"] and not os.path.exists(marker):
            open(marker, "w").close()
            raise TimeoutError("read timed out")
        return 200, json.dumps([{"symbol": "x", "price": 1.5}])

    day = dt.date(2026, 7, 1)
    clock = (lambda: pd.Timestamp("2026-07-01 10:00"))
    cat = catalog(spark)
    first = FX.run_daily_pull(cat, universe, transport, day, load_ts=dt.datetime(2026, 7, 1, 11), clock=clock)
    assert first["plan"].count() == 10
    second = FX.run_daily_pull(cat, universe, transport, day, load_ts=dt.datetime(2026, 7, 1, 12), clock=clock)
    assert second["plan"].count() == 1
    third = FX.run_daily_pull(cat, universe, transport, day, load_ts=dt.datetime(2026, 7, 1, 13), clock=clock)
    assert third["plan"].count() == 0
    archive = cat.read("bronze/raw_responses")
    ok = archive.filter("outcome = 'ok'").groupBy("ticker", "endpoint_name").count()
    assert ok.count() == 10 and ok.filter("count > 1").count() == 0
