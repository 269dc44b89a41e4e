"""The nightly job against separate gold runs over the history with and without the landed rows."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from moatline.operators import landing as L
from moatline.plans import jobs
from moatline.plans.warehouse import HISTORY
from moatline.sources.tables import Tables


def test_nightly_report_compares_two_gold_runs_and_reruns_land_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    root, whole, t = tempfile.mkdtemp(prefix="nightly-"), tempfile.mkdtemp(prefix="whole-"), Tables(spark, data_dir)
    for table, source in HISTORY.items():
        history = getattr(t, source)
        landed = L.accepted(L.LANDERS[table](t.api_responses, F.col("run_ts")))
        figures = [c for c in history.columns if c not in ("ticker", "fmp_fetch_date", "load_ts", "roe", "roa")]
        rows = landed.dropna("all", subset=figures).select(*history.columns)
        history.unionByName(rows).write.parquet(os.path.join(whole, f"{source}.parquet"))
    old = {r["ticker"]: r for r in jobs.gold_refresh(spark, data_dir).collect()}
    new = {r["ticker"]: r for r in jobs.gold_refresh(spark, whole).collect()}
    report = jobs.nightly_refresh(spark, data_dir, root=root)
    rows = {r["ticker"]: r for r in report.collect()}
    assert set(rows) == set(old) | set(new)
    for ticker, r in rows.items():
        was, now = old.get(ticker), new.get(ticker)
        assert (r["old_value_per_share"], r["old_quality_score"], r["was_on_watchlist"]) == (
            (was["value_per_share"], was["quality_score"], was["on_watchlist"]) if was else (None, None, False))
        assert (r["value_per_share"], r["quality_score"], r["on_watchlist"]) == (
            (now["value_per_share"], now["quality_score"], now["on_watchlist"]) if now else (None, None, False))
        assert r["change"] == {(False, True): "entered", (True, False): "left"}.get((r["was_on_watchlist"], r["on_watchlist"]), "none")
    assert any(r["old_value_per_share"] != r["value_per_share"] for r in rows.values())
    catalog = jobs.new_catalog(spark, "nightly", root)
    counts = {name: catalog.read(f"bronze/{name}").count() for name in HISTORY}
    again = jobs.nightly_refresh(spark, data_dir, root=root)
    assert counts == {name: catalog.read(f"bronze/{name}").count() for name in HISTORY}
    columns = ["ticker", "value_per_share", "quality_score", "on_watchlist"]
    assert not diff_rows(spark_rows(again, columns), spark_rows(report, columns)) and again.filter("change <> 'none'").count() == 0
