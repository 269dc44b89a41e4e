"""Late files, text with line breaks, clock changes and null keys; all rows are made up for the tests."""

import datetime as dt

from moatline.operators.checks import find_duplicate_keys
from moatline.operators.responses import late_arrivals
from moatline.plans.storage import Catalog
from moatline.session import run_dir
from moatline.sources.files import export_csv
from moatline.sources.tables import read_table
from moatline.streaming import responses as streams


def test_files_in_reverse_order_count_like_one_batch(spark, small_dir):
    rows = read_table(spark, small_dir, "api_responses")
    folder = run_dir(spark, "reversed") + "/in"
    for part in ("run_ts >= '2026-11-01'", "run_ts >= '2026-09-01' and run_ts < '2026-11-01'", "run_ts < '2026-09-01'"):
        rows.filter(part).coalesce(1).write.mode("append").parquet(folder)
    catalog = Catalog(spark, run_dir(spark, "health"))
    stream = streams.response_stream(spark, folder, files_per_batch=1)
    streams.endpoint_health_stream(stream, catalog, catalog.root + "/_checkpoint").awaitTermination()
    got = catalog.read(streams.HEALTH_TABLE).select(*streams.HEALTH_COLUMNS)
    want = streams.endpoint_health_counts(streams.health_rows(rows)).select(*streams.HEALTH_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_text_with_a_line_break_is_one_row(spark):
    df = spark.createDataFrame([("A", 'Two\nlines, "quoted"'), ("B", None), ("C", "")], "ticker string, name string")
    back = export_csv(df, run_dir(spark, "csv") + "/out")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_delays_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("""select 1L response_id, 'A' ticker, 'profile' endpoint_name, timestamp_ntz'2026-11-01 00:30:00.25' run_ts,
                        timestamp_ntz'2026-11-01 03:00:00.25' received_ts""")
        assert [r["delay_seconds"] for r in late_arrivals(row).collect()] == [9000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_null_keys_repeat_too(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 1), (None, 2)], "k string, n int")
    assert [(r["k"], r["occurrences"]) for r in find_duplicate_keys(df, ["k", "n"]).collect()] == [(None, 2)] * 2
