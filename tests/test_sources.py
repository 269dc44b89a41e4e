"""Sources and sinks: universe CSV files, CSV export, warehouse provisioning, fetch."""

import json
import os
import tempfile

import pandas as pd

from moatline.plans.warehouse import BRONZE_TABLES, provision_tables
from moatline.sources import http
from moatline.sources.files import export_csv, read_universe


def test_read_universe_normalises_and_keeps_na(spark):
    folder = tempfile.mkdtemp(prefix="universe-")
    # Made-up universe file, with padding, a dotted class, a blank line and the ticker NA.
    with open(os.path.join(folder, "2026-Q1.csv"), "w") as fh:
        fh.write("Ticker\n MMM\nbrk.b\n\nNA\n\tBF.B\xa0\n")
    rows = [r["ticker"] for r in read_universe(spark, folder).collect()]
    assert rows == ["MMM", "BRK-B", "NA", "BF-B"]


def test_export_csv_round_trip(spark):
    df = spark.createDataFrame([("A", " padded ", None, 4322488870800, 0.1 + 0.2), ("B", 'q"uote', "", 1, None)],
                               "t string, name string, empty string, cap bigint, x double")
    back = export_csv(df, tempfile.mkdtemp(prefix="csv-") + "/out")
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == ("A", " padded ", None, 4322488870800, 0.1 + 0.2)
    assert got[1] == ("B", 'q"uote', "", 1, None)


def test_provision_ensure_then_reset(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    names = provision_tables(spark, root, prefix="t1_")
    assert len(names) == len(BRONZE_TABLES)
    assert set(spark.sql("SHOW TABLES IN t1_bronze").toPandas()["tableName"]) \
        == set(BRONZE_TABLES)
    spark.sql("INSERT INTO t1_bronze.sp500_tickers VALUES ('AAA', 'A', 'Wikipedia', DATE'2026-01-01', "
              "TIMESTAMP_NTZ'2026-01-01 00:00:00')")
    provision_tables(spark, root, prefix="t1_")
    assert spark.table("t1_bronze.sp500_tickers").count() == 1
    provision_tables(spark, root, mode="reset", prefix="t1_")
    assert spark.table("t1_bronze.sp500_tickers").count() == 0


def test_fetch_keeps_going_after_transport_errors(spark):
    requests = spark.createDataFrame([(i, f"https://x.test/p?symbol=T{i}") for i in range(6)], "id int, url string")

    def transport(request, timeout):
        # Made-up provider: even ids answer, id 3 returns 404, others time out.
        if request["id"] % 2 == 0:
            return 200, json.dumps([{"id": int(request["id"])}])
        if request["id"] == 3:
            return 404, "<html>missing</html>"
        raise TimeoutError("HTTPSConnectionPool: Read timed out. url=https://x.test/p?apikey=SECRET9")

    out = {r["id"]: r for r in http.fetch(requests, transport, partitions=2,
                                          clock=lambda: pd.Timestamp("2026-07-01 10:00")).collect()}
    assert out[0]["http_status_code"] == 200 and out[3]["http_status_code"] == 404
    assert out[1]["http_status_code"] is None and "SECRET9" not in out[1]["error_message"]
    assert str(out[5]["run_ts"]) == "2026-07-01 10:00:00"
