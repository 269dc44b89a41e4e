"""Jobs that call the network: member pages, API responses and the daily pull.

The transport is a parameter (see ``moatline.sources.http``), so the same jobs
run against the provider, a recorded replay, or a test double.  Fetched rows
are written once and read back before any further use, because a second
action over a lazy fetch would call the provider again.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moatline.operators import universe as U
from moatline.operators.common import consecutive_ids
from moatline.plans.jobs import run_landing
from moatline.plans.storage import Catalog
from moatline.sources import http

RESPONSE_COLUMNS = ["response_id", "run_id", "run_ts", "received_ts", "ticker", "endpoint_name", "request_url",
                    "http_status_code", "body", "error_message"]


def fetch_pages(catalog: Catalog, urls: DataFrame, transport, timeout: float = 30.0,
                fail_on_error: bool = False, extra_columns: tuple[str, ...] = (), **options) -> DataFrame:
    """Fetch member pages (``page_id, url``) and store them as a pages table.

    A 4xx or 5xx reply fails the job when ``fail_on_error``; otherwise the
    page is stored with its status and no html, so later steps see it as
    unusable.  ``options`` (connections, pause, clock) go to ``http.fetch``.
    """
    fetched = http.fetch(urls.select("page_id", "url", *extra_columns), transport, timeout=timeout,
                         strict=fail_on_error, **options).drop(*extra_columns)
    pages = fetched.select("page_id", "url", F.col("run_ts").alias("fetched_at"),
                           F.col("http_status_code").alias("http_status"),
                           F.when(F.col("http_status_code") < 400, F.col("body")).alias("html"),
                           "error_message")
    return catalog.full_refresh(pages, "bronze/listing_pages")


def fetch_responses(catalog: Catalog, requests: DataFrame, transport, run_id: int, first_id: int = 1,
                    timeout: float = 30.0, extra_columns: tuple[str, ...] = (), **options) -> DataFrame:
    """Send planned requests (``ticker, endpoint_name, url``) and store one response row each.

    Response ids continue from ``first_id`` in request order; the stored rows
    have the columns of the response table (URLs without credentials).  ``options``
    (``partitions``, ``pause``, ``secret``, ``clock``) go to ``http.fetch``.
    """
    fetched = http.fetch(requests.select("ticker", "endpoint_name", "url", *extra_columns), transport,
                         timeout=timeout, **options)
    staged = catalog.stage(fetched.drop(*extra_columns), f"staging/fetch-{run_id}")
    stored = catalog.spark.read.parquet(staged)
    numbered = consecutive_ids(stored, ["run_ts", "ticker", "endpoint_name"], start=first_id - 1,
                               name="response_id")
    return numbered.select("response_id", F.lit(run_id).cast("bigint").alias("run_id"), "run_ts",
                           F.col("run_ts").alias("received_ts"), "ticker", "endpoint_name",
                           F.col("url").alias("request_url"), "http_status_code", "body", "error_message")


def clock_on(day, clock=None):
    """A clock that gives the present time of day on ``day``."""
    start = pd.Timestamp(str(day))

    def now():
        present = clock() if clock else pd.Timestamp.now(tz="UTC")
        present = present.tz_localize(None)
        return start + (present - present.normalize())
    return now


def run_daily_pull(catalog: Catalog, universe: DataFrame, transport, day, load_ts=None,
                   base_url: str = U.DEFAULT_BASE_URL, limit: int = 1, history: DataFrame | None = None,
                   clock=None, prepare=None, extra_columns: tuple[str, ...] = (), **options) -> dict[str, DataFrame]:
    """Plan the day's missing requests, fetch them, and land everything.

    Successes already stored for ``day`` (in the catalog's raw archive, and
    in ``history`` when given) are excluded from the plan, so a rerun sends
    only the requests that still lack a success and never stores a second
    success for a pair.  ``prepare`` may add columns the transport reads
    (named in ``extra_columns``; they are not stored).  Responses are stored
    under ``day``, also when it is pulled later.  ``options`` (``partitions``,
    ``pause``, ``secret``, ``timeout``) go to the fetch.
    """
    planned = U.build_api_requests(universe, base_url, limit)
    done = []
    if catalog.exists("bronze/raw_responses"):
        archive = catalog.read("bronze/raw_responses")
        start = dt.date.fromisoformat(str(day))
        done.append(archive.filter((F.col("fetch_date") == F.lit(start)) & (F.col("outcome") == "ok"))
                    .select("ticker", "endpoint_name"))
    if history is not None:
        done.append(U.ok_pairs_on_day(history, day))
    for pairs in done:
        planned = planned.join(pairs.distinct(), ["ticker", "endpoint_name"], "left_anti")
    stored_max = 0
    if catalog.exists("bronze/raw_responses"):
        stored_max = catalog.read("bronze/raw_responses").agg(F.coalesce(F.max("response_id"), F.lit(0))).first()[0]
    if history is not None:
        stored_max = max(stored_max, history.agg(F.coalesce(F.max("response_id"), F.lit(0))).first()[0])
    run_id = stored_max + 1
    to_send = prepare(planned) if prepare else planned
    responses = fetch_responses(catalog, to_send, transport, run_id=run_id, first_id=stored_max + 1,
                                clock=clock_on(day, clock), extra_columns=extra_columns, **options).persist()
    summary = run_landing(catalog, responses, load_ts)
    return {"plan": planned, "responses": responses, "summary": summary}
