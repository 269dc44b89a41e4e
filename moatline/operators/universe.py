"""Universe operators: ticker files, request planning and coverage.

The universe is the set of normalised tickers listed in the quarterly ticker
files and on the index member pages.  These operators read it, report its
dirt, plan the API requests it implies, and compare it with what the API was
actually asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moatline.functions import jsonbody as J
from moatline.functions.text import normalize_ticker

DEFAULT_BASE_URL = "https://api.fundamentals-feed.test/stable/"

# Provider endpoints: our name, URL path, and whether the statement limit applies.
ENDPOINTS = (
    ("profile", "profile", False),
    ("income", "income-statement", True),
    ("balance", "balance-sheet-statement", True),
    ("cashflow", "cash-flow-statement", True),
    ("ratios", "ratios-ttm", False),
)


def read_ticker_lists(ticker_lists: DataFrame) -> DataFrame:
    """One row per file line with the ticker normalised (null stays null)."""
    return ticker_lists.select("file_name", "line_no", normalize_ticker("ticker").alias("ticker"))


def universe_tickers(ticker_lists: DataFrame) -> DataFrame:
    """Distinct non-null normalised tickers of the ticker files."""
    return (read_ticker_lists(ticker_lists).select("ticker")
            .filter(F.col("ticker").isNotNull()).distinct())


def duplicate_ticker_report(ticker_lists: DataFrame) -> DataFrame:
    """Every line whose normalised ticker occurs on two or more lines of the same file."""
    lines = read_ticker_lists(ticker_lists).filter(F.col("ticker").isNotNull())
    counts = lines.groupBy("file_name", "ticker").agg(F.count(F.lit(1)).alias("occurrences"))
    return (lines.join(counts.filter(F.col("occurrences") >= 2), ["file_name", "ticker"])
            .select("file_name", "line_no", "ticker", "occurrences"))


def ticker_normalization_map(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw ticker spelling, its normalised form, and how many tables hold it.

    ``sources`` maps a table name to a DataFrame with a ``ticker`` column.
    Each table is reduced to its distinct spellings before the union, so the
    final grouping sees at most one row per table and spelling.
    """
    spellings = None
    for name, df in sources.items():
        part = (df.select(F.col("ticker").alias("raw")).filter(F.col("raw").isNotNull())
                .distinct().withColumn("_source", F.lit(name)))
        spellings = part if spellings is None else spellings.unionByName(part)
    return (spellings.groupBy("raw").agg(F.count(F.lit(1)).cast("int").alias("sources"))
            .select("raw", normalize_ticker("raw").alias("ticker"), "sources"))


def endpoint_specs(base_url: str = DEFAULT_BASE_URL, limit: int = 1):
    """The five provider endpoints as an array literal of (name, URL prefix, URL suffix)."""
    return F.array(*[F.struct(F.lit(name).alias("endpoint_name"), F.lit(base_url + path + "?symbol=").alias("p"),
                              F.lit(f"&limit={limit}" if limited else "").alias("s"))
                     for name, path, limited in ENDPOINTS])


def build_api_requests(universe: DataFrame, base_url: str = DEFAULT_BASE_URL, limit: int = 1) -> DataFrame:
    """Five requests per universe ticker; URLs carry no credentials.

    ``universe`` has a ``ticker`` column.  Each ticker row is expanded by
    exploding the fixed five-endpoint array, a narrow step with no join.
    """
    rows = universe.select("ticker", F.explode(endpoint_specs(base_url, limit)).alias("_e"))
    return rows.select("ticker", F.col("_e.endpoint_name").alias("endpoint_name"),
                       F.concat(F.col("_e.p"), "ticker", F.col("_e.s")).alias("url"))


def _day_bounds(day) -> tuple:
    day = dt.date.fromisoformat(str(day)) if not isinstance(day, dt.date) else day
    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


def ok_pairs_on_day(responses: DataFrame, day) -> DataFrame:
    """Distinct (normalised ticker, endpoint) with an ok response whose run_ts falls on ``day``.

    The day is a half-open range on ``run_ts`` so the filter reaches the scan.
    """
    start, end = _day_bounds(day)
    on_day = responses.filter((F.col("run_ts") >= F.lit(start).cast("timestamp_ntz"))
                              & (F.col("run_ts") < F.lit(end).cast("timestamp_ntz")))
    return (on_day.filter(J.outcome() == "ok")
            .select(normalize_ticker("ticker").alias("ticker"), "endpoint_name").distinct())


def incremental_pull_plan(requests: DataFrame, responses: DataFrame, day) -> DataFrame:
    """Planned requests still missing an ok response on ``day``."""
    done = ok_pairs_on_day(responses, day)
    return requests.join(done, ["ticker", "endpoint_name"], "left_anti")


def latest_run_day(responses: DataFrame):
    """Date of the latest request (a one-row aggregate)."""
    return responses.agg(F.to_date(F.max("run_ts"))).first()[0]


def unlisted_tickers(responses: DataFrame, listed: DataFrame) -> DataFrame:
    """Requested tickers found neither in the ticker files nor on member pages.

    ``listed`` holds the normalised tickers of both sources (column ``ticker``).
    """
    req = (responses.select("response_id", normalize_ticker("ticker").alias("ticker"), "run_ts")
           .dropDuplicates(["response_id"]))
    per_ticker = req.groupBy("ticker").agg(F.count(F.lit(1)).alias("requests"),
                                           F.max("run_ts").alias("last_run_ts"))
    return per_ticker.join(listed.select("ticker").distinct(), "ticker", "left_anti")


def universe_coverage(list_tickers: DataFrame, page_tickers: DataFrame, responses: DataFrame) -> DataFrame:
    """Where each universe ticker is listed and how much ok API data exists for it."""
    universe = (list_tickers.select("ticker", F.lit(True).alias("in_lists"), F.lit(False).alias("in_pages"))
                .unionByName(page_tickers.select("ticker", F.lit(False).alias("in_lists"),
                                                 F.lit(True).alias("in_pages")))
                .filter(F.col("ticker").isNotNull())
                .groupBy("ticker").agg(F.max("in_lists").alias("in_lists"), F.max("in_pages").alias("in_pages")))
    ok = (responses.filter(J.outcome() == "ok")
          .select(normalize_ticker("ticker").alias("ticker"), "endpoint_name", "run_ts")
          .groupBy("ticker").agg(F.count_distinct("endpoint_name").cast("int").alias("ok_endpoints"),
                                 F.max("run_ts").alias("last_ok_ts")))
    return (universe.join(ok, "ticker", "left")
            .select("ticker", "in_lists", "in_pages",
                    F.coalesce("ok_endpoints", F.lit(0)).alias("ok_endpoints"), "last_ok_ts"))


def first_in_order(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row per ``key`` in ``order``, and how many rows it stood for.

    ``min`` of a struct led by the ordering columns is an aggregate with a
    map-side partial step, so a key repeated many times never gathers in one
    task.
    """
    others = [c for c in df.columns if c != key]
    packed = F.min(F.struct(*[F.col(c) for c in order + [c for c in others if c not in order]]))
    out = df.groupBy(key).agg(packed.alias("_first"), F.count(F.lit(1)).alias("_copies"))
    return out.select(key, *[F.col("_first")[c].alias(c) for c in others], "_copies")

