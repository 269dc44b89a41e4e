"""Operators over the raw API response log.

Each row of the response table is one HTTP request.  The same request may be
delivered twice (identical in every column), so every operator first reduces
to one row per ``response_id`` after projecting only the columns it needs;
the wide ``body`` column is carried only by operators that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moatline.functions import jsonbody as J
from moatline.functions.secrets import redact
from moatline.functions.text import first_truthy, normalize_ticker
from moatline.operators.common import consecutive_ids, max_by_struct


def distinct_requests(responses: DataFrame, *cols: Column | str) -> DataFrame:
    """One row per ``response_id`` with the given columns (copies are identical)."""
    return responses.select("response_id", *cols).dropDuplicates(["response_id"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each request as 'error', 'http_error', 'empty' or 'ok'.

    ``n_elements`` is the length of a JSON-array body, else null.  ``ticker``
    and ``endpoint_name`` are copied unchanged.
    """
    return distinct_requests(
        responses, "ticker", "endpoint_name",
        J.outcome().alias("outcome"), J.array_length("body").alias("n_elements"))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and the normalised ticker ``ticker_norm``."""
    return responses.withColumns({"outcome": J.outcome(), "ticker_norm": normalize_ticker("ticker")})


def run_summary(responses: DataFrame) -> DataFrame:
    """Per run: time span, distinct requests, distinct tickers, successes and failures."""
    req = distinct_requests(responses, "run_id", "run_ts", normalize_ticker("ticker").alias("t"),
                            (J.outcome() == "ok").alias("is_ok"))
    return (req.groupBy("run_id").agg(
        F.min("run_ts").alias("first_run_ts"), F.max("run_ts").alias("last_run_ts"),
        F.count(F.lit(1)).alias("requests"), F.count_distinct("t").alias("tickers"),
        F.count_if("is_ok").alias("ok"))
        .withColumn("failed", F.col("requests") - F.col("ok"))
        .select("run_id", "first_run_ts", "last_run_ts", "requests", "tickers", "ok", "failed"))


def http_error_breakdown(responses: DataFrame) -> DataFrame:
    """Failed requests (no status, or not 200) per endpoint and status."""
    failed = responses.filter(F.col("http_status_code").isNull() | (F.col("http_status_code") != 200))
    req = distinct_requests(failed, "endpoint_name", "http_status_code", "run_ts",
                            normalize_ticker("ticker").alias("t"))
    return req.groupBy("endpoint_name", "http_status_code").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("t").alias("tickers"),
        F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"))


def _micros(c: str) -> Column:
    """Microseconds on the column's own clock, whatever the session's time zone."""
    t = F.col(c)
    seconds = F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def late_arrivals(responses: DataFrame, hours: float = 1.0) -> DataFrame:
    """Requests stored more than ``hours`` after they were made, with the delay in seconds."""
    lag = _micros("received_ts") - _micros("run_ts")
    late = responses.filter(lag > F.lit(int(hours * 3600 * 1_000_000)))
    return distinct_requests(
        late, normalize_ticker("ticker").alias("ticker"), "endpoint_name", "run_ts", "received_ts",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))


def stale_tickers(responses: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Ticker and endpoint pairs whose last success is older than ``days``, or never happened.

    ``as_of`` defaults to the latest request time in the table; only requests
    at or before it count.
    """
    if as_of is None:
        as_of = responses.agg(F.max("run_ts")).first()[0]
    anchor = F.lit(as_of).cast("timestamp_ntz")
    scoped = responses.filter(F.col("run_ts") <= anchor)
    pairs = (scoped.select(normalize_ticker("ticker").alias("ticker"), "endpoint_name",
                           F.when(J.outcome() == "ok", F.col("run_ts")).alias("ok_ts"))
             .groupBy("ticker", "endpoint_name")
             .agg(F.max("ok_ts").alias("last_ok_ts"))
             .withColumn("_as_of", anchor))
    gap = _micros("_as_of") - _micros("last_ok_ts")
    day = F.lit(86_400 * 1_000_000)
    return (pairs.filter(F.col("last_ok_ts").isNull() | (gap > F.lit(days) * day))
            .select("ticker", "endpoint_name", "last_ok_ts",
                    F.floor(gap / day).cast("int").alias("days_stale")))


def approx_distinct_tickers_daily(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised tickers per day and endpoint (HyperLogLog++).

    Repeated deliveries cannot change a distinct count, so no de-duplication
    shuffle is needed; each task keeps one sketch per group.
    """
    return (responses.groupBy(F.to_date("run_ts").alias("run_date"), "endpoint_name")
            .agg(F.approx_count_distinct(normalize_ticker("ticker"), rsd).cast("double")
                 .alias("approx_tickers")))


def ticker_request_counts(responses: DataFrame) -> DataFrame:
    """Distinct requests and failures per normalised ticker."""
    req = distinct_requests(responses, normalize_ticker("ticker").alias("ticker"),
                            (J.outcome() != "ok").alias("is_failed"))
    return req.groupBy("ticker").agg(F.count(F.lit(1)).alias("requests"),
                                     F.count_if("is_failed").alias("failed"))


def most_failed_tickers(responses: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` tickers by failed requests, ties by ticker."""
    order = [F.col("failed").desc(), F.col("ticker").asc_nulls_first()]
    top = ticker_request_counts(responses).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ticker", "failed", "requests")


def heavy_requested_tickers(responses: DataFrame, phi: float = 0.01) -> DataFrame:
    """Tickers taking at least ``phi`` of all requests, with their request counts.

    Counts are exact: a grouped count with a map-side partial step is cheap
    even for a ticker holding a large share of the rows, and exact counts meet
    any error bound an approximate sketch would offer.
    """
    total = responses.select("response_id").distinct().count()
    counts = ticker_request_counts(responses).select("ticker", F.col("requests").alias("est_requests"))
    return counts.filter(F.col("est_requests") >= F.lit(phi * total))


def profile_quote_rows(responses: DataFrame) -> DataFrame:
    """Quotes from ok profile responses whose first record has a numeric price.

    Returns ``response_id, ticker, run_ts, price, market_cap`` with the ticker
    normalised and market cap ``marketCap|mktCap`` (whole numbers only).
    Repeated deliveries are kept; see :func:`profile_quotes`.
    """
    profiles = responses.filter((F.col("endpoint_name") == "profile") & (J.outcome() == "ok"))
    rec = profiles.select("response_id", normalize_ticker("ticker").alias("ticker"), "run_ts",
                          J.first_record("body").alias("rec"))
    quotes = rec.select("response_id", "ticker", "run_ts",
                        J.double(F.col("rec"), "price").alias("price"),
                        first_truthy(J.whole(F.col("rec"), "marketCap"),
                                     J.whole(F.col("rec"), "mktCap")).alias("market_cap"))
    return quotes.filter(F.col("price").isNotNull())


def profile_quotes(responses: DataFrame) -> DataFrame:
    """One quote per request (bodies are parsed before the de-duplication shuffle)."""
    return profile_quote_rows(responses).dropDuplicates(["response_id"])


def daily_price_summary(responses: DataFrame) -> DataFrame:
    """Per ticker and day: first, last, low and high quoted price and the quote count."""
    q = profile_quotes(responses).withColumn("quote_date", F.to_date("run_ts"))
    key = F.struct("run_ts", "response_id")
    return q.groupBy("ticker", "quote_date").agg(
        F.min_by("price", key).alias("first_price"), F.max_by("price", key).alias("last_price"),
        F.min("price").alias("low"), F.max("price").alias("high"),
        F.count(F.lit(1)).alias("quotes"))


def latest_prices(responses: DataFrame) -> DataFrame:
    """Each ticker's latest quote by request time, then response id."""
    latest = max_by_struct(profile_quotes(responses), ["ticker"], ["run_ts", "response_id"],
                           ["price", "market_cap"])
    return latest.select("ticker", "price", "market_cap", F.col("run_ts").alias("as_of_ts"),
                         "response_id")


def raw_archive_rows(responses: DataFrame) -> DataFrame:
    """One row per request for the raw archive: bodies byte for byte, no URL or key."""
    return distinct_requests(
        responses, F.to_date("run_ts").alias("fetch_date"), normalize_ticker("ticker").alias("ticker"),
        "endpoint_name", J.outcome().alias("outcome"), "http_status_code", "body")


def run_log_rows(responses: DataFrame, offset: int | Column = 0) -> DataFrame:
    """Run-log rows with the API key redacted and ids continuing after ``offset``.

    ``log_id`` numbers requests by (run_ts, response_id) from ``offset + 1``.
    URLs are cut to 1000 characters and error messages to 2000, after
    redaction.  ``response_id`` is kept so a rerun can skip logged requests.
    """
    req = distinct_requests(
        responses, "run_ts", "ticker", "endpoint_name",
        F.substring(redact("request_url"), 1, 1000).alias("request_url"),
        "http_status_code", (J.outcome() == "ok").alias("success_flag"),
        F.substring(redact("error_message", "request_url"), 1, 2000).alias("error_message"))
    numbered = consecutive_ids(req, ["run_ts", "response_id"], start=offset, name="log_id")
    return numbered.select("log_id", "run_ts", "ticker", "endpoint_name", "request_url",
                           "http_status_code", "success_flag", "error_message", "response_id")
