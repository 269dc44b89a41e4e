"""Structured Streaming over the API response feed.

The response table is read as a file stream in storage order.  Four jobs:

* landing the raw layer exactly once (``land_raw_stream``): each micro-batch
  is reduced to one row per request and appended only for ids not stored,
  with the anti-join pruned to the fetch dates the batch touches, so replays
  after a restart, repeated deliveries and late rows are all handled by the
  sink itself;
* per-hour endpoint health (``endpoint_health_stream``): new requests are
  added to a table by id, and the hours they fall into are counted anew from
  it, so a request counts in its hour however late it arrives;
* latest prices (``latest_price_stream``): the newest quote per ticker is
  kept in state as the ``max`` of (run_ts, response_id, ...), so an older
  response arriving late never replaces a newer one;
* buy signals (``buy_signal_stream``): quotes at or below a watched company's
  buy price are added to a table by id; first, lowest and number of signals
  are read from it, so they do not depend on the order of arrival.

Progress and state live in the checkpoint folder; restarting with the same
folder resumes without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moatline.functions import jsonbody as J
from moatline.operators import responses as R
from moatline.plans.reports import Gold
from moatline.plans.storage import Catalog
from moatline.session import run_dir

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("run_ts", T.TimestampNTZType()), T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()), T.StructField("endpoint_name", T.StringType()),
    T.StructField("request_url", T.StringType()), T.StructField("http_status_code", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error_message", T.StringType()),
])


def response_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the response table (a folder, a single Parquet file or a pattern for either) as a stream."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response table of a data folder as a stream; the pattern also matches a single file."""
    return response_stream(spark, f"{data_dir.rstrip('/')}/api_responses{{.parquet,}}")


def _run(stream: DataFrame, checkpoint: str, handler, mode: str = "append", available_now: bool = True):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------------------- raw layer

RAW_TABLE = "raw/responses"


def land_raw_stream(stream: DataFrame, catalog: Catalog, checkpoint: str, available_now: bool = True):
    """Start the exactly-once raw landing; returns the running query."""
    def land(batch: DataFrame, batch_id: int) -> None:
        catalog.append_new(R.raw_archive_rows(batch), RAW_TABLE, key=["response_id"],
                           partition_by=["fetch_date"])
    return _run(stream, checkpoint, land, available_now=available_now)


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_land_responses")
    catalog = Catalog(spark, root)
    query = land_raw_stream(stored_responses(spark, data_dir),
                            catalog, root + "/_checkpoint")
    query.awaitTermination()
    return catalog.read(RAW_TABLE).select("response_id", "fetch_date", "ticker", "endpoint_name", "outcome",
                                          "http_status_code", "body")


# --------------------------------------------------------------------------- endpoint health

HEALTH_TABLE = "ops/endpoint_health"
REQUEST_TABLE = "ops/endpoint_requests"
HEALTH_KEY = ["window_start", "endpoint_name"]
HEALTH_COLUMNS = HEALTH_KEY + ["requests", "ok", "empty", "http_error", "error"]


def health_rows(responses: DataFrame) -> DataFrame:
    """One narrow row per request: its hour, endpoint and outcome."""
    return responses.select("response_id", F.window("run_ts", "1 hour").start.alias("window_start"), "endpoint_name",
                            J.outcome().alias("outcome"), F.to_date("run_ts").alias("run_date")).dropDuplicates(["response_id"])


def endpoint_health_counts(requests: DataFrame) -> DataFrame:
    """Requests counted per run-time hour, endpoint and outcome."""
    return requests.groupBy(*HEALTH_KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "empty", "http_error", "error")])


def upsert(catalog: Catalog, updates: DataFrame, table: str, key: list[str]) -> None:
    """Replace the rows of ``key`` values present in ``updates`` and publish a new version."""
    if catalog.exists(table):
        kept = catalog.read(table).join(updates.select(*key), key, "left_anti")
        merged = kept.unionByName(updates.select(*kept.columns))
    else:
        merged = updates
    catalog.full_refresh(merged, table)


def endpoint_health_stream(stream: DataFrame, catalog: Catalog, checkpoint: str, available_now: bool = True):
    """Start the hourly endpoint-health job; returns the running query.

    Each batch adds its new requests to a table by id and counts the hours it
    touches anew from that table, so requests count in their hour however late
    they arrive, and a replayed batch changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = health_rows(batch).persist()
        catalog.append_new(rows, REQUEST_TABLE, key=["response_id"], partition_by=["run_date"])
        if catalog.exists(REQUEST_TABLE):
            known = catalog.touched_partitions(catalog.read(REQUEST_TABLE), rows, ["run_date"])
            hours = rows.select("window_start").distinct()
            upsert(catalog, endpoint_health_counts(known.join(hours, "window_start", "left_semi")), HEALTH_TABLE, HEALTH_KEY)
        rows.unpersist()
    return _run(stream, checkpoint, merge, available_now=available_now)


def stream_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_endpoint_health")
    catalog = Catalog(spark, root)
    query = endpoint_health_stream(stored_responses(spark, data_dir),
                                   catalog, root + "/_checkpoint")
    query.awaitTermination()
    return catalog.read(HEALTH_TABLE).select(*HEALTH_COLUMNS)


# --------------------------------------------------------------------------- latest prices

PRICE_TABLE = "ops/current_prices"
PRICE_COLUMNS = ["ticker", "price", "market_cap", "as_of_ts", "response_id"]


def latest_quotes(stream: DataFrame) -> DataFrame:
    """The newest quote per ticker, kept in state; order is (run_ts, response_id)."""
    quotes = R.profile_quote_rows(stream)
    latest = quotes.groupBy("ticker").agg(
        F.max(F.struct("run_ts", "response_id", "price", "market_cap")).alias("q"))
    return latest.select("ticker", F.col("q.price").alias("price"), F.col("q.market_cap").alias("market_cap"),
                         F.col("q.run_ts").alias("as_of_ts"), F.col("q.response_id").alias("response_id"))


def latest_price_stream(stream: DataFrame, catalog: Catalog, checkpoint: str, available_now: bool = True):
    """Start the current-price job; returns the running query."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(*PRICE_COLUMNS)
        if catalog.exists(PRICE_TABLE):
            both = catalog.read(PRICE_TABLE).select(*PRICE_COLUMNS).unionByName(updates)
            updates = both.groupBy("ticker").agg(
                F.max(F.struct("as_of_ts", "response_id", "price", "market_cap")).alias("q")).select(
                "ticker", "q.price", "q.market_cap", "q.as_of_ts", "q.response_id")
        catalog.full_refresh(updates, PRICE_TABLE)
    return _run(latest_quotes(stream), checkpoint, merge, mode="update", available_now=available_now)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "stream_latest_prices")
    catalog = Catalog(spark, root)
    query = latest_price_stream(stored_responses(spark, data_dir),
                                catalog, root + "/_checkpoint")
    query.awaitTermination()
    return catalog.read(PRICE_TABLE).select(*PRICE_COLUMNS)


# --------------------------------------------------------------------------- buy signals

SIGNAL_TABLE = "ops/buy_signal_quotes"


def watched_companies(g: Gold, min_margin: float = 0.25) -> DataFrame:
    """Quality companies that trade, with the price at or below which they are a buy."""
    trading = g.profiles.filter(~F.col("is_etf") & F.col("is_actively_trading")).select("ticker")
    return (g.candidates.filter(F.col("passes") & (F.col("value_per_share") > 0)).join(trading, "ticker", "left_semi")
            .select("ticker", (F.col("value_per_share") * (1 - min_margin)).alias("buy_price")))


def buy_signal_stream(stream: DataFrame, watched: DataFrame, catalog: Catalog, checkpoint: str, available_now: bool = True):
    """Start watching for quotes at or below a buy price; returns the running query.

    ``watched`` is a stored table that stays as it is during the run.  Each
    request is kept once, so repeats and replayed batches add nothing.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        quotes = R.profile_quote_rows(batch).join(watched, "ticker")
        signals = (quotes.filter((F.col("price") > 0) & (F.col("price") <= F.col("buy_price"))).drop("market_cap")
                   .dropDuplicates(["response_id"]).withColumn("run_date", F.to_date("run_ts")).persist())
        if signals.count():
            catalog.append_new(signals, SIGNAL_TABLE, key=["response_id"], partition_by=["run_date"])
        signals.unpersist()
    return _run(stream, checkpoint, keep, available_now=available_now)


def buy_signals(catalog: Catalog) -> DataFrame:
    """Each signalled company's first signal, lowest price and number of signals so far."""
    kept = catalog.read(SIGNAL_TABLE, "ticker string, buy_price double, run_ts timestamp_ntz, response_id bigint, price double")
    first = F.min(F.struct("run_ts", "response_id", "price"))
    return kept.groupBy("ticker").agg(F.first("buy_price").alias("buy_price"), first.alias("first"), F.min("price").alias("lowest_price"),
                                      F.count(F.lit(1)).alias("signals")).select(
        "ticker", "buy_price", F.col("first.run_ts").alias("first_signal_ts"), F.col("first.price").alias("first_price"),
        "lowest_price", "signals")


def stream_buy_signals(spark: SparkSession, data_dir: str, min_margin: float = 0.25) -> DataFrame:
    """Watch all stored responses as a stream for companies at their buy price."""
    root = run_dir(spark, "stream_buy_signals")
    catalog = Catalog(spark, root)
    watched = catalog.full_refresh(watched_companies(Gold(spark, data_dir), min_margin), "ops/watched_companies")
    buy_signal_stream(stored_responses(spark, data_dir), watched, catalog, root + "/_checkpoint").awaitTermination()
    return buy_signals(catalog)
