"""Whole jobs: read inputs, transform, write tables, and return what was stored.

Every job takes a ``Catalog`` (a root folder and the names of its replaced and
append-only tables).  The ``(spark, data_dir)`` wrappers keep their tables in the folder
``root``, so that later runs append and merge; without it they use a fresh
catalog under the session's shared folder.  Replaced tables are written, checked and then
published by name; append tables are written idempotently, so a
rerun over the same input adds nothing.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moatline.operators import checks as C
from moatline.operators import gold as G
from moatline.operators import landing as L
from moatline.operators import members as M
from moatline.operators import responses as R
from moatline.operators import silver as S
from moatline.operators import snapshot as N
from moatline.plans.reports import Gold
from moatline.plans.storage import Catalog
from moatline.plans.warehouse import HISTORY, provision_tables
from moatline.session import run_dir
from moatline.sources.files import export_csv
from moatline.sources.tables import Tables

#: Bronze tables and the functions that make their rows from responses.
LANDERS = {
    "profile": L.land_profiles,
    "income_statement": L.land_income_statements,
    "balance_sheet": L.land_balance_sheets,
    "cashflow": L.land_cashflow_statements,
    "ratios_ttm": L.land_ratios_ttm,
}


def new_catalog(spark: SparkSession, label: str, root: str | None = None) -> Catalog:
    """The catalog in the folder ``root``, or in a new folder under the session's shared folder."""
    return Catalog(spark, root or run_dir(spark, label))


def arrival_time(responses: DataFrame):
    """The time the last response arrived: a reproducible default load time."""
    return responses.agg(F.max("received_ts")).first()[0]


# --------------------------------------------------------------------------- snapshot

def write_company_snapshot(responses: DataFrame, path: str) -> DataFrame:
    """Write the 30-column snapshot of every requested ticker as CSV and read it back."""
    return export_csv(N.company_snapshot(responses), path)


def company_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "company_snapshot") + "/snapshot_csv"
    return write_company_snapshot(Tables(spark, data_dir).api_responses, path)


# --------------------------------------------------------------------------- raw layer and run log

ARCHIVE_COLUMNS = ["response_id", "fetch_date", "ticker", "endpoint_name", "outcome", "http_status_code", "body"]
LOG_COLUMNS = ["log_id", "run_ts", "ticker", "endpoint_name", "request_url", "http_status_code",
               "success_flag", "error_message"]


def archive_responses(catalog: Catalog, responses: DataFrame) -> DataFrame:
    """Append each not yet archived response once, partitioned by fetch date."""
    rows = R.raw_archive_rows(responses)
    catalog.append_new(rows, "bronze/raw_responses", key=["response_id"], partition_by=["fetch_date"])
    return catalog.read("bronze/raw_responses", rows.schema).select(*ARCHIVE_COLUMNS)


def archive_raw_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    catalog = new_catalog(spark, "archive_raw_responses", root)
    return archive_responses(catalog, Tables(spark, data_dir).api_responses)


def append_run_log(catalog: Catalog, responses: DataFrame, offset: int | None = None,
                   count_only: bool = False):
    """Append run-log rows for requests not logged yet; ids continue after the stored maximum.

    ``offset`` overrides the stored maximum (for a log kept elsewhere).
    Returns the stored log, or with ``count_only`` the number of rows appended.
    """
    table = "bronze/api_run_log"
    new = responses
    if catalog.exists(table):
        stored = catalog.read(table)
        if offset is None:
            offset = stored.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
        dated = responses.withColumn("run_date", F.to_date("run_ts"))
        logged = catalog.touched_partitions(stored, dated, ["run_date"]).select("run_date", "response_id")
        new = dated.join(logged, ["run_date", "response_id"], "left_anti").drop("run_date")
    rows = R.run_log_rows(new, offset or 0).withColumn("run_date", F.to_date("run_ts"))
    appended = rows.count()  # numbered rows are stored, so this does not number them again
    if appended:
        catalog.append_new(rows, table, key=["response_id"], partition_by=["run_date"])
    if count_only:
        return appended
    return catalog.read(table, rows.schema).select(*LOG_COLUMNS)


def api_run_log(spark: SparkSession, data_dir: str, offset: int | None = None, root: str | None = None) -> DataFrame:
    catalog = new_catalog(spark, "api_run_log", root)
    return append_run_log(catalog, Tables(spark, data_dir).api_responses, offset)


# --------------------------------------------------------------------------- bronze landing

def land_table(catalog: Catalog, responses: DataFrame, name: str, load_ts) -> tuple[int, int]:
    """Append the new rows of one bronze table, partitioned by fetch date, and of its quarantine.

    Returns how many rows the responses hold for each.  Rows stored by an
    earlier run are not added again.
    """
    rows = LANDERS[name](responses, load_ts).persist()
    good, bad = rows.agg(F.count_if(F.size("reasons") == 0), F.count_if(F.size("reasons") > 0)).first()
    if good:
        catalog.append_new(L.accepted(rows), f"bronze/{name}", key=["response_id", "pos"],
                           partition_by=["fmp_fetch_date"])
    if bad:
        catalog.append_new(L.rejected(rows), f"bronze/quarantine/{name}", key=["response_id", "pos"],
                           partition_by=["fmp_fetch_date"])
    rows.unpersist()
    return good, bad


def _land(spark: SparkSession, data_dir: str, name: str, load_ts, root: str | None) -> DataFrame:
    """Land one table from the stored responses and return all its rows."""
    responses = Tables(spark, data_dir).api_responses
    load_ts = load_ts or arrival_time(responses)
    catalog = new_catalog(spark, f"land_{name}", root)
    land_table(catalog, responses, name, load_ts)
    schema = L.accepted(LANDERS[name](responses, load_ts)).schema
    return catalog.read(f"bronze/{name}", schema).select(*schema.names)


def land_profiles(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    return _land(spark, data_dir, "profile", load_ts, root)


def land_income_statements(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    return _land(spark, data_dir, "income_statement", load_ts, root)


def land_balance_sheets(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    return _land(spark, data_dir, "balance_sheet", load_ts, root)


def land_cashflow_statements(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    return _land(spark, data_dir, "cashflow", load_ts, root)


def land_ratios_ttm(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    return _land(spark, data_dir, "ratios_ttm", load_ts, root)


def run_landing(catalog: Catalog, responses: DataFrame, load_ts) -> DataFrame:
    """The whole landing job; returns ``table_name, landed, quarantined`` for this run.

    Responses already in the raw archive are skipped, so a rerun lands
    nothing.  Each bronze table is appended partitioned by fetch date;
    quarantined rows go to ``bronze/quarantine/<table>`` with their reasons.
    Typed rows are persisted once and counted with one aggregate before they
    are written.  Bodies are not: each table reads those of its own endpoint
    where they lie, and only what a later run finds to be new is kept.  The new responses are written to the archive last, after
    every table derived from them, so an interrupted run is simply repeated.
    """
    spark = responses.sparkSession
    provision_tables(spark, catalog.root, prefix=catalog.prefix)
    archive = "bronze/raw_responses"
    new = responses
    if catalog.exists(archive):
        dated = responses.withColumn("fetch_date", F.to_date("run_ts"))
        seen = catalog.touched_partitions(catalog.read(archive), dated, ["fetch_date"])
        new = dated.join(seen.select("fetch_date", "response_id"), ["fetch_date", "response_id"],
                         "left_anti").drop("fetch_date").persist()
    counts = []
    for name in LANDERS:
        counts.append((name, *land_table(catalog, new, name, load_ts)))
    log_rows = append_run_log(catalog, new, count_only=True)
    raw_rows = new.select("response_id").distinct().count()
    if raw_rows:
        catalog.append_new(R.raw_archive_rows(new), archive, key=["response_id"], partition_by=["fetch_date"])
    if new is not responses:
        new.unpersist()
    for name in (*LANDERS, "api_run_log"):
        catalog.recover(f"bronze/{name}")
    summary = [("raw_responses", raw_rows, 0)] + counts + [("api_run_log", log_rows, 0)]
    return spark.createDataFrame(summary, "table_name string, landed bigint, quarantined bigint")


def land_bronze(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    api = Tables(spark, data_dir).api_responses
    catalog = new_catalog(spark, "land_bronze", root)
    return run_landing(catalog, api, load_ts or arrival_time(api))


# --------------------------------------------------------------------------- silver and gold

def stage_silver(catalog: Catalog, t: Tables, as_of=None, min_score: int = 5) -> dict[str, str]:
    """Write cleaned, merged, ratio, growth and score tables; their folders by table, not yet published."""
    latest = {
        "silver/income_statements": S.latest_income_statements(t.income_statements, as_of),
        "silver/balance_sheets": S.latest_balance_sheets(t.balance_sheets, as_of),
        "silver/cashflow_statements": S.latest_cashflow_statements(t.cashflow_statements, as_of),
        "silver/profiles": S.latest_profiles(t.profiles, as_of),
        "silver/ratios_ttm": S.latest_ratios_ttm(t.ratios_ttm, as_of),
    }
    staged = {name: catalog.stage(df, name) for name, df in latest.items()}
    read = {name: catalog.spark.read.parquet(path) for name, path in staged.items()}
    merged = S.merged_financials(*[read[f"silver/{n}"] for n in
                                   ("income_statements", "balance_sheets", "cashflow_statements",
                                    "profiles", "ratios_ttm")])
    staged["silver/merged_financials"] = catalog.stage(merged, "silver/merged_financials")
    merged = catalog.spark.read.parquet(staged["silver/merged_financials"])
    staged["silver/fiscal_year_ratios"] = catalog.stage(S.fiscal_year_ratios(merged), "silver/fiscal_year_ratios")
    staged["silver/growth_metrics"] = catalog.stage(S.growth_metrics(merged), "silver/growth_metrics")
    staged["silver/quality_scores"] = catalog.stage(S.quality_scores(merged, min_score), "silver/quality_scores")
    staged["silver/fundamentals"] = catalog.stage(S.silver_fundamentals(merged, min_score), "silver/fundamentals")
    return staged


def run_silver(catalog: Catalog, t: Tables, as_of=None, min_score: int = 5) -> DataFrame:
    """Rebuild all silver tables and publish them together."""
    catalog.publish(stage_silver(catalog, t, as_of, min_score))
    return catalog.read("silver/fundamentals")


def silver_refresh(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    return run_silver(new_catalog(spark, "silver_refresh", root), Tables(spark, data_dir), as_of)


GOLD_COLUMNS = ["ticker", "value_per_share", "implied_g", "margin_of_safety", "quality_score",
                "overall_rank", "on_watchlist"]


def gold_summary(g: Gold) -> dict[str, DataFrame]:
    """The gold tables of one silver state: valuation, rankings and the watchlist."""
    watch = G.watchlist(g.candidates, g.profiles)
    ranks = G.overall_ranks(g.candidates)
    valuation = (g.candidates.select("ticker", "value_per_share", "margin_of_safety", "quality_score")
                 .join(G.implied_growth(g.dcf).select("ticker", "implied_g"), "ticker")
                 .join(ranks, "ticker")
                 .join(watch.select("ticker", F.lit(True).alias("_w")), "ticker", "left")
                 .select(*[c for c in GOLD_COLUMNS if c != "on_watchlist"],
                         F.coalesce("_w", F.lit(False)).alias("on_watchlist")))
    return {
        "gold/valuation": valuation.select(*GOLD_COLUMNS),
        "gold/ranking_overall": g.candidates.join(ranks, "ticker").select(
            F.col("overall_rank").alias("rank"), "ticker", "margin_of_safety", "quality_score"),
        "gold/ranking_by_sector": G.top_companies_by_sector(g.candidates, g.profiles),
        "gold/watchlist": watch,
    }


def stage_gold(catalog: Catalog, g: Gold) -> dict[str, str]:
    """Write every gold table; their folders by table, not yet published.

    The valued candidates, latest profiles and valuation inputs are written
    once to staging and read back, so the four gold tables do not each
    recompute the silver chain.
    """
    read = catalog.spark.read.parquet
    g.candidates = read(catalog.stage(g.candidates, "staging/gold_candidates"))
    g.dcf = read(catalog.stage(g.dcf, "staging/gold_dcf"))
    g.profiles = read(catalog.stage(g.profiles, "staging/gold_profiles"))
    return {name: catalog.stage(df, name) for name, df in gold_summary(g).items()}


def run_gold(catalog: Catalog, g: Gold) -> DataFrame:
    """Rebuild all gold tables and publish them together."""
    catalog.publish(stage_gold(catalog, g))
    return catalog.read("gold/valuation")


def gold_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return run_gold(new_catalog(spark, "gold_refresh", root), Gold(spark, data_dir))


def publish_watchlist(catalog: Catalog, g: Gold, min_margin: float = 0.25) -> DataFrame:
    """Replace the dashboard's watchlist table."""
    watch = G.watchlist(g.candidates, g.profiles, min_margin)
    return catalog.full_refresh(watch, "gold/watchlist")


def watchlist(spark: SparkSession, data_dir: str, min_margin: float = 0.25, root: str | None = None) -> DataFrame:
    return publish_watchlist(new_catalog(spark, "watchlist", root), Gold(spark, data_dir), min_margin)


# --------------------------------------------------------------------------- nightly job

def with_landed(catalog: Catalog, stored: Tables) -> SimpleNamespace:
    """The landed history together with the rows that the landing job added to the bronze tables.

    A row whose response held no figure at all is left out, so that it never
    hides an older one.
    """
    both = {}
    for table, source in HISTORY.items():
        history, landed = getattr(stored, source), catalog.spark.table(catalog.name(f"bronze/{table}"))
        own = [F.col(c).cast("string") for c in history.columns if c not in ("ticker", "fmp_fetch_date", "load_ts", "roe", "roa")]
        both[source] = history.unionByName(landed.filter(F.coalesce(*own).isNotNull()).select(*history.columns))
    return SimpleNamespace(**both)


def screen_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Value, score and watchlist place of each company in two gold valuations, and whether it entered or left the list."""
    old = before.select("ticker", F.col("value_per_share").alias("old_value_per_share"), F.col("quality_score").alias("old_quality_score"),
                        F.col("on_watchlist").alias("was_on_watchlist"))
    new = after.select("ticker", "value_per_share", "quality_score", "on_watchlist")
    both = old.join(new, "ticker", "full").fillna(False, ["was_on_watchlist", "on_watchlist"])
    change = (F.when(F.col("on_watchlist") & ~F.col("was_on_watchlist"), "entered")
              .when(F.col("was_on_watchlist") & ~F.col("on_watchlist"), "left").otherwise("none"))
    return both.select("ticker", "old_value_per_share", "value_per_share", "old_quality_score", "quality_score",
                       "was_on_watchlist", "on_watchlist", change.alias("change"))


def run_nightly(catalog: Catalog, stored: Tables, responses: DataFrame) -> DataFrame:
    """Land new responses, rebuild silver and gold on them, and report what changed for each company.

    Silver, gold and the report are written first and published together.
    The first run compares with the history alone, later runs with the gold
    tables of the run before; a rerun lands nothing and reports no change.
    """
    spark = catalog.spark
    if catalog.exists("gold/valuation"):
        before = catalog.read("gold/valuation")
    else:
        before = spark.read.parquet(stage_gold(catalog, Gold(spark, None, tables=stored))["gold/valuation"])
    run_landing(catalog, responses, F.col("run_ts"))
    tables = with_landed(catalog, stored)
    staged = stage_silver(catalog, tables) | stage_gold(catalog, Gold(spark, None, tables=tables))
    report = screen_changes(before, spark.read.parquet(staged["gold/valuation"]))
    staged["gold/changes"] = catalog.stage(report, "gold/changes")
    catalog.publish(staged)
    return catalog.read("gold/changes")


def nightly_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return run_nightly(new_catalog(spark, "nightly_refresh", root), t, t.api_responses)


# --------------------------------------------------------------------------- index members

def run_member_load(catalog: Catalog, pages: DataFrame, snapshot_date=None, run_ts=None) -> dict:
    """Load one snapshot's members: check, stage, reconcile, then publish.

    Fails on an empty result or a null ticker, before anything is published,
    so the previously published member table stays readable.
    """
    provision_tables(catalog.spark, catalog.root, prefix=catalog.prefix)
    out = M.load_index_members(pages, snapshot_date, run_ts)
    members = out["members"].persist()
    expected = C.check_not_empty_not_null(members, "ticker")
    C.check_unique(members, ["ticker"])
    path = catalog.stage(members, "bronze/sp500_tickers")
    C.reconcile_load(catalog.spark.read.parquet(path), expected, "bronze/sp500_tickers")
    reports = {"bronze/quarantine/sp500_tickers": catalog.stage(out["rejected"], "bronze/quarantine/sp500_tickers"),
               "reports/unusable_pages": catalog.stage(out["unusable_pages"], "reports/unusable_pages"),
               "reports/duplicates_removed": catalog.stage(out["removed"], "reports/duplicates_removed")}
    catalog.publish({"bronze/sp500_tickers": path, **reports})
    members.unpersist()
    return {name: catalog.read(name) for name in ("bronze/sp500_tickers", *reports)}


def load_index_members(spark: SparkSession, data_dir: str, snapshot_date=None, run_ts=None,
                       root: str | None = None) -> DataFrame:
    pages = Tables(spark, data_dir).listing_pages
    run_ts = run_ts or pages.agg(F.max("fetched_at")).first()[0]
    stored = run_member_load(new_catalog(spark, "load_index_members", root), pages, snapshot_date, run_ts)
    return stored["bronze/sp500_tickers"].select("ticker", "company_name", "source", "load_date", "load_ts")


def members_scd2(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the snapshots that the stored membership history lacks, one by one.

    A first run builds the history of all snapshots but the latest at once.
    """
    catalog = new_catalog(spark, "members_scd2", root)
    pages = Tables(spark, data_dir).listing_pages
    dates = sorted(r[0] for r in pages.select(F.to_date("fetched_at")).distinct().collect())  # one row a snapshot
    table = "silver/member_history"
    if not catalog.exists(table):
        catalog.full_refresh(M.membership_spells(pages.filter(F.to_date("fetched_at") < F.lit(dates[-1]))), table)
        dates = dates[-1:]
    merged = catalog.read(table).agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    for day in dates:
        if merged is None or day > merged:
            merge_member_snapshot(catalog, pages, day)
    return catalog.read(table)


def merge_member_snapshot(catalog: Catalog, pages: DataFrame, snapshot_date) -> DataFrame:
    """Merge one snapshot into the stored membership history (idempotent per snapshot)."""
    members = M.first_member_rows(pages, snapshot_date)
    table = "silver/member_history"
    if catalog.exists(table):
        history = catalog.read(table)
        merged = M.merge_membership(history, members, snapshot_date)
    else:
        merged = members.select("ticker", F.lit(snapshot_date).cast("date").alias("valid_from"),
                                F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
                                "company_name")
    return catalog.full_refresh(merged, table)


def profile_history_scd2(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the latest profile fetches into the stored version history.

    A first run builds the history of all fetch dates but the latest at once.
    """
    catalog = new_catalog(spark, "profile_history_scd2", root)
    profiles, table = Tables(spark, data_dir).profiles, "silver/profile_history"
    if catalog.exists(table):
        since = catalog.read(table).agg(F.max("valid_from")).first()[0]
    else:
        since = profiles.agg(F.max("fmp_fetch_date")).first()[0]
        catalog.full_refresh(S.profile_history(profiles.filter(F.col("fmp_fetch_date") < F.lit(since))), table)
    landed = profiles if since is None else profiles.filter(F.col("fmp_fetch_date") >= F.lit(since))
    return catalog.full_refresh(S.merge_profile_history(catalog.read(table), landed), table)


def merge_statement_updates(spark: SparkSession, data_dir: str, load_ts=None, root: str | None = None) -> DataFrame:
    """Land income statements from responses and upsert them into the stored income table.

    A first run makes that table from the landed history.
    """
    t = Tables(spark, data_dir)
    catalog, table = new_catalog(spark, "merge_statement_updates", root), "silver/income_statements"
    if not catalog.exists(table):
        catalog.full_refresh(S.latest_income_statements(t.income_statements), table)
    updates = L.accepted(L.land_income_statements(t.api_responses, load_ts or arrival_time(t.api_responses)))
    merged = S.merge_statement_updates(catalog.read(table).withColumn("fiscal_year", F.col("fiscal_year").cast("string")), updates)
    return catalog.full_refresh(merged, table)
