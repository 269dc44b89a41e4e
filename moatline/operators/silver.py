"""Silver layer: cleaned statement history and derived fundamentals.

Landed tables hold every fetch: each fetch of a statement repeats the last
five fiscal years, later fetches may restate figures, and some rows were
loaded twice.  The operators here clean text, keep the latest fetch per
statement, merge the statements per ticker and fiscal year, and derive
ratios, growth and a quality score.  Every choice among rows uses a total
order, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moatline.functions.text import blank_to_null, normalize_ticker, strip_ws
from moatline.operators.common import latest_per_key

STATEMENT_KEY = ["ticker", "statement_date", "period"]
FETCH_ORDER = ["fmp_fetch_date", "load_ts"]

INCOME_COLUMNS = ["ticker", "statement_date", "fiscal_year", "period", "revenue", "gross_profit",
                  "operating_income", "net_income", "eps", "weighted_avg_shares_diluted",
                  "reported_currency", "fmp_fetch_date", "load_ts"]
BALANCE_COLUMNS = ["ticker", "statement_date", "fiscal_year", "period", "cash_and_short_term_investments",
                   "total_assets", "total_debt", "net_debt", "total_equity", "reported_currency",
                   "fmp_fetch_date", "load_ts"]
CASHFLOW_COLUMNS = ["ticker", "statement_date", "fiscal_year", "period", "operating_cash_flow",
                    "capital_expenditure", "free_cash_flow", "net_income", "reported_currency",
                    "fmp_fetch_date", "load_ts"]
PROFILE_COLUMNS = ["ticker", "company_name", "sector", "industry", "current_price", "market_cap", "beta",
                   "country", "currency", "website", "ceo", "ipo_date", "is_etf", "is_actively_trading",
                   "fmp_fetch_date", "load_ts"]
PROFILE_TEXT = ["company_name", "sector", "industry", "country", "currency", "website", "ceo"]
RATIO_COLUMNS = ["ticker", "pe_ratio", "pb_ratio", "ps_ratio", "current_ratio", "debt_to_equity",
                 "gross_margin", "operating_margin", "net_margin", "roe", "roa", "fmp_fetch_date", "load_ts"]


# --------------------------------------------------------------------------- cleaning

def clean_statements(df: DataFrame) -> DataFrame:
    """Normalise ticker, strip text (blank -> null), upper-case period, fiscal_year -> int.

    ``fiscal_year`` becomes an int only when its stripped text is all ASCII
    digits (and fits); anything else is null.
    """
    fy = strip_ws("fiscal_year")
    return df.withColumns({
        "ticker": normalize_ticker("ticker"),
        "fiscal_year": F.when(fy.rlike(r"\A[0-9]+\z"), fy).try_cast("int"),
        "period": F.upper(blank_to_null("period")),
        "reported_currency": blank_to_null("reported_currency"),
    })


def clean_profiles(df: DataFrame) -> DataFrame:
    """Normalise ticker and strip the text columns (blank -> null, case kept)."""
    changes = {"ticker": normalize_ticker("ticker")}
    changes.update({c: blank_to_null(c) for c in PROFILE_TEXT})
    return df.withColumns(changes).select(*df.columns)


def _latest_order(columns: list[str], key: list[str]) -> list[Column]:
    rest = [c for c in columns if c not in key and c not in FETCH_ORDER]
    return ([F.col(c).desc_nulls_last() for c in FETCH_ORDER]
            + [F.col(c).asc_nulls_first() for c in rest])


def _as_of(df: DataFrame, as_of) -> DataFrame:
    return df if as_of is None else df.filter(F.col("fmp_fetch_date") <= F.lit(as_of).cast("date"))


def by_ticker(df: DataFrame) -> DataFrame:
    """Hash-partition on the normalised ticker.

    Every later step of the silver and gold chain groups, windows or joins on
    keys that start with the ticker, and a hash partitioning on ``ticker``
    satisfies all of them.  Only latest rows are partitioned this way: taking
    them first lets each task drop a ticker's older fetches before the shuffle.
    """
    return df.repartition("ticker")


def latest_statements(df: DataFrame, columns: list[str], as_of=None) -> DataFrame:
    """Cleaned statements, latest fetch per (ticker, statement_date, period), nulls matching."""
    cleaned = clean_statements(_as_of(df.select(*columns), as_of))
    return latest_per_key(cleaned, STATEMENT_KEY, _latest_order(columns, STATEMENT_KEY))


def latest_income_statements(df: DataFrame, as_of=None) -> DataFrame:
    return latest_statements(df, INCOME_COLUMNS, as_of)


def latest_balance_sheets(df: DataFrame, as_of=None) -> DataFrame:
    return latest_statements(df, BALANCE_COLUMNS, as_of)


def latest_cashflow_statements(df: DataFrame, as_of=None) -> DataFrame:
    return latest_statements(df, CASHFLOW_COLUMNS, as_of)


def latest_profiles(df: DataFrame, as_of=None) -> DataFrame:
    """Cleaned profiles, each ticker's latest fetch."""
    cleaned = clean_profiles(_as_of(df.select(*PROFILE_COLUMNS), as_of))
    return latest_per_key(cleaned, ["ticker"], _latest_order(PROFILE_COLUMNS, ["ticker"]))


def latest_ratios_ttm(df: DataFrame, as_of=None) -> DataFrame:
    """Each ticker's latest trailing-twelve-month ratios (ticker normalised)."""
    cleaned = _as_of(df.select(*RATIO_COLUMNS), as_of).withColumn("ticker", normalize_ticker("ticker"))
    return latest_per_key(cleaned, ["ticker"], _latest_order(RATIO_COLUMNS, ["ticker"]))


def latest_at_dates(df: DataFrame, columns: list[str], key: list[str], dates: list[date]) -> DataFrame:
    """The rows that were the latest fetch of their key at each of ``dates``, with that date as ``as_of``.

    ``df`` is cleaned.  A row is the latest from its fetch date until the
    next fetch of the key, so one pass over the history serves all dates.
    """
    newer = F.lag("fmp_fetch_date").over(Window.partitionBy(*key).orderBy(*_latest_order(columns, key)))
    days = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    in_force = F.filter(days, lambda d: (d >= F.col("fmp_fetch_date")) & (F.col("_newer").isNull() | (d < F.col("_newer"))))
    return df.select(*columns).withColumn("_newer", newer).withColumn("as_of", F.explode(in_force)).drop("_newer")


# --------------------------------------------------------------------------- merge

MERGED_COLUMNS = ["ticker", "fiscal_year", "period", "revenue", "gross_profit", "operating_income",
                  "net_income", "eps", "weighted_avg_shares_diluted", "cash_and_short_term_investments",
                  "total_assets", "total_debt", "net_debt", "total_equity", "operating_cash_flow",
                  "capital_expenditure", "free_cash_flow", "reported_currency", "sector", "industry",
                  "current_price", "market_cap", "currency", "is_etf", "is_actively_trading",
                  "current_ratio_ttm", "currency_mismatch"]
YEAR_KEY = ["ticker", "fiscal_year", "period"]


def _one_per_year(latest: DataFrame) -> DataFrame:
    # Several statement dates can map to one fiscal year; keep the latest date.
    keyed = by_ticker(latest.filter(F.col("fiscal_year").isNotNull()))
    return latest_per_key(keyed, YEAR_KEY, [F.col("statement_date").desc_nulls_last()])


def merged_financials(income: DataFrame, balance: DataFrame, cashflow: DataFrame,
                      profiles: DataFrame, ratios: DataFrame, year_ends: bool = False) -> DataFrame:
    """One row per (ticker, fiscal_year, period) found in any statement, with profile and ratios.

    Inputs are the ``latest_*`` tables.  The three statements are stacked
    into one table and grouped on the year key (one shuffle instead of two
    full outer joins); each value column comes from exactly one statement, so
    ``max`` picks it.  Profile and ratio columns are joined on ticker.  With
    ``year_ends`` the rows also carry ``year_end``, the statement date of the
    income, balance or cash-flow row (the first that has one).
    """
    inc = _one_per_year(income).select(
        *YEAR_KEY, "revenue", "gross_profit", "operating_income", "net_income", "eps",
        "weighted_avg_shares_diluted", F.col("reported_currency").alias("_cur_inc"), F.col("statement_date").alias("_end_inc"))
    bal = _one_per_year(balance).select(
        *YEAR_KEY, "cash_and_short_term_investments", "total_assets", "total_debt", "net_debt",
        "total_equity", F.col("reported_currency").alias("_cur_bal"), F.col("statement_date").alias("_end_bal"))
    cfs = _one_per_year(cashflow).select(
        *YEAR_KEY, "operating_cash_flow", "capital_expenditure", "free_cash_flow",
        F.col("reported_currency").alias("_cur_cf"), F.col("statement_date").alias("_end_cf"))
    stacked = inc.unionByName(bal, allowMissingColumns=True).unionByName(cfs, allowMissingColumns=True)
    value_cols = [c for c in stacked.columns if c not in YEAR_KEY]
    years = stacked.groupBy(*YEAR_KEY).agg(*[F.max(c).alias(c) for c in value_cols])
    prof = profiles.select("ticker", "sector", "industry", "current_price", "market_cap", "currency",
                           "is_etf", "is_actively_trading")
    rat = ratios.select("ticker", F.col("current_ratio").alias("current_ratio_ttm"))
    joined = years.join(prof, "ticker", "left").join(rat, "ticker", "left")
    differs = [F.coalesce(F.col("currency").isNotNull() & F.col(c).isNotNull()
                          & (F.col("currency") != F.col(c)), F.lit(False))
               for c in ("_cur_inc", "_cur_bal", "_cur_cf")]
    derived = {
        "reported_currency": F.coalesce("_cur_inc", "_cur_bal", "_cur_cf"),
        "currency_mismatch": reduce(lambda a, b: a | b, differs),
        "year_end": F.coalesce("_end_inc", "_end_bal", "_end_cf"),
    }
    wanted = [*MERGED_COLUMNS, "year_end"] if year_ends else MERGED_COLUMNS
    return joined.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in wanted])


# --------------------------------------------------------------------------- derived

def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def fiscal_year_ratios(merged: DataFrame) -> DataFrame:
    """Margins, leverage and returns from each merged fiscal-year row (suffix ``_fy``)."""
    return merged.select(
        "ticker", "fiscal_year", "period",
        _ratio("gross_profit", "revenue").alias("gross_margin_fy"),
        _ratio("operating_income", "revenue").alias("operating_margin_fy"),
        _ratio("net_income", "revenue").alias("net_margin_fy"),
        _ratio("free_cash_flow", "revenue").alias("fcf_margin_fy"),
        _ratio("total_debt", "total_equity").alias("debt_to_equity_fy"),
        _ratio("net_income", "total_equity").alias("roe_fy"),
        _ratio("net_income", "total_assets").alias("roa_fy"))


GROWTH_SERIES = (("revenue", "revenue"), ("net_income", "net_income"), ("eps", "eps"),
                 ("free_cash_flow", "fcf"))


def _growth_columns() -> list[Column]:
    by_year = Window.partitionBy("ticker").orderBy("fiscal_year")
    cols = []
    for col, short in GROWTH_SERIES:
        x = F.col(col).cast("double")
        prev = F.first(x).over(by_year.rangeBetween(-1, -1))
        cols.append(F.when(prev != 0, (x - prev) / F.abs(prev)).alias(f"{short}_yoy"))
    for col, short in GROWTH_SERIES:
        x = F.col(col).cast("double")
        base = F.first(x).over(by_year.rangeBetween(-3, -3))
        cols.append(F.when((x > 0) & (base > 0), F.pow(x / base, F.lit(1.0 / 3.0)) - 1)
                    .alias(f"{short}_cagr_3y"))
    return cols


def annual_rows(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col("period") == "FY")


def growth_metrics(merged: DataFrame) -> DataFrame:
    """Year-over-year and three-year compound growth per ticker and fiscal year (FY rows).

    The previous year is looked up with a range frame on ``fiscal_year``, so a
    missing year gives null instead of skipping back to an older one.
    """
    return annual_rows(merged).select("ticker", "fiscal_year", *_growth_columns())


QUALITY_TESTS = 8


def quality_scores(merged: DataFrame, min_score: int = 5) -> DataFrame:
    """A 0-8 score per company-year and whether it reaches ``min_score``."""
    return scored_years(merged, min_score).select("ticker", "fiscal_year", "quality_score", "passes")


def scored_years(merged: DataFrame, min_score: int = 5) -> DataFrame:
    """FY rows with ratios, growth and the quality score side by side."""
    fy = annual_rows(merged)
    with_ratios = fy.select(
        "*", _ratio("operating_income", "revenue").alias("operating_margin_fy"),
        _ratio("total_debt", "total_equity").alias("debt_to_equity_fy"),
        _ratio("net_income", "total_equity").alias("roe_fy"),
        (F.col("revenue").cast("double") - F.first(F.col("revenue").cast("double")).over(
            Window.partitionBy("ticker").orderBy("fiscal_year").rangeBetween(-1, -1))).alias("_rev_delta"),
        F.first(F.col("revenue").cast("double")).over(
            Window.partitionBy("ticker").orderBy("fiscal_year").rangeBetween(-1, -1)).alias("_rev_prev"))
    revenue_yoy = F.when(F.col("_rev_prev") != 0, F.col("_rev_delta") / F.abs(F.col("_rev_prev")))
    tests = [
        F.col("net_income") > 0,
        F.col("free_cash_flow") > 0,
        F.col("operating_cash_flow") > F.col("net_income"),
        (F.col("total_equity") > 0) & (F.col("roe_fy") >= 0.15),
        F.col("operating_margin_fy") >= 0.10,
        (F.col("total_equity") > 0) & (F.col("debt_to_equity_fy") <= 1),
        F.col("current_ratio_ttm") >= 1,
        revenue_yoy > 0,
    ]
    score = reduce(lambda a, b: a + b, [F.when(t, 1).otherwise(0) for t in tests]).cast("int")
    return with_ratios.select("*", revenue_yoy.alias("revenue_yoy"), score.alias("quality_score")) \
        .withColumn("passes", F.col("quality_score") >= min_score).drop("_rev_delta", "_rev_prev")


def silver_fundamentals(merged: DataFrame, min_score: int = 5) -> DataFrame:
    """The curated fundamentals table: FY rows with key values, ratios, growth and score."""
    return scored_years(merged, min_score).select(
        "ticker", "fiscal_year", "revenue", "net_income", "free_cash_flow", "total_equity",
        "currency_mismatch", "operating_margin_fy", "roe_fy", "revenue_yoy", "quality_score", "passes")


# --------------------------------------------------------------------------- reports

def statement_gaps(latest_income: DataFrame) -> DataFrame:
    """Tickers whose FY income history skips years between its first and last year."""
    fy = latest_income.filter((F.col("period") == "FY") & F.col("fiscal_year").isNotNull())
    spans = fy.groupBy("ticker").agg(F.min("fiscal_year").alias("first_year"),
                                     F.max("fiscal_year").alias("last_year"),
                                     F.collect_set("fiscal_year").alias("_years"))
    missing = F.array_sort(F.array_except(F.sequence("first_year", "last_year"), "_years"))
    return (spans.select("ticker", "first_year", "last_year", missing.alias("missing_years"))
            .filter(F.size("missing_years") > 0))


def fundamentals_coverage(merged: DataFrame) -> DataFrame:
    """Per ticker: FY years present, first and last year, and how many of them are complete.

    A year is complete when revenue, net income, free cash flow, total equity
    and diluted shares are all present, the inputs the score and the
    valuation need.
    """
    fy = annual_rows(merged)
    complete = (F.col("revenue").isNotNull() & F.col("net_income").isNotNull()
                & F.col("free_cash_flow").isNotNull() & F.col("total_equity").isNotNull()
                & F.col("weighted_avg_shares_diluted").isNotNull())
    return fy.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.min("fiscal_year").alias("first_year"),
        F.max("fiscal_year").alias("last_year"), F.count_if(complete).cast("int").alias("complete_years"))


def loss_streaks(merged: DataFrame, min_years: int = 3) -> DataFrame:
    """Per ticker, the longest run of consecutive loss years (latest on ties), if long enough."""
    losses = annual_rows(merged).filter(F.col("net_income").isNotNull() & (F.col("net_income") < 0))
    w = Window.partitionBy("ticker").orderBy("fiscal_year")
    runs = (losses.withColumn("_grp", F.col("fiscal_year") - F.row_number().over(w))
            .groupBy("ticker", "_grp").agg(F.count(F.lit(1)).cast("int").alias("streak_years"),
                                          F.min("fiscal_year").alias("first_year"),
                                          F.max("fiscal_year").alias("last_year")))
    best = runs.groupBy("ticker").agg(F.max(F.struct("streak_years", "last_year", "first_year")).alias("b"))
    return (best.select("ticker", "b.streak_years", "b.first_year", "b.last_year")
            .filter(F.col("streak_years") >= min_years))


def restatement_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Statement values that changed between fetches of the same statement.

    ``tables`` maps a table name to its landed rows.  Each bigint value column
    is unpivoted to (column_name, value); per statement key and column the
    earliest and latest non-null values by (fetch date, load time, value) are
    compared, and keys with more than one distinct value are reported.
    """
    parts = []
    for name, df in tables.items():
        value_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "bigint"]
        cleaned = df.select(normalize_ticker("ticker").alias("ticker"), "statement_date",
                            F.upper(blank_to_null("period")).alias("period"), *FETCH_ORDER, *value_cols)
        long = cleaned.unpivot(["ticker", "statement_date", "period", *FETCH_ORDER], value_cols,
                               "column_name", "value")
        parts.append(long.filter(F.col("value").isNotNull()).withColumn("table_name", F.lit(name)))
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    key = ["table_name", "ticker", "statement_date", "period", "column_name"]
    stamp = F.struct("fmp_fetch_date", "load_ts", "value")
    grouped = rows.groupBy(*key).agg(F.min(stamp).alias("_first"), F.max(stamp).alias("_last"),
                                     F.count_distinct("value").cast("int").alias("versions"))
    return (grouped.filter(F.col("versions") > 1)
            .select(*key, F.col("_first.value").alias("first_value"), F.col("_last.value").alias("last_value"),
                    F.col("_first.fmp_fetch_date").alias("first_fetch"),
                    F.col("_last.fmp_fetch_date").alias("last_fetch"), "versions"))


# Stored column limits of the bronze profile table, in characters.
PROFILE_LIMITS = (("ticker", 20), ("company_name", 255), ("sector", 255), ("industry", 255),
                  ("country", 100), ("currency", 50), ("website", 500), ("ceo", 255))


def profile_constraint_violations(profiles: DataFrame) -> DataFrame:
    """Distinct landed profile rows that break a column limit, with the broken columns."""
    checks = []
    for col, limit in PROFILE_LIMITS:
        broken = F.length(col) > limit
        if col == "ticker":
            broken = F.col(col).isNull() | broken
        checks.append(F.when(broken, F.lit(col)))
    flagged = profiles.withColumn("violations", F.filter(F.array(*checks), lambda c: c.isNotNull()))
    bad = flagged.filter(F.size("violations") > 0)
    grouped = bad.groupBy(*profiles.columns).agg(F.count(F.lit(1)).alias("occurrences"),
                                                 F.first("violations").alias("violations"))
    return grouped.select("ticker", "fmp_fetch_date", "load_ts", "violations", "occurrences")


def duplicate_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per landed table: rows, distinct rows (all columns, nulls equal) and extra copies."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.agg(F.lit(name).alias("table_name"), F.sum("_n").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows")))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.col("distinct_rows").cast("bigint"),
                      (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_copies"))


SCD_ATTRIBUTES = ["company_name", "sector", "industry", "ceo", "website", "currency", "is_etf"]


def profile_history(profiles: DataFrame) -> DataFrame:
    """Versioned profile attributes per ticker: a new version at every change of any attribute."""
    cleaned = clean_profiles(profiles.select(*PROFILE_COLUMNS))
    daily = latest_per_key(cleaned, ["ticker", "fmp_fetch_date"],
                           _latest_order(PROFILE_COLUMNS, ["ticker", "fmp_fetch_date"]))
    w = Window.partitionBy("ticker").orderBy("fmp_fetch_date")
    prev = F.lag(F.struct(*SCD_ATTRIBUTES)).over(w)
    starts = daily.withColumn("_changed", prev.isNull() | ~prev.eqNullSafe(F.struct(*SCD_ATTRIBUTES)))
    versions = starts.filter("_changed")
    return versions.select(
        "ticker", F.col("fmp_fetch_date").alias("valid_from"),
        F.lead("fmp_fetch_date").over(w).alias("valid_to"), *SCD_ATTRIBUTES)


def merge_profile_history(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Merge newly landed profiles into a stored version history.

    Only tickers with a new profile are worked out again, from their stored
    versions and the new rows: a changed attribute closes the version before
    it.  Merging fetch by fetch, in order, gives the same history as building
    it from all fetches, and merging a fetch twice changes nothing.
    """
    new = profiles.select(*PROFILE_COLUMNS)
    touched = new.select(normalize_ticker("ticker").alias("ticker")).distinct()
    same = history["ticker"].eqNullSafe(touched["ticker"])
    versions = history.join(touched, same, "left_semi").select("ticker", F.col("valid_from").alias("fmp_fetch_date"), *SCD_ATTRIBUTES)
    merged = profile_history(versions.unionByName(new, allowMissingColumns=True))
    return history.join(touched, same, "left_anti").unionByName(merged)


def share_class_groups(latest_profiles_df: DataFrame) -> DataFrame:
    """Tickers BASE-X (X one letter) grouped by BASE when two or more share it."""
    classes = (latest_profiles_df.filter(F.col("ticker").rlike(r"\A[^-]+-[A-Z]\z"))
               .select(F.regexp_extract("ticker", r"\A([^-]+)-[A-Z]\z", 1).alias("base"),
                       "ticker", "company_name"))
    grouped = (classes.groupBy("base")
               .agg(F.array_sort(F.collect_list(F.struct("ticker", "company_name"))).alias("_m"))
               .filter(F.size("_m") >= 2))
    return grouped.select("base", F.transform("_m", lambda m: m["ticker"]).alias("tickers"),
                          F.transform("_m", lambda m: m["company_name"]).alias("company_names"))


def merge_statement_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert landed income rows into the income history; newer fetches win.

    ``current`` and ``updates`` both have the landed income columns.  The
    latest-fetch rule runs over their union, so merging twice, or in two
    batches in fetch order, gives the same table.
    """
    both = current.select(*INCOME_COLUMNS).unionByName(updates.select(*INCOME_COLUMNS))
    return latest_income_statements(both)
