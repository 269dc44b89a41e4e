"""Daily closing prices: cleaning, prices as of a date, and what companies and the index returned.

Prices as of a date come from one sorted pass over a ticker's closes and the
wanted dates together, never from a join on a range of dates.  A close after
the wanted date has no influence.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moatline.functions.text import normalize_ticker
from moatline.functions.valuation import DEFAULT_G, DEFAULT_G_TERM, DEFAULT_N, DEFAULT_R
from moatline.operators import gold as G
from moatline.operators import silver as S

#: A close older than this many days is no price.
MAX_AGE_DAYS = 365
#: Stands between a date and a ticker where a company is valued at several dates; no ticker holds it.
DATE_MARK = "|"


def daily_closes(prices: DataFrame) -> DataFrame:
    """One close per ticker and day, and its return on the ticker's close before.

    Rows without a ticker or with a close that is not above 0 are ignored.
    The latest load wins (then the least close), so repeated rows collapse and
    corrections replace first loads.  Rows are shuffled once, by ticker.
    """
    rows = (prices.select(normalize_ticker("ticker").alias("ticker"), "price_date", "close", "load_ts")
            .filter(F.col("ticker").isNotNull() & (F.col("close") > 0)).repartition("ticker"))
    best = rows.groupBy("ticker", "price_date").agg(
        F.max(F.struct("load_ts", (-F.col("close")).alias("lower"), "close")).alias("best"))
    before = F.lag("best.close").over(Window.partitionBy("ticker").orderBy("price_date")).cast("double")
    return best.select("ticker", "price_date", "best.close", "best.load_ts",
                       (F.col("best.close").cast("double") / before - 1).alias("daily_return"))


def prices_as_of(closes: DataFrame, wanted: DataFrame, on: str, max_age: int = MAX_AGE_DAYS) -> DataFrame:
    """``wanted`` with each ticker's latest ``price_date`` and ``price`` on or before the date ``on``.

    Both are null where no close is at most ``max_age`` days old, or the date
    is null.
    """
    asked = wanted.select("*", F.lit(True).alias("_asked"), F.col(on).alias("_day"))
    quotes = closes.select("ticker", F.col("price_date").alias("_day"), F.struct(
        "price_date", F.col("close").cast("double").alias("price")).alias("_quote"), F.lit(False).alias("_asked"))
    up_to = (Window.partitionBy("ticker").orderBy("_day", "_asked")  # a close stands before a question of its day
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = asked.unionByName(quotes, allowMissingColumns=True).withColumn("_last", F.last("_quote", ignorenulls=True).over(up_to))
    fresh = F.when(F.datediff("_day", "_last.price_date") <= max_age, F.col("_last"))
    return known.filter("_asked").withColumn("_last", fresh).select(
        *wanted.columns, F.col("_last.price_date").alias("price_date"), F.col("_last.price").alias("price"))


def valuation_history(merged: DataFrame, closes: DataFrame, g=DEFAULT_G, r=DEFAULT_R, g_term=DEFAULT_G_TERM,
                      n: int = DEFAULT_N) -> DataFrame:
    """Value per share of every company-year beside the price at the end of that year.

    ``merged`` carries year ends.  Years without a value or a price stay.
    """
    value = G.V.value_per_share("free_cash_flow", "net_debt", "weighted_avg_shares_diluted", g, r, g_term, n,
                                mismatch="currency_mismatch")
    years = S.annual_rows(merged).select("ticker", "fiscal_year", value.alias("value_per_share"), "year_end")
    return prices_as_of(closes, years, "year_end").withColumn(
        "margin_of_safety", G.margin_of_safety(F.col("value_per_share"), F.col("price")))


def member_index_returns(members: DataFrame, closes: DataFrame) -> DataFrame:
    """Daily mean return of the index members in force, and the level that grows with it from 100.

    ``members`` has (snapshot_date, ticker).  A snapshot counts from the day
    after it until the next one.  The calendar of trading days, one row a
    day, is the only thing that is sorted in one task.
    """
    moves = closes.filter(F.col("daily_return").isNotNull()).select("ticker", "price_date", "daily_return")
    days = moves.select(F.col("price_date").alias("day")).distinct()
    snapshots = members.select(F.date_add("snapshot_date", 1).alias("day"), "snapshot_date").distinct()
    latest = F.max("snapshot_date").over(Window.orderBy("day"))
    calendar = (days.join(snapshots, "day", "full").withColumn("snapshot_date", latest)
                .select(F.col("day").alias("price_date"), "snapshot_date"))
    held = moves.join(calendar, "price_date").join(members, ["snapshot_date", "ticker"])
    daily = held.groupBy("price_date").agg(F.count(F.lit(1)).alias("members"), F.avg("daily_return").alias("index_return"))
    so_far = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = 1 + F.col("index_return")
    # A product is the exponential of a sum of logarithms; a total loss ends it at 0.
    level = F.when(F.min(growth).over(so_far) <= 0, 0.0).otherwise(
        100 * F.exp(F.sum(F.when(growth > 0, F.ln(growth)).otherwise(0.0)).over(so_far)))
    return daily.select("price_date", "members", "index_return", level.alias("index_level"))


def month_ends(profiles: DataFrame, closes: DataFrame, hold_days: int) -> list[date]:
    """Last days of the months with a profile fetch that lie ``hold_days`` or more before the last close."""
    last = closes.agg(F.max("price_date")).first()[0]
    days = profiles.select(F.last_day("fmp_fetch_date").alias("day")).distinct().collect()  # one row a month
    return sorted(r["day"] for r in days if r["day"] and last and r["day"] + timedelta(days=hold_days) <= last)


def dated_tickers(df: DataFrame) -> DataFrame:
    """Put each row's ``as_of`` date in front of its ticker, so that one plan treats every date's company as its own."""
    return df.withColumn("ticker", F.concat(F.col("as_of").cast("string"), F.lit(DATE_MARK), F.col("ticker"))).drop("as_of")


def screen_backtest(landed: dict[str, DataFrame], closes: DataFrame, hold_days: int = 90) -> DataFrame:
    """How the watchlist of each month end did over the next ``hold_days`` days, beside all valued companies.

    ``landed`` holds the five landed tables by name.  All dates go through the
    silver and gold steps together.  Each date sees only fetches up to it.
    """
    dates = month_ends(landed["profiles"], closes, hold_days)

    def at_dates(name: str, columns: list[str], key: list[str], clean) -> DataFrame:
        rows = clean(landed[name].select(*columns)).filter(F.col("ticker").isNotNull())
        return dated_tickers(S.latest_at_dates(rows, columns, key, dates))

    statements = [at_dates(name, columns, S.STATEMENT_KEY, S.clean_statements) for name, columns in (
        ("income_statements", S.INCOME_COLUMNS), ("balance_sheets", S.BALANCE_COLUMNS), ("cashflow_statements", S.CASHFLOW_COLUMNS))]
    profiles = at_dates("profiles", S.PROFILE_COLUMNS, ["ticker"], S.clean_profiles)
    ratios = at_dates("ratios_ttm", S.RATIO_COLUMNS, ["ticker"], lambda df: df.withColumn("ticker", normalize_ticker("ticker")))
    valued = G.candidates(S.merged_financials(*statements, profiles, ratios))
    picks = G.watchlist(valued, profiles).select("ticker", F.lit(True).alias("picked"))
    name = F.split("ticker", r"\|", 2)
    companies = valued.join(picks, "ticker", "left").select(
        name[0].cast("date").alias("as_of"), name[1].alias("ticker"), "margin_of_safety", "picked")
    legs = F.explode(F.array(F.struct(F.lit("bought").alias("leg"), F.col("as_of").alias("on")),
                             F.struct(F.lit("sold").alias("leg"), F.date_add("as_of", hold_days).alias("on"))))
    priced = prices_as_of(closes, companies.withColumn("trade", legs).select("*", "trade.leg", "trade.on").drop("trade"), "on")
    traded = priced.groupBy("ticker", "as_of").agg(
        F.first("margin_of_safety").alias("margin_of_safety"), F.first("picked").alias("picked"),
        *[F.max(F.when(F.col("leg") == leg, F.col("price"))).alias(leg) for leg in ("bought", "sold")])
    gain = F.col("sold") / F.col("bought") - 1
    valued_gain = F.when(F.col("margin_of_safety").isNotNull(), gain)
    picked_gain = F.when(F.col("picked"), gain)
    result = traded.groupBy("as_of").agg(
        F.count(valued_gain).alias("companies"), F.avg(valued_gain).alias("company_return"),
        F.count(picked_gain).alias("picks"), F.avg(picked_gain).alias("pick_return"), F.count_if(picked_gain > 0).alias("winners"))
    every = closes.sparkSession.createDataFrame([(d,) for d in dates], "as_of date")
    return every.join(result, "as_of", "left").fillna(0, ["companies", "picks", "winners"])


def valuation_bands(merged: DataFrame, closes: DataFrame) -> DataFrame:
    """Each company's latest price-earnings ratio beside the range of its own daily ratios.

    A day's ratio takes the annual result with the latest year end up to that
    day; where that one has no positive earnings or another currency, the day
    has no ratio.  A company's days are ranked in one task.
    """
    usable = (F.col("eps") > 0) & ~F.coalesce("currency_mismatch", F.lit(False))
    results = S.annual_rows(merged).filter(F.col("year_end").isNotNull()).select(
        "ticker", F.col("year_end").alias("day"), F.coalesce("fiscal_year", F.lit(0)).alias("year"),
        F.struct(F.when(usable, F.col("eps").cast("double")).alias("eps")).alias("result"))
    days = closes.select("ticker", F.col("price_date").alias("day"), F.lit(1 << 30).alias("year"), F.col("close").cast("double").alias("close"))
    up_to = Window.partitionBy("ticker").orderBy("day", "year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_force = F.last("result", ignorenulls=True).over(up_to)["eps"]
    ratios = (days.unionByName(results, allowMissingColumns=True).withColumn("pe", F.col("close") / in_force)
              .filter(F.col("pe").isNotNull()).select("ticker", "day", "pe"))
    newest = F.max(F.struct("day", "pe")).over(Window.partitionBy("ticker"))
    bands = ratios.withColumn("newest", newest).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"), F.first("newest").alias("newest"), F.percentile("pe", [0.1, 0.5, 0.9]).alias("band"),
        F.avg((F.col("pe") < F.col("newest.pe")).cast("double")).alias("cheaper_share"))
    return bands.select("ticker", "days", F.col("newest.day").alias("pe_date"), "newest.pe", F.col("band")[0].alias("pe_low"),
                        F.col("band")[1].alias("pe_median"), F.col("band")[2].alias("pe_high"), "cheaper_share")
