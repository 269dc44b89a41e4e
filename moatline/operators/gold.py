"""Gold layer: valuation, screening, ranking and sector views.

Inputs are the silver tables: ``merged`` (merged fiscal-year fundamentals),
``profiles`` (latest profile per ticker) and ``ratios`` (latest TTM ratios).
Valuation uses each ticker's latest fiscal year; every company is valued in
one plan, and the reverse problems are solved per row inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moatline.functions import valuation as V
from moatline.operators.common import consecutive_ids
from moatline.operators.silver import annual_rows, fiscal_year_ratios, scored_years


def valuation_inputs(merged: DataFrame) -> DataFrame:
    """Each ticker's latest FY row: ``ticker, fiscal_year, fcf, net_debt, shares, price, currency_mismatch``.

    ``max`` of a struct led by ``fiscal_year`` picks the row with a map-side
    partial step, so a ticker with many rows never gathers in one task.
    """
    latest = (annual_rows(merged)
              .groupBy("ticker")
              .agg(F.max(F.struct("fiscal_year", "free_cash_flow", "net_debt",
                                  "weighted_avg_shares_diluted", "current_price",
                                  "currency_mismatch")).alias("r")))
    return latest.select(
        "ticker", F.col("r.fiscal_year").alias("fiscal_year"), F.col("r.free_cash_flow").alias("fcf"),
        F.col("r.net_debt").alias("net_debt"), F.col("r.weighted_avg_shares_diluted").alias("shares"),
        F.col("r.current_price").cast("double").alias("price"),
        F.col("r.currency_mismatch").alias("currency_mismatch"))


def dcf_values(merged: DataFrame, g=V.DEFAULT_G, r=V.DEFAULT_R, g_term=V.DEFAULT_G_TERM,
               n: int = V.DEFAULT_N) -> DataFrame:
    """Per-share intrinsic value of each ticker on its latest fiscal year."""
    inp = valuation_inputs(merged)
    args = dict(g=g, r=r, g_term=g_term, n=n, mismatch="currency_mismatch")
    return inp.select(
        "ticker", "fiscal_year", "fcf", "net_debt", "shares", "price",
        V.enterprise_value("fcf", "net_debt", "shares", **args).alias("enterprise_value"),
        V.value_per_share("fcf", "net_debt", "shares", **args).alias("value_per_share"),
        "currency_mismatch")


def implied_growth(dcf: DataFrame, r=V.DEFAULT_R, g_term=V.DEFAULT_G_TERM, n: int = V.DEFAULT_N,
                   lo: float = -0.5, hi: float = 1.0) -> DataFrame:
    """Reverse DCF: growth at which the value per share equals the price."""
    return dcf.select("ticker", "price", V.implied_growth(
        "fcf", "net_debt", "shares", "price", r=r, g_term=g_term, n=n, lo=lo, hi=hi,
        mismatch="currency_mismatch").alias("implied_g"))


def implied_discount_rate(dcf: DataFrame, g=V.DEFAULT_G, g_term=V.DEFAULT_G_TERM, n: int = V.DEFAULT_N,
                          lo: float = 0.03, hi: float = 0.50) -> DataFrame:
    """Discount rate at which the value per share equals the price."""
    return dcf.select("ticker", "price", V.implied_discount_rate(
        "fcf", "net_debt", "shares", "price", g=g, g_term=g_term, n=n, lo=lo, hi=hi,
        mismatch="currency_mismatch").alias("implied_r"))


def margin_of_safety(value: Column, price: Column) -> Column:
    return F.when((value > 0) & price.isNotNull(), (value - price) / value)


def margins_of_safety(dcf: DataFrame) -> DataFrame:
    """How far value per share exceeds price, as a fraction of value."""
    return dcf.select("ticker", "value_per_share", "price",
                      margin_of_safety(F.col("value_per_share"), F.col("price")).alias("margin_of_safety"))


def candidates(merged: DataFrame, min_score: int = 5, g=V.DEFAULT_G, r=V.DEFAULT_R,
               g_term=V.DEFAULT_G_TERM, n: int = V.DEFAULT_N) -> DataFrame:
    """Valued tickers with value, price, margin of safety and the valued year's quality score.

    The quality score is computed on every FY row and the latest row per
    ticker carries it, so valuation and score come from one aggregation with
    no join between them.
    """
    scored = scored_years(merged, min_score)
    latest = scored.groupBy("ticker").agg(F.max(F.struct(
        "fiscal_year", "free_cash_flow", "net_debt", "weighted_avg_shares_diluted", "current_price",
        "currency_mismatch", "quality_score", "passes")).alias("r"))
    inp = latest.select(
        "ticker", F.col("r.fiscal_year").alias("fiscal_year"), F.col("r.free_cash_flow").alias("fcf"),
        F.col("r.net_debt").alias("net_debt"), F.col("r.weighted_avg_shares_diluted").alias("shares"),
        F.col("r.current_price").cast("double").alias("price"),
        F.col("r.currency_mismatch").alias("currency_mismatch"),
        F.col("r.quality_score").alias("quality_score"), F.col("r.passes").alias("passes"))
    value = V.value_per_share("fcf", "net_debt", "shares", g, r, g_term, n, mismatch="currency_mismatch")
    valued = inp.withColumn("value_per_share", value)
    return valued.withColumn("margin_of_safety", margin_of_safety(F.col("value_per_share"), F.col("price")))


def rank_order() -> list[Column]:
    """Margin of safety, then quality score (both descending, nulls last), then ticker."""
    return [F.col("margin_of_safety").desc_nulls_last(), F.col("quality_score").desc_nulls_last(),
            F.col("ticker").asc_nulls_first()]


def top_companies(cands: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` candidates by margin of safety, then score, then ticker."""
    top = cands.orderBy(*rank_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("rank"),
                      "ticker", "margin_of_safety", "quality_score")


def overall_ranks(cands: DataFrame) -> DataFrame:
    """Every candidate's position in the full ranking order.

    Numbered without a single-task sort: rows are range-partitioned on the
    ranking order and offsets come from per-partition counts.
    """
    keyed = cands.select("ticker", F.when(F.col("margin_of_safety").isNull(), 1).otherwise(0).alias("_m_null"),
                         (-F.col("margin_of_safety")).alias("_m"),
                         F.when(F.col("quality_score").isNull(), 1).otherwise(0).alias("_q_null"),
                         (-F.col("quality_score")).alias("_q"))
    numbered = consecutive_ids(keyed, ["_m_null", "_m", "_q_null", "_q", "ticker"], name="overall_rank")
    return numbered.select("ticker", F.col("overall_rank").cast("int"))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, salt_buckets: int = 16,
                    salt_col: str = "ticker") -> DataFrame:
    """Top ``k`` rows per ``group`` in ``order`` (exact), safe for a group holding most rows.

    Rows are first ranked within (group, salt) buckets, keeping k per bucket,
    then the survivors are ranked per group.  Any row of a group's top k is in
    its bucket's top k, so the result is exact, and no task sorts more than a
    bucket's share of a large group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    first = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_r", "_salt"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
            .filter(F.col("rank") <= k))


def top_companies_by_sector(cands: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` candidates in each sector (a null sector is its own group)."""
    with_sector = cands.join(profiles.select("ticker", "sector"), "ticker", "left")
    top = top_k_per_group(with_sector, "sector", rank_order(), k)
    return top.select("sector", "rank", "ticker", "margin_of_safety", "quality_score")


def rank_companies(cands: DataFrame, k: int, by: str | None = None, profiles: DataFrame | None = None) -> DataFrame:
    """Top ``k`` overall, or per sector when ``by='sector'`` (needs ``profiles``)."""
    if by is None:
        return top_companies(cands, k)
    if by != "sector" or profiles is None:
        raise ValueError("ranking per group supports by='sector' with profiles")
    return top_companies_by_sector(cands, profiles, k)


def watchlist(cands: DataFrame, profiles: DataFrame, min_margin: float = 0.25) -> DataFrame:
    """Passing, undervalued, actively trading non-fund companies for the dashboard."""
    prof = profiles.select("ticker", "company_name", "sector", "is_etf", "is_actively_trading")
    keep = (F.coalesce(F.col("passes"), F.lit(False)) & (F.col("margin_of_safety") >= min_margin)
            & (F.col("is_etf") == F.lit(False)) & (F.col("is_actively_trading") == F.lit(True)))
    return (cands.join(prof, "ticker").filter(keep)
            .select("ticker", "company_name", "sector", "price", "value_per_share", "margin_of_safety",
                    "quality_score"))


def watchlist_rejections(cands: DataFrame, merged: DataFrame, profiles: DataFrame, min_margin: float = 0.25) -> DataFrame:
    """Every company with the tests that keep it off the watchlist; those on it have no reason.

    A company without a valued year has the one reason ``statements`` in
    place of all that need such a year.
    """
    tickers = merged.select("ticker").unionByName(profiles.select("ticker")).filter(F.col("ticker").isNotNull()).distinct()
    rows = (tickers.join(cands.withColumn("valued", F.lit(True)), "ticker", "left")
            .join(profiles.select("ticker", "is_etf", "is_actively_trading"), "ticker", "left"))
    of_year = [
        ("currency", F.col("currency_mismatch")),
        ("cash_flow", F.col("fcf").isNull() | (F.col("fcf") <= 0)),
        ("net_debt", F.col("net_debt").isNull()),
        ("shares", F.col("shares").isNull() | (F.col("shares") <= 0)),
        ("value", F.col("value_per_share") <= 0),
        ("price", F.col("price").isNull()),
        ("margin", F.col("margin_of_safety") < min_margin),
        ("quality", ~F.coalesce("passes", F.lit(False)))]
    valued = F.col("valued").isNotNull()
    tests = [("statements", ~valued), *[(name, valued & test) for name, test in of_year],
             ("fund", ~F.coalesce(~F.col("is_etf"), F.lit(False))),
             ("inactive", ~F.coalesce("is_actively_trading", F.lit(False)))]
    reasons = F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in tests]), lambda r: r.isNotNull())
    return rows.select("ticker", (F.size(reasons) == 0).alias("on_watchlist"), reasons.alias("reasons"))


GRID_G = (0.00, 0.025, 0.05, 0.075, 0.10)
GRID_R = (0.08, 0.09, 0.10, 0.11, 0.12)


def dcf_sensitivity_grid(dcf: DataFrame, growth=GRID_G, rates=GRID_R, g_term=V.DEFAULT_G_TERM,
                         n: int = V.DEFAULT_N) -> DataFrame:
    """Value per share of each ticker over a grid of growth and discount rates.

    Each valued ticker is expanded by exploding the fixed grid, a narrow step
    with no join.
    """
    grid = F.array(*[F.struct(F.lit(float(g)).alias("g"), F.lit(float(r)).alias("r"))
                     for g in growth for r in rates])
    return (dcf.select("*", F.explode(grid).alias("_p")).select("*", "_p.g", "_p.r")
            .select("ticker", "g", "r", V.value_per_share(
                "fcf", "net_debt", "shares", F.col("g"), F.col("r"), g_term, n,
                mismatch="currency_mismatch").alias("value_per_share")))


def intrinsic_value_by_year(merged: DataFrame, g=V.DEFAULT_G, r=V.DEFAULT_R, g_term=V.DEFAULT_G_TERM,
                            n: int = V.DEFAULT_N) -> DataFrame:
    """Value per share for every FY row of every company (no price involved)."""
    return annual_rows(merged).select("ticker", "fiscal_year", V.value_per_share(
        "free_cash_flow", "net_debt", "weighted_avg_shares_diluted", g, r, g_term, n,
        mismatch="currency_mismatch").alias("value_per_share"))


def fcf_yield(dcf: DataFrame, profiles: DataFrame) -> DataFrame:
    """Latest annual free cash flow over current market capitalisation."""
    joined = dcf.select("ticker", "fcf").join(profiles.select("ticker", "market_cap"), "ticker", "left")
    return joined.select("ticker", "fcf", "market_cap",
                         F.when(F.col("market_cap") > 0,
                                F.col("fcf").cast("double") / F.col("market_cap").cast("double")).alias("fcf_yield"))


def _sector_pe(ratios: DataFrame, profiles: DataFrame) -> DataFrame:
    return (ratios.select("ticker", F.col("pe_ratio").cast("double").alias("pe_ratio"))
            .join(profiles.select("ticker", "sector"), "ticker")
            .filter(F.col("sector").isNotNull()))


def sector_median_pe(ratios: DataFrame, profiles: DataFrame) -> DataFrame:
    """Exact median of positive P/E per sector (mean of the middle two for an even count).

    The company universe is bounded by the number of listed equities, so a
    sector's distinct P/E values fit one task's aggregation buffer.
    """
    peers = _sector_pe(ratios, profiles).filter(F.col("pe_ratio") > 0)
    return peers.groupBy("sector").agg(F.median("pe_ratio").alias("sector_median_pe"))


def peer_relative_valuation(ratios: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each company's P/E next to its sector's median P/E, and their ratio."""
    companies = _sector_pe(ratios, profiles)
    medians = sector_median_pe(ratios, profiles)
    return (companies.join(medians, "sector", "left")
            .select("ticker", "sector", "pe_ratio", "sector_median_pe",
                    F.when((F.col("pe_ratio") > 0) & F.col("sector_median_pe").isNotNull(),
                           F.col("pe_ratio") / F.col("sector_median_pe")).alias("relative_pe")))


def approx_sector_quantiles(ratios: DataFrame, profiles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of positive P/E per sector.

    ``percentile_approx`` keeps a bounded sketch per sector and task; with
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    peers = _sector_pe(ratios, profiles).filter(F.col("pe_ratio") > 0)
    q = F.percentile_approx("pe_ratio", [0.1, 0.5, 0.9], accuracy)
    return (peers.groupBy("sector").agg(F.count(F.lit(1)).alias("companies"), q.alias("_q"))
            .select("sector", "companies", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def sector_percentile_ranks(dcf: DataFrame, merged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Percentile rank of each company's latest-year ROE within its sector."""
    roe = fiscal_year_ratios(annual_rows(merged)).select("ticker", "fiscal_year", "roe_fy")
    rows = (dcf.select("ticker", "fiscal_year").join(roe, ["ticker", "fiscal_year"])
            .join(profiles.select("ticker", "sector"), "ticker")
            .filter(F.col("roe_fy").isNotNull() & F.col("sector").isNotNull()))
    w = Window.partitionBy("sector").orderBy("roe_fy")
    return rows.select("ticker", "sector", "roe_fy", F.percent_rank().over(w).alias("roe_percentile"))


def ttm_vs_fy_gap(dcf: DataFrame, merged: DataFrame, ratios: DataFrame) -> DataFrame:
    """Trailing-twelve-month margins next to the latest fiscal-year margins."""
    fy = fiscal_year_ratios(annual_rows(merged)).select("ticker", "fiscal_year", "net_margin_fy",
                                                        "operating_margin_fy")
    latest = dcf.select("ticker", "fiscal_year").join(fy, ["ticker", "fiscal_year"], "left")
    ttm = ratios.select("ticker", F.col("net_margin").cast("double").alias("net_margin_ttm"),
                        F.col("operating_margin").cast("double").alias("operating_margin_ttm"))
    return ttm.join(latest, "ticker").select(
        "ticker", "net_margin_ttm", "net_margin_fy",
        (F.col("net_margin_ttm") - F.col("net_margin_fy")).alias("net_gap"),
        "operating_margin_ttm", "operating_margin_fy",
        (F.col("operating_margin_ttm") - F.col("operating_margin_fy")).alias("operating_gap"))


def sector_summary(cands: DataFrame, ratios: DataFrame, profiles: DataFrame, watch: DataFrame) -> DataFrame:
    """Per sector: companies, total market cap, median P/E, passing and watchlisted counts."""
    prof = profiles.filter(F.col("sector").isNotNull()).select("ticker", "sector", "market_cap")
    flags = (prof.join(cands.select("ticker", "passes"), "ticker", "left")
             .join(watch.select("ticker", F.lit(True).alias("_watch")), "ticker", "left"))
    base = flags.groupBy("sector").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("market_cap").alias("total_market_cap"),
        F.count_if(F.coalesce("passes", F.lit(False))).alias("passing"),
        F.count_if(F.coalesce("_watch", F.lit(False))).alias("watchlisted"))
    medians = sector_median_pe(ratios, profiles).withColumnRenamed("sector_median_pe", "median_pe")
    return (base.join(medians, "sector", "left")
            .select("sector", "companies", F.col("total_market_cap").cast("bigint"), "median_pe",
                    "passing", "watchlisted"))
