"""Risk drawn from daily prices: discount rates by beta, and what a portfolio's companies add to its swings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moatline.functions.valuation import value_per_share
from moatline.operators.gold import margin_of_safety


def betas(closes: DataFrame, index: DataFrame, min_days: int = 60) -> DataFrame:
    """``days`` and ``beta`` of each ticker: the slope of its daily return on the index's.

    ``beta`` is null for fewer than ``min_days`` common days or an index that never moves.
    """
    both = (closes.filter(F.col("daily_return").isNotNull()).select("ticker", "price_date", "daily_return")
            .join(index.select("price_date", "index_return"), "price_date"))
    usable = (F.count(F.lit(1)) >= min_days) & (F.min("index_return") < F.max("index_return"))
    return both.groupBy("ticker").agg(F.count(F.lit(1)).alias("days"),
                                      F.when(usable, F.regr_slope("daily_return", "index_return")).alias("beta"))


def risk_adjusted_valuation(dcf: DataFrame, profiles: DataFrame, closes: DataFrame, index: DataFrame,
                            risk_free: float = 0.04, premium: float = 0.06, min_days: int = 60) -> DataFrame:
    """Value per share at a discount rate that grows with the company's beta.

    Companies without a beta keep their row and have no value; the provider's beta stands beside for comparison.
    """
    value = value_per_share("fcf", "net_debt", "shares", r=F.col("discount_rate"), mismatch="currency_mismatch")
    provided = profiles.select("ticker", F.col("beta").cast("double").alias("provider_beta"))
    return (dcf.drop("value_per_share").join(betas(closes, index, min_days), "ticker", "left").join(provided, "ticker", "left")
            .withColumn("discount_rate", risk_free + F.col("beta") * premium)
            .withColumn("value_per_share", F.when(F.col("discount_rate").isNotNull(), value))
            .select("ticker", "fiscal_year", F.coalesce("days", F.lit(0).cast("long")).alias("days"), "beta", "provider_beta",
                    "discount_rate", "value_per_share", "price",
                    margin_of_safety(F.col("value_per_share"), F.col("price")).alias("margin_of_safety")))


def portfolio_risk(picks: DataFrame, closes: DataFrame, window_days: int = 365) -> DataFrame:
    """Volatility, greatest fall and share of the total risk of each company in an equally weighted portfolio.

    Days are those with a close of any pick, up to ``window_days`` back from
    the latest.  A pick without a return on a day counts as unmoved.  Such
    days are added by arithmetic, so no row is made for them.
    """
    picks = picks.select("ticker").distinct()
    held = closes.join(picks, "ticker").select("ticker", "price_date", F.col("close").cast("double").alias("close"),
                                               F.coalesce("daily_return", F.lit(0.0)).alias("move"))
    latest = held.agg(F.max("price_date")).scalar()
    held = held.filter(F.col("price_date") > F.date_sub(latest, window_days))
    # The number of picks cancels out of a risk share, so the portfolio's sum stands for its mean.
    daily = held.groupBy("price_date").agg(F.sum("move").alias("total"))
    days, mean, variance = (daily.agg(f).scalar() for f in (F.count(F.lit(1)), F.avg("total"), F.var_samp("total")))
    peak = F.max("close").over(Window.partitionBy("ticker").orderBy("price_date"))
    own = (held.withColumn("fall", 1 - F.col("close") / peak).join(daily, "price_date").withColumn("swing", F.col("total") - mean)
           .groupBy("ticker").agg(F.count(F.lit(1)).alias("closes"), F.max("fall").alias("max_drawdown"), F.avg("move").alias("average"),
                                  F.var_pop("move").alias("spread"), F.sum(F.col("move") * F.col("swing")).alias("joint")))
    n, average, spread, joint = (F.coalesce(c, F.lit(0)) for c in ("closes", "average", "spread", "joint"))
    squares = n * spread + average * average * n * (days - n) / days
    return picks.join(own, "ticker", "left").select(
        "ticker", n.cast("long").alias("closes"), F.when(days > 1, F.sqrt(squares / (days - 1))).alias("volatility"), "max_drawdown",
        F.when(variance > 0, joint / (days - 1) / variance).alias("risk_share"))
