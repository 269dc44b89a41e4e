"""Queries that set fundamentals beside the daily price feed: ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moatline.operators import gold as G
from moatline.operators import members as M
from moatline.operators import prices as P
from moatline.operators import risk as K
from moatline.operators import silver as S
from moatline.plans.reports import Gold
from moatline.sources.tables import LANDED_TABLES, Tables


def _dated_fundamentals(t: Tables) -> DataFrame:
    return S.merged_financials(
        S.latest_income_statements(t.income_statements), S.latest_balance_sheets(t.balance_sheets),
        S.latest_cashflow_statements(t.cashflow_statements), S.latest_profiles(t.profiles),
        S.latest_ratios_ttm(t.ratios_ttm), year_ends=True)


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One corrected close per ticker and trading day, with the day's return."""
    return P.daily_closes(Tables(spark, data_dir).daily_prices)


def valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value per share of every company-year beside the price at that year's end."""
    t = Tables(spark, data_dir)
    return P.valuation_history(_dated_fundamentals(t), P.daily_closes(t.daily_prices))


def member_index_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return and level of an equally weighted index of the members in force."""
    t = Tables(spark, data_dir)
    return P.member_index_returns(M.snapshot_members(t.listing_pages), P.daily_closes(t.daily_prices))


def screen_backtest(spark: SparkSession, data_dir: str, hold_days: int = 90) -> DataFrame:
    """Return of each month end's watchlist over the following days, beside all valued companies."""
    t = Tables(spark, data_dir)
    return P.screen_backtest({n: getattr(t, n) for n in LANDED_TABLES}, P.daily_closes(t.daily_prices), hold_days)


def valuation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's price-earnings ratio within its own daily history."""
    t = Tables(spark, data_dir)
    return P.valuation_bands(_dated_fundamentals(t), P.daily_closes(t.daily_prices))


def risk_adjusted_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company valued at a discount rate drawn from how its price moves with the member index."""
    g = Gold(spark, data_dir)
    return K.risk_adjusted_valuation(g.dcf, g.profiles, daily_closes(spark, data_dir), member_index_returns(spark, data_dir))


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each watchlist company within an equally weighted portfolio of the watchlist."""
    g = Gold(spark, data_dir)
    return K.portfolio_risk(G.watchlist(g.candidates, g.profiles), daily_closes(spark, data_dir))
