"""Read-only query entry points: ``fn(spark, data_dir) -> DataFrame``.

Each function reads the input tables it needs from ``data_dir`` and returns
the lazily planned result; nothing is collected or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moatline.operators import gold as G
from moatline.operators import members as M
from moatline.operators import responses as R
from moatline.operators import silver as S
from moatline.operators import snapshot as N
from moatline.operators import universe as U
from moatline.sources.tables import LANDED_TABLES, STATEMENT_TABLES, Tables


# --------------------------------------------------------------------------- responses

def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.classify_responses(Tables(spark, data_dir).api_responses)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_summary(Tables(spark, data_dir).api_responses)


def http_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.http_error_breakdown(Tables(spark, data_dir).api_responses)


def late_arrivals(spark: SparkSession, data_dir: str, hours: float = 1.0) -> DataFrame:
    return R.late_arrivals(Tables(spark, data_dir).api_responses, hours)


def stale_tickers(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    return R.stale_tickers(Tables(spark, data_dir).api_responses, as_of, days)


def approx_distinct_tickers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_tickers_daily(Tables(spark, data_dir).api_responses)


def most_failed_tickers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return R.most_failed_tickers(Tables(spark, data_dir).api_responses, k)


def heavy_requested_tickers(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    return R.heavy_requested_tickers(Tables(spark, data_dir).api_responses, phi)


def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_price_summary(Tables(spark, data_dir).api_responses)


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's latest quoted price and market cap from profile responses."""
    return R.latest_prices(Tables(spark, data_dir).api_responses)


def company_snapshot_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.company_snapshot(Tables(spark, data_dir).api_responses)


# --------------------------------------------------------------------------- universe

def read_ticker_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.read_ticker_lists(Tables(spark, data_dir).ticker_lists)


def duplicate_ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.duplicate_ticker_report(Tables(spark, data_dir).ticker_lists)


def ticker_normalization_map(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    names = ("ticker_lists", "api_responses") + LANDED_TABLES
    return U.ticker_normalization_map({n: getattr(t, n) for n in names})


def build_api_requests(spark: SparkSession, data_dir: str, base_url: str = U.DEFAULT_BASE_URL,
                       limit: int = 1) -> DataFrame:
    return U.build_api_requests(U.universe_tickers(Tables(spark, data_dir).ticker_lists), base_url, limit)


def incremental_pull_plan(spark: SparkSession, data_dir: str, day=None, base_url: str = U.DEFAULT_BASE_URL,
                          limit: int = 1) -> DataFrame:
    """Requests still to make on ``day`` (default: the day of the latest request)."""
    t = Tables(spark, data_dir)
    day = day or U.latest_run_day(t.api_responses)
    planned = U.build_api_requests(U.universe_tickers(t.ticker_lists), base_url, limit)
    return U.incremental_pull_plan(planned, t.api_responses, day)


def _page_tickers(pages: DataFrame) -> DataFrame:
    return M.member_rows(pages).select("ticker").distinct()


def unlisted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    listed = U.universe_tickers(t.ticker_lists).unionByName(_page_tickers(t.listing_pages))
    return U.unlisted_tickers(t.api_responses, listed)


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return U.universe_coverage(U.universe_tickers(t.ticker_lists), _page_tickers(t.listing_pages),
                               t.api_responses)


# --------------------------------------------------------------------------- member pages

def page_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.page_table_check(Tables(spark, data_dir).listing_pages)


def extract_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.extract_member_rows(Tables(spark, data_dir).listing_pages)


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.membership_changes(Tables(spark, data_dir).listing_pages)


# --------------------------------------------------------------------------- silver

def latest_income_statements(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return S.latest_income_statements(Tables(spark, data_dir).income_statements, as_of)


def latest_balance_sheets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return S.latest_balance_sheets(Tables(spark, data_dir).balance_sheets, as_of)


def latest_cashflow_statements(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return S.latest_cashflow_statements(Tables(spark, data_dir).cashflow_statements, as_of)


def latest_profiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return S.latest_profiles(Tables(spark, data_dir).profiles, as_of)


def latest_ratios_ttm(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return S.latest_ratios_ttm(Tables(spark, data_dir).ratios_ttm, as_of)


class Silver:
    """The cleaned silver inputs of one data folder (or of given landed tables), built once and shared by queries."""

    def __init__(self, spark: SparkSession, data_dir: str | None, as_of=None, tables=None):
        t = tables or Tables(spark, data_dir)
        self.income = S.latest_income_statements(t.income_statements, as_of)
        self.balance = S.latest_balance_sheets(t.balance_sheets, as_of)
        self.cashflow = S.latest_cashflow_statements(t.cashflow_statements, as_of)
        self.profiles = S.latest_profiles(t.profiles, as_of)
        self.ratios = S.latest_ratios_ttm(t.ratios_ttm, as_of)
        self.merged = S.merged_financials(self.income, self.balance, self.cashflow, self.profiles, self.ratios)


def merged_financials(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return Silver(spark, data_dir, as_of).merged


def fiscal_year_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fiscal_year_ratios(Silver(spark, data_dir).merged)


def growth_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.growth_metrics(Silver(spark, data_dir).merged)


def quality_scores(spark: SparkSession, data_dir: str, min_score: int = 5) -> DataFrame:
    return S.quality_scores(Silver(spark, data_dir).merged, min_score)


def silver_fundamentals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return S.silver_fundamentals(Silver(spark, data_dir, as_of).merged)


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.restatement_report({n: getattr(t, n) for n in STATEMENT_TABLES})


def statement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.statement_gaps(S.latest_income_statements(Tables(spark, data_dir).income_statements))


def profile_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.profile_constraint_violations(Tables(spark, data_dir).profiles)


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.duplicate_load_report({n: getattr(t, n) for n in LANDED_TABLES})


def fundamentals_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.fundamentals_coverage(Silver(spark, data_dir).merged)


def loss_streaks(spark: SparkSession, data_dir: str, min_years: int = 3) -> DataFrame:
    return S.loss_streaks(Silver(spark, data_dir).merged, min_years)


def share_class_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.share_class_groups(S.latest_profiles(Tables(spark, data_dir).profiles))


# --------------------------------------------------------------------------- gold

class Gold(Silver):
    """Silver inputs plus the valuation and screening frames built on them."""

    def __init__(self, spark: SparkSession, data_dir: str | None, as_of=None, min_score: int = 5, tables=None):
        super().__init__(spark, data_dir, as_of, tables)
        self.dcf = G.dcf_values(self.merged)
        self.candidates = G.candidates(self.merged, min_score)


def dcf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Gold(spark, data_dir).dcf.drop("currency_mismatch")


def implied_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.implied_growth(Gold(spark, data_dir).dcf)


def implied_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.implied_discount_rate(Gold(spark, data_dir).dcf)


def margins_of_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.margins_of_safety(Gold(spark, data_dir).dcf)


def top_companies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return G.top_companies(Gold(spark, data_dir).candidates, k)


def top_companies_by_sector(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    g = Gold(spark, data_dir)
    return G.top_companies_by_sector(g.candidates, g.profiles, k)


def watchlist(spark: SparkSession, data_dir: str, min_margin: float = 0.25) -> DataFrame:
    g = Gold(spark, data_dir)
    return G.watchlist(g.candidates, g.profiles, min_margin)


def watchlist_rejections(spark: SparkSession, data_dir: str, min_margin: float = 0.25) -> DataFrame:
    """Why each company is not on the watchlist."""
    g = Gold(spark, data_dir)
    return G.watchlist_rejections(g.candidates, g.merged, g.profiles, min_margin)


def dcf_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.dcf_sensitivity_grid(Gold(spark, data_dir).dcf)


def intrinsic_value_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.intrinsic_value_by_year(Silver(spark, data_dir).merged)


def fcf_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Gold(spark, data_dir)
    return G.fcf_yield(g.dcf, g.profiles)


def peer_relative_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.peer_relative_valuation(S.latest_ratios_ttm(t.ratios_ttm), S.latest_profiles(t.profiles))


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return G.approx_sector_quantiles(S.latest_ratios_ttm(t.ratios_ttm), S.latest_profiles(t.profiles))


def sector_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Gold(spark, data_dir)
    return G.sector_percentile_ranks(g.dcf, g.merged, g.profiles)


def ttm_vs_fy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Gold(spark, data_dir)
    return G.ttm_vs_fy_gap(g.dcf, g.merged, g.ratios)


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Gold(spark, data_dir)
    watch = G.watchlist(g.candidates, g.profiles)
    return G.sector_summary(g.candidates, g.ratios, g.profiles, watch)
