"""Landing: flatten ok API responses into typed bronze rows.

Every element of a JSON-array body that is an object becomes one row, keyed by
``(response_id, pos)``.  Values are read by JSON path with the landing type
rules (see ``moatline.functions.jsonbody``).  Each operator returns all rows
with a ``reasons`` array; :func:`accepted` keeps rows without reasons and
:func:`rejected` the quarantined ones.

Bodies are exploded after the requests are reduced to one row per
``response_id`` and filtered to the endpoint, so only ok bodies of that
endpoint are parsed.  ``fmp_fetch_date`` is the date of ``run_ts``, the
partition column of every bronze table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moatline.functions import jsonbody as J
from moatline.functions.text import first_truthy, normalize_ticker

TICKER_LIMIT = 20
DECIMAL_LIMIT = 1e12  # decimal(18,6) holds magnitudes below 10^12


def _elements(responses: DataFrame, endpoint: str) -> DataFrame:
    """Object elements of ok bodies of one endpoint: response_id, run_id, pos, ticker, e, run_ts.

    Repeated deliveries are not removed here: bodies are parsed where they
    are read, and each lander removes copies from its narrow typed rows (see
    :func:`_distinct_elements`), which is far less to shuffle than the bodies.
    """
    ok = responses.filter((F.col("endpoint_name") == endpoint) & (J.outcome() == "ok"))
    exploded = ok.select("response_id", "run_id", "run_ts", normalize_ticker("ticker").alias("ticker"),
                         F.posexplode(J.parse_array_body("body")).alias("pos", "e"))
    return exploded.filter(J.is_object(F.col("e"))).withColumn("pos", F.col("pos").cast("int"))


def _distinct_elements(df: DataFrame) -> DataFrame:
    """One row per (response_id, pos): copies of a delivery are identical."""
    return df.dropDuplicates(["response_id", "pos"])


def _reasons(*checks: tuple[Column, str]) -> Column:
    arr = F.array(*[F.when(cond, F.lit(text)) for cond, text in checks])
    return F.filter(arr, lambda r: r.isNotNull())


def _stamp(load_ts) -> dict:
    ts = F.localtimestamp() if load_ts is None else F.lit(load_ts).cast("timestamp_ntz")
    return {"fmp_fetch_date": F.to_date("run_ts"), "load_ts": ts}


def stamp_load(df: DataFrame, load_ts=None) -> DataFrame:
    """Fill the audit columns: ``fmp_fetch_date`` from ``run_ts`` and ``load_ts``.

    ``load_ts`` defaults to the session's local time; jobs pass the run's time
    so a rerun stamps the same value.
    """
    return df.withColumns(_stamp(load_ts))


def accepted(df: DataFrame) -> DataFrame:
    """Rows that pass the bronze limits, without the ``reasons`` column."""
    return df.filter(F.size("reasons") == 0).drop("reasons")


def rejected(df: DataFrame) -> DataFrame:
    """Quarantined rows with their ``reasons``."""
    return df.filter(F.size("reasons") > 0)


def _typed(responses: DataFrame, endpoint: str, keys: list[str]) -> DataFrame:
    """Object elements with each key's raw value extracted once (see ``jsonbody.field``)."""
    el = _elements(responses, endpoint)
    return el.select("response_id", "pos", "ticker", "run_id", "run_ts", *J.raw_fields(F.col("e"), keys))


PROFILE_KEYS = ["companyName", "name", "sector", "industry", "price", "marketCap", "mktCap", "beta", "country",
                "currency", "website", "ceo", "ipoDate", "isEtf", "isActivelyTrading"]


def land_profiles(responses: DataFrame, load_ts=None) -> DataFrame:
    """Typed bronze profile rows, one per object element of ok profile bodies."""
    f = J.field
    out = _typed(responses, "profile", PROFILE_KEYS).select(
        "response_id", "pos", "ticker",
        first_truthy(J.text_of(f("companyName")), J.text_of(f("name")), kind="text").alias("company_name"),
        J.text_of(f("sector")).alias("sector"), J.text_of(f("industry")).alias("industry"),
        J.decimal_of(f("price"), 18, 4).alias("current_price"),
        first_truthy(J.whole_of(f("marketCap")), J.whole_of(f("mktCap"))).alias("market_cap"),
        J.decimal_of(f("beta"), 18, 6).alias("beta"),
        J.text_of(f("country")).alias("country"), J.text_of(f("currency")).alias("currency"),
        J.text_of(f("website")).alias("website"), J.text_of(f("ceo")).alias("ceo"),
        J.iso_date_of(f("ipoDate")).alias("ipo_date"),
        J.boolean_of(f("isEtf")).alias("is_etf"), J.boolean_of(f("isActivelyTrading")).alias("is_actively_trading"),
        "run_ts")
    out = _distinct_elements(out.withColumns(_stamp(load_ts)).drop("run_ts"))
    return out.withColumn("reasons", _reasons(
        (F.length("ticker") > TICKER_LIMIT, "ticker longer than 20"),
        (F.length("company_name") > 255, "company_name longer than 255"),
        (F.length("website") > 500, "website longer than 500")))


def _statement_head() -> list[Column]:
    f = J.field
    return [J.iso_date_of(f("date")).alias("statement_date"),
            J.integer_text_of(f("fiscalYear")).alias("fiscal_year"),
            J.text_of(f("period")).alias("period")]


HEAD_KEYS = ["date", "fiscalYear", "period", "reportedCurrency"]


def _land_statement(responses: DataFrame, endpoint: str, wholes: list[tuple[str, ...]], extra=(),
                    extra_checks=(), load_ts=None) -> DataFrame:
    """Shared body of the three statement landers.

    ``wholes`` lists (column, key, fallback key...) for whole-number columns;
    a fallback applies the ``a|b`` rule.  Every whole-number key is checked
    for ``bigint`` overflow.
    """
    keys = HEAD_KEYS + sorted({k for spec in wholes for k in spec[1:]} | {k for _, k, *_ in extra})
    typed = J.with_wholes(_typed(responses, endpoint, keys), sorted({k for spec in wholes for k in spec[1:]}))
    f = J.field
    cols = []
    for name, *spec_keys in wholes:
        vals = [J.whole_field(k) for k in spec_keys]
        cols.append((first_truthy(*vals) if len(vals) > 1 else vals[0]).alias(name))
    overflow = [(J.overflow_field(k), f"{k} does not fit bigint") for spec in wholes for k in spec[1:]]
    extra_cols = [build(f(k)).alias(name) for name, k, build in extra]
    checks = [(test(f(k)), text) for k, test, text in extra_checks]
    out = typed.select("response_id", "pos", "ticker", *_statement_head(), *cols, *extra_cols,
                       J.text_of(f("reportedCurrency")).alias("reported_currency"), "run_ts",
                       _reasons((F.length("ticker") > TICKER_LIMIT, "ticker longer than 20"),
                                *overflow, *checks).alias("reasons"))
    return _distinct_elements(out).withColumns(_stamp(load_ts))


def land_income_statements(responses: DataFrame, load_ts=None) -> DataFrame:
    """Typed bronze income rows, one per object element (every fiscal period)."""
    out = _land_statement(
        responses, "income",
        [("revenue", "revenue"), ("gross_profit", "grossProfit"), ("operating_income", "operatingIncome"),
         ("net_income", "netIncome"), ("weighted_avg_shares_diluted", "weightedAverageShsOutDil")],
        extra=[("eps", "eps", lambda raw: J.decimal_of(raw, 18, 6))],
        extra_checks=[("eps", lambda raw: J.too_large_of(raw, DECIMAL_LIMIT), "eps does not fit decimal(18,6)")],
        load_ts=load_ts)
    return out.select(
        "response_id", "pos", "ticker", "statement_date", "fiscal_year", "period", "revenue", "gross_profit",
        "operating_income", "net_income", "eps", "weighted_avg_shares_diluted", "reported_currency",
        "fmp_fetch_date", "load_ts", "reasons")


def land_balance_sheets(responses: DataFrame, load_ts=None) -> DataFrame:
    """Typed bronze balance-sheet rows, one per object element."""
    out = _land_statement(
        responses, "balance",
        [("cash_and_short_term_investments", "cashAndShortTermInvestments", "cashAndCashEquivalents"),
         ("total_assets", "totalAssets"), ("total_debt", "totalDebt"), ("net_debt", "netDebt"),
         ("total_equity", "totalStockholdersEquity", "totalEquity")],
        load_ts=load_ts)
    return out.select(
        "response_id", "pos", "ticker", "statement_date", "fiscal_year", "period",
        "cash_and_short_term_investments", "total_assets", "total_debt", "net_debt", "total_equity",
        "reported_currency", "fmp_fetch_date", "load_ts", "reasons")


def land_cashflow_statements(responses: DataFrame, load_ts=None) -> DataFrame:
    """Typed bronze cash-flow rows, one per object element."""
    out = _land_statement(
        responses, "cashflow",
        [("operating_cash_flow", "operatingCashFlow", "netCashProvidedByOperatingActivities"),
         ("capital_expenditure", "capitalExpenditure"), ("free_cash_flow", "freeCashFlow"),
         ("net_income", "netIncome")],
        load_ts=load_ts)
    return out.select(
        "response_id", "pos", "ticker", "statement_date", "fiscal_year", "period", "operating_cash_flow",
        "capital_expenditure", "free_cash_flow", "net_income", "reported_currency", "fmp_fetch_date",
        "load_ts", "reasons")


# TTM ratio keys of the ratios endpoint, by bronze column.
RATIO_KEYS = (("pe_ratio", "priceToEarningsRatioTTM"), ("pb_ratio", "priceToBookRatioTTM"),
              ("ps_ratio", "priceToSalesRatioTTM"), ("current_ratio", "currentRatioTTM"),
              ("debt_to_equity", "debtToEquityRatioTTM"), ("gross_margin", "grossProfitMarginTTM"),
              ("operating_margin", "operatingProfitMarginTTM"), ("net_margin", "netProfitMarginTTM"))


def _first_records(responses: DataFrame, endpoint: str, fields: dict[str, tuple[str, ...]]) -> DataFrame:
    """Per (ticker, run_id): whole numbers of the first record of the latest ok response.

    ``fields`` gives each column its key and fallback keys (the ``a|b`` rule).
    """
    keys = sorted({k for spec in fields.values() for k in spec})
    ok = responses.filter((F.col("endpoint_name") == endpoint) & (J.outcome() == "ok"))
    rec = ok.select(normalize_ticker("ticker").alias("ticker"), "run_id", "response_id",
                    J.first_record("body").alias("rec"))
    raw = rec.select("ticker", "run_id", "response_id", *J.raw_fields(F.col("rec"), keys))
    vals = J.with_wholes(raw, keys).select(
        "ticker", "run_id", "response_id",
        *[first_truthy(*[J.whole_field(k) for k in spec]).alias(name) for name, spec in fields.items()])
    latest = vals.groupBy("ticker", "run_id").agg(
        F.max(F.struct("response_id", *fields.keys())).alias("_r"))
    return latest.select("ticker", "run_id", *[F.col("_r")[k].alias(k) for k in fields])


def land_ratios_ttm(responses: DataFrame, load_ts=None) -> DataFrame:
    """Typed bronze TTM-ratio rows, with ROE and ROA from the same run's statements."""
    income = _first_records(responses, "income", {"_ni": ("netIncome",)})
    balance = _first_records(responses, "balance", {
        "_eq": ("totalStockholdersEquity", "totalEquity"), "_assets": ("totalAssets",)})
    f = J.field
    typed = _distinct_elements(_typed(responses, "ratios", [k for _, k in RATIO_KEYS]).select(
        "response_id", "pos", "ticker", "run_id", "run_ts",
        *[J.decimal_of(f(key), 18, 6).alias(name) for name, key in RATIO_KEYS],
        _reasons(*[(J.too_large_of(f(key), DECIMAL_LIMIT), f"{name} magnitude 1e12 or more")
                   for name, key in RATIO_KEYS]).alias("_r1")))
    joined = typed.join(income, ["ticker", "run_id"], "left").join(balance, ["ticker", "run_id"], "left")
    roe = F.try_divide(F.col("_ni").cast("double"), F.col("_eq").cast("double"))
    roa = F.try_divide(F.col("_ni").cast("double"), F.col("_assets").cast("double"))
    with_returns = joined.withColumns({"_roe": roe, "_roa": roa})
    big = [(F.coalesce(F.abs(F.col(c)) >= DECIMAL_LIMIT, F.lit(False)), f"{c[1:]} magnitude 1e12 or more")
           for c in ("_roe", "_roa")]
    out = with_returns.select(
        "response_id", "pos", "ticker", *[name for name, _ in RATIO_KEYS],
        F.round("_roe", 6).try_cast("decimal(18,6)").alias("roe"),
        F.round("_roa", 6).try_cast("decimal(18,6)").alias("roa"),
        "run_ts", F.concat("_r1", _reasons(*big)).alias("reasons"))
    return out.withColumns(_stamp(load_ts)).select(
        "response_id", "pos", "ticker", *[name for name, _ in RATIO_KEYS], "roe", "roa",
        "fmp_fetch_date", "load_ts", "reasons")


LANDERS = {
    "profile": land_profiles,
    "income_statement": land_income_statements,
    "balance_sheet": land_balance_sheets,
    "cashflow": land_cashflow_statements,
    "ratios_ttm": land_ratios_ttm,
}

