"""DuckDB SQL stating the expected result of queries, for tests.

Each constant computes, over the input tables registered as DuckDB views
under their own names, what the query of the same name returns.  The SQL is
written from the query definitions independently of the Spark code, so
comparing the two checks both.  Shared steps (ticker normalisation, reply
classification, the latest-fetch rule, the merged fundamentals) are common
table expressions composed below.
"""

from __future__ import annotations

from moatline.functions.text import WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)


def _norm(col: str) -> str:
    return f"nullif(replace(upper(trim(CAST({col} AS VARCHAR), {_WS})), '.', '-'), '')"


def _strip(col: str) -> str:
    return f"nullif(trim({col}, {_WS}), '')"


_OUTCOME = """CASE WHEN http_status_code IS NULL THEN 'error'
     WHEN http_status_code <> 200 THEN 'http_error'
     WHEN body IS NULL OR body = '' THEN 'empty'
     WHEN json_valid(body) AND (
          (json_type(body) = 'ARRAY' AND json_array_length(body) = 0)
       OR (json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0)
       OR (json_type(body) = 'VARCHAR' AND json_extract_string(body, '$') = '')
       OR json_type(body) = 'NULL'
       OR (json_type(body) = 'BOOLEAN' AND json_extract_string(body, '$') = 'false')
       OR (json_type(body) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(body, '$') AS DOUBLE) = 0))
     THEN 'empty' ELSE 'ok' END"""

REQUESTS_CTE = f"""req AS (
  SELECT DISTINCT ON (response_id) response_id, run_id, run_ts, received_ts, ticker,
         {_norm('ticker')} AS t, endpoint_name, request_url, http_status_code, body, error_message,
         {_OUTCOME} AS outcome
  FROM api_responses ORDER BY response_id)"""


def _num(e: str, k: str) -> str:
    return (f"(CASE WHEN json_type({e}, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string({e}, '$.{k}') AS DOUBLE) END)")


def _whole(e: str, k: str) -> str:
    n = _num(e, k)
    return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS BIGINT) END)"


def _text(e: str, k: str) -> str:
    return f"(CASE WHEN json_type({e}, '$.{k}') = 'VARCHAR' THEN json_extract_string({e}, '$.{k}') END)"


def _or(*parts: str, zero: str = "0") -> str:
    inner = ", ".join(f"nullif({p}, {zero})" for p in parts[:-1])
    return f"coalesce({inner}, {parts[-1]})"


CLASSIFY_RESPONSES = f"""WITH {REQUESTS_CTE}
SELECT response_id, ticker, endpoint_name, outcome,
       CAST(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS INTEGER)
         AS n_elements
FROM req"""

RUN_SUMMARY = f"""WITH {REQUESTS_CTE}
SELECT run_id, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS requests,
       count(DISTINCT t) AS tickers, count(*) FILTER (WHERE outcome = 'ok') AS ok,
       count(*) FILTER (WHERE outcome <> 'ok') AS failed
FROM req GROUP BY run_id"""

HTTP_ERROR_BREAKDOWN = f"""WITH {REQUESTS_CTE}
SELECT endpoint_name, http_status_code, count(*) AS requests, count(DISTINCT t) AS tickers,
       min(run_ts) AS first_seen, max(run_ts) AS last_seen
FROM req WHERE http_status_code IS NULL OR http_status_code <> 200
GROUP BY endpoint_name, http_status_code"""

LATE_ARRIVALS = f"""WITH {REQUESTS_CTE}
SELECT response_id, t AS ticker, endpoint_name, run_ts, received_ts,
       CAST(floor((epoch_us(received_ts) - epoch_us(run_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM req WHERE epoch_us(received_ts) - epoch_us(run_ts) > CAST(3600000000 AS BIGINT)"""

STALE_TICKERS = f"""WITH {REQUESTS_CTE},
anchor AS (SELECT max(run_ts) AS a FROM api_responses),
pairs AS (SELECT t AS ticker, endpoint_name, max(run_ts) FILTER (WHERE outcome = 'ok') AS last_ok_ts
          FROM req, anchor WHERE run_ts <= a GROUP BY t, endpoint_name)
SELECT ticker, endpoint_name, last_ok_ts,
       CAST(floor((epoch_us(a) - epoch_us(last_ok_ts)) / 86400000000) AS INTEGER) AS days_stale
FROM pairs, anchor
WHERE last_ok_ts IS NULL OR epoch_us(a) - epoch_us(last_ok_ts) > 7 * 86400000000"""

MOST_FAILED_TICKERS = f"""WITH {REQUESTS_CTE},
per AS (SELECT t AS ticker, count(*) FILTER (WHERE outcome <> 'ok') AS failed, count(*) AS requests
        FROM req GROUP BY t)
SELECT CAST(row_number() OVER (ORDER BY failed DESC, ticker ASC NULLS FIRST) AS INTEGER) AS rank,
       ticker, failed, requests
FROM per ORDER BY failed DESC, ticker ASC NULLS FIRST LIMIT 20"""

HEAVY_REQUESTED_TICKERS = f"""WITH {REQUESTS_CTE},
per AS (SELECT t AS ticker, count(*) AS est_requests FROM req GROUP BY t)
SELECT ticker, est_requests FROM per
WHERE est_requests >= 0.01 * (SELECT count(*) FROM req)"""

_QUOTES = f"""quotes AS (
  SELECT response_id, t AS ticker, run_ts, {_num('e', 'price')} AS price,
         {_or(_whole('e', 'marketCap'), _whole('e', 'mktCap'))} AS market_cap
  FROM (SELECT *, CASE WHEN json_type(body, '$[0]') = 'OBJECT' THEN json_extract(body, '$[0]') END AS e
        FROM req WHERE endpoint_name = 'profile' AND outcome = 'ok' AND json_valid(body)
          AND json_type(body) = 'ARRAY')
  WHERE {_num('e', 'price')} IS NOT NULL)"""

DAILY_PRICE_SUMMARY = f"""WITH {REQUESTS_CTE}, {_QUOTES}
SELECT ticker, CAST(run_ts AS DATE) AS quote_date,
       arg_min(price, (run_ts, response_id)) AS first_price, arg_max(price, (run_ts, response_id)) AS last_price,
       min(price) AS low, max(price) AS high, count(*) AS quotes
FROM quotes GROUP BY ticker, CAST(run_ts AS DATE)"""

APPROX_DISTINCT_TICKERS_DAILY = f"""SELECT CAST(run_ts AS DATE) AS run_date, endpoint_name,
       CAST(count(DISTINCT {_norm('ticker')}) AS DOUBLE) AS approx_tickers
FROM api_responses GROUP BY CAST(run_ts AS DATE), endpoint_name"""

READ_TICKER_LISTS = f"""SELECT file_name, line_no, {_norm('ticker')} AS ticker FROM ticker_lists"""

DUPLICATE_TICKER_REPORT = f"""WITH lines AS (SELECT file_name, line_no, {_norm('ticker')} AS ticker FROM ticker_lists)
SELECT file_name, line_no, ticker, count(*) OVER (PARTITION BY file_name, ticker) AS occurrences
FROM lines WHERE ticker IS NOT NULL QUALIFY occurrences >= 2"""

TICKER_NORMALIZATION_MAP = f"""WITH raw AS (
  SELECT DISTINCT 'ticker_lists' AS s, ticker FROM ticker_lists
  UNION SELECT DISTINCT 'api_responses', ticker FROM api_responses
  UNION SELECT DISTINCT 'profiles', ticker FROM profiles
  UNION SELECT DISTINCT 'income_statements', ticker FROM income_statements
  UNION SELECT DISTINCT 'balance_sheets', ticker FROM balance_sheets
  UNION SELECT DISTINCT 'cashflow_statements', ticker FROM cashflow_statements
  UNION SELECT DISTINCT 'ratios_ttm', ticker FROM ratios_ttm)
SELECT ticker AS raw, {_norm('ticker')} AS ticker, CAST(count(DISTINCT s) AS INTEGER) AS sources
FROM raw WHERE ticker IS NOT NULL GROUP BY ticker"""

BUILD_API_REQUESTS = f"""WITH u AS (SELECT DISTINCT {_norm('ticker')} AS ticker FROM ticker_lists WHERE {_norm('ticker')} IS NOT NULL),
e AS (SELECT * FROM (VALUES ('profile', 'profile', ''), ('income', 'income-statement', '&limit=1'),
        ('balance', 'balance-sheet-statement', '&limit=1'), ('cashflow', 'cash-flow-statement', '&limit=1'),
        ('ratios', 'ratios-ttm', '')) v(endpoint_name, path, suffix))
SELECT ticker, endpoint_name,
       'https://api.fundamentals-feed.test/stable/' || path || '?symbol=' || ticker || suffix AS url
FROM u, e"""

INCREMENTAL_PULL_PLAN = f"""WITH {REQUESTS_CTE},
plan AS ({BUILD_API_REQUESTS}),
d AS (SELECT CAST(max(run_ts) AS DATE) AS day FROM api_responses)
SELECT * FROM plan p
WHERE NOT EXISTS (SELECT 1 FROM req, d WHERE req.outcome = 'ok' AND req.t = p.ticker
                  AND req.endpoint_name = p.endpoint_name AND CAST(req.run_ts AS DATE) = d.day)"""


# --------------------------------------------------------------------------- silver

def _latest(table: str, cols: list[str], key: list[str], text: list[str], numbers: list[str]) -> str:
    cleaned = []
    for c in cols:
        if c == "ticker":
            cleaned.append(f"{_norm('ticker')} AS ticker")
        elif c == "fiscal_year":
            cleaned.append(f"CASE WHEN regexp_full_match(trim(fiscal_year, {_WS}), '[0-9]+') "
                           f"THEN TRY_CAST(trim(fiscal_year, {_WS}) AS INTEGER) END AS fiscal_year")
        elif c == "period":
            cleaned.append(f"upper({_strip('period')}) AS period")
        elif c in text:
            cleaned.append(f"{_strip(c)} AS {c}")
        else:
            cleaned.append(c)
    rest = [c for c in cols if c not in key and c not in ("fmp_fetch_date", "load_ts")]
    order = ", ".join(["fmp_fetch_date DESC", "load_ts DESC"] + [f"{c} ASC NULLS FIRST" for c in rest])
    return (f"SELECT * FROM (SELECT {', '.join(cleaned)} FROM {table}) "
            f"QUALIFY row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order}) = 1")


INCOME_COLS = ["ticker", "statement_date", "fiscal_year", "period", "revenue", "gross_profit", "operating_income",
               "net_income", "eps", "weighted_avg_shares_diluted", "reported_currency", "fmp_fetch_date", "load_ts"]
BALANCE_COLS = ["ticker", "statement_date", "fiscal_year", "period", "cash_and_short_term_investments",
                "total_assets", "total_debt", "net_debt", "total_equity", "reported_currency", "fmp_fetch_date",
                "load_ts"]
CASHFLOW_COLS = ["ticker", "statement_date", "fiscal_year", "period", "operating_cash_flow", "capital_expenditure",
                 "free_cash_flow", "net_income", "reported_currency", "fmp_fetch_date", "load_ts"]
PROFILE_COLS = ["ticker", "company_name", "sector", "industry", "current_price", "market_cap", "beta", "country",
                "currency", "website", "ceo", "ipo_date", "is_etf", "is_actively_trading", "fmp_fetch_date",
                "load_ts"]
RATIO_COLS = ["ticker", "pe_ratio", "pb_ratio", "ps_ratio", "current_ratio", "debt_to_equity", "gross_margin",
              "operating_margin", "net_margin", "roe", "roa", "fmp_fetch_date", "load_ts"]
_SKEY = ["ticker", "statement_date", "period"]

LATEST_INCOME_STATEMENTS = _latest("income_statements", INCOME_COLS, _SKEY, ["reported_currency"], [])
LATEST_BALANCE_SHEETS = _latest("balance_sheets", BALANCE_COLS, _SKEY, ["reported_currency"], [])
LATEST_CASHFLOW_STATEMENTS = _latest("cashflow_statements", CASHFLOW_COLS, _SKEY, ["reported_currency"], [])
LATEST_PROFILES = _latest("profiles", PROFILE_COLS, ["ticker"],
                          ["company_name", "sector", "industry", "country", "currency", "website", "ceo"], [])
LATEST_RATIOS_TTM = _latest("ratios_ttm", RATIO_COLS, ["ticker"], [], [])

_ONE_PER_YEAR = ("SELECT * FROM ({q}) WHERE fiscal_year IS NOT NULL QUALIFY row_number() OVER "
                 "(PARTITION BY ticker, fiscal_year, period ORDER BY statement_date DESC NULLS LAST) = 1")

MERGED_CTE = f"""inc AS ({_ONE_PER_YEAR.format(q=LATEST_INCOME_STATEMENTS)}),
bal AS ({_ONE_PER_YEAR.format(q=LATEST_BALANCE_SHEETS)}),
cfs AS ({_ONE_PER_YEAR.format(q=LATEST_CASHFLOW_STATEMENTS)}),
prof AS ({LATEST_PROFILES}),
rat AS ({LATEST_RATIOS_TTM}),
keys AS (SELECT ticker, fiscal_year, period FROM inc UNION SELECT ticker, fiscal_year, period FROM bal
         UNION SELECT ticker, fiscal_year, period FROM cfs),
merged AS (
  SELECT k.ticker, k.fiscal_year, k.period, inc.revenue, inc.gross_profit, inc.operating_income, inc.net_income,
         inc.eps, inc.weighted_avg_shares_diluted, bal.cash_and_short_term_investments, bal.total_assets,
         bal.total_debt, bal.net_debt, bal.total_equity, cfs.operating_cash_flow, cfs.capital_expenditure,
         cfs.free_cash_flow,
         coalesce(inc.reported_currency, bal.reported_currency, cfs.reported_currency) AS reported_currency,
         prof.sector, prof.industry, prof.current_price, prof.market_cap, prof.currency, prof.is_etf,
         prof.is_actively_trading, rat.current_ratio AS current_ratio_ttm,
         coalesce(prof.currency IS NOT NULL AND (
             (inc.reported_currency IS NOT NULL AND inc.reported_currency <> prof.currency)
          OR (bal.reported_currency IS NOT NULL AND bal.reported_currency <> prof.currency)
          OR (cfs.reported_currency IS NOT NULL AND cfs.reported_currency <> prof.currency)), false)
           AS currency_mismatch
  FROM keys k
  LEFT JOIN inc ON inc.ticker = k.ticker AND inc.fiscal_year = k.fiscal_year AND inc.period IS NOT DISTINCT FROM k.period
  LEFT JOIN bal ON bal.ticker = k.ticker AND bal.fiscal_year = k.fiscal_year AND bal.period IS NOT DISTINCT FROM k.period
  LEFT JOIN cfs ON cfs.ticker = k.ticker AND cfs.fiscal_year = k.fiscal_year AND cfs.period IS NOT DISTINCT FROM k.period
  LEFT JOIN prof ON prof.ticker = k.ticker
  LEFT JOIN rat ON rat.ticker = k.ticker)"""

MERGED_FINANCIALS = f"WITH {MERGED_CTE} SELECT * FROM merged"


def _div(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0))"


RATIOS_CTE = f"""fyr AS (SELECT ticker, fiscal_year, period,
  {_div('gross_profit', 'revenue')} AS gross_margin_fy, {_div('operating_income', 'revenue')} AS operating_margin_fy,
  {_div('net_income', 'revenue')} AS net_margin_fy, {_div('free_cash_flow', 'revenue')} AS fcf_margin_fy,
  {_div('total_debt', 'total_equity')} AS debt_to_equity_fy, {_div('net_income', 'total_equity')} AS roe_fy,
  {_div('net_income', 'total_assets')} AS roa_fy FROM merged)"""

FISCAL_YEAR_RATIOS = f"WITH {MERGED_CTE}, {RATIOS_CTE} SELECT * FROM fyr"


def _growth_select() -> str:
    cols = []
    for c, s in (("revenue", "revenue"), ("net_income", "net_income"), ("eps", "eps"), ("free_cash_flow", "fcf")):
        cols.append(f"(CAST(m.{c} AS DOUBLE) - CAST(p.{c} AS DOUBLE)) / nullif(abs(CAST(p.{c} AS DOUBLE)), 0) "
                    f"AS {s}_yoy")
    for c, s in (("revenue", "revenue"), ("net_income", "net_income"), ("eps", "eps"), ("free_cash_flow", "fcf")):
        cols.append(f"CASE WHEN m.{c} > 0 AND q.{c} > 0 THEN pow(CAST(m.{c} AS DOUBLE) / CAST(q.{c} AS DOUBLE), "
                    f"1.0 / 3.0) - 1 END AS {s}_cagr_3y")
    return ", ".join(cols)


GROWTH_CTE = f"""fy AS (SELECT * FROM merged WHERE period = 'FY'),
growth AS (SELECT m.ticker, m.fiscal_year, {_growth_select()}
  FROM fy m LEFT JOIN fy p ON p.ticker = m.ticker AND p.fiscal_year = m.fiscal_year - 1
            LEFT JOIN fy q ON q.ticker = m.ticker AND q.fiscal_year = m.fiscal_year - 3)"""

GROWTH_METRICS = f"WITH {MERGED_CTE}, {GROWTH_CTE} SELECT * FROM growth"

SCORES_CTE = f"""scores AS (SELECT f.ticker, f.fiscal_year, CAST(
    (coalesce(f.net_income > 0, false))::INT + (coalesce(f.free_cash_flow > 0, false))::INT
  + (coalesce(f.operating_cash_flow > f.net_income, false))::INT
  + (coalesce(f.total_equity > 0 AND r.roe_fy >= 0.15, false))::INT
  + (coalesce(r.operating_margin_fy >= 0.10, false))::INT
  + (coalesce(f.total_equity > 0 AND r.debt_to_equity_fy <= 1, false))::INT
  + (coalesce(f.current_ratio_ttm >= 1, false))::INT + (coalesce(g.revenue_yoy > 0, false))::INT AS INTEGER)
    AS quality_score
  FROM fy f JOIN fyr r ON r.ticker = f.ticker AND r.fiscal_year = f.fiscal_year AND r.period = 'FY'
  JOIN growth g ON g.ticker = f.ticker AND g.fiscal_year = f.fiscal_year)"""

QUALITY_SCORES = (f"WITH {MERGED_CTE}, {RATIOS_CTE}, {GROWTH_CTE}, {SCORES_CTE} "
                  "SELECT ticker, fiscal_year, quality_score, quality_score >= 5 AS passes FROM scores")

SILVER_REFRESH = (f"WITH {MERGED_CTE}, {RATIOS_CTE}, {GROWTH_CTE}, {SCORES_CTE} "
                  "SELECT f.ticker, f.fiscal_year, f.revenue, f.net_income, f.free_cash_flow, f.total_equity, "
                  "f.currency_mismatch, r.operating_margin_fy, r.roe_fy, g.revenue_yoy, s.quality_score, "
                  "s.quality_score >= 5 AS passes FROM fy f "
                  "JOIN fyr r ON r.ticker = f.ticker AND r.fiscal_year = f.fiscal_year AND r.period = 'FY' "
                  "JOIN growth g ON g.ticker = f.ticker AND g.fiscal_year = f.fiscal_year "
                  "JOIN scores s ON s.ticker = f.ticker AND s.fiscal_year = f.fiscal_year")

STATEMENT_GAPS = f"""WITH inc AS ({LATEST_INCOME_STATEMENTS}),
fy AS (SELECT ticker, fiscal_year FROM inc WHERE period = 'FY' AND fiscal_year IS NOT NULL),
span AS (SELECT ticker, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year FROM fy GROUP BY ticker),
miss AS (SELECT s.ticker, y.y FROM span s, LATERAL (SELECT unnest(range(s.first_year + 1, s.last_year)) AS y) y
         WHERE NOT EXISTS (SELECT 1 FROM fy WHERE fy.ticker = s.ticker AND fy.fiscal_year = y.y))
SELECT s.ticker, s.first_year, s.last_year, list(m.y ORDER BY m.y) AS missing_years
FROM span s JOIN miss m ON m.ticker = s.ticker GROUP BY s.ticker, s.first_year, s.last_year"""

LOSS_STREAKS = f"""WITH {MERGED_CTE},
l AS (SELECT ticker, fiscal_year FROM merged WHERE period = 'FY' AND net_income IS NOT NULL AND net_income < 0),
g AS (SELECT ticker, fiscal_year, fiscal_year - row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year) AS grp
      FROM l),
runs AS (SELECT ticker, CAST(count(*) AS INTEGER) AS streak_years, min(fiscal_year) AS first_year,
         max(fiscal_year) AS last_year FROM g GROUP BY ticker, grp)
SELECT ticker, streak_years, first_year, last_year FROM runs
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY streak_years DESC, last_year DESC) = 1
   AND streak_years >= 3"""

SHARE_CLASS_GROUPS = f"""WITH p AS ({LATEST_PROFILES}),
c AS (SELECT regexp_extract(ticker, '^([^-]+)-[A-Z]$', 1) AS base, ticker, company_name FROM p
      WHERE regexp_full_match(ticker, '[^-]+-[A-Z]'))
SELECT base, list(ticker ORDER BY ticker) AS tickers, list(company_name ORDER BY ticker) AS company_names
FROM c GROUP BY base HAVING count(*) >= 2"""

DUPLICATE_LOAD_REPORT = """WITH c AS (
  SELECT 'profiles' AS table_name, (SELECT count(*) FROM profiles) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM profiles)) AS distinct_rows
  UNION ALL SELECT 'income_statements', (SELECT count(*) FROM income_statements),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM income_statements))
  UNION ALL SELECT 'balance_sheets', (SELECT count(*) FROM balance_sheets),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM balance_sheets))
  UNION ALL SELECT 'cashflow_statements', (SELECT count(*) FROM cashflow_statements),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM cashflow_statements))
  UNION ALL SELECT 'ratios_ttm', (SELECT count(*) FROM ratios_ttm),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM ratios_ttm)))
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_copies FROM c"""

PROFILE_CONSTRAINT_VIOLATIONS = """WITH v AS (SELECT *, list_filter([
    CASE WHEN ticker IS NULL OR length(ticker) > 20 THEN 'ticker' END,
    CASE WHEN length(company_name) > 255 THEN 'company_name' END,
    CASE WHEN length(sector) > 255 THEN 'sector' END,
    CASE WHEN length(industry) > 255 THEN 'industry' END,
    CASE WHEN length(country) > 100 THEN 'country' END,
    CASE WHEN length(currency) > 50 THEN 'currency' END,
    CASE WHEN length(website) > 500 THEN 'website' END,
    CASE WHEN length(ceo) > 255 THEN 'ceo' END], lambda x: x IS NOT NULL) AS violations FROM profiles)
SELECT ticker, fmp_fetch_date, load_ts, violations, count(*) AS occurrences FROM v WHERE len(violations) > 0
GROUP BY ALL"""


def _restate(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(f"SELECT '{table}' AS table_name, {_norm('ticker')} AS ticker, statement_date, "
                     f"upper({_strip('period')}) AS period, '{c}' AS column_name, {c} AS value, fmp_fetch_date, "
                     f"load_ts FROM {table} WHERE {c} IS NOT NULL")
    return " UNION ALL ".join(parts)


RESTATEMENT_REPORT = f"""WITH v AS (
  {_restate('income_statements', ['revenue', 'gross_profit', 'operating_income', 'net_income', 'weighted_avg_shares_diluted'])}
  UNION ALL {_restate('balance_sheets', ['cash_and_short_term_investments', 'total_assets', 'total_debt', 'net_debt', 'total_equity'])}
  UNION ALL {_restate('cashflow_statements', ['operating_cash_flow', 'capital_expenditure', 'free_cash_flow', 'net_income'])})
SELECT table_name, ticker, statement_date, period, column_name,
       arg_min(value, (fmp_fetch_date, load_ts, value)) AS first_value,
       arg_max(value, (fmp_fetch_date, load_ts, value)) AS last_value,
       min(fmp_fetch_date) AS first_fetch, max(fmp_fetch_date) AS last_fetch,
       CAST(count(DISTINCT value) AS INTEGER) AS versions
FROM v GROUP BY table_name, ticker, statement_date, period, column_name HAVING count(DISTINCT value) > 1"""


# --------------------------------------------------------------------------- gold

def _value(fcf: str, nd: str, sh: str, g: str = "0.05", r: str = "0.10", gt: str = "0.025", n: int = 5,
           mismatch: str = "currency_mismatch") -> str:
    q = f"((1 + {g}) / (1 + {r}))"
    series = " + ".join(f"pow({q}, {k})" for k in range(1, n + 1))
    mult = f"({series} + pow({q}, {n}) * (1 + {gt}) / ({r} - {gt}))"
    ok = (f"{fcf} IS NOT NULL AND {nd} IS NOT NULL AND {sh} IS NOT NULL AND {fcf} > 0 AND {sh} > 0 "
          f"AND {r} > {gt} AND NOT coalesce({mismatch}, false)")
    return f"(CASE WHEN {ok} THEN (CAST({fcf} AS DOUBLE) * {mult} - CAST({nd} AS DOUBLE)) / CAST({sh} AS DOUBLE) END)"


def _ev(fcf: str, nd: str, sh: str) -> str:
    q = "((1 + 0.05) / (1 + 0.10))"
    series = " + ".join(f"pow({q}, {k})" for k in range(1, 6))
    mult = f"({series} + pow({q}, 5) * (1 + 0.025) / (0.10 - 0.025))"
    ok = (f"{fcf} IS NOT NULL AND {nd} IS NOT NULL AND {sh} IS NOT NULL AND {fcf} > 0 AND {sh} > 0 "
          f"AND NOT coalesce(currency_mismatch, false)")
    return f"(CASE WHEN {ok} THEN CAST({fcf} AS DOUBLE) * {mult} END)"


DCF_CTE = f"""dcf AS (SELECT ticker, fiscal_year, free_cash_flow AS fcf, net_debt, weighted_avg_shares_diluted AS shares,
  CAST(current_price AS DOUBLE) AS price,
  {_ev('free_cash_flow', 'net_debt', 'weighted_avg_shares_diluted')} AS enterprise_value,
  {_value('free_cash_flow', 'net_debt', 'weighted_avg_shares_diluted')} AS value_per_share, currency_mismatch
  FROM merged WHERE period = 'FY'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC) = 1)"""

DCF_VALUES = (f"WITH {MERGED_CTE}, {DCF_CTE} SELECT ticker, fiscal_year, fcf, net_debt, shares, price, "
              "enterprise_value, value_per_share FROM dcf")

MOS_CTE = """mos AS (SELECT ticker, value_per_share, price,
  CASE WHEN value_per_share > 0 AND price IS NOT NULL THEN (value_per_share - price) / value_per_share END
    AS margin_of_safety FROM dcf)"""

MARGINS_OF_SAFETY = f"WITH {MERGED_CTE}, {DCF_CTE}, {MOS_CTE} SELECT * FROM mos"

INTRINSIC_VALUE_BY_YEAR = (f"WITH {MERGED_CTE} SELECT ticker, fiscal_year, "
                           f"{_value('free_cash_flow', 'net_debt', 'weighted_avg_shares_diluted')} AS value_per_share "
                           "FROM merged WHERE period = 'FY'")

DCF_SENSITIVITY_GRID = (f"WITH {MERGED_CTE}, {DCF_CTE}, grid AS (SELECT * FROM (VALUES (0.0), (0.025), (0.05), "
                        "(0.075), (0.10)) gg(g), (VALUES (0.08), (0.09), (0.10), (0.11), (0.12)) rr(r)) "
                        "SELECT ticker, CAST(g AS DOUBLE) AS g, CAST(r AS DOUBLE) AS r, "
                        f"{_value('fcf', 'net_debt', 'shares', g='g', r='r')} AS value_per_share FROM dcf, grid")

CANDIDATES_CTE = f"""{RATIOS_CTE}, {GROWTH_CTE}, {SCORES_CTE}, {DCF_CTE}, {MOS_CTE},
cand AS (SELECT m.*, s.quality_score, s.quality_score >= 5 AS passes, d.fiscal_year
         FROM mos m JOIN dcf d ON d.ticker = m.ticker
         LEFT JOIN scores s ON s.ticker = m.ticker AND s.fiscal_year = d.fiscal_year)"""

TOP_COMPANIES = (f"WITH {MERGED_CTE}, {CANDIDATES_CTE} SELECT CAST(row_number() OVER (ORDER BY margin_of_safety "
                 "DESC NULLS LAST, quality_score DESC NULLS LAST, ticker ASC NULLS FIRST) AS INTEGER) AS rank, "
                 "ticker, margin_of_safety, quality_score FROM cand ORDER BY rank LIMIT 20")

TOP_COMPANIES_BY_SECTOR = (f"WITH {MERGED_CTE}, {CANDIDATES_CTE} SELECT * FROM (SELECT p.sector, "
                           "CAST(row_number() OVER (PARTITION BY p.sector ORDER BY c.margin_of_safety DESC NULLS LAST,"
                           " c.quality_score DESC NULLS LAST, c.ticker ASC NULLS FIRST) AS INTEGER) AS rank, c.ticker, "
                           "c.margin_of_safety, c.quality_score FROM cand c LEFT JOIN prof p ON p.ticker = c.ticker) "
                           "WHERE rank <= 5")

WATCHLIST_CTE = """watch AS (SELECT c.ticker, p.company_name, p.sector, c.price, c.value_per_share,
  c.margin_of_safety, c.quality_score FROM cand c JOIN prof p ON p.ticker = c.ticker
  WHERE coalesce(c.passes, false) AND c.margin_of_safety >= 0.25 AND p.is_etf = false
    AND p.is_actively_trading = true)"""

WATCHLIST = f"WITH {MERGED_CTE}, {CANDIDATES_CTE}, {WATCHLIST_CTE} SELECT * FROM watch"

FCF_YIELD = (f"WITH {MERGED_CTE}, {DCF_CTE} SELECT d.ticker, d.fcf, p.market_cap, CASE WHEN p.market_cap > 0 "
             "THEN CAST(d.fcf AS DOUBLE) / CAST(p.market_cap AS DOUBLE) END AS fcf_yield "
             "FROM dcf d LEFT JOIN prof p ON p.ticker = d.ticker")

_PE = f"""prof AS ({LATEST_PROFILES}), rat AS ({LATEST_RATIOS_TTM}),
pe AS (SELECT r.ticker, p.sector, CAST(r.pe_ratio AS DOUBLE) AS pe_ratio FROM rat r JOIN prof p ON p.ticker = r.ticker
       WHERE p.sector IS NOT NULL),
med AS (SELECT sector, median(pe_ratio) AS sector_median_pe FROM pe WHERE pe_ratio > 0 GROUP BY sector)"""

PEER_RELATIVE_VALUATION = f"""WITH {_PE}
SELECT pe.ticker, pe.sector, pe.pe_ratio, med.sector_median_pe,
       CASE WHEN pe.pe_ratio > 0 AND med.sector_median_pe IS NOT NULL THEN pe.pe_ratio / med.sector_median_pe END
         AS relative_pe
FROM pe LEFT JOIN med ON med.sector = pe.sector"""

SECTOR_PERCENTILE_RANKS = (f"WITH {MERGED_CTE}, {RATIOS_CTE}, {DCF_CTE}, rows AS (SELECT d.ticker, p.sector, "
                           "f.roe_fy FROM dcf d JOIN fyr f ON f.ticker = d.ticker AND f.fiscal_year = d.fiscal_year "
                           "AND f.period = 'FY' JOIN prof p ON p.ticker = d.ticker WHERE f.roe_fy IS NOT NULL AND "
                           "p.sector IS NOT NULL) SELECT ticker, sector, roe_fy, percent_rank() OVER (PARTITION BY "
                           "sector ORDER BY roe_fy) AS roe_percentile FROM rows")

TTM_VS_FY_GAP = (f"WITH {MERGED_CTE}, {RATIOS_CTE}, {DCF_CTE} SELECT r.ticker, CAST(r.net_margin AS DOUBLE) AS "
                 "net_margin_ttm, f.net_margin_fy, CAST(r.net_margin AS DOUBLE) - f.net_margin_fy AS net_gap, "
                 "CAST(r.operating_margin AS DOUBLE) AS operating_margin_ttm, f.operating_margin_fy, "
                 "CAST(r.operating_margin AS DOUBLE) - f.operating_margin_fy AS operating_gap FROM rat r "
                 "JOIN dcf d ON d.ticker = r.ticker LEFT JOIN fyr f ON f.ticker = d.ticker AND "
                 "f.fiscal_year = d.fiscal_year AND f.period = 'FY'")

SECTOR_SUMMARY = (f"WITH {MERGED_CTE}, {CANDIDATES_CTE}, {WATCHLIST_CTE}, "
                  "med AS (SELECT p.sector, median(CAST(r.pe_ratio AS DOUBLE)) AS median_pe FROM rat r JOIN prof p "
                  "ON p.ticker = r.ticker WHERE p.sector IS NOT NULL AND r.pe_ratio > 0 GROUP BY p.sector) "
                  "SELECT p.sector, count(*) AS companies, CAST(sum(p.market_cap) AS BIGINT) AS total_market_cap, "
                  "any_value(med.median_pe) AS median_pe, count(*) FILTER (WHERE coalesce(c.passes, false)) AS passing, "
                  "count(w.ticker) AS watchlisted FROM prof p LEFT JOIN cand c ON c.ticker = p.ticker "
                  "LEFT JOIN watch w ON w.ticker = p.ticker LEFT JOIN med ON med.sector = p.sector "
                  "WHERE p.sector IS NOT NULL GROUP BY p.sector")


# --------------------------------------------------------------------------- snapshot

def _snapshot() -> str:
    def rec(ep: str) -> str:
        return f"r_{ep}"
    p, i, c, b, r = (rec(x) for x in ("profile", "income", "cashflow", "balance", "ratios"))
    ratio_keys = [("PE_Ratio", "priceToEarningsRatioTTM"), ("Price_to_Book", "priceToBookRatioTTM"),
                  ("Price_to_Sales", "priceToSalesRatioTTM"), ("Current_Ratio", "currentRatioTTM"),
                  ("Debt_to_Equity", "debtToEquityRatioTTM"), ("Gross_Margin", "grossProfitMarginTTM"),
                  ("Operating_Margin", "operatingProfitMarginTTM"), ("Net_Margin", "netProfitMarginTTM")]
    equity = _or(_whole(b, "totalStockholdersEquity"), _whole(b, "totalEquity"))
    ni = _whole(i, "netIncome")
    return f"""WITH {REQUESTS_CTE},
latest AS (SELECT t, endpoint_name, arg_max(body, (run_ts, response_id)) AS body FROM req WHERE outcome = 'ok'
           GROUP BY t, endpoint_name),
recs AS (SELECT t, endpoint_name,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'OBJECT'
              THEN json_extract(body, '$[0]') END AS e FROM latest),
tick AS (SELECT DISTINCT t FROM req),
w AS (SELECT k.t, p.e AS {p}, i.e AS {i}, c.e AS {c}, b.e AS {b}, r.e AS {r} FROM tick k
      LEFT JOIN recs p ON p.t IS NOT DISTINCT FROM k.t AND p.endpoint_name = 'profile'
      LEFT JOIN recs i ON i.t IS NOT DISTINCT FROM k.t AND i.endpoint_name = 'income'
      LEFT JOIN recs c ON c.t IS NOT DISTINCT FROM k.t AND c.endpoint_name = 'cashflow'
      LEFT JOIN recs b ON b.t IS NOT DISTINCT FROM k.t AND b.endpoint_name = 'balance'
      LEFT JOIN recs r ON r.t IS NOT DISTINCT FROM k.t AND r.endpoint_name = 'ratios')
SELECT t AS Ticker, {_or(_text(p, 'companyName'), _text(p, 'name'), zero="''")} AS Company_Name,
  {_text(p, 'sector')} AS Sector, {_text(p, 'industry')} AS Industry, {_num(p, 'price')} AS Current_Price,
  {_or(_whole(p, 'marketCap'), _whole(p, 'mktCap'))} AS Market_Cap,
  {_or(_whole(p, 'sharesOutstanding'), _whole(i, 'weightedAverageShsOutDil'), _whole(i, 'weightedAverageShsOut'))}
    AS Shares_Outstanding,
  {_whole(i, 'revenue')} AS Revenue, {_whole(i, 'grossProfit')} AS Gross_Profit,
  {_whole(i, 'operatingIncome')} AS Operating_Income, {ni} AS Net_Income, {_num(i, 'eps')} AS EPS,
  {_whole(i, 'weightedAverageShsOutDil')} AS Weighted_Avg_Shares_Diluted,
  {_or(_whole(c, 'operatingCashFlow'), _whole(c, 'netCashProvidedByOperatingActivities'))} AS Operating_Cash_Flow,
  {_whole(c, 'freeCashFlow')} AS Free_Cash_Flow, {_whole(c, 'capitalExpenditure')} AS Capital_Expenditure,
  {_or(_whole(b, 'cashAndShortTermInvestments'), _whole(b, 'cashAndCashEquivalents'))}
    AS Cash_And_Short_Term_Investments,
  {_whole(b, 'totalDebt')} AS Total_Debt, {_whole(b, 'netDebt')} AS Net_Debt, {equity} AS Total_Equity,
  {', '.join(f"{_num(r, k)} AS {n}" for n, k in ratio_keys)},
  CAST({ni} AS DOUBLE) / nullif(CAST({equity} AS DOUBLE), 0) AS ROE,
  CAST({ni} AS DOUBLE) / nullif(CAST({_whole(b, 'totalAssets')} AS DOUBLE), 0) AS ROA
FROM w"""


COMPANY_SNAPSHOT = _snapshot()


ORACLE_SQL = {
    "classify_responses": CLASSIFY_RESPONSES,
    "run_summary": RUN_SUMMARY,
    "http_error_breakdown": HTTP_ERROR_BREAKDOWN,
    "late_arrivals": LATE_ARRIVALS,
    "stale_tickers": STALE_TICKERS,
    "most_failed_tickers": MOST_FAILED_TICKERS,
    "heavy_requested_tickers": HEAVY_REQUESTED_TICKERS,
    "daily_price_summary": DAILY_PRICE_SUMMARY,
    "approx_distinct_tickers_daily": APPROX_DISTINCT_TICKERS_DAILY,
    "read_ticker_lists": READ_TICKER_LISTS,
    "duplicate_ticker_report": DUPLICATE_TICKER_REPORT,
    "ticker_normalization_map": TICKER_NORMALIZATION_MAP,
    "build_api_requests": BUILD_API_REQUESTS,
    "incremental_pull_plan": INCREMENTAL_PULL_PLAN,
    "latest_income_statements": LATEST_INCOME_STATEMENTS,
    "latest_balance_sheets": LATEST_BALANCE_SHEETS,
    "latest_cashflow_statements": LATEST_CASHFLOW_STATEMENTS,
    "latest_profiles": LATEST_PROFILES,
    "latest_ratios_ttm": LATEST_RATIOS_TTM,
    "merged_financials": MERGED_FINANCIALS,
    "fiscal_year_ratios": FISCAL_YEAR_RATIOS,
    "growth_metrics": GROWTH_METRICS,
    "quality_scores": QUALITY_SCORES,
    "silver_refresh": SILVER_REFRESH,
    "statement_gaps": STATEMENT_GAPS,
    "loss_streaks": LOSS_STREAKS,
    "share_class_groups": SHARE_CLASS_GROUPS,
    "duplicate_load_report": DUPLICATE_LOAD_REPORT,
    "profile_constraint_violations": PROFILE_CONSTRAINT_VIOLATIONS,
    "restatement_report": RESTATEMENT_REPORT,
    "dcf_values": DCF_VALUES,
    "margins_of_safety": MARGINS_OF_SAFETY,
    "intrinsic_value_by_year": INTRINSIC_VALUE_BY_YEAR,
    "dcf_sensitivity_grid": DCF_SENSITIVITY_GRID,
    "top_companies": TOP_COMPANIES,
    "top_companies_by_sector": TOP_COMPANIES_BY_SECTOR,
    "watchlist": WATCHLIST,
    "fcf_yield": FCF_YIELD,
    "peer_relative_valuation": PEER_RELATIVE_VALUATION,
    "sector_percentile_ranks": SECTOR_PERCENTILE_RANKS,
    "ttm_vs_fy_gap": TTM_VS_FY_GAP,
    "sector_summary": SECTOR_SUMMARY,
    "company_snapshot": COMPANY_SNAPSHOT,
    "archive_raw_responses": f"WITH {REQUESTS_CTE} SELECT response_id, CAST(run_ts AS DATE) AS fetch_date, "
                             "t AS ticker, endpoint_name, outcome, http_status_code, body FROM req",
    "stream_land_responses": f"WITH {REQUESTS_CTE} SELECT response_id, CAST(run_ts AS DATE) AS fetch_date, "
                             "t AS ticker, endpoint_name, outcome, http_status_code, body FROM req",
    "stream_endpoint_health": f"WITH {REQUESTS_CTE} SELECT time_bucket(INTERVAL 1 HOUR, run_ts) AS window_start, "
                              "endpoint_name, count(*) AS requests, count(*) FILTER (WHERE outcome = 'ok') AS ok, "
                              "count(*) FILTER (WHERE outcome = 'empty') AS empty, count(*) FILTER (WHERE outcome = "
                              "'http_error') AS http_error, count(*) FILTER (WHERE outcome = 'error') AS error "
                              "FROM req GROUP BY ALL",
    "stream_latest_prices": f"WITH {REQUESTS_CTE}, {_QUOTES} SELECT ticker, arg_max(price, (run_ts, response_id)) "
                            "AS price, arg_max(market_cap, (run_ts, response_id)) AS market_cap, max(run_ts) AS "
                            "as_of_ts, arg_max(response_id, (run_ts, response_id)) AS response_id FROM quotes "
                            "GROUP BY ticker",
}


# --------------------------------------------------------------------------- landing

_LOAD_TS = "(SELECT max(received_ts) FROM api_responses)"


def _elements_sql(endpoint: str) -> str:
    return f"""el AS (
  SELECT r.response_id, r.run_id, r.run_ts, r.t AS ticker, CAST(p.pos AS INTEGER) AS pos,
         json_extract(r.body, '$[' || p.pos || ']') AS e
  FROM req r, LATERAL (SELECT unnest(range(CAST(json_array_length(r.body) AS BIGINT))) AS pos) p
  WHERE r.endpoint_name = '{endpoint}' AND r.outcome = 'ok' AND json_valid(r.body) AND json_type(r.body) = 'ARRAY'),
obj AS (SELECT * FROM el WHERE json_type(e) = 'OBJECT')"""


def _dec(e: str, k: str, scale: int) -> str:
    n = f"json_extract_string({e}, '$.{k}')"
    return (f"(CASE WHEN json_type({e}, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(round(coalesce("
            f"TRY_CAST({n} AS DECIMAL(38, 12)), CAST(CAST({n} AS DOUBLE) AS DECIMAL(38, 12))), {scale}) "
            f"AS DECIMAL(18, {scale})) END)")


def _date(e: str, k: str) -> str:
    s = _text(e, k)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END)"


def _bool(e: str, k: str) -> str:
    return f"(CASE WHEN json_type({e}, '$.{k}') = 'BOOLEAN' THEN CAST(json_extract_string({e}, '$.{k}') AS BOOLEAN) END)"


def _fy(e: str) -> str:
    return (f"(CASE WHEN json_type({e}, '$.fiscalYear') = 'VARCHAR' THEN json_extract_string({e}, '$.fiscalYear') "
            f"WHEN json_type({e}, '$.fiscalYear') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN "
            f"CAST(CAST(trunc(CAST(json_extract_string({e}, '$.fiscalYear') AS DOUBLE)) AS BIGINT) AS VARCHAR) END)")


LAND_PROFILES = f"""WITH {REQUESTS_CTE}, {_elements_sql('profile')},
typed AS (SELECT response_id, pos, ticker,
  {_or(_text('e', 'companyName'), _text('e', 'name'), zero="''")} AS company_name,
  {_text('e', 'sector')} AS sector, {_text('e', 'industry')} AS industry, {_dec('e', 'price', 4)} AS current_price,
  {_or(_whole('e', 'marketCap'), _whole('e', 'mktCap'))} AS market_cap, {_dec('e', 'beta', 6)} AS beta,
  {_text('e', 'country')} AS country, {_text('e', 'currency')} AS currency, {_text('e', 'website')} AS website,
  {_text('e', 'ceo')} AS ceo, {_date('e', 'ipoDate')} AS ipo_date, {_bool('e', 'isEtf')} AS is_etf,
  {_bool('e', 'isActivelyTrading')} AS is_actively_trading, CAST(run_ts AS DATE) AS fmp_fetch_date,
  {_LOAD_TS} AS load_ts FROM obj)
SELECT * FROM typed WHERE NOT (coalesce(length(ticker) > 20, false) OR coalesce(length(company_name) > 255, false)
  OR coalesce(length(website) > 500, false))"""


def _land_statement_sql(endpoint: str, cols: list[tuple[str, str]]) -> str:
    big = " OR ".join(f"coalesce(abs(CAST(json_extract_string(e, '$.{k}') AS DOUBLE)) >= 9.2233720368547758e18 "
                      f"AND json_type(e, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)"
                      for k in sorted({k for _, k in cols if not k.startswith('(')}))
    select = ", ".join(f"{expr} AS {name}" for name, expr in cols)
    return f"""WITH {REQUESTS_CTE}, {_elements_sql(endpoint)}
SELECT response_id, pos, ticker, {_date('e', 'date')} AS statement_date, {_fy('e')} AS fiscal_year,
  {_text('e', 'period')} AS period, {select}, {_text('e', 'reportedCurrency')} AS reported_currency,
  CAST(run_ts AS DATE) AS fmp_fetch_date, {_LOAD_TS} AS load_ts
FROM obj WHERE NOT (coalesce(length(ticker) > 20, false))"""


LAND_INCOME_STATEMENTS = _land_statement_sql("income", [
    ("revenue", _whole("e", "revenue")), ("gross_profit", _whole("e", "grossProfit")),
    ("operating_income", _whole("e", "operatingIncome")), ("net_income", _whole("e", "netIncome")),
    ("eps", _dec("e", "eps", 6)), ("weighted_avg_shares_diluted", _whole("e", "weightedAverageShsOutDil"))])

LAND_BALANCE_SHEETS = _land_statement_sql("balance", [
    ("cash_and_short_term_investments",
     _or(_whole("e", "cashAndShortTermInvestments"), _whole("e", "cashAndCashEquivalents"))),
    ("total_assets", _whole("e", "totalAssets")), ("total_debt", _whole("e", "totalDebt")),
    ("net_debt", _whole("e", "netDebt")),
    ("total_equity", _or(_whole("e", "totalStockholdersEquity"), _whole("e", "totalEquity")))])

LAND_CASHFLOW_STATEMENTS = _land_statement_sql("cashflow", [
    ("operating_cash_flow",
     _or(_whole("e", "operatingCashFlow"), _whole("e", "netCashProvidedByOperatingActivities"))),
    ("capital_expenditure", _whole("e", "capitalExpenditure")), ("free_cash_flow", _whole("e", "freeCashFlow")),
    ("net_income", _whole("e", "netIncome"))])

_RATIO_KEYS = [("pe_ratio", "priceToEarningsRatioTTM"), ("pb_ratio", "priceToBookRatioTTM"),
               ("ps_ratio", "priceToSalesRatioTTM"), ("current_ratio", "currentRatioTTM"),
               ("debt_to_equity", "debtToEquityRatioTTM"), ("gross_margin", "grossProfitMarginTTM"),
               ("operating_margin", "operatingProfitMarginTTM"), ("net_margin", "netProfitMarginTTM")]


def _first_rec(endpoint: str, fields: str) -> str:
    return f"""SELECT t AS ticker, run_id, {fields} FROM (
    SELECT t, run_id, CASE WHEN json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'OBJECT'
           THEN json_extract(body, '$[0]') END AS f
    FROM okj WHERE endpoint_name = '{endpoint}'
    QUALIFY row_number() OVER (PARTITION BY t, run_id ORDER BY response_id DESC) = 1)"""


LAND_RATIOS_TTM = f"""WITH {REQUESTS_CTE}, {_elements_sql('ratios')},
okj AS MATERIALIZED (SELECT t, run_id, response_id, endpoint_name, body FROM req
                     WHERE outcome = 'ok' AND json_valid(body)),
inc AS ({_first_rec('income', _whole('f', 'netIncome') + ' AS ni')}),
bal AS ({_first_rec('balance', _or(_whole('f', 'totalStockholdersEquity'), _whole('f', 'totalEquity')) + ' AS eq, '
                     + _whole('f', 'totalAssets') + ' AS assets')}),
typed AS (SELECT o.response_id, o.pos, o.ticker,
  {', '.join(f"{_dec('o.e', k, 6)} AS {n}" for n, k in _RATIO_KEYS)},
  {' OR '.join(f"coalesce(abs({_num('o.e', k)}) >= 1e12, false)" for _, k in _RATIO_KEYS)} AS too_big,
  CAST(inc.ni AS DOUBLE) / nullif(CAST(bal.eq AS DOUBLE), 0) AS roe_d,
  CAST(inc.ni AS DOUBLE) / nullif(CAST(bal.assets AS DOUBLE), 0) AS roa_d,
  CAST(o.run_ts AS DATE) AS fmp_fetch_date
  FROM obj o LEFT JOIN inc ON inc.ticker IS NOT DISTINCT FROM o.ticker AND inc.run_id = o.run_id
             LEFT JOIN bal ON bal.ticker IS NOT DISTINCT FROM o.ticker AND bal.run_id = o.run_id)
SELECT response_id, pos, ticker, {', '.join(n for n, _ in _RATIO_KEYS)},
  CAST(round(CAST(roe_d AS DECIMAL(38, 12)), 6) AS DECIMAL(18, 6)) AS roe,
  CAST(round(CAST(roa_d AS DECIMAL(38, 12)), 6) AS DECIMAL(18, 6)) AS roa, fmp_fetch_date, {_LOAD_TS} AS load_ts
FROM typed WHERE NOT too_big AND NOT coalesce(abs(roe_d) >= 1e12, false) AND NOT coalesce(abs(roa_d) >= 1e12, false)"""


API_RUN_LOG = f"""WITH {REQUESTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY run_ts, response_id) AS BIGINT) AS log_id, run_ts, ticker, endpoint_name,
  left(regexp_replace(request_url, 'apikey=[^&"''\\s)]*', 'apikey=***', 'g'), 1000) AS request_url,
  http_status_code, outcome = 'ok' AS success_flag,
  left(regexp_replace(error_message, 'apikey=[^&"''\\s)]*', 'apikey=***', 'g'), 2000) AS error_message
FROM req"""

ORACLE_SQL.update({
    "land_profiles": LAND_PROFILES,
    "land_income_statements": LAND_INCOME_STATEMENTS,
    "land_balance_sheets": LAND_BALANCE_SHEETS,
    "land_cashflow_statements": LAND_CASHFLOW_STATEMENTS,
    "land_ratios_ttm": LAND_RATIOS_TTM,
    "api_run_log": API_RUN_LOG,
})


FUNDAMENTALS_COVERAGE = (f"WITH {MERGED_CTE} SELECT ticker, CAST(count(*) AS INTEGER) AS years, min(fiscal_year) "
                         "AS first_year, max(fiscal_year) AS last_year, CAST(count(*) FILTER (WHERE revenue IS NOT "
                         "NULL AND net_income IS NOT NULL AND free_cash_flow IS NOT NULL AND total_equity IS NOT NULL "
                         "AND weighted_avg_shares_diluted IS NOT NULL) AS INTEGER) AS complete_years FROM merged "
                         "WHERE period = 'FY' GROUP BY ticker")

ORACLE_SQL.update({
    "fundamentals_coverage": FUNDAMENTALS_COVERAGE,
    "latest_quotes": ORACLE_SQL["stream_latest_prices"],
})


# --------------------------------------------------------------------------- histories

_PROFILE_DAILY = _latest("profiles", PROFILE_COLS, ["ticker", "fmp_fetch_date"],
                         ["company_name", "sector", "industry", "country", "currency", "website", "ceo"], [])
_SCD = ["company_name", "sector", "industry", "ceo", "website", "currency", "is_etf"]

PROFILE_HISTORY_SCD2 = f"""WITH d AS ({_PROFILE_DAILY}),
marked AS (SELECT *, lag(struct_pack({', '.join(f'{c} := {c}' for c in _SCD)}))
                 OVER (PARTITION BY ticker ORDER BY fmp_fetch_date) AS prev FROM d),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM
           struct_pack({', '.join(f'{c} := {c}' for c in _SCD)}))
SELECT ticker, fmp_fetch_date AS valid_from,
       lead(fmp_fetch_date) OVER (PARTITION BY ticker ORDER BY fmp_fetch_date) AS valid_to, {', '.join(_SCD)}
FROM starts"""

_UPDATES = (f"SELECT ticker, statement_date, fiscal_year, period, revenue, gross_profit, operating_income, "
            f"net_income, eps, weighted_avg_shares_diluted, reported_currency, fmp_fetch_date, load_ts "
            f"FROM ({LAND_INCOME_STATEMENTS})")
_INCOME_UNION = (f"SELECT {', '.join(INCOME_COLS)} FROM income_statements UNION ALL "
                 f"SELECT {', '.join(INCOME_COLS)} FROM ({_UPDATES})")

MERGE_STATEMENT_UPDATES = _latest(f"({_INCOME_UNION})", INCOME_COLS, _SKEY, ["reported_currency"], [])

ORACLE_SQL.update({
    "profile_history_scd2": PROFILE_HISTORY_SCD2,
    "merge_statement_updates": MERGE_STATEMENT_UPDATES,
})


# --------------------------------------------------------------------------- member pages

def _cell_text(x: str) -> str:
    """Tags removed and the common named entities decoded (the pages use no others)."""
    t = f"regexp_replace({x}, '<[^>]*>', '', 'g')"
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&nbsp;", " "),
                    ("&amp;", "&")):
        t = f"replace({t}, '{ent}', '{ch}')"
    return t


_PAGES_CTE = f"""pg AS (
  SELECT page_id, http_status, fetched_at, html,
         coalesce(regexp_matches(html, '(?i)<table\\b'), false) AS has_table,
         regexp_extract(html, '(?is)<table\\b[^>]*>(.*?)</table\\s*>', 1) AS tbl
  FROM listing_pages),
rws AS (SELECT page_id, has_table, regexp_extract_all(tbl, '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1) AS rows FROM pg),
hdr AS (SELECT page_id, has_table, rows,
        list_transform(regexp_extract_all(rows[1], '(?is)<t[hd]\\b[^>]*>(.*?)</t[hd]\\s*>', 1),
                       lambda c: trim({_cell_text('c')}, {_WS})) AS header FROM rws)"""

PAGE_TABLE_CHECK = f"""WITH {_PAGES_CTE},
chk AS (SELECT h.page_id, h.has_table,
        CASE WHEN h.has_table THEN list_filter(['Symbol', 'Security'], lambda n: NOT list_contains(h.header, n))
             ELSE ['Symbol', 'Security'] END AS missing_columns FROM hdr h)
SELECT c.page_id, p.http_status, c.has_table, c.missing_columns, c.has_table AND len(c.missing_columns) = 0 AS usable
FROM chk c JOIN listing_pages p ON p.page_id = c.page_id"""

_ROWS_CTE = f"""{_PAGES_CTE},
cells AS (SELECT h.page_id, CAST(r.i AS INTEGER) AS row_pos,
          regexp_extract_all(h.rows[r.i + 1], '(?is)<t[hd]\\b[^>]*>(.*?)</t[hd]\\s*>', 1) AS cells,
          list_position(h.header, 'Symbol') AS sym, list_position(h.header, 'Security') AS sec
          FROM hdr h, LATERAL (SELECT unnest(range(1, len(h.rows))) AS i) r WHERE h.has_table),
member_cells AS (SELECT page_id, row_pos,
          CASE WHEN sym > 0 AND sym <= len(cells) THEN {_cell_text('cells[sym]')} END AS symbol,
          CASE WHEN sec > 0 AND sec <= len(cells) THEN {_cell_text('cells[sec]')} END AS security,
          coalesce(sym, 0) > 0 AND coalesce(sec, 0) > 0 AS usable FROM cells)"""

EXTRACT_MEMBER_ROWS = f"WITH {_ROWS_CTE} SELECT page_id, row_pos, symbol, security FROM member_cells"

MEMBERSHIP_CHANGES = f"""WITH {_ROWS_CTE},
snap AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS d FROM listing_pages),
ordered AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM snap),
mem AS (SELECT DISTINCT CAST(p.fetched_at AS DATE) AS d, {_norm('m.symbol')} AS ticker
        FROM member_cells m JOIN listing_pages p ON p.page_id = m.page_id
        WHERE m.usable AND {_norm('m.symbol')} IS NOT NULL)
SELECT o.d AS snapshot_date, m.ticker, 'added' AS change FROM ordered o JOIN mem m ON m.d = o.d
WHERE o.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mem x WHERE x.d = o.prev AND x.ticker = m.ticker)
UNION ALL
SELECT o.d, m.ticker, 'removed' FROM ordered o JOIN mem m ON m.d = o.prev
WHERE NOT EXISTS (SELECT 1 FROM mem x WHERE x.d = o.d AND x.ticker = m.ticker)"""

ORACLE_SQL.update({
    "page_table_check": PAGE_TABLE_CHECK,
    "extract_member_rows": EXTRACT_MEMBER_ROWS,
    "membership_changes": MEMBERSHIP_CHANGES,
})

_MEMBER_ROWS = f"""mrows AS (SELECT CAST(p.fetched_at AS DATE) AS d, {_norm('m.symbol')} AS ticker,
            trim(m.security, {_WS}) AS name, m.page_id, m.row_pos
            FROM member_cells m JOIN listing_pages p ON p.page_id = m.page_id WHERE m.usable)"""

MEMBERS_SCD2 = f"""WITH {_ROWS_CTE}, {_MEMBER_ROWS},
snap AS (SELECT d, row_number() OVER (ORDER BY d) AS idx
         FROM (SELECT DISTINCT CAST(fetched_at AS DATE) AS d FROM listing_pages)),
first_names AS (SELECT d, ticker, arg_min(name, (page_id, row_pos)) AS name FROM mrows
                WHERE ticker IS NOT NULL GROUP BY d, ticker),
isl AS (SELECT f.*, s.idx, s.idx - row_number() OVER (PARTITION BY f.ticker ORDER BY s.idx) AS grp
        FROM first_names f JOIN snap s ON s.d = f.d),
spells AS (SELECT ticker, min(d) AS valid_from, max(idx) AS last_idx, arg_max(name, idx) AS company_name
           FROM isl GROUP BY ticker, grp)
SELECT s.ticker, s.valid_from, n.d AS valid_to, n.d IS NULL AS is_current, s.company_name
FROM spells s LEFT JOIN snap n ON n.idx = s.last_idx + 1"""

_LISTED = f"""lists AS (SELECT DISTINCT {_norm('ticker')} AS t FROM ticker_lists WHERE {_norm('ticker')} IS NOT NULL),
onpages AS (SELECT DISTINCT ticker AS t FROM mrows WHERE ticker IS NOT NULL)"""

UNIVERSE_COVERAGE = f"""WITH {REQUESTS_CTE}, {_ROWS_CTE}, {_MEMBER_ROWS}, {_LISTED},
u AS (SELECT t FROM lists UNION SELECT t FROM onpages),
ok AS (SELECT t, count(DISTINCT endpoint_name) AS n, max(run_ts) AS last FROM req WHERE outcome = 'ok' GROUP BY t)
SELECT u.t AS ticker, EXISTS (SELECT 1 FROM lists l WHERE l.t = u.t) AS in_lists,
       EXISTS (SELECT 1 FROM onpages o WHERE o.t = u.t) AS in_pages,
       CAST(coalesce(ok.n, 0) AS INTEGER) AS ok_endpoints, ok.last AS last_ok_ts
FROM u LEFT JOIN ok ON ok.t = u.t"""

UNLISTED_TICKERS = f"""WITH {REQUESTS_CTE}, {_ROWS_CTE}, {_MEMBER_ROWS}, {_LISTED}
SELECT t AS ticker, count(*) AS requests, max(run_ts) AS last_run_ts FROM req
WHERE NOT EXISTS (SELECT 1 FROM lists l WHERE l.t = req.t) AND NOT EXISTS (SELECT 1 FROM onpages o WHERE o.t = req.t)
GROUP BY t"""

LOAD_INDEX_MEMBERS = f"""WITH {_ROWS_CTE}, {_MEMBER_ROWS},
day AS (SELECT max(CAST(fetched_at AS DATE)) AS d, max(fetched_at) AS ts FROM listing_pages),
firsts AS (SELECT ticker, arg_min(name, (page_id, row_pos)) AS company_name FROM mrows, day
           WHERE mrows.d = day.d GROUP BY ticker)
SELECT ticker, company_name, 'Wikipedia' AS source, CAST(day.ts AS DATE) AS load_date, day.ts AS load_ts
FROM firsts, day WHERE NOT coalesce(length(ticker) > 20, false) AND NOT coalesce(length(company_name) > 255, false)"""

ORACLE_SQL.update({
    "members_scd2": MEMBERS_SCD2,
    "universe_coverage": UNIVERSE_COVERAGE,
    "unlisted_tickers": UNLISTED_TICKERS,
    "load_index_members": LOAD_INDEX_MEMBERS,
})


# --------------------------------------------------------------------------- reverse valuation

def _bisection_ctes(var: str, lo: float, hi: float, increasing: bool, steps: int = 64) -> str:
    """CTEs ``b``, ``steps`` and ``root_<var>``: the root of value(var) = price on [lo, hi] by bisection."""
    def v(x: str) -> str:
        if var == "g":
            return _value("b.fcf", "b.net_debt", "b.shares", g=x, mismatch="b.currency_mismatch")
        return _value("b.fcf", "b.net_debt", "b.shares", r=x, mismatch="b.currency_mismatch")
    mid = "((s.lo + s.hi) / 2)"
    below = f"{v(mid)} < b.price" if increasing else f"{v(mid)} > b.price"
    low_end, high_end = (v(str(lo)), v(str(hi))) if increasing else (v(str(hi)), v(str(lo)))
    name = "implied_g" if var == "g" else "implied_r"
    return f"""b AS (SELECT ticker, fcf, net_debt, shares, price, currency_mismatch FROM dcf),
steps(ticker, lo, hi, i) AS (
  SELECT ticker, CAST({lo} AS DOUBLE), CAST({hi} AS DOUBLE), 0 FROM b
  UNION ALL
  SELECT s.ticker, CASE WHEN {below} THEN {mid} ELSE s.lo END, CASE WHEN {below} THEN s.hi ELSE {mid} END, s.i + 1
  FROM steps s JOIN b ON b.ticker = s.ticker WHERE s.i < {steps}),
root AS (SELECT b.ticker, b.price,
       CASE WHEN b.price > 0 AND {low_end} IS NOT NULL AND {high_end} IS NOT NULL
                 AND b.price >= {low_end} AND b.price <= {high_end} THEN (s.lo + s.hi) / 2 END AS {name}
FROM b JOIN steps s ON s.ticker = b.ticker AND s.i = {steps})"""


def _bisection(var: str, lo: float, hi: float, increasing: bool) -> str:
    return (f"WITH RECURSIVE {MERGED_CTE}, {DCF_CTE}, {_bisection_ctes(var, lo, hi, increasing)} "
            "SELECT * FROM root")


GOLD_REFRESH = f"""WITH RECURSIVE {MERGED_CTE}, {CANDIDATES_CTE}, {WATCHLIST_CTE}, {_bisection_ctes('g', -0.5, 1.0, True)},
ranked AS (SELECT ticker, CAST(row_number() OVER (ORDER BY margin_of_safety DESC NULLS LAST,
           quality_score DESC NULLS LAST, ticker ASC NULLS FIRST) AS INTEGER) AS overall_rank FROM cand)
SELECT c.ticker, c.value_per_share, root.implied_g, c.margin_of_safety, c.quality_score, ranked.overall_rank,
       EXISTS (SELECT 1 FROM watch w WHERE w.ticker = c.ticker) AS on_watchlist
FROM cand c JOIN root ON root.ticker = c.ticker JOIN ranked ON ranked.ticker = c.ticker"""


ORACLE_SQL.update({
    "gold_refresh": GOLD_REFRESH,
    "implied_growth": _bisection("g", -0.5, 1.0, increasing=True),
    "implied_discount_rate": _bisection("r", 0.03, 0.50, increasing=False),
})



def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _elements_count(endpoint: str) -> str:
    return _count(f"WITH {REQUESTS_CTE}, {_elements_sql(endpoint)} SELECT * FROM obj")


_LANDED = [("profile", "profile", LAND_PROFILES), ("income_statement", "income", LAND_INCOME_STATEMENTS),
           ("balance_sheet", "balance", LAND_BALANCE_SHEETS), ("cashflow", "cashflow", LAND_CASHFLOW_STATEMENTS),
           ("ratios_ttm", "ratios", LAND_RATIOS_TTM)]

LAND_BRONZE = " UNION ALL ".join(
    [f"SELECT 'raw_responses' AS table_name, (SELECT count(DISTINCT response_id) FROM api_responses) AS landed, "
     "CAST(0 AS BIGINT) AS quarantined"]
    + [f"SELECT '{name}', {_count(sql)}, {_elements_count(ep)} - {_count(sql)}" for name, ep, sql in _LANDED]
    + ["SELECT 'api_run_log', (SELECT count(DISTINCT response_id) FROM api_responses), 0"])

ORACLE_SQL["land_bronze"] = LAND_BRONZE


# --------------------------------------------------------------------------- prices

CLOSES_CTE = f"""one_close AS (SELECT {_norm('ticker')} AS ticker, price_date, close, load_ts FROM daily_prices
  WHERE {_norm('ticker')} IS NOT NULL AND close > 0
  QUALIFY row_number() OVER (PARTITION BY {_norm('ticker')}, price_date ORDER BY load_ts DESC, close) = 1),
closes AS (SELECT *, CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY ticker ORDER BY price_date) AS DOUBLE) - 1
  AS daily_return FROM one_close)"""

DAILY_CLOSES = f"WITH {CLOSES_CTE} SELECT * FROM closes"

_YEAR_ENDS_CTE = f"""years AS (SELECT m.*, {_value('m.free_cash_flow', 'm.net_debt', 'm.weighted_avg_shares_diluted')} AS value_per_share,
    coalesce(inc.statement_date, bal.statement_date, cfs.statement_date) AS year_end
  FROM merged m
  LEFT JOIN inc ON inc.ticker = m.ticker AND inc.fiscal_year = m.fiscal_year AND inc.period = m.period
  LEFT JOIN bal ON bal.ticker = m.ticker AND bal.fiscal_year = m.fiscal_year AND bal.period = m.period
  LEFT JOIN cfs ON cfs.ticker = m.ticker AND cfs.fiscal_year = m.fiscal_year AND cfs.period = m.period
  WHERE m.period = 'FY')"""

VALUATION_HISTORY = f"""WITH {MERGED_CTE}, {CLOSES_CTE}, {_YEAR_ENDS_CTE},
priced AS (SELECT y.ticker, fiscal_year, value_per_share, year_end,
    CASE WHEN year_end - price_date <= 365 THEN price_date END AS price_date,
    CASE WHEN year_end - price_date <= 365 THEN CAST(close AS DOUBLE) END AS price
  FROM years y ASOF LEFT JOIN closes c ON y.ticker = c.ticker AND y.year_end >= c.price_date)
SELECT *, CASE WHEN value_per_share > 0 THEN (value_per_share - price) / value_per_share END AS margin_of_safety FROM priced"""

MEMBER_INDEX_RETURNS = f"""WITH {_ROWS_CTE}, {_MEMBER_ROWS}, {CLOSES_CTE},
held AS (SELECT DISTINCT d, ticker FROM mrows WHERE ticker IS NOT NULL),
days AS (SELECT price_date, (SELECT max(d) FROM held WHERE d < price_date) AS d FROM (SELECT DISTINCT price_date FROM closes)),
daily AS (SELECT price_date, count(*) AS members, avg(daily_return) AS index_return
  FROM closes JOIN days USING (price_date) JOIN held USING (d, ticker) WHERE daily_return IS NOT NULL GROUP BY price_date)
SELECT *, 100 * product(1 + index_return) OVER (ORDER BY price_date) AS index_level FROM daily"""

VALUATION_BANDS = f"""WITH {MERGED_CTE}, {CLOSES_CTE}, {_YEAR_ENDS_CTE},
results AS (SELECT ticker, year_end, eps, currency_mismatch FROM years WHERE year_end IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, year_end ORDER BY fiscal_year DESC) = 1),
pes AS (SELECT c.ticker, price_date, CAST(close AS DOUBLE) / CAST(eps AS DOUBLE) AS pe
  FROM closes c ASOF JOIN results r ON c.ticker = r.ticker AND c.price_date >= r.year_end
  WHERE eps > 0 AND NOT currency_mismatch),
latest AS (SELECT ticker, max(price_date) AS pe_date, arg_max(pe, price_date) AS last_pe FROM pes GROUP BY ticker)
SELECT ticker, count(*) AS days, any_value(pe_date) AS pe_date, any_value(last_pe) AS pe, quantile_cont(pe, 0.1) AS pe_low,
  quantile_cont(pe, 0.5) AS pe_median, quantile_cont(pe, 0.9) AS pe_high, avg(CASE WHEN pe < last_pe THEN 1.0 ELSE 0.0 END) AS cheaper_share
FROM pes JOIN latest USING (ticker) GROUP BY ticker"""

WATCHLIST_REJECTIONS = f"""WITH {MERGED_CTE}, {CANDIDATES_CTE}, {WATCHLIST_CTE},
everyone AS (SELECT ticker FROM merged UNION SELECT ticker FROM prof)
SELECT e.ticker, e.ticker IN (SELECT ticker FROM watch) AS on_watchlist, list_filter([
  CASE WHEN d.ticker IS NULL THEN 'statements' END,
  CASE WHEN d.currency_mismatch THEN 'currency' END,
  CASE WHEN d.ticker IS NOT NULL AND coalesce(d.fcf, 0) <= 0 THEN 'cash_flow' END,
  CASE WHEN d.ticker IS NOT NULL AND d.net_debt IS NULL THEN 'net_debt' END,
  CASE WHEN d.ticker IS NOT NULL AND coalesce(d.shares, 0) <= 0 THEN 'shares' END,
  CASE WHEN d.value_per_share <= 0 THEN 'value' END,
  CASE WHEN d.ticker IS NOT NULL AND d.price IS NULL THEN 'price' END,
  CASE WHEN c.margin_of_safety < 0.25 THEN 'margin' END,
  CASE WHEN d.ticker IS NOT NULL AND NOT coalesce(c.passes, false) THEN 'quality' END,
  CASE WHEN coalesce(p.is_etf, true) THEN 'fund' END,
  CASE WHEN NOT coalesce(p.is_actively_trading, false) THEN 'inactive' END], lambda x: x IS NOT NULL) AS reasons
FROM everyone e LEFT JOIN dcf d ON d.ticker = e.ticker LEFT JOIN cand c ON c.ticker = e.ticker LEFT JOIN prof p ON p.ticker = e.ticker
WHERE e.ticker IS NOT NULL"""

ORACLE_SQL.update({
    "daily_closes": DAILY_CLOSES,
    "valuation_history": VALUATION_HISTORY,
    "member_index_returns": MEMBER_INDEX_RETURNS,
    "valuation_bands": VALUATION_BANDS,
    "watchlist_rejections": WATCHLIST_REJECTIONS,
})


# --------------------------------------------------------------------------- warehouse

_TEXT_LIMITS = {
    "profile": ("profiles", {"ticker": 20, "currency": 50, "country": 100, "company_name": 255, "sector": 255, "industry": 255,
                             "ceo": 255, "website": 500}),
    **{table: (source, {"ticker": 20, "fiscal_year": 20, "period": 20, "reported_currency": 20}) for table, source in (
        ("income_statement", "income_statements"), ("balance_sheet", "balance_sheets"), ("cashflow", "cashflow_statements"))},
    "ratios_ttm": ("ratios_ttm", {"ticker": 20}),
}

RESET_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) FILTER (ok) AS loaded, count(*) FILTER (NOT ok) AS rejected, "
    "count(DISTINCT ticker) FILTER (ok) AS tickers, min(fmp_fetch_date) FILTER (ok) AS first_fetch, "
    "max(fmp_fetch_date) FILTER (ok) AS last_fetch "
    f"FROM (SELECT *, {' AND '.join(f'coalesce(length({c}), 0) <= {n}' for c, n in limits.items())} AS ok FROM {source})"
    for table, (source, limits) in _TEXT_LIMITS.items())

ORACLE_SQL["reset_warehouse"] = RESET_WAREHOUSE


# --------------------------------------------------------------------------- buy signals

STREAM_BUY_SIGNALS = f"""WITH {MERGED_CTE}, {CANDIDATES_CTE}, {REQUESTS_CTE}, {_QUOTES},
watched AS (SELECT c.ticker, value_per_share * 0.75 AS buy_price FROM cand c JOIN prof p ON p.ticker = c.ticker
  WHERE c.passes AND value_per_share > 0 AND p.is_etf = false AND p.is_actively_trading = true)
SELECT ticker, any_value(buy_price) AS buy_price, min(run_ts) AS first_signal_ts, arg_min(q.price, (run_ts, response_id)) AS first_price,
  min(q.price) AS lowest_price, count(*) AS signals
FROM quotes q JOIN watched USING (ticker) WHERE q.price > 0 AND q.price <= buy_price GROUP BY ticker"""

ORACLE_SQL["stream_buy_signals"] = STREAM_BUY_SIGNALS


# --------------------------------------------------------------------------- price risk

_INDEX_CTES = MEMBER_INDEX_RETURNS[len("WITH "):MEMBER_INDEX_RETURNS.rindex("SELECT *, 100")]

RISK_ADJUSTED_VALUATION = f"""WITH {MERGED_CTE}, {DCF_CTE}, {_INDEX_CTES},
slopes AS (SELECT ticker, count(*) AS days, CASE WHEN count(*) >= 60 AND min(index_return) < max(index_return)
    THEN regr_slope(daily_return, index_return) END AS beta
  FROM closes JOIN daily USING (price_date) WHERE daily_return IS NOT NULL GROUP BY ticker),
rated AS (SELECT d.*, coalesce(s.days, 0) AS days, s.beta, CAST(p.beta AS DOUBLE) AS provider_beta, 0.04 + s.beta * 0.06 AS discount_rate
  FROM dcf d LEFT JOIN slopes s ON s.ticker = d.ticker LEFT JOIN prof p ON p.ticker = d.ticker),
valued AS (SELECT * EXCLUDE (value_per_share), CASE WHEN discount_rate IS NOT NULL
  THEN {_value('fcf', 'net_debt', 'shares', r='discount_rate')} END AS value_per_share FROM rated)
SELECT ticker, fiscal_year, days, beta, provider_beta, discount_rate, value_per_share, price,
  CASE WHEN value_per_share > 0 THEN (value_per_share - price) / value_per_share END AS margin_of_safety FROM valued"""

PORTFOLIO_RISK = f"""WITH {MERGED_CTE}, {CANDIDATES_CTE}, {WATCHLIST_CTE}, {CLOSES_CTE},
held AS (SELECT * FROM closes WHERE ticker IN (SELECT ticker FROM watch)),
days AS (SELECT DISTINCT price_date FROM held WHERE price_date > (SELECT max(price_date) FROM held) - 365),
moves AS (SELECT w.ticker, d.price_date, CAST(h.close AS DOUBLE) AS close, coalesce(h.daily_return, 0) AS move,
    max(CAST(h.close AS DOUBLE)) OVER (PARTITION BY w.ticker ORDER BY d.price_date) AS peak
  FROM watch w CROSS JOIN days d LEFT JOIN held h ON h.ticker = w.ticker AND h.price_date = d.price_date),
whole AS (SELECT *, avg(move) OVER (PARTITION BY price_date) AS together FROM moves)
SELECT ticker, count(close) AS closes, stddev_samp(move) AS volatility, max(1 - close / peak) AS max_drawdown,
  covar_samp(move, together) / ((SELECT count(*) FROM watch) * var_samp(together)) AS risk_share FROM whole GROUP BY ticker"""

ORACLE_SQL.update({"risk_adjusted_valuation": RISK_ADJUSTED_VALUATION, "portfolio_risk": PORTFOLIO_RISK})
