"""Company snapshot: one 30-column row of latest fundamentals per requested ticker.

For every ticker and endpoint the latest ok response (by request time, then
response id) is kept, element 0 of its JSON-array body is read by path, and
the five records are folded into one row.  A ticker whose calls all failed
still gets a row, with every field null.

Plan shape: one aggregation keyed by (ticker, endpoint) keeps the latest ok
body; its map-side partial step reduces a heavily polled ticker on each
partition before the shuffle.  A second aggregation keyed by ticker folds at
most five rows per ticker.  Bodies are parsed only after the first reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moatline.functions import jsonbody as J
from moatline.functions.text import first_truthy, normalize_ticker

SNAPSHOT_COLUMNS = (
    ("Ticker", "string"), ("Company_Name", "string"), ("Sector", "string"), ("Industry", "string"),
    ("Current_Price", "double"), ("Market_Cap", "bigint"), ("Shares_Outstanding", "bigint"),
    ("Revenue", "bigint"), ("Gross_Profit", "bigint"), ("Operating_Income", "bigint"),
    ("Net_Income", "bigint"), ("EPS", "double"), ("Weighted_Avg_Shares_Diluted", "bigint"),
    ("Operating_Cash_Flow", "bigint"), ("Free_Cash_Flow", "bigint"), ("Capital_Expenditure", "bigint"),
    ("Cash_And_Short_Term_Investments", "bigint"), ("Total_Debt", "bigint"), ("Net_Debt", "bigint"),
    ("Total_Equity", "bigint"), ("PE_Ratio", "double"), ("Price_to_Book", "double"),
    ("Price_to_Sales", "double"), ("Current_Ratio", "double"), ("Debt_to_Equity", "double"),
    ("Gross_Margin", "double"), ("Operating_Margin", "double"), ("Net_Margin", "double"),
    ("ROE", "double"), ("ROA", "double"),
)

# Trailing-twelve-month ratio keys of the ratios endpoint, in output column order.
RATIO_KEYS = (
    ("PE_Ratio", "priceToEarningsRatioTTM"), ("Price_to_Book", "priceToBookRatioTTM"),
    ("Price_to_Sales", "priceToSalesRatioTTM"), ("Current_Ratio", "currentRatioTTM"),
    ("Debt_to_Equity", "debtToEquityRatioTTM"), ("Gross_Margin", "grossProfitMarginTTM"),
    ("Operating_Margin", "operatingProfitMarginTTM"), ("Net_Margin", "netProfitMarginTTM"),
)


def latest_ok_bodies(responses: DataFrame) -> DataFrame:
    """Per (normalised ticker, endpoint): the body of the latest ok response, or null.

    Every (ticker, endpoint) that was requested appears, so tickers whose
    calls all failed are kept.
    """
    ok_struct = F.when(J.outcome() == "ok", F.struct("run_ts", "response_id", "body"))
    return (responses.select(normalize_ticker("ticker").alias("ticker"), "endpoint_name",
                             ok_struct.alias("r"))
            .groupBy("ticker", "endpoint_name").agg(F.max("r").alias("r"))
            .select("ticker", "endpoint_name", F.col("r.body").alias("body")))


def _endpoint_fields() -> dict:
    """Per endpoint: output name -> typed value of that endpoint's first record."""
    f, t, w, d = J.field, J.text_of, J.whole_of, J.double_of
    return {
        "profile": {
            "companyName": t(f("companyName")), "name": t(f("name")), "Sector": t(f("sector")),
            "Industry": t(f("industry")), "Current_Price": d(f("price")), "marketCap": w(f("marketCap")),
            "mktCap": w(f("mktCap")), "sharesOutstanding": w(f("sharesOutstanding")),
        },
        "income": {
            "Revenue": w(f("revenue")), "Gross_Profit": w(f("grossProfit")),
            "Operating_Income": w(f("operatingIncome")), "Net_Income": w(f("netIncome")), "EPS": d(f("eps")),
            "Weighted_Avg_Shares_Diluted": w(f("weightedAverageShsOutDil")),
            "weightedAverageShsOut": w(f("weightedAverageShsOut")),
        },
        "cashflow": {
            "operatingCashFlow": w(f("operatingCashFlow")),
            "netCashProvidedByOperatingActivities": w(f("netCashProvidedByOperatingActivities")),
            "Free_Cash_Flow": w(f("freeCashFlow")), "Capital_Expenditure": w(f("capitalExpenditure")),
        },
        "balance": {
            "cashAndShortTermInvestments": w(f("cashAndShortTermInvestments")),
            "cashAndCashEquivalents": w(f("cashAndCashEquivalents")),
            "Total_Debt": w(f("totalDebt")), "Net_Debt": w(f("netDebt")),
            "totalStockholdersEquity": w(f("totalStockholdersEquity")),
            "totalEquity": w(f("totalEquity")), "totalAssets": w(f("totalAssets")),
        },
        "ratios": {name: d(f(key)) for name, key in RATIO_KEYS},
    }


# Every key the snapshot reads from any endpoint's first record.
SNAPSHOT_KEYS = sorted({
    "companyName", "name", "sector", "industry", "price", "marketCap", "mktCap", "sharesOutstanding",
    "revenue", "grossProfit", "operatingIncome", "netIncome", "eps", "weightedAverageShsOutDil",
    "weightedAverageShsOut", "operatingCashFlow", "netCashProvidedByOperatingActivities", "freeCashFlow",
    "capitalExpenditure", "cashAndShortTermInvestments", "cashAndCashEquivalents", "totalDebt", "netDebt",
    "totalStockholdersEquity", "totalEquity", "totalAssets", *[k for _, k in RATIO_KEYS]})


def project_profile(c=F.col) -> list:
    """Profile fields: Company_Name (companyName|name), Sector, Industry, Current_Price, Market_Cap."""
    return [first_truthy(c("companyName"), c("name"), kind="text").alias("Company_Name"),
            c("Sector"), c("Industry"), c("Current_Price"),
            first_truthy(c("marketCap"), c("mktCap")).alias("Market_Cap")]


def resolve_shares(c=F.col):
    """Shares outstanding: profile sharesOutstanding, else diluted, else basic weighted shares."""
    return first_truthy(c("sharesOutstanding"), c("Weighted_Avg_Shares_Diluted"),
                        c("weightedAverageShsOut")).alias("Shares_Outstanding")


def project_income(c=F.col) -> list:
    """Income fields of the latest statement."""
    return [c(n) for n in ("Revenue", "Gross_Profit", "Operating_Income", "Net_Income", "EPS",
                           "Weighted_Avg_Shares_Diluted")]


def project_cashflow(c=F.col) -> list:
    """Cash-flow fields: operating cash flow with its fallback key, free cash flow, capex."""
    return [first_truthy(c("operatingCashFlow"), c("netCashProvidedByOperatingActivities"))
            .alias("Operating_Cash_Flow"), c("Free_Cash_Flow"), c("Capital_Expenditure")]


def total_equity(c=F.col):
    return first_truthy(c("totalStockholdersEquity"), c("totalEquity"))


def project_balance(c=F.col) -> list:
    """Balance fields: cash (with fallback), debt, net debt, equity (with fallback)."""
    return [first_truthy(c("cashAndShortTermInvestments"), c("cashAndCashEquivalents"))
            .alias("Cash_And_Short_Term_Investments"), c("Total_Debt"), c("Net_Debt"),
            total_equity(c).alias("Total_Equity")]


def project_ratios(c=F.col) -> list:
    """The eight trailing-twelve-month ratios, in output order."""
    return [c(name) for name, _ in RATIO_KEYS]


def roe_roa(c=F.col) -> list:
    """ROE (net income / equity) and ROA (net income / total assets); null on a null or zero divisor."""
    ni = c("Net_Income").cast("double")
    return [F.try_divide(ni, total_equity(c).cast("double")).alias("ROE"),
            F.try_divide(ni, c("totalAssets").cast("double")).alias("ROA")]


def company_snapshot(responses: DataFrame) -> DataFrame:
    """The 30-column snapshot for every normalised ticker in the response table."""
    bodies = latest_ok_bodies(responses).select(
        "ticker", "endpoint_name", *J.raw_fields(J.first_record("body"), SNAPSHOT_KEYS))
    folded = []
    for endpoint, fields in _endpoint_fields().items():
        for name, expr in fields.items():
            folded.append(F.max(F.when(F.col("endpoint_name") == endpoint, expr)).alias(name))
    wide = bodies.groupBy("ticker").agg(*folded)
    out = wide.select(F.col("ticker").alias("Ticker"), *project_profile(), resolve_shares(), *project_income(),
                      *project_cashflow(), *project_balance(), *project_ratios(), *roe_roa())
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in SNAPSHOT_COLUMNS])
