"""Report requests: what a user asked for, resolved to what the report uses.

A request names a business and optionally a company name, an industry to
compare with, a forecast horizon and a language.  Missing choices take the
product defaults; choices the product does not offer are flagged rather than
dropped.  Per-request outputs join request rows (a few per business) to
one-row-per-business results, so no step gathers a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import (DEFAULT_COMPANY_NAME, DEFAULT_HORIZON, DEFAULT_INDUSTRY, DEFAULT_LANGUAGE,
                               DEFAULT_THRESHOLDS, EXPENSE, MONEY_SUM, OFFERED_HORIZONS, REVENUE, Thresholds)
from ledgerlens.operators.comparison import attach_norms, comparison_rows
from ledgerlens.operators.forecasting import extend_trend
from ledgerlens.operators.insights import localize
from ledgerlens.operators.scoring import credit_level_col, expense_ratio_col, risk_level_col


def report_request_resolution(requests: DataFrame, norms: DataFrame) -> DataFrame:
    """request_id, business_id, company_name, industry, industry_known, horizon, horizon_valid, language."""
    known = norms.select(F.col("industry").alias("_known")).distinct()
    industry = F.coalesce(F.col("industry"), F.lit(DEFAULT_INDUSTRY))
    horizon = F.coalesce(F.col("horizon_months"), F.lit(DEFAULT_HORIZON)).cast("int")
    base = requests.select(
        "request_id", "business_id",
        F.coalesce(F.col("company_name"), F.lit(DEFAULT_COMPANY_NAME)).alias("company_name"),
        industry.alias("industry"),
        horizon.alias("horizon"),
        horizon.isin(*OFFERED_HORIZONS).alias("horizon_valid"),
        F.coalesce(F.col("language"), F.lit(DEFAULT_LANGUAGE)).alias("language"))
    return (base.join(known, base["industry"] == known["_known"], "left")
            .select("request_id", "business_id", "company_name", "industry",
                    F.col("_known").isNotNull().alias("industry_known"),
                    "horizon", "horizon_valid", "language"))


def requested_forecasts(resolution: DataFrame, sums: DataFrame) -> DataFrame:
    """Forecast rows per valid request at its own horizon (``sums`` from ``trend_sums``)."""
    req = resolution.filter(F.col("horizon_valid")).select("request_id", "business_id", "horizon")
    joined = req.join(sums, "business_id")
    return extend_trend(joined, F.col("horizon")).select(
        "request_id", "business_id", "step", "month",
        "forecast_revenue", "forecast_expense", "forecast_net")


def requested_benchmarks(resolution: DataFrame, scorecard: DataFrame, norms: DataFrame,
                         th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The two comparison rows per request, against the request's chosen industry."""
    req = resolution.select("request_id", "business_id", "industry")
    base = req.join(scorecard.select("business_id", "revenue", "expense", "net"), "business_id")
    return comparison_rows(attach_norms(base, norms), ["request_id", "business_id", "industry"], th)


def localized_advice(resolution: DataFrame, actions: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each request's advised actions worded in its language (English, then the code, as fallback)."""
    req = resolution.select("request_id", "business_id", "language")
    rows = req.join(actions, "business_id")
    return localize(rows, phrases, "language", "code", "text").select(
        "request_id", "position", "code", "text")


def outdated_requests(requests: DataFrame, ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Requests whose business has other sums and grades now than at the request's time.

    ``ledger`` is the clean ledger carrying ``loaded_at``.  Lines are summed per
    arrival, and one running sum over arrivals and requests in order of time
    serves all requests of a business, however many there are.  Requests from
    before the business's first line are left out.
    """
    side = lambda category: F.coalesce(F.sum(F.when(F.col("category") == category, F.col("amount"))),
                                       F.lit(0)).cast(MONEY_SUM)
    arrivals = ledger.groupBy("business_id", F.col("loaded_at").alias("at")).agg(
        side(REVENUE).alias("revenue"), side(EXPENSE).alias("expense"), F.count(F.lit(1)).alias("lines"))
    asked = requests.filter(F.col("requested_at").isNotNull()).select(
        "business_id", F.col("requested_at").alias("at"), "request_id")
    events = arrivals.unionByName(asked, allowMissingColumns=True)
    business = Window.partitionBy("business_id")
    # An arrival at the very time of a request is part of what the request saw.
    so_far = business.orderBy(F.col("at").asc_nulls_last(), F.col("lines").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = lambda name, over: F.coalesce(F.sum(name).over(over), F.lit(0)).cast(MONEY_SUM)
    both = events.select("business_id", "request_id", "lines", F.sum("lines").over(so_far).alias("lines_then"), *[
        total(name, over).alias(f"{name}_{when}")
        for when, over in (("then", so_far), ("now", business)) for name in ("revenue", "expense")])

    def grades(when: str) -> list[Column]:
        revenue, expense = F.col(f"revenue_{when}"), F.col(f"expense_{when}")
        net, ratio = revenue - expense, expense_ratio_col(revenue, expense)
        return [revenue, expense, risk_level_col(net, ratio, th).alias(f"risk_{when}"),
                credit_level_col(net, ratio, th).alias(f"credit_{when}")]

    changed = (F.col("revenue_then") != F.col("revenue_now")) | (F.col("expense_then") != F.col("expense_now"))
    return (both.filter(F.col("lines").isNull() & (F.col("lines_then") > 0) & changed)
            .select("request_id", "business_id", *grades("then"), *grades("now")))


# Why each product suits, in the languages that have wording of their own.
PRODUCT_REASONS = {
    "English": {
        "overdraft": "It carries the account over days when bills fall due before money comes in.",
        "invoice_financing": "It pays out bills that customers are slow to settle.",
        "working_capital_loan": "It pays for stock and wages ahead of the busy season.",
        "credit_line": "It covers small everyday costs, and only what is drawn costs interest.",
        "term_loan": "It spreads the price of growing the business over several years.",
        "equipment_finance": "It buys machines while the cash stays in the business.",
    },
    "Hindi": {
        "overdraft": "पैसा आने से पहले बिल चुकाने हों, तो यह बीच की कमी पूरी करता है।",
        "invoice_financing": "ग्राहक देर से भुगतान करें, तब भी बिल का पैसा पहले मिल जाता है।",
        "working_capital_loan": "सीज़न से पहले माल और वेतन का खर्च इससे निकल आता है।",
        "credit_line": "रोज़ के छोटे खर्च इससे चलते हैं, और ब्याज केवल निकाली गई रकम पर लगता है।",
        "term_loan": "कारोबार बढ़ाने की लागत कई सालों में बँट जाती है।",
        "equipment_finance": "नकद पैसा खर्च किए बिना मशीनें खरीदी जा सकती हैं।",
    },
}


def explained_products(resolution: DataFrame, products: DataFrame, phrases: DataFrame) -> DataFrame:
    """The recommended products of each request: named in its language, with the reason why each suits.

    Reasons are in English where a language has no wording here.
    """
    named = localize(resolution.select("request_id", "business_id", "language").join(products, "business_id"),
                     phrases, "language", "product", "name")
    in_language = lambda language: F.create_map(*[F.lit(x) for pair in PRODUCT_REASONS[language].items() for x in pair])
    reason = F.when(F.col("language") == "Hindi", in_language("Hindi")).otherwise(in_language("English"))
    return named.select("request_id", "position", "product", "name",
                        F.element_at(reason, F.col("product")).alias("reason"))
