"""Receipts in one currency, each at the exchange rate of the day it was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.expressions import to_money
from loanbook.operators.enrich import USD
from loanbook.sources.portfolio import RATE, PortfolioBook

AMOUNTS = ("principal", "interest", "penalty")


def rates_by_day(book: PortfolioBook, days: DataFrame, usd: str = USD) -> DataFrame:
    """The rate to USD in force on each given day (`company_id`, `paid_on`), per currency.

    Days and rate dates are put in one order per company and currency, and each day takes the
    last rate before it. So the work grows with the calendar, not with days times rates, and the
    receipts themselves are never sorted by currency.
    """
    rates = (
        book.fx_rates.where(F.col("to_currency") == usd)
        .groupBy("company_id", F.col("from_currency").alias("currency_code"), F.col("rate_date").alias("paid_on"))
        .agg(F.max("rate").alias("_set"))
    )
    asked = days.distinct().join(rates.select("company_id", "currency_code").distinct(), "company_id")
    # A day's own rate counts for that day, so rows of one day see each other.
    so_far = Window.partitionBy("company_id", "currency_code").orderBy("paid_on")
    return (
        rates.unionByName(asked, allowMissingColumns=True)
        .withColumn("_rate", F.last("_set", ignorenulls=True).over(so_far))
        .where("_set IS NULL AND _rate IS NOT NULL")
        .select("company_id", "currency_code", "paid_on", "_rate")
    )


def receipts_usd(book: PortfolioBook, usd: str = USD) -> DataFrame:
    """Every receipt once, with its amounts in USD at the rate of the day it was paid.

    The currency is that of the receipt's loan. USD amounts pass with rate 1 and amounts without
    a currency pass unconverted. Without a loan or a rate, the amounts are NULL and `error` says why.
    """
    paid_on = F.to_date("created_at")
    rates = rates_by_day(book, book.receipts.select("company_id", paid_on.alias("paid_on")), usd)
    loans = book.loans.select("company_id", "loan_id", "currency_code", F.lit(True).alias("_known"))
    receipts = (
        book.receipts.select("receipt_id", "company_id", "loan_id", paid_on.alias("paid_on"), *AMOUNTS)
        .dropDuplicates(["receipt_id"])
        .join(loans, ["company_id", "loan_id"], "left")
        .join(rates, ["company_id", "currency_code", "paid_on"], "left")
    )
    currency = F.col("currency_code")
    rate = F.when(currency == usd, F.lit(1).cast(RATE)).otherwise(F.col("_rate"))
    as_paid = F.col("_known") & (currency.isNull() | (currency == usd))
    return receipts.select(
        "receipt_id", "company_id", "loan_id", "paid_on", "currency_code",
        rate.alias("rate"),
        *(F.when(as_paid, F.col(name)).otherwise(to_money(F.col(name) * F.col("_rate"))).alias(f"{name}_usd") for name in AMOUNTS),
        F.when(F.col("_known").isNull(), "NO_LOAN").when(currency.isNotNull() & rate.isNull(), "NO_RATE").alias("error"),
    )


RECEIPTS_USD_SQL = """
WITH r AS (SELECT DISTINCT ON (receipt_id) *, CAST(created_at AS DATE) AS paid_on FROM receipts),
  j AS (SELECT r.*, l.loan_id IS NOT NULL AS known, l.currency_code,
               CASE WHEN l.currency_code = '2' THEN 1 ELSE
                 (SELECT arg_max(f.rate, f.rate_date) FROM fx_rates f
                  WHERE f.company_id = r.company_id AND f.from_currency = l.currency_code AND f.to_currency = '2'
                    AND f.rate_date <= r.paid_on) END AS rate
        FROM r LEFT JOIN loans l ON l.company_id = r.company_id AND l.loan_id = r.loan_id)
SELECT receipt_id, company_id, loan_id, paid_on, currency_code, CAST(rate AS DECIMAL(12,6)) AS rate,
       CASE WHEN NOT known THEN NULL WHEN currency_code IS NULL THEN principal
            ELSE CAST(round(principal * CAST(rate AS DECIMAL(12,6)), 2) AS DECIMAL(16,2)) END AS principal_usd,
       CASE WHEN NOT known THEN NULL WHEN currency_code IS NULL THEN interest
            ELSE CAST(round(interest * CAST(rate AS DECIMAL(12,6)), 2) AS DECIMAL(16,2)) END AS interest_usd,
       CASE WHEN NOT known THEN NULL WHEN currency_code IS NULL THEN penalty
            ELSE CAST(round(penalty * CAST(rate AS DECIMAL(12,6)), 2) AS DECIMAL(16,2)) END AS penalty_usd,
       CASE WHEN NOT known THEN 'NO_LOAN' WHEN currency_code IS NOT NULL AND rate IS NULL THEN 'NO_RATE' END AS error
FROM j
"""
