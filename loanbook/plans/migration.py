"""How loans and their balances move between overdue bands from one month-end image to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.expressions import ACTIVE_STATUSES, TOTAL, exact_in
from loanbook.sources.portfolio import PortfolioBook

LOAN_KEY = ("company_id", "loan_id")
OUTSIDE = "NONE"


def overdue_migration(book: PortfolioBook) -> DataFrame:
    """Loans and balances per company, currency, pair of neighbouring image dates and pair of bands.

    A loan is in the book on a date if its image then has an active status; otherwise its band is
    `NONE` with no balance. Every image counts once as the start and once as the end of a month,
    so the two sides meet in one aggregation per loan and month.
    """
    images = book.loan_snapshots
    order = Window.orderBy("snapshot_date")  # over the image dates only
    months = images.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(order).alias("before"), F.lead("snapshot_date").over(order).alias("after")
    )
    days = F.col("days_overdue")
    band = F.when(days <= 0, "0").when(days <= 30, "1-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("91+")
    held = (
        images.where(exact_in("status", ACTIVE_STATUSES))
        .groupBy(*LOAN_KEY, "snapshot_date")
        .agg(F.max(band).alias("band"), F.max("direct_balance").alias("balance"))
        .join(months, "snapshot_date")
    )
    start = F.struct(F.col("snapshot_date").alias("from_date"), F.col("after").alias("to_date"), F.lit(True).alias("at_start"))
    end = F.struct(F.col("before").alias("from_date"), F.col("snapshot_date").alias("to_date"), F.lit(False).alias("at_start"))
    sides = held.select(*LOAN_KEY, "band", "balance", F.inline(F.array(start, end))).where(
        "from_date IS NOT NULL AND to_date IS NOT NULL"
    )
    moves = sides.groupBy(*LOAN_KEY, "from_date", "to_date").agg(
        *(
            F.coalesce(F.max(F.when(F.col("at_start") == at_start, F.col(column))), missing).alias(f"{side}_{column}")
            for side, at_start in (("from", True), ("to", False))
            for column, missing in (("band", F.lit(OUTSIDE)), ("balance", F.lit(0)))
        )
    )
    currencies = book.loans.select(*LOAN_KEY, "currency_code")
    return (
        moves.join(currencies, list(LOAN_KEY), "left")
        .groupBy("company_id", "currency_code", "from_date", "to_date", "from_band", "to_band")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("from_balance").cast(TOTAL).alias("from_balance"),
            F.sum("to_balance").cast(TOTAL).alias("to_balance"),
        )
    )


OVERDUE_MIGRATION_SQL = """
WITH s AS (SELECT DISTINCT company_id, loan_id, snapshot_date, direct_balance,
                  CASE WHEN days_overdue <= 0 THEN '0' WHEN days_overdue <= 30 THEN '1-30'
                       WHEN days_overdue <= 60 THEN '31-60' WHEN days_overdue <= 90 THEN '61-90' ELSE '91+' END AS band
           FROM loan_snapshots WHERE status IN ('D','E','V','J','G','I','L','T')),
  m AS (SELECT snapshot_date AS f, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS t
        FROM (SELECT DISTINCT snapshot_date FROM loan_snapshots)),
  a AS (SELECT s.*, m.f, m.t FROM s JOIN m ON m.f = s.snapshot_date WHERE m.t IS NOT NULL),
  b AS (SELECT s.*, m.f, m.t FROM s JOIN m ON m.t = s.snapshot_date)
SELECT coalesce(a.company_id, b.company_id) AS company_id, l.currency_code, coalesce(a.f, b.f) AS from_date,
       coalesce(a.t, b.t) AS to_date, coalesce(a.band, 'NONE') AS from_band, coalesce(b.band, 'NONE') AS to_band,
       count(*)::BIGINT AS loan_count, CAST(sum(coalesce(a.direct_balance, 0)) AS DECIMAL(26,2)) AS from_balance,
       CAST(sum(coalesce(b.direct_balance, 0)) AS DECIMAL(26,2)) AS to_balance
FROM a FULL JOIN b ON a.company_id = b.company_id AND a.loan_id = b.loan_id AND a.f = b.f
LEFT JOIN loans l ON l.company_id = coalesce(a.company_id, b.company_id) AND l.loan_id = coalesce(a.loan_id, b.loan_id)
GROUP BY ALL
"""
