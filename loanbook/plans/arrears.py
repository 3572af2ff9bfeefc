"""Arrears over time, from the month-end images: unbroken spells, and survival until default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.expressions import MONEY
from loanbook.sources.portfolio import PortfolioBook

LOAN_KEY = ("company_id", "loan_id")
#: A loan is in default when it is overdue by more days than this.
DEFAULT_DAYS = 90


def _images(book: PortfolioBook) -> DataFrame:
    """Every image once, whatever its status."""
    return book.loan_snapshots.groupBy(*LOAN_KEY, "snapshot_date").agg(
        F.max("days_overdue").alias("days_overdue"), F.max("direct_balance").alias("direct_balance")
    )


def delinquency_spells(book: PortfolioBook) -> DataFrame:
    """Every unbroken run of overdue images of each loan, with its worst day and when it was cured.

    A month without an image doesn't end a spell. A spell that the loan's last image belongs to is
    still open. A loan has one image a month, so its images are few enough to be put in order together.
    """
    in_order = Window.partitionBy(*LOAN_KEY).orderBy("snapshot_date")
    overdue = F.col("days_overdue") > 0
    # Images of one spell have the same number of images before them that aren't overdue.
    marked = _images(book).withColumns({
        "_spell": F.count_if(~overdue).over(in_order), "_next": F.lead("snapshot_date").over(in_order),
    })
    worst_first = F.struct(F.col("days_overdue"), -F.unix_date("snapshot_date"))
    return marked.where(overdue).groupBy(*LOAN_KEY, "_spell").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count("*").alias("image_count"),
        F.max("days_overdue").alias("worst_days_overdue"),
        F.max_by("snapshot_date", worst_first).alias("worst_date"),
        F.max("direct_balance").cast(MONEY).alias("peak_balance"),
        F.max_by("_next", "snapshot_date").alias("cured_on"),
    ).drop("_spell")


def default_survival(book: PortfolioBook, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """The share of loans free of default by age in months, per company and opening quarter.

    The product-limit estimate: at each age, the loans seen then and never in default before are
    at risk, and the share of them that stays free multiplies the share so far. So loans count
    for as long as they are seen, and those whose first image is already in default not at all.
    """
    months = lambda day: F.year(day) * 12 + F.month(day)
    opened = book.loans.select(*LOAN_KEY, "opened_on")
    aged = _images(book).join(opened, list(LOAN_KEY)).groupBy(
        *LOAN_KEY,
        F.trunc("opened_on", "quarter").alias("opening_quarter"),
        (months("snapshot_date") - months("opened_on")).cast("int").alias("age_months"),
    ).agg(F.max(F.col("days_overdue") > default_days).alias("_default"))
    loan = Window.partitionBy(*LOAN_KEY)
    seen = aged.withColumns({
        "_first": F.min("age_months").over(loan),
        "_failed": F.min(F.when(F.col("_default"), F.col("age_months"))).over(loan),
    }).where("_failed IS NULL OR (_failed > _first AND age_months <= _failed)")
    cohort = ["company_id", "opening_quarter"]
    counted = seen.groupBy(*cohort, "age_months").agg(
        F.count("*").alias("at_risk"), F.count_if("_default").alias("defaults")
    )
    so_far = Window.partitionBy(*cohort).orderBy("age_months")  # over a cohort's ages only
    return counted.withColumn("survival", F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far))


_IMAGES_SQL = """
  i AS (SELECT DISTINCT company_id, loan_id, snapshot_date, days_overdue, direct_balance FROM loan_snapshots)
"""

DELINQUENCY_SPELLS_SQL = f"""
WITH {_IMAGES_SQL},
  o AS (SELECT *, row_number() OVER (PARTITION BY company_id, loan_id ORDER BY snapshot_date)
                - row_number() OVER (PARTITION BY company_id, loan_id, days_overdue > 0 ORDER BY snapshot_date) AS island
        FROM i),
  s AS (SELECT company_id, loan_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
               count(*) AS image_count, max(days_overdue) AS worst_days_overdue, max(direct_balance) AS peak_balance
        FROM o WHERE days_overdue > 0 GROUP BY company_id, loan_id, island)
SELECT company_id, loan_id, first_date, last_date, image_count, worst_days_overdue,
       (SELECT min(i.snapshot_date) FROM i WHERE i.company_id = s.company_id AND i.loan_id = s.loan_id
          AND i.snapshot_date BETWEEN s.first_date AND s.last_date AND i.days_overdue = s.worst_days_overdue) AS worst_date,
       peak_balance,
       (SELECT min(i.snapshot_date) FROM i WHERE i.company_id = s.company_id AND i.loan_id = s.loan_id
          AND i.snapshot_date > s.last_date) AS cured_on
FROM s
"""

DEFAULT_SURVIVAL_SQL = f"""
WITH {_IMAGES_SQL},
  a AS (SELECT i.company_id, i.loan_id, CAST(date_trunc('quarter', l.opened_on) AS DATE) AS opening_quarter,
               CAST(datediff('month', l.opened_on, i.snapshot_date) AS INTEGER) AS age_months, i.days_overdue > 90 AS bad
        FROM i JOIN loans l ON l.company_id = i.company_id AND l.loan_id = i.loan_id),
  c AS (SELECT a.opening_quarter, a.company_id, a.age_months, count(*) AS at_risk, count(*) FILTER (a.bad) AS defaults
        FROM a
        WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.company_id = a.company_id AND b.loan_id = a.loan_id AND b.bad
                            AND b.age_months < a.age_months)
          AND NOT EXISTS (SELECT 1 FROM a b WHERE b.company_id = a.company_id AND b.loan_id = a.loan_id AND b.bad
                            AND b.age_months = (SELECT min(f.age_months) FROM a f
                                                WHERE f.company_id = a.company_id AND f.loan_id = a.loan_id))
        GROUP BY ALL)
SELECT company_id, opening_quarter, age_months, at_risk, defaults,
       (SELECT product(1 - b.defaults / b.at_risk) FROM c b
        WHERE b.company_id = c.company_id AND b.opening_quarter = c.opening_quarter AND b.age_months <= c.age_months) AS survival
FROM c
"""
