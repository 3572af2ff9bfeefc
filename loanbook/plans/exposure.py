"""Credit exposure per customer and company, summarised from the group credit history.

A credit committee reads the history as totals: what the customer owes directly (drawings and
standalone operations), what remains available on their lines, what they guarantee for others,
and how late they are. Lines are not added to drawings, since a drawing already is part of its
line's balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(26, 2)
OWN = ("BL", "FL")


def customer_exposure(history_rows: DataFrame) -> DataFrame:
    """Per (customer, company): own direct and contingent USD, undrawn line amount, guaranteed
    amount, worst overdue and lateness, and rows with errors.

    One aggregation with map-side combine, so a customer holding a large share of the rows is
    summed in parallel before the final merge.
    """
    own = F.col("record_type").isin(list(OWN))
    zero = F.lit(0).cast(TOTAL)
    late = F.greatest(*[F.col(f"days_late_{i}") for i in range(1, 7)])
    return history_rows.groupBy("customer_id", "company_id").agg(
        F.count_if(F.col("record_type") == "LIN").alias("lines"),
        F.count_if(own).alias("own_operations"),
        F.count_if(F.col("record_type") == "IND").alias("guarantees"),
        F.coalesce(F.sum(F.when(own, F.col("direct_usd"))), zero).cast(TOTAL).alias("own_direct_usd"),
        F.coalesce(F.sum(F.when(own, F.col("contingent_usd"))), zero).cast(TOTAL).alias("own_contingent_usd"),
        F.coalesce(F.sum(F.when(F.col("record_type") == "LIN", F.col("contingent_usd"))), zero)
        .cast(TOTAL).alias("line_available_usd"),
        F.coalesce(F.sum(F.when(F.col("record_type") == "IND", F.col("direct_usd"))), zero)
        .cast(TOTAL).alias("guaranteed_usd"),
        F.max(F.when(own, F.col("days_overdue"))).alias("max_days_overdue"),
        F.max(F.when(own, late)).alias("max_days_late"),
        F.count("error").alias("error_rows"),
    )


RATIO = T.DecimalType(20, 4)


def _ratio(numerator: str, denominator: str) -> F.Column:
    """numerator / denominator rounded half up to 4 places; NULL when the denominator is 0."""
    den = F.col(denominator)
    return F.when(den != 0, F.round(F.col(numerator) / den, 4)).cast(RATIO)


def provision_coverage(exposure: DataFrame, totals: DataFrame) -> DataFrame:
    """Per customer and company: own exposure, provision held against it, and coverage ratios.

    `exposure` is `customer_exposure` of the group history and `totals` the provision totals
    (company_id, person_id, total_provision, total_contingent, error), cut to the same companies
    by the caller. Both sides hold one row per (customer, company), so the full outer join has
    neither fan-out nor a hot key; a pair missing on one side counts zero there. Coverage is
    provision over own exposure (direct, then contingent), NULL when that exposure is zero;
    negative balances are kept as they are.
    """
    zero = F.lit(0).cast(TOTAL)
    own = exposure.select("customer_id", "company_id", "own_direct_usd", "own_contingent_usd")
    held = totals.select(
        F.col("person_id").alias("customer_id"), "company_id", "total_provision", "total_contingent",
        F.col("error").alias("provision_error"),
    )
    both = own.join(held, ["customer_id", "company_id"], "full_outer").select(
        "customer_id", "company_id",
        *[F.coalesce(c, zero).cast(TOTAL).alias(c)
          for c in ("own_direct_usd", "own_contingent_usd", "total_provision", "total_contingent")],
        "provision_error",
    )
    return both.select(
        "customer_id", "company_id", "own_direct_usd", "own_contingent_usd", "total_provision",
        "total_contingent",
        _ratio("total_provision", "own_direct_usd").alias("direct_coverage"),
        _ratio("total_contingent", "own_contingent_usd").alias("contingent_coverage"),
        "provision_error",
    )
