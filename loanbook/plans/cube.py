"""The loan book's exposure by company, operation type, currency and supervisory class, with all subtotals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.expressions import TOTAL
from loanbook.operators import enrich, scope
from loanbook.plans.collections import regulatory_class
from loanbook.sources.portfolio import PortfolioBook

OP_KEY = ["company_id", "operation_id"]
DIMENSIONS = {
    "company_id": "all_companies", "operation_type": "all_types", "currency_code": "all_currencies", "class_code": "all_classes",
}
AMOUNTS = ("direct_usd", "contingent_usd", "overdue_usd")


def exposure_cube(book: PortfolioBook, as_of: dt.date, usd: str = enrich.USD) -> DataFrame:
    """Loans and USD balances of active operations for every choice of the four dimensions.

    Where a row sums over a dimension, the dimension is NULL and its `all_` column true; NULL with
    false means that the code itself is missing. Loans are first summed by all four codes, so only
    these few sums are copied for the sixteen kinds of rows.
    """
    operations = scope.active_operations(book).select(*OP_KEY).join(
        book.operations.select(*OP_KEY, "operation_type", "currency_code"), OP_KEY
    )
    classes = regulatory_class(book).select(*OP_KEY, "class_code")
    overdue = F.when(F.col("days_overdue") > 0, F.col("direct_usd"))
    loans = enrich.position_usd(book, as_of, usd).withColumn("overdue_usd", overdue)
    summed = (
        loans.join(operations, OP_KEY).join(classes, OP_KEY, "left").groupBy(*DIMENSIONS)
        .agg(
            F.count("*").alias("loan_count"),
            *(F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL).alias(name) for name in AMOUNTS),
            F.count("error").alias("unconverted_count"),
        )
    )
    return summed.cube(*DIMENSIONS).agg(
        *((F.grouping(name) == 1).alias(whole) for name, whole in DIMENSIONS.items()),
        F.sum("loan_count").alias("loan_count"),
        *(F.sum(name).cast(TOTAL).alias(name) for name in AMOUNTS),
        F.sum("unconverted_count").alias("unconverted_count"),
    ).where("loan_count > 0")


EXPOSURE_CUBE_SQL = f"""
WITH pu AS ({enrich.POSITION_USD_SQL}),
  c AS (SELECT DISTINCT company_id, operation_id, class_code FROM operation_classes)
SELECT o.company_id, o.operation_type, o.currency_code, c.class_code,
       grouping(o.company_id) = 1 AS all_companies, grouping(o.operation_type) = 1 AS all_types,
       grouping(o.currency_code) = 1 AS all_currencies, grouping(c.class_code) = 1 AS all_classes,
       count(*) AS loan_count, CAST(coalesce(sum(pu.direct_usd), 0) AS DECIMAL(26,2)) AS direct_usd,
       CAST(coalesce(sum(pu.contingent_usd), 0) AS DECIMAL(26,2)) AS contingent_usd,
       CAST(coalesce(sum(pu.direct_usd) FILTER (pu.days_overdue > 0), 0) AS DECIMAL(26,2)) AS overdue_usd,
       count(pu.error) AS unconverted_count
FROM pu JOIN operations o ON o.company_id = pu.company_id AND o.operation_id = pu.operation_id
LEFT JOIN c ON c.company_id = o.company_id AND c.operation_id = o.operation_id
WHERE o.status IN ('D','E','V','J','G','I','L','T')
GROUP BY CUBE (o.company_id, o.operation_type, o.currency_code, c.class_code)
HAVING count(*) > 0
"""
