"""Data quality of the credit history: the result-table contract, and a PASS/FAIL
validation of the most complex customers with its summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.plans import cohorts, history

# Rules of the credit-history table: required columns, allowed record types, and the
# widths (in bytes) of its text columns; numbers are checked against their digit counts.
REQUIRED_COLUMNS = ("company_id", "record_type")
TEXT_WIDTHS = {
    "company_id": 5,
    "record_type": 3,
    "account_no": 20,
    "operation_code": 15,
    "currency": 60,
    "product": 60,
    "status": 20,
    "instrument": 60,
    "debtor_name": 100,
}
NUMBER_DIGITS = {
    "operation_id": 10,
    "parent_operation_id": 10,
    "amendment_id": 10,
    "days_overdue": 10,
    **{f"days_late_{i}": 5 for i in range(1, 7)},
}


def check_history_contract(df: DataFrame) -> DataFrame:
    """One row per broken rule per history row: the row's key, the rule and the column.

    Every rule is a `when` expression evaluated in the same pass; broken ones are collected
    into an array and exploded, so valid rows produce nothing and no shuffle is needed.
    """
    checks = []
    for c in REQUIRED_COLUMNS:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("NOT_NULL").alias("rule"), F.lit(c).alias("column"))))
    checks.append(
        F.when(
            F.col("record_type").isNotNull() & ~F.col("record_type").isin(list(history.RECORD_TYPES)),
            F.struct(F.lit("RECORD_TYPE").alias("rule"), F.lit("record_type").alias("column")),
        )
    )
    for c, width in TEXT_WIDTHS.items():
        checks.append(
            F.when(F.octet_length(c) > width, F.struct(F.lit("WIDTH").alias("rule"), F.lit(c).alias("column")))
        )
    for c, digits in NUMBER_DIGITS.items():
        checks.append(
            F.when(F.abs(F.col(c)) >= F.lit(10 ** digits), F.struct(F.lit("WIDTH").alias("rule"), F.lit(c).alias("column")))
        )
    broken = F.array_compact(F.array(*checks))
    return (
        df.select("customer_id", "company_id", "record_type", "operation_id", F.explode(broken).alias("b"))
        .select("customer_id", "company_id", "record_type", "operation_id", "b.rule", "b.column")
    )


def processing_order(columns=history.HISTORY_COLUMNS) -> F.Column:
    """Where a history row comes in a per-customer load, as a sortable struct.

    Company by company: each line followed by its drawings in start order, then standalone
    operations in start order, then guarantees; ids break ties. The first error in this order is
    the one a load that stops at its first failure would report. Of the rows' `columns`, a missing
    parent or position counts as NULL.
    """
    def have(name: str, data_type: T.DataType) -> F.Column:
        return F.col(name) if name in columns else F.lit(None).cast(data_type)

    rt = F.col("record_type")
    phase = F.when(rt.isin("LIN", "BL"), 0).when(rt == "FL", 1).when(rt == "IND", 2).otherwise(3)
    anchor = (
        F.when(rt == "LIN", F.col("operation_id"))
        .when(rt == "BL", have("parent_operation_id", T.LongType()))
        .when(rt == "FL", F.coalesce(have("line_position", T.IntegerType()).cast(T.LongType()),
                                     F.lit(2**31 - 1).cast(T.LongType())))
        .otherwise(F.col("operation_id"))
    )
    sub = F.when(rt == "BL", have("line_position", T.IntegerType()).cast(T.LongType())).otherwise(
        F.lit(0).cast(T.LongType())
    )
    return F.struct(
        F.col("company_id"), phase.alias("phase"), anchor.alias("anchor"), sub.alias("sub"),
        F.col("operation_id"), F.col("error"), F.col("record_type"),
    )


def validate_customers(history_rows: DataFrame, subjects: DataFrame) -> DataFrame:
    """PASS or FAIL per subject customer from their history rows.

    `subjects` carries person_id and the cohort counts. The first error follows
    `processing_order`; a customer with no history rows passes with zero rows.
    """
    per_customer = history_rows.groupBy(F.col("customer_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.count("error").alias("error_rows"),
        F.min(F.when(F.col("error").isNotNull(), processing_order(history_rows.columns))).alias("first"),
    )
    out = subjects.join(per_customer, "person_id", "left")
    failed = F.coalesce(F.col("error_rows"), F.lit(0)) > 0
    return out.select(
        *subjects.columns,
        F.when(failed, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("result"),
        F.coalesce("history_rows", F.lit(0)).cast(T.LongType()).alias("history_rows"),
        F.coalesce("error_rows", F.lit(0)).cast(T.LongType()).alias("error_rows"),
        F.col("first.company_id").alias("error_company_id"),
        F.col("first.record_type").alias("error_record_type"),
        F.col("first.operation_id").alias("error_operation_id"),
        F.col("first.error").alias("error"),
    )


def validate_portfolio(book, as_of: dt.date, k: int = 500, min_companies: int = 2, min_types: int = 2,
                       **kwargs) -> DataFrame:
    """Group credit history of the `k` most complex customers, each marked PASS or FAIL."""
    subjects = cohorts.top_customers(cohorts.multi_company_cohort(book, min_companies, min_types), k).select(
        "rank", "person_id", "company_count", "type_count", "operation_count"
    )
    # The k subjects are found once; the history then starts from them.
    subjects = book.spark.createDataFrame(subjects.collect(), subjects.schema)
    rows = history.group_credit_history(
        book, as_of, subjects.select(F.col("person_id").alias("customer_id")), **kwargs
    )
    return validate_customers(rows, subjects)


def validation_summary(results: DataFrame) -> DataFrame:
    """Customers checked, passed and failed."""
    return results.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("result") == "PASS").alias("passed"),
        F.count_if(F.col("result") == "FAIL").alias("failed"),
    )


class ContractBroken(ValueError):
    """Credit-history rows break the result table's rules."""


def require_history_contract(rows: DataFrame) -> None:
    """Raise when any history row breaks the table rules (used before a write commits)."""
    broken = check_history_contract(rows).limit(5).collect()
    if broken:
        raise ContractBroken(f"credit history breaks its table rules, e.g. {[tuple(r) for r in broken]}")


class HistoryErrors(ValueError):
    """Credit-history rows carry errors and the run was asked to be strict."""


def require_no_errors(rows: DataFrame) -> None:
    """Strict write: refuse a history in which any row carries an error."""
    keys = [c for c in ("company_id", "customer_id", "operation_id") if c in rows.columns]
    failing = rows.filter(F.col("error").isNotNull()).select(*keys, "error")
    sample = failing.limit(5).collect()
    if sample:
        raise HistoryErrors(f"credit history has rows with errors, e.g. {[tuple(r) for r in sample]}")


def withhold_failing_customers(rows: DataFrame) -> DataFrame:
    """Quarantine policy: drop every row of a customer who has any row with an error.

    A failed lookup stops the whole customer, as a per-customer load would; the distinct
    failing customers are found with one aggregation and removed with an anti join.
    """
    failing = rows.filter(F.col("error").isNotNull()).select("customer_id").distinct()
    return rows.join(failing, "customer_id", "left_anti").select(*rows.columns)


def failing_customers(rows: DataFrame) -> DataFrame:
    """The quarantined side: customers withheld by `withhold_failing_customers`, with their
    first error in `processing_order`."""
    first = F.min(processing_order(rows.columns))
    return (
        rows.filter(F.col("error").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("error_rows"), first.alias("f"))
        .select("customer_id", "error_rows", F.col("f.company_id").alias("company_id"),
                F.col("f.operation_id").alias("operation_id"), F.col("f.error").alias("error"))
    )


class ValidationFailed(RuntimeError):
    """Strict validation met at least one failing customer."""


def enforce(summary: DataFrame) -> DataFrame:
    """Strict mode: raise when any customer failed; otherwise return the one summary row."""
    row = summary.first()
    if row is not None and row["failed"]:
        raise ValidationFailed(f"{row['failed']} of {row['checked']} customers failed validation")
    return summary


# Reference SQL (DuckDB) over the tables registered as views, report date 2026-03-31.

VALIDATE_PORTFOLIO_SQL = f"""
WITH subj AS (SELECT rank, person_id, company_count, type_count, operation_count
              FROM ({cohorts.TOP_CUSTOMERS_SQL})),
  h AS ({history.GROUP_CREDIT_HISTORY_SQL}),
  hs AS (SELECT * FROM h WHERE customer_id IN (SELECT person_id FROM subj)),
  counts AS (SELECT customer_id, count(*) AS n, count(error) AS e FROM hs GROUP BY customer_id),
  fe AS (SELECT customer_id, company_id, record_type, operation_id, error,
                row_number() OVER (PARTITION BY customer_id ORDER BY company_id NULLS FIRST,
                  CASE WHEN record_type IN ('LIN', 'BL') THEN 0 WHEN record_type = 'FL' THEN 1
                       WHEN record_type = 'IND' THEN 2 ELSE 3 END,
                  CASE WHEN record_type = 'LIN' THEN operation_id WHEN record_type = 'BL' THEN parent_operation_id
                       WHEN record_type = 'FL' THEN line_position
                       ELSE operation_id END NULLS FIRST,
                  CASE WHEN record_type = 'BL' THEN line_position ELSE 0 END NULLS FIRST,
                  operation_id NULLS FIRST, error, record_type NULLS FIRST) AS rn
         FROM hs WHERE error IS NOT NULL)
SELECT s.*, CASE WHEN coalesce(c.e, 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS result,
       coalesce(c.n, 0) AS history_rows, coalesce(c.e, 0) AS error_rows,
       fe.company_id AS error_company_id, fe.record_type AS error_record_type,
       fe.operation_id AS error_operation_id, fe.error
FROM subj s LEFT JOIN counts c ON c.customer_id = s.person_id
LEFT JOIN fe ON fe.customer_id = s.person_id AND fe.rn = 1
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT count(*) AS checked, count_if(result = 'PASS') AS passed, count_if(result = 'FAIL') AS failed
FROM ({VALIDATE_PORTFOLIO_SQL})
"""

_WIDTH_CHECKS_SQL = " UNION ALL ".join(
    [f"SELECT customer_id, company_id, record_type, operation_id, 'NOT_NULL' AS rule, '{c}' AS \"column\", {i} AS k "
     f"FROM h WHERE {c} IS NULL" for i, c in enumerate(REQUIRED_COLUMNS)]
    + [f"SELECT customer_id, company_id, record_type, operation_id, 'RECORD_TYPE', 'record_type', "
       f"{len(REQUIRED_COLUMNS)} FROM h WHERE record_type NOT IN ('LIN', 'BL', 'FL', 'IND')"]
    + [f"SELECT customer_id, company_id, record_type, operation_id, 'WIDTH', '{c}', {len(REQUIRED_COLUMNS) + 1 + i} "
       f"FROM h WHERE strlen({c}) > {w}" for i, (c, w) in enumerate(TEXT_WIDTHS.items())]
    + [f"SELECT customer_id, company_id, record_type, operation_id, 'WIDTH', '{c}', "
       f"{len(REQUIRED_COLUMNS) + 1 + len(TEXT_WIDTHS) + i} FROM h WHERE abs({c}) >= {10 ** d}"
       for i, (c, d) in enumerate(NUMBER_DIGITS.items())]
)

# One row per broken rule per row of the group history.
CHECK_HISTORY_CONTRACT_SQL = f"""
WITH g AS ({history.GROUP_CREDIT_HISTORY_SQL})
SELECT customer_id, company_id, record_type, operation_id, rule, "column"
FROM (WITH h AS (SELECT * FROM g) {_WIDTH_CHECKS_SQL})
"""
