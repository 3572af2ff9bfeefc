"""Customer cohorts: who is active in several companies and operation types, or holds many
operations of one type. These pick the test subjects of the portfolio validation.

Plan shape (skew-aware): open operations are joined to every debtor row, then aggregated
twice. The first aggregation is keyed by (person, company, operation type), so a person who
holds a third of all operations is still spread over many groups and combined map-side. The
second, per person, sees at most |companies| x |types| rows per person, which keeps the
distinct counts and the label lists bounded by the code dimensions rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expressions import code_label, is_open, ordered_label_list
from loanbook.sources.portfolio import PortfolioBook

def company_titles(book: PortfolioBook) -> DataFrame:
    """One title per company code."""
    return book.memo(("company_titles",), lambda: _company_titles(book))


def _company_titles(book: PortfolioBook) -> DataFrame:
    dim = (
        book.codes.filter(F.col("domain") == "company")
        .groupBy(F.col("code").alias("company_id")).agg(F.max("description").alias("company_title"))
    )
    return dim


def operation_type_names(book: PortfolioBook) -> DataFrame:
    """One description per operation type code, keyed by the code as text."""
    return book.memo(("operation_type_names",), lambda: _operation_type_names(book))


def _operation_type_names(book: PortfolioBook) -> DataFrame:
    dim = (
        book.codes.filter(F.col("domain") == "operation_type")
        .groupBy(F.col("code").alias("type_code")).agg(F.max("description").alias("type_name"))
    )
    return dim


def debtor_rows(book: PortfolioBook) -> DataFrame:
    """Every debtor party row, repeats kept: (company_id, operation_id, person_id)."""
    return book.parties.filter(F.col("role") == "D").select("company_id", "operation_id", "person_id")


def open_debtor_activity(book: PortfolioBook, operation_type: int | None = None) -> DataFrame:
    """Rows per (person, company, type) with the number of joined open-operation debtor rows."""
    ops = book.operations.filter(is_open("status"))
    if operation_type is not None:
        ops = ops.filter(F.col("operation_type") == operation_type)
    joined = ops.select("company_id", "operation_id", "operation_type").join(
        debtor_rows(book), ["company_id", "operation_id"], "inner"
    )
    return joined.groupBy("person_id", "company_id", "operation_type").agg(F.count(F.lit(1)).alias("n"))


def _per_person(book: PortfolioBook, groups: DataFrame, with_types: bool) -> DataFrame:
    labelled = groups.join(company_titles(book), "company_id", "left")
    aggs = [
        F.size(F.collect_set("company_id")).cast(T.LongType()).alias("company_count"),
    ]
    if with_types:
        labelled = labelled.join(
            operation_type_names(book),
            F.col("operation_type").cast(T.StringType()) == F.col("type_code"),
            "left",
        )
        aggs.append(F.size(F.collect_set("operation_type")).cast(T.LongType()).alias("type_count"))
    aggs.append(F.sum("n").cast(T.LongType()).alias("operation_count"))
    aggs.append(
        ordered_label_list(F.col("company_id"), code_label(F.col("company_id"), F.col("company_title"))).alias(
            "companies"
        )
    )
    if with_types:
        aggs.append(
            ordered_label_list(
                F.col("operation_type"),
                code_label(F.col("operation_type").cast(T.StringType()), F.col("type_name")),
            ).alias("operation_types")
        )
    return labelled.groupBy("person_id").agg(*aggs)


def customer_activity(book: PortfolioBook) -> DataFrame:
    """Per customer: distinct companies, distinct operation types and open debtor rows."""
    return (
        open_debtor_activity(book)
        .groupBy("person_id")
        .agg(
            F.count_distinct("company_id").alias("company_count"),
            F.count_distinct("operation_type").alias("type_count"),
            F.sum("n").cast(T.LongType()).alias("operation_count"),
        )
    )


def customer_label_lists(book: PortfolioBook) -> DataFrame:
    """Per customer, the labelled company and operation-type lists of their open operations."""
    return _per_person(book, open_debtor_activity(book), with_types=True).select(
        "person_id", "companies", "operation_types"
    )


def multi_company_cohort(book: PortfolioBook, min_companies: int = 2, min_types: int = 2) -> DataFrame:
    """Customers in at least `min_companies` companies and `min_types` operation types."""
    return _per_person(book, open_debtor_activity(book), with_types=True).filter(
        (F.col("company_count") >= min_companies) & (F.col("type_count") >= min_types)
    ).select("person_id", "company_count", "type_count", "operation_count", "companies", "operation_types")


def repeat_product_cohort(book: PortfolioBook, operation_type: int = 122, min_count: int = 3) -> DataFrame:
    """Customers with at least `min_count` open operations of one operation type."""
    return _per_person(book, open_debtor_activity(book, operation_type), with_types=False).filter(
        F.col("operation_count") >= min_count
    ).select("person_id", "company_count", "operation_count", "companies")


def top_customers(cohort: DataFrame, k: int = 500) -> DataFrame:
    """The first `k` cohort members by companies, types and operations, all descending.

    `orderBy().limit()` runs as a distributed top-k; only the `k` survivors are ranked, so the
    unpartitioned window below sees at most `k` rows.
    """
    order = [
        F.col("company_count").desc(),
        F.col("type_count").desc(),
        F.col("operation_count").desc(),
        F.col("person_id").asc(),
    ]
    top = cohort.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"), *cohort.columns
    )


_ACTIVITY_SQL = """
WITH ops AS (
  SELECT company_id, operation_id, operation_type FROM operations
  WHERE status IS NOT NULL AND status NOT IN ('C','B','X','N','M','O','R') {type_filter}
), j AS (
  SELECT p.person_id, o.company_id, o.operation_type
  FROM ops o JOIN parties p ON p.company_id = o.company_id AND p.operation_id = o.operation_id
  WHERE p.role = 'D'
), ct AS (
  SELECT code, max(description) AS title FROM codes WHERE domain = 'company' GROUP BY code
), tt AS (
  SELECT code, max(description) AS title FROM codes WHERE domain = 'operation_type' GROUP BY code
), counts AS (
  SELECT person_id, count(DISTINCT company_id)::BIGINT AS company_count,
         count(DISTINCT operation_type)::BIGINT AS type_count, count(*)::BIGINT AS operation_count
  FROM j GROUP BY person_id
), clist AS (
  SELECT person_id, string_agg(item, ', ' ORDER BY company_id) AS companies
  FROM (SELECT DISTINCT j.person_id, j.company_id, j.company_id || ' - ' || coalesce(ct.title, '') AS item
        FROM j LEFT JOIN ct ON ct.code = j.company_id) GROUP BY person_id
), tlist AS (
  SELECT person_id, string_agg(item, ', ' ORDER BY operation_type) AS operation_types
  FROM (SELECT DISTINCT j.person_id, j.operation_type,
               CAST(j.operation_type AS VARCHAR) || ' - ' || coalesce(tt.title, '') AS item
        FROM j LEFT JOIN tt ON tt.code = CAST(j.operation_type AS VARCHAR)) GROUP BY person_id
)
"""

CUSTOMER_ACTIVITY_SQL = _ACTIVITY_SQL.format(type_filter="") + """
SELECT person_id, company_count, type_count, operation_count FROM counts
"""

CUSTOMER_LABEL_LISTS_SQL = _ACTIVITY_SQL.format(type_filter="") + """
SELECT c.person_id, c.companies, t.operation_types FROM clist c JOIN tlist t USING (person_id)
"""

MULTI_COMPANY_COHORT_SQL = _ACTIVITY_SQL.format(type_filter="") + """
SELECT n.person_id, n.company_count, n.type_count, n.operation_count, c.companies, t.operation_types
FROM counts n JOIN clist c USING (person_id) JOIN tlist t USING (person_id)
WHERE n.company_count >= 2 AND n.type_count >= 2
"""

REPEAT_PRODUCT_COHORT_SQL = _ACTIVITY_SQL.format(type_filter="AND operation_type = 122") + """
SELECT n.person_id, n.company_count, n.operation_count, c.companies
FROM counts n JOIN clist c USING (person_id)
WHERE n.operation_count >= 3
"""

TOP_CUSTOMERS_SQL = f"""
WITH cohort AS ({MULTI_COMPANY_COHORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY company_count DESC, type_count DESC, operation_count DESC,
                                person_id) AS INTEGER) AS rank, *
FROM cohort
ORDER BY rank LIMIT 500
"""
