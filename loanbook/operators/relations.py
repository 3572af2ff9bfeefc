"""Relations between customers, operations, lines and guarantees.

A customer is an output column: "the operations of one customer" is not a per-customer query
but a join of the operations to the distinct debtor keys of every customer at once. A single
customer is then just a filter on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.expressions import (
    ACTIVE_STATUSES,
    GUARANTEE_STATUSES,
    LIVE_LINE_STATUSES,
    exact_in,
)
from loanbook.operators.ordering import position_by_day_and_id
from loanbook.sources.portfolio import PortfolioBook

OP_KEY = ["company_id", "operation_id"]
#: Keys that the operations of one holder are spread over when names are looked up.
SPREAD = 8
NAME_LENGTH = 60


def debtor_keys(book: PortfolioBook) -> DataFrame:
    """Distinct (company_id, operation_id, person_id) of debtor rows, holders and co-debtors."""
    return (
        book.parties.filter(F.col("role") == "D")
        .select("company_id", "operation_id", "person_id")
        .distinct()
    )


def customer_operations(book: PortfolioBook) -> DataFrame:
    """Each operation once per customer who is a debtor on it."""
    ops = book.operations.select(*OP_KEY)
    return debtor_keys(book).join(ops, OP_KEY, "left_semi")


def guaranteed_operations(book: PortfolioBook) -> DataFrame:
    """Secured guarantee rows (unsecured flag exactly 'N') on active or pending operations.

    Repeated guarantee rows are kept: each one is a guarantee entry of its own.
    """
    guarantees = book.parties.filter((F.col("role") == "G") & (F.col("unsecured_flag") == "N"))
    ops = book.operations.filter(exact_in("status", GUARANTEE_STATUSES)).select(*OP_KEY)
    return guarantees.join(ops, OP_KEY, "left_semi").select("company_id", "operation_id", "person_id")


def primary_holder(book: PortfolioBook) -> DataFrame:
    """The primary holder of every operation and the holder's name cut to 60 characters.

    Holder rows are counted per operation before any join, so an operation with many party
    rows collapses to one row first. Two or more holder rows, even identical, are an error.
    """
    holders = (
        book.parties.filter((F.col("role") == "D") & (F.col("holder_flag") == "S"))
        .groupBy(*OP_KEY)
        .agg(F.count(F.lit(1)).alias("holder_rows"), F.max("person_id").alias("only_holder"))
    )
    ops = book.operations.select(*OP_KEY).join(holders, OP_KEY, "left")
    single = F.col("holder_rows") == 1
    resolved = ops.select(
        *OP_KEY,
        F.when(single, F.col("only_holder")).alias("holder_id"),
        F.when(F.col("holder_rows") >= 2, F.lit("MULTIPLE_HOLDERS")).alias("error"),
    )
    return with_person_name(resolved, book, "holder_id", "name").select(
        *OP_KEY, "holder_id", F.substring("name", 1, NAME_LENGTH).alias("holder_name"), "error"
    )


def with_person_name(rows: DataFrame, book: PortfolioBook, person_col: str, name_col: str) -> DataFrame:
    """Adds the name of the person in `person_col`; NULL without a person or a name.

    Rows carry an `operation_id`, by which those of one person are spread over SPREAD keys, so a
    person with a large share of the operations isn't looked up in one task. Rows without a person
    get keys of their own, which match nobody. The persons are merged, never broadcast: no task
    holds all of them.
    """
    persons = book.persons.select(
        F.col("person_id").alias("_person"), F.col("name").alias(name_col),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"),
    )
    key = F.coalesce(person_col, F.concat_ws("/", F.lit("none"), *OP_KEY))
    part = F.pmod("operation_id", F.lit(SPREAD)).cast("int")
    return rows.withColumns({"_person": key, "_part": part}).join(
        persons.hint("merge"), ["_person", "_part"], "left"
    ).drop("_person", "_part")


def guaranteed_debtors(book: PortfolioBook) -> DataFrame:
    """Each secured guarantee with the guaranteed operation's primary holder and name."""
    return (
        guaranteed_operations(book)
        .withColumnRenamed("person_id", "guarantor_id")
        .join(primary_holder(book), OP_KEY, "left")
        .select(
            "guarantor_id", *OP_KEY, "holder_id", F.col("holder_name").alias("debtor_name"), "error"
        )
    )


def live_line_loans(book: PortfolioBook) -> DataFrame:
    return book.loans.filter(
        (F.col("line_flag") == "S") & exact_in("status", LIVE_LINE_STATUSES)
    )


def line_drawings(book: PortfolioBook) -> DataFrame:
    """Active drawings under each live line, found through the line's operation alone."""
    lines = live_line_loans(book).select("company_id", F.col("operation_id").alias("line_operation_id")).distinct()
    drawings = book.operations.filter(
        exact_in("status", ACTIVE_STATUSES) & F.col("parent_operation_id").isNotNull()
    ).select(
        "company_id",
        F.col("parent_operation_id").alias("line_operation_id"),
        F.col("operation_id").alias("drawing_operation_id"),
    )
    return drawings.join(lines, ["company_id", "line_operation_id"], "left_semi")


def line_customers(book: PortfolioBook) -> DataFrame:
    """Distinct (customer_id, company_id, line_operation_id) of debtors on live lines."""
    lines = live_line_loans(book).select(*OP_KEY).distinct()
    return (
        debtor_keys(book).join(lines, OP_KEY, "left_semi")
        .select(F.col("person_id").alias("customer_id"), "company_id",
                F.col("operation_id").alias("line_operation_id"))
    )


def customer_line_drawings(book: PortfolioBook) -> DataFrame:
    """A line's active drawings for every customer of the line, party to them or not."""
    return line_customers(book).join(line_drawings(book), ["company_id", "line_operation_id"], "inner").select(
        "customer_id", "company_id", "line_operation_id", "drawing_operation_id"
    )


def customer_standalone_operations(book: PortfolioBook) -> DataFrame:
    """Each customer's active operations not drawn under a line (flag exactly 'N')."""
    ops = book.operations.filter(
        exact_in("status", ACTIVE_STATUSES) & (F.col("under_line_flag") == "N")
    ).select(*OP_KEY, "operation_type")
    return debtor_keys(book).join(ops, OP_KEY, "inner").select(
        F.col("person_id").alias("customer_id"), *OP_KEY, "operation_type"
    )


def latest_amendment(book: PortfolioBook, line_type: int = 9) -> DataFrame:
    """Per line, the last-approved amendment; an undated one ranks above every date.

    One aggregation: `max_by` over the key (approval missing, approval date, id), which
    orders a NULL date last-approved and breaks ties on the highest id.
    """
    amendments = book.operations.filter(
        (F.col("amendment_flag") == "S")
        & (F.col("operation_type") == line_type)
        & (F.col("status") == "M")
        & F.col("amended_operation_id").isNotNull()
    )
    order = F.struct(F.col("approved_on").isNull(), F.col("approved_on"), F.col("operation_id"))
    return amendments.groupBy("company_id", F.col("amended_operation_id").alias("line_operation_id")).agg(
        F.max_by("operation_id", order).alias("amendment_id")
    )


def chronological_operations(book: PortfolioBook) -> DataFrame:
    """Position of each drawing within its line by start date, NULL dates last, then id.

    A line may hold a large share of all drawings, so the position is not one window per line:
    the line is sliced by start day and id block and the slices are ranked in parallel.
    """
    drawings = book.operations.filter(
        F.col("parent_operation_id").isNotNull() & F.col("operation_id").isNotNull()
    ).select(
        "company_id",
        F.col("parent_operation_id").alias("line_operation_id"),
        F.col("operation_id").alias("drawing_operation_id"),
        "start_date",
    )
    return position_by_day_and_id(
        drawings, ["company_id", "line_operation_id"], "start_date", "drawing_operation_id"
    ).drop("start_date")


def chronological_standalone_operations(book: PortfolioBook) -> DataFrame:
    """Position of each standalone operation within its customer and company.

    The order is that of the operations' own start dates, NULL dates last, then ids; the date on
    which the loan was opened may differ.
    """
    started = book.operations.select(*OP_KEY, "start_date")
    standalone = customer_standalone_operations(book).select("customer_id", *OP_KEY).join(started, OP_KEY)
    return position_by_day_and_id(standalone, ["customer_id", "company_id"], "start_date", "operation_id").drop("start_date")


CUSTOMER_OPERATIONS_SQL = """
SELECT DISTINCT p.company_id, p.operation_id, p.person_id
FROM parties p JOIN operations o ON o.company_id = p.company_id AND o.operation_id = p.operation_id
WHERE p.role = 'D'
"""

GUARANTEED_OPERATIONS_SQL = """
SELECT p.company_id, p.operation_id, p.person_id
FROM parties p JOIN operations o ON o.company_id = p.company_id AND o.operation_id = p.operation_id
WHERE p.role = 'G' AND p.unsecured_flag = 'N' AND o.status IN ('D','E','V','J','G','I','L','T','P')
"""

PRIMARY_HOLDER_SQL = """
WITH h AS (
  SELECT company_id, operation_id, count(*) AS n, max(person_id) AS pid
  FROM parties WHERE role = 'D' AND holder_flag = 'S' GROUP BY ALL
)
SELECT o.company_id, o.operation_id,
       CASE WHEN h.n = 1 THEN h.pid END AS holder_id,
       CASE WHEN h.n = 1 THEN substr(pe.name, 1, 60) END AS holder_name,
       CASE WHEN h.n >= 2 THEN 'MULTIPLE_HOLDERS' END AS error
FROM operations o
LEFT JOIN h ON h.company_id = o.company_id AND h.operation_id = o.operation_id
LEFT JOIN persons pe ON pe.person_id = h.pid AND h.n = 1
"""

GUARANTEED_DEBTORS_SQL = f"""
WITH g AS ({GUARANTEED_OPERATIONS_SQL}), ph AS ({PRIMARY_HOLDER_SQL})
SELECT g.person_id AS guarantor_id, g.company_id, g.operation_id, ph.holder_id,
       ph.holder_name AS debtor_name, ph.error
FROM g LEFT JOIN ph ON ph.company_id = g.company_id AND ph.operation_id = g.operation_id
"""

LINE_DRAWINGS_SQL = """
SELECT DISTINCT o.company_id, o.parent_operation_id AS line_operation_id, o.operation_id AS drawing_operation_id
FROM operations o JOIN loans l ON l.company_id = o.company_id AND l.operation_id = o.parent_operation_id
WHERE l.line_flag = 'S' AND l.status = 'P' AND o.status IN ('D','E','V','J','G','I','L','T')
"""

CUSTOMER_LINE_DRAWINGS_SQL = f"""
WITH d AS ({LINE_DRAWINGS_SQL})
SELECT DISTINCT p.person_id AS customer_id, d.company_id, d.line_operation_id, d.drawing_operation_id
FROM d JOIN parties p ON p.company_id = d.company_id AND p.operation_id = d.line_operation_id
WHERE p.role = 'D'
"""

CUSTOMER_STANDALONE_OPERATIONS_SQL = """
SELECT DISTINCT p.person_id AS customer_id, o.company_id, o.operation_id, o.operation_type
FROM operations o JOIN parties p ON p.company_id = o.company_id AND p.operation_id = o.operation_id
WHERE p.role = 'D' AND o.status IN ('D','E','V','J','G','I','L','T') AND o.under_line_flag = 'N'
"""

LATEST_AMENDMENT_SQL = """
SELECT company_id, line_operation_id, amendment_id FROM (
  SELECT company_id, amended_operation_id AS line_operation_id, operation_id AS amendment_id,
         row_number() OVER (PARTITION BY company_id, amended_operation_id
                            ORDER BY approved_on DESC NULLS FIRST, operation_id DESC) AS rn
  FROM operations
  WHERE amendment_flag = 'S' AND operation_type = 9 AND status = 'M' AND amended_operation_id IS NOT NULL
) WHERE rn = 1
"""

CHRONOLOGICAL_OPERATIONS_SQL = """
SELECT company_id, parent_operation_id AS line_operation_id, operation_id AS drawing_operation_id,
       CAST(row_number() OVER (PARTITION BY company_id, parent_operation_id
                               ORDER BY start_date ASC NULLS LAST, operation_id) AS INTEGER) AS position
FROM operations WHERE parent_operation_id IS NOT NULL
"""

CHRONOLOGICAL_STANDALONE_OPERATIONS_SQL = f"""
SELECT s.customer_id, s.company_id, s.operation_id,
       CAST(row_number() OVER (PARTITION BY s.customer_id, s.company_id
                               ORDER BY o.start_date ASC NULLS LAST, o.operation_id) AS INTEGER) AS position
FROM ({CUSTOMER_STANDALONE_OPERATIONS_SQL}) s
JOIN operations o ON o.company_id = s.company_id AND o.operation_id = s.operation_id
"""
