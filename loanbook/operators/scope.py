"""Parameters, status classes and the company group.

The parameter store and the company list are small code dimensions. They are resolved once
into driver-side values (a frozen settings row, the group list) so that the large tables see
them as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expressions import ACTIVE_STATUSES, LIVE_LINE_STATUSES, exact_in, is_open
from loanbook.sources.portfolio import PortfolioBook

# Parameter names of the general parameter store, by the setting each feeds.
PARAMETER_NAMES = {
    "usd_currency": "COD_MONEDA_DOLAR",
    "line_type": "COD_OPER_LINEAS_CR",
    "loan_type": "COD_OPER_CARTERA",
    "trade_type": "COD_OPER_COMEX",
    "overdraft_type": "COD_OPER_SOBREGIRO",
    "card_type": "COD_OPER_TARJETA",
    "factoring_type": "COD_OPER_FACTORAJE",
    "group_list": "ANTECEDENTES_CRED",
}
_INTEGER_SETTINGS = ("line_type", "loan_type", "trade_type", "overdraft_type", "card_type", "factoring_type")
GROUP_LIST_PARAMETER = PARAMETER_NAMES["group_list"]


@dataclass(frozen=True)
class Settings:
    usd_currency: str
    line_type: int
    loan_type: int
    trade_type: int
    overdraft_type: int
    card_type: int
    factoring_type: int
    group_list: str

    @property
    def provisioned_types(self) -> tuple[int, ...]:
        return (self.loan_type, self.trade_type, self.overdraft_type, self.card_type, self.factoring_type)


def resolve_parameters(book: PortfolioBook) -> DataFrame:
    """One settings row from the parameter rows of `codes`.

    A missing name, a value that does not parse, or two different values for one name raise
    when the row is computed, so no partial settings row can ever be produced.
    """
    params = book.codes.filter(F.col("domain") == "parameter").select("code", "description")
    aggs = []
    for setting, name in PARAMETER_NAMES.items():
        value = F.when(F.col("code") == name, F.col("description"))
        aggs += [F.count_distinct(value).alias(f"n_{setting}"), F.max(value).alias(f"v_{setting}")]
    row = params.groupBy().agg(*aggs)
    out, sound = [], F.lit(True)
    for setting, name in PARAMETER_NAMES.items():
        n, v = F.col(f"n_{setting}"), F.col(f"v_{setting}")
        check = F.when(n == 0, F.raise_error(F.lit(f"missing parameter {name}"))).when(
            n > 1, F.raise_error(F.lit(f"conflicting values for parameter {name}"))
        )
        value = v
        if setting in _INTEGER_SETTINGS:
            value = F.trim(v).try_cast(T.IntegerType())
            check = check.when(
                value.isNull(), F.raise_error(F.concat(F.lit(f"parameter {name} is not an integer: "), v))
            )
        elif setting == "usd_currency":
            value = F.trim(v)
        sound = sound & check.otherwise(F.lit(True))
        out.append(value.alias(setting))
    # In a filter, the checks run whatever columns are asked for.
    return row.where(sound).select(*out)


def settings(book: PortfolioBook) -> Settings:
    """The resolved settings as driver-side values (one row)."""
    return book.memo(("settings",), lambda: Settings(**resolve_parameters(book).first().asDict()))


def group_list(book: PortfolioBook) -> str | None:
    """The group parameter list, or None when it is absent."""
    return book.memo(("group_list",), lambda: _group_list(book))


def _group_list(book: PortfolioBook) -> str | None:
    rows = (
        book.codes.filter((F.col("domain") == "parameter") & (F.col("code") == GROUP_LIST_PARAMETER))
        .select("description").distinct().limit(2).collect()
    )
    if len(rows) > 1:
        raise ValueError(f"conflicting values for parameter {GROUP_LIST_PARAMETER}")
    return rows[0][0] if rows else None


def in_group(company: Column, group: str | None) -> Column:
    """The company code, wrapped in pipes, occurs in the group list. NULL list or code: false."""
    if group is None:
        return F.lit(False)
    return F.coalesce(F.lit(group).contains(F.concat(F.lit("|"), company, F.lit("|"))), F.lit(False))


def companies(book: PortfolioBook) -> DataFrame:
    return book.codes.filter(F.col("domain") == "company").select(
        F.col("code").alias("company_id"), F.col("description").alias("title")
    )


def company_in_group(book: PortfolioBook) -> DataFrame:
    group = group_list(book)
    return companies(book).select("company_id", in_group(F.col("company_id"), group).alias("in_group"))


def report_scope(book: PortfolioBook) -> DataFrame:
    """Companies each company's report covers: the whole group for a member, else itself."""
    flagged = company_in_group(book)
    # One constant key pairs the members with each other.
    members = flagged.where("in_group").select("in_group", F.col("company_id").alias("reported_company_id"))
    return flagged.join(members, "in_group", "left").select(
        "company_id",
        F.coalesce("reported_company_id", "company_id").alias("reported_company_id"),
        F.when(F.col("in_group"), F.lit("GROUP")).otherwise(F.lit("SINGLE")).alias("mode"),
    )


def first_member(book: PortfolioBook) -> str:
    """The group's first member company by code."""
    row = company_in_group(book).where("in_group").agg(F.min("company_id")).first()
    if row[0] is None:
        raise ValueError("the company group has no members")
    return row[0]


def group_companies(book: PortfolioBook) -> DataFrame:
    """Member companies and titles, positioned by the code read as a number.

    The window has no partition key on purpose: it orders the company dimension, whose size
    is bounded, never a fact table.
    """
    group = group_list(book)
    members = companies(book).filter(in_group(F.col("company_id"), group))
    w = Window.orderBy(F.col("company_id").try_cast(T.LongType()).asc_nulls_last(), F.col("company_id"))
    return members.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("position"), "company_id", "title"
    )


def open_operations(book: PortfolioBook) -> DataFrame:
    """Operations the cohorts count: status not NULL and not a closing or rejecting code."""
    return book.operations.filter(is_open("status")).select(
        "company_id", "operation_id", "status", "operation_type"
    )


def active_operations(book: PortfolioBook) -> DataFrame:
    return book.operations.filter(exact_in("status", ACTIVE_STATUSES)).select(
        "company_id", "operation_id", "status", "operation_type"
    )


def live_lines(book: PortfolioBook) -> DataFrame:
    """Loans flagged exactly 'S' as lines and in the live-line status class."""
    return book.loans.filter(
        (F.col("line_flag") == "S") & exact_in("status", LIVE_LINE_STATUSES)
    ).select("company_id", "loan_id", "operation_id")


COMPANY_IN_GROUP_SQL = """
SELECT c.code AS company_id,
       coalesce(contains(p.list, '|' || c.code || '|'), false) AS in_group
FROM (SELECT * FROM codes WHERE domain = 'company') c
LEFT JOIN (SELECT max(description) AS list FROM codes
           WHERE domain = 'parameter' AND code = 'ANTECEDENTES_CRED') p ON true
"""

REPORT_SCOPE_SQL = f"""
WITH g AS ({COMPANY_IN_GROUP_SQL})
SELECT a.company_id, b.company_id AS reported_company_id, 'GROUP' AS mode
FROM g a JOIN g b ON a.in_group AND b.in_group
UNION ALL
SELECT company_id, company_id, 'SINGLE' FROM g WHERE NOT in_group
"""

GROUP_COMPANIES_SQL = f"""
WITH g AS ({COMPANY_IN_GROUP_SQL})
SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(c.code AS BIGINT), c.code) AS INTEGER) AS position,
       c.code AS company_id, c.description AS title
FROM codes c JOIN g ON g.company_id = c.code
WHERE c.domain = 'company' AND g.in_group
"""

OPEN_OPERATIONS_SQL = """
SELECT company_id, operation_id, status, operation_type FROM operations
WHERE status IS NOT NULL AND status NOT IN ('C','B','X','N','M','O','R')
"""

ACTIVE_OPERATIONS_SQL = """
SELECT company_id, operation_id, status, operation_type FROM operations
WHERE status IN ('D','E','V','J','G','I','L','T')
"""

LIVE_LINES_SQL = """
SELECT company_id, loan_id, operation_id FROM loans WHERE line_flag = 'S' AND status = 'P'
"""

RESOLVE_PARAMETERS_SQL = """
SELECT max(CASE WHEN code = 'COD_MONEDA_DOLAR' THEN trim(description) END) AS usd_currency,
       max(CASE WHEN code = 'COD_OPER_LINEAS_CR' THEN CAST(trim(description) AS INTEGER) END) AS line_type,
       max(CASE WHEN code = 'COD_OPER_CARTERA' THEN CAST(trim(description) AS INTEGER) END) AS loan_type,
       max(CASE WHEN code = 'COD_OPER_COMEX' THEN CAST(trim(description) AS INTEGER) END) AS trade_type,
       max(CASE WHEN code = 'COD_OPER_SOBREGIRO' THEN CAST(trim(description) AS INTEGER) END) AS overdraft_type,
       max(CASE WHEN code = 'COD_OPER_TARJETA' THEN CAST(trim(description) AS INTEGER) END) AS card_type,
       max(CASE WHEN code = 'COD_OPER_FACTORAJE' THEN CAST(trim(description) AS INTEGER) END) AS factoring_type,
       max(CASE WHEN code = 'ANTECEDENTES_CRED' THEN description END) AS group_list
FROM codes WHERE domain = 'parameter'
"""
