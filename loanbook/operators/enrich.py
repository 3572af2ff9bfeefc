"""Lookups that decorate operations and loans: code descriptions, USD conversion, dated
positions and preferred addresses.

Code dimensions and the resolved FX rates are small by construction (codes per company,
one rate per company and currency), so they are broadcast behind a checked size bound; the
position lookup is an as-of aggregation over the snapshots that shuffles once by loan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expressions import MONEY, clean_text, to_money
from loanbook.operators.relations import live_line_loans
from loanbook.sources.portfolio import RATE, PortfolioBook

USD = "2"


# Code dimensions ------------------------------------------------------------------------

def _codes(book: PortfolioBook, domain: str) -> DataFrame:
    return book.codes.filter(F.col("domain") == domain)


def operation_type_dim(book: PortfolioBook) -> DataFrame:
    return book.memo(("operation_type_dim",), lambda: _operation_type_dim(book))


def _operation_type_dim(book: PortfolioBook) -> DataFrame:
    dim = _codes(book, "operation_type").groupBy(F.col("code").alias("_type_code")).agg(
        F.max("description").alias("operation_type_name")
    )
    return dim


def product_dim(book: PortfolioBook) -> DataFrame:
    return book.memo(("product_dim",), lambda: _product_dim(book))


def _product_dim(book: PortfolioBook) -> DataFrame:
    dim = _codes(book, "product").groupBy(
        F.col("company_id").alias("_product_company"),
        F.col("scope_code").alias("_product_scope"),
        F.col("code").alias("_product_code"),
    ).agg(F.max("description").alias("product"))
    return dim


def status_dim(book: PortfolioBook) -> DataFrame:
    return book.memo(("status_dim",), lambda: _status_dim(book))


def _status_dim(book: PortfolioBook) -> DataFrame:
    dim = _codes(book, "status").groupBy(F.col("code").alias("_status_code")).agg(
        F.max("abbreviation").alias("status_abbreviation"), F.max("description").alias("status_name")
    )
    return dim


def currency_dim(book: PortfolioBook) -> DataFrame:
    return book.memo(("currency_dim",), lambda: _currency_dim(book))


def _currency_dim(book: PortfolioBook) -> DataFrame:
    dim = _codes(book, "currency").groupBy(F.col("code").alias("_currency_code")).agg(
        F.max("abbreviation").alias("currency_abbreviation"), F.max("description").alias("currency_name")
    )
    return dim


def instrument_dim(book: PortfolioBook) -> DataFrame:
    return book.memo(("instrument_dim",), lambda: _instrument_dim(book))


def _instrument_dim(book: PortfolioBook) -> DataFrame:
    dim = _codes(book, "instrument").groupBy(
        F.col("company_id").alias("_instrument_company"), F.col("code").alias("_instrument_code")
    ).agg(F.max("description").alias("instrument"))
    return dim


def attach_operation_type(df: DataFrame, book: PortfolioBook, type_col: str = "operation_type") -> DataFrame:
    dim = operation_type_dim(book)
    return df.join(dim, F.col(type_col).cast(T.StringType()) == F.col("_type_code"), "left").drop("_type_code")


def attach_product(df: DataFrame, book: PortfolioBook, scope: Column, code: Column,
                   company_col: str = "company_id") -> DataFrame:
    dim = product_dim(book)
    cond = (
        (F.col(company_col) == F.col("_product_company"))
        & (scope == F.col("_product_scope"))
        & (code.cast(T.StringType()) == F.col("_product_code"))
    )
    return df.join(dim, cond, "left").drop("_product_company", "_product_scope", "_product_code")


def attach_status(df: DataFrame, book: PortfolioBook, status_col: str = "status") -> DataFrame:
    return df.join(status_dim(book), F.col(status_col) == F.col("_status_code"), "left").drop("_status_code")


def attach_currency(df: DataFrame, book: PortfolioBook, currency_col: str = "currency_code") -> DataFrame:
    return df.join(currency_dim(book), F.col(currency_col) == F.col("_currency_code"), "left").drop(
        "_currency_code"
    )


def attach_instrument(df: DataFrame, book: PortfolioBook, credit_type_col: str = "credit_type",
                      company_col: str = "company_id") -> DataFrame:
    cond = (F.col(company_col) == F.col("_instrument_company")) & (
        F.col(credit_type_col).cast(T.StringType()) == F.col("_instrument_code")
    )
    return df.join(instrument_dim(book), cond, "left").drop("_instrument_company", "_instrument_code")


def first_error(*checks: tuple[Column, str]) -> Column:
    """The label of the first failing check, in the order given; NULL when all pass."""
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr.otherwise(F.lit(None).cast(T.StringType()))


def decode_operations(df: DataFrame, book: PortfolioBook) -> DataFrame:
    """Attach type, product, status, currency and instrument descriptions of operations rows.

    Adds operation_type_name, product, status_abbreviation, currency_abbreviation,
    currency_name, instrument and `decode_error`, the first failed lookup in that order.
    """
    out = attach_operation_type(df, book)
    out = attach_product(out, book, F.col("operation_type"), F.col("product_code"))
    out = attach_status(out, book)
    out = attach_currency(out, book)
    out = attach_instrument(out, book)
    return out.withColumn(
        "decode_error",
        first_error(
            (F.col("operation_type_name").isNull(), "UNKNOWN_TYPE"),
            (F.col("product").isNull(), "UNKNOWN_PRODUCT"),
            (F.col("status_abbreviation").isNull(), "UNKNOWN_STATUS"),
            (F.col("currency_abbreviation").isNull(), "UNKNOWN_CURRENCY"),
            (F.col("instrument").isNull(), "UNKNOWN_INSTRUMENT"),
        ),
    )


def decode_dimensions(book: PortfolioBook) -> DataFrame:
    """Validated descriptions of every operation's codes, with the first failing lookup."""
    return decode_operations(book.operations, book).select(
        "company_id", "operation_id", "operation_type_name", "product",
        F.col("status_abbreviation").alias("status"), F.col("currency_abbreviation").alias("currency"),
        "instrument", F.col("decode_error").alias("error"),
    )


# Currency conversion --------------------------------------------------------------------

def rates_at(book: PortfolioBook, as_of: dt.date, usd: str = USD) -> DataFrame:
    """Per (company, currency), the latest multiplier to USD dated on or before `as_of`.

    One row per company and currency, so the result is a small broadcastable dimension
    whatever the length of the rate history.
    """
    return book.memo(("rates_at", as_of, usd), lambda: _rates_at(book, as_of, usd))


def _rates_at(book: PortfolioBook, as_of: dt.date, usd: str) -> DataFrame:
    latest = (
        book.fx_rates.filter((F.col("to_currency") == usd) & (F.col("rate_date") <= F.lit(as_of)))
        .groupBy(F.col("company_id").alias("_fx_company"), F.col("from_currency").alias("_fx_currency"))
        .agg(F.max_by("rate", "rate_date").alias("_fx_rate"))
    )
    return latest


def with_usd(df: DataFrame, rates: DataFrame, amounts: dict[str, str], *, currency_col: str = "currency_code",
             company_col: str = "company_id", usd: str = USD, rate_col: str | None = None,
             error_col: str = "fx_error") -> DataFrame:
    """Convert money columns to USD with the company's rate; adds `error_col` ('NO_RATE').

    USD amounts pass unchanged; a NULL currency skips conversion; a missing rate gives NULL
    amounts and the error. Each amount is rounded half up to cents on its own.
    """
    cond = (F.col(company_col) == F.col("_fx_company")) & (F.col(currency_col) == F.col("_fx_currency"))
    joined = df.join(rates, cond, "left")
    cur = F.col(currency_col)
    unconverted = cur.isNull() | (cur == usd)
    rate = F.when(cur == usd, F.lit(1).cast(RATE)).when(cur.isNull(), F.lit(None).cast(RATE)).otherwise(
        F.col("_fx_rate")
    )
    cols = {}
    for src, dst in amounts.items():
        cols[dst] = F.when(unconverted, F.col(src).cast(MONEY)).otherwise(to_money(F.col(src) * F.col("_fx_rate")))
    cols[error_col] = F.when(~unconverted & F.col("_fx_rate").isNull(), F.lit("NO_RATE"))
    if rate_col:
        cols[rate_col] = rate
    return joined.withColumns(cols).drop("_fx_company", "_fx_currency", "_fx_rate")


def convert_to_usd(book: PortfolioBook, as_of: dt.date, usd: str = USD) -> DataFrame:
    """Every operation's amount in USD at the report date."""
    out = with_usd(
        book.operations, rates_at(book, as_of, usd), {"amount": "amount_usd"}, usd=usd, rate_col="rate",
        error_col="error",
    )
    return out.select("company_id", "operation_id", "currency_code", "amount", "rate", "amount_usd", "error")


def line_balances_usd(book: PortfolioBook, as_of: dt.date, usd: str = USD) -> DataFrame:
    """Current and available balance of every live credit line, in USD. Never clamped."""
    out = with_usd(
        live_line_loans(book), rates_at(book, as_of, usd),
        {"balance_current": "current_usd", "balance_available": "available_usd"}, usd=usd, error_col="error",
    )
    return out.select("company_id", "loan_id", "current_usd", "available_usd", "error")


# Dated positions ------------------------------------------------------------------------

def latest_snapshots(book: PortfolioBook, as_of: dt.date) -> DataFrame:
    """Per loan, the month-end image with the greatest date not after `as_of`.

    An as-of join written as one aggregation: `max_by` keeps partial aggregation map-side,
    so a loan with many images never gathers them in one task.
    """
    snap = book.loan_snapshots.filter(F.col("snapshot_date") <= F.lit(as_of))
    image = F.struct("snapshot_date", "account_no", "days_overdue", "direct_balance", "contingent_balance")
    return snap.groupBy("loan_id").agg(F.max_by(image, "snapshot_date").alias("p")).select(
        "loan_id",
        F.col("p.snapshot_date").alias("position_date"),
        F.col("p.account_no").alias("account_no"),
        F.col("p.days_overdue").alias("days_overdue"),
        F.col("p.direct_balance").alias("direct_balance"),
        F.col("p.contingent_balance").alias("contingent_balance"),
    )


def operation_position(book: PortfolioBook, as_of: dt.date) -> DataFrame:
    """Each loan's position on the report date; NULLs when it has no image by then."""
    return book.loans.select("company_id", "loan_id", "operation_id").join(
        latest_snapshots(book, as_of), "loan_id", "left"
    ).select(
        "company_id", "loan_id", "operation_id", "position_date", "account_no", "days_overdue",
        "direct_balance", "contingent_balance",
    )


def position_usd(book: PortfolioBook, as_of: dt.date, usd: str = USD) -> DataFrame:
    """Each loan's dated position balances converted to USD at the report date.

    The currency is that of the loan's operation, as in the credit history. A loan without a
    position has neither amounts nor an error.
    """
    operations = book.operations.select("company_id", "operation_id", "currency_code", F.lit(True).alias("_known"))
    positions = operation_position(book, as_of).join(operations, ["company_id", "operation_id"], "left")
    balances = {"direct_balance": "direct_usd", "contingent_balance": "contingent_usd"}
    out = with_usd(positions, rates_at(book, as_of, usd), balances, usd=usd)
    known = F.col("_known").isNotNull()
    error = F.when(F.col("position_date").isNotNull(), F.when(known, F.col("fx_error")).otherwise("NO_OPERATION"))
    return out.select(
        "company_id", "loan_id", "operation_id", "position_date", "days_overdue",
        *(F.when(known, F.col(name)).alias(name) for name in balances.values()),
        error.alias("error"),
    )


# Addresses ------------------------------------------------------------------------------

NO_ADDRESS_TEXT = "NO REGISTRADA"


def preferred_address(book: PortfolioBook) -> DataFrame:
    """One cleaned preferred address per person, chosen within the row's own address list.

    Priority: default home, other default, non-default home, the rest; then the smallest
    detail, NULL last. No shuffle: the choice is an array minimum per person row.
    """
    def ranked(a: Column) -> Column:
        is_default = a["is_default"] == "S"
        is_home = a["kind"] == "C"
        priority = (
            F.when(is_default & is_home, 1).when(is_default, 2).when(is_home, 3).otherwise(4)
        )
        return F.struct(
            priority.alias("priority"), a["detail"].isNull().alias("no_detail"), a["detail"].alias("detail")
        )

    present = F.filter(F.col("addresses"), lambda a: a.isNotNull())
    best = F.array_min(F.transform(present, ranked))
    address = F.when(F.size(present) == 0, F.lit(None).cast(T.StringType())).when(
        best["detail"].isNull(), F.lit(NO_ADDRESS_TEXT)
    ).otherwise(clean_text(best["detail"]))
    return book.persons.select("person_id", address.alias("address"))


CODE_DIMS_SQL = """
  tn AS (SELECT code, max(description) AS d FROM codes WHERE domain = 'operation_type' GROUP BY code),
  pr AS (SELECT company_id, scope_code, code, max(description) AS d FROM codes WHERE domain = 'product' GROUP BY ALL),
  st AS (SELECT code, max(abbreviation) AS a FROM codes WHERE domain = 'status' GROUP BY code),
  cu AS (SELECT code, max(abbreviation) AS a, max(description) AS d FROM codes WHERE domain = 'currency' GROUP BY code),
  ins AS (SELECT company_id, code, max(description) AS d FROM codes WHERE domain = 'instrument' GROUP BY ALL)
"""

DECODE_DIMENSIONS_SQL = f"""
WITH {CODE_DIMS_SQL}
SELECT o.company_id, o.operation_id, tn.d AS operation_type_name, pr.d AS product, st.a AS status,
       cu.a AS currency, ins.d AS instrument,
       CASE WHEN tn.d IS NULL THEN 'UNKNOWN_TYPE' WHEN pr.d IS NULL THEN 'UNKNOWN_PRODUCT'
            WHEN st.a IS NULL THEN 'UNKNOWN_STATUS' WHEN cu.a IS NULL THEN 'UNKNOWN_CURRENCY'
            WHEN ins.d IS NULL THEN 'UNKNOWN_INSTRUMENT' END AS error
FROM operations o
LEFT JOIN tn ON tn.code = CAST(o.operation_type AS VARCHAR)
LEFT JOIN pr ON pr.company_id = o.company_id AND pr.scope_code = o.operation_type
            AND pr.code = CAST(o.product_code AS VARCHAR)
LEFT JOIN st ON st.code = o.status
LEFT JOIN cu ON cu.code = o.currency_code
LEFT JOIN ins ON ins.company_id = o.company_id AND ins.code = CAST(o.credit_type AS VARCHAR)
"""

RATES_AT_SQL = """
  fx AS (SELECT company_id, from_currency, arg_max(rate, rate_date) AS rate FROM fx_rates
         WHERE to_currency = '2' AND rate_date <= DATE '2026-03-31' GROUP BY ALL)
"""

CONVERT_TO_USD_SQL = f"""
WITH {RATES_AT_SQL}
SELECT o.company_id, o.operation_id, o.currency_code, o.amount,
       CASE WHEN o.currency_code = '2' THEN CAST(1 AS DECIMAL(12,6))
            WHEN o.currency_code IS NULL THEN NULL ELSE fx.rate END AS rate,
       CASE WHEN o.currency_code = '2' OR o.currency_code IS NULL THEN o.amount
            ELSE CAST(round(o.amount * fx.rate, 2) AS DECIMAL(16,2)) END AS amount_usd,
       CASE WHEN o.currency_code <> '2' AND fx.rate IS NULL THEN 'NO_RATE' END AS error
FROM operations o LEFT JOIN fx ON fx.company_id = o.company_id AND fx.from_currency = o.currency_code
"""

LINE_BALANCES_USD_SQL = f"""
WITH {RATES_AT_SQL}
SELECT l.company_id, l.loan_id,
       CASE WHEN l.currency_code = '2' OR l.currency_code IS NULL THEN l.balance_current
            ELSE CAST(round(l.balance_current * fx.rate, 2) AS DECIMAL(16,2)) END AS current_usd,
       CASE WHEN l.currency_code = '2' OR l.currency_code IS NULL THEN l.balance_available
            ELSE CAST(round(l.balance_available * fx.rate, 2) AS DECIMAL(16,2)) END AS available_usd,
       CASE WHEN l.currency_code <> '2' AND fx.rate IS NULL THEN 'NO_RATE' END AS error
FROM loans l LEFT JOIN fx ON fx.company_id = l.company_id AND fx.from_currency = l.currency_code
WHERE l.line_flag = 'S' AND l.status = 'P'
"""

POSITION_SQL = """
  pos AS (SELECT loan_id,
                 arg_max(struct_pack(snapshot_date, account_no, days_overdue, direct_balance, contingent_balance),
                         snapshot_date) AS p
          FROM loan_snapshots WHERE snapshot_date <= DATE '2026-03-31' GROUP BY loan_id)
"""

OPERATION_POSITION_SQL = f"""
WITH {POSITION_SQL}
SELECT l.company_id, l.loan_id, l.operation_id, p.snapshot_date AS position_date, p.account_no,
       p.days_overdue, p.direct_balance, p.contingent_balance
FROM loans l LEFT JOIN pos ON pos.loan_id = l.loan_id
"""

POSITION_USD_SQL = f"""
WITH {POSITION_SQL}, {RATES_AT_SQL}
SELECT l.company_id, l.loan_id, l.operation_id, p.snapshot_date AS position_date, p.days_overdue,
       CASE WHEN o.operation_id IS NULL THEN NULL WHEN o.currency_code = '2' OR o.currency_code IS NULL THEN p.direct_balance
            ELSE CAST(round(p.direct_balance * fx.rate, 2) AS DECIMAL(16,2)) END AS direct_usd,
       CASE WHEN o.operation_id IS NULL THEN NULL WHEN o.currency_code = '2' OR o.currency_code IS NULL THEN p.contingent_balance
            ELSE CAST(round(p.contingent_balance * fx.rate, 2) AS DECIMAL(16,2)) END AS contingent_usd,
       CASE WHEN p.snapshot_date IS NULL THEN NULL WHEN o.operation_id IS NULL THEN 'NO_OPERATION'
            WHEN o.currency_code <> '2' AND fx.rate IS NULL THEN 'NO_RATE' END AS error
FROM loans l LEFT JOIN pos ON pos.loan_id = l.loan_id
LEFT JOIN operations o ON o.company_id = l.company_id AND o.operation_id = l.operation_id
LEFT JOIN fx ON fx.company_id = o.company_id AND fx.from_currency = o.currency_code
"""

PREFERRED_ADDRESS_SQL = """
WITH a AS (
  SELECT person_id, unnest(addresses) AS a FROM persons
), r AS (
  SELECT person_id, a.detail AS detail,
         row_number() OVER (PARTITION BY person_id ORDER BY
           CASE WHEN a.is_default = 'S' AND a.kind = 'C' THEN 1 WHEN a.is_default = 'S' THEN 2
                WHEN a.kind = 'C' THEN 3 ELSE 4 END, a.detail ASC NULLS LAST) AS rn
  FROM a WHERE a IS NOT NULL
)
SELECT p.person_id,
       CASE WHEN r.person_id IS NULL THEN NULL WHEN r.detail IS NULL THEN 'NO REGISTRADA'
            ELSE trim(regexp_replace(r.detail, '[\\x00-\\x1f\\x7f-\\x9f]', ' ', 'g')) END AS address
FROM persons p LEFT JOIN r ON r.person_id = p.person_id AND r.rn = 1
"""
