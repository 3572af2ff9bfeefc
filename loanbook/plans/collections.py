"""Monthly collections per loan of the officers in given roles.

Plan shape: the receipts ledger is the largest table and is skewed (one card loan takes a
large share of all payments), so it is filtered to the period at the scan and aggregated per
loan *before* it meets the officer portfolio; partial aggregation absorbs the hot loan. The
two snapshot dates are read once and pivoted per loan in one aggregation that also decides
the closing-image membership. Every per-loan aggregate is keyed by (company_id, loan_id), so
the final left joins line up on one partitioning.

Tables that grow with the book are joined by merging (`hint("merge")`). Their compressed files
can look small enough to broadcast, and then every task would hold them whole. Officers, codes
and organisation units stay small and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expressions import (
    REPORTABLE_SNAPSHOT_STATUSES,
    TOTAL,
    exact_in,
)
from loanbook.operators import relations
from loanbook.sources.portfolio import PortfolioBook

LOAN_KEY = ["company_id", "loan_id"]
DEFAULT_ROLES = ("R1", "R2", "R3")
DEFAULT_EMPLOYER = "1"
D16, D17, D18 = T.DecimalType(16, 2), T.DecimalType(17, 2), T.DecimalType(18, 2)


def _as_ts(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast(T.TimestampNTZType())


def period_bounds(opening: dt.date, closing: dt.date, whole_last_day: bool = False) -> tuple[Column, Column, bool]:
    """Receipts run from the day after `opening` at 00:00 to `closing` at 00:00 inclusive.

    With `whole_last_day`, the period instead ends before the day after `closing`.
    """
    start = _as_ts(opening + dt.timedelta(days=1))
    if whole_last_day:
        return start, _as_ts(closing + dt.timedelta(days=1)), False
    return start, _as_ts(closing), True


def _in_period(opening: dt.date, closing: dt.date, whole_last_day: bool) -> Column:
    start, end, inclusive = period_bounds(opening, closing, whole_last_day)
    c = F.col("created_at")
    return (c >= start) & ((c <= end) if inclusive else (c < end))


def closing_snapshot(book: PortfolioBook, closing: dt.date) -> DataFrame:
    """Loans in the closing image with a reportable status that day."""
    return (
        book.loan_snapshots.filter(
            (F.col("snapshot_date") == F.lit(closing)) & exact_in("status", REPORTABLE_SNAPSHOT_STATUSES)
        )
        .groupBy(*LOAN_KEY)
        .agg(F.max("status").alias("status"), F.max("paid_principal").alias("paid_principal"))
    )


def officers(book: PortfolioBook, employer: str = DEFAULT_EMPLOYER, roles=DEFAULT_ROLES) -> DataFrame:
    """Active employees of the employer in the given roles, one row per employee id."""
    emp = (
        book.employees.filter(
            (F.col("company_id") == employer) & (F.col("active_flag") == "S") & F.col("role_id").isin(list(roles))
        )
        .groupBy(F.col("employee_id").alias("officer_id"))
        .agg(F.max("role_id").alias("role_id"))
    )
    return emp


def officer_portfolio(book: PortfolioBook, closing: dt.date, employer: str = DEFAULT_EMPLOYER,
                      roles=DEFAULT_ROLES) -> DataFrame:
    """Loans of any company whose officer (analyst, else executive) is such an employee and
    that are in the closing image. The status shown is the loan's current one."""
    loans = book.loans.select(
        *LOAN_KEY, "operation_id", F.coalesce("analyst_id", "executive_id").alias("officer_id"), "status"
    )
    mine = loans.join(officers(book, employer, roles), "officer_id", "inner")
    closed = closing_snapshot(book, closing).select(*LOAN_KEY).hint("merge")
    return mine.join(closed, LOAN_KEY, "left_semi").select(
        *LOAN_KEY, "operation_id", "officer_id", "role_id", "status"
    )


def portfolio_receipts(book: PortfolioBook, closing: dt.date, employer: str = DEFAULT_EMPLOYER,
                       roles=DEFAULT_ROLES) -> DataFrame:
    """Receipts of the officer-portfolio loans only; both ledgers, all dates, repeats kept."""
    keys = officer_portfolio(book, closing, employer, roles).select(*LOAN_KEY)
    return book.receipts.join(keys, LOAN_KEY, "left_semi").select(
        "receipt_id", *LOAN_KEY, "deferred_ledger", "created_at", "principal", "interest", "penalty"
    )


def _ledger_totals(book: PortfolioBook, deferred: bool, opening: dt.date, closing: dt.date,
                   whole_last_day: bool) -> DataFrame:
    rows = book.receipts.filter((F.col("deferred_ledger") == F.lit(deferred)) & _in_period(opening, closing, whole_last_day))
    return rows.groupBy(*LOAN_KEY).agg(
        F.sum("principal").cast(TOTAL).alias("principal"),
        F.sum("interest").cast(TOTAL).alias("interest"),
        F.sum("penalty").cast(TOTAL).alias("penalties"),
    )


def receipt_totals(book: PortfolioBook, opening: dt.date, closing: dt.date, whole_last_day: bool = False) -> DataFrame:
    """Per loan: principal, interest and penalties on the main ledger in the period."""
    return _ledger_totals(book, False, opening, closing, whole_last_day)


def deferred_receipt_totals(book: PortfolioBook, opening: dt.date, closing: dt.date,
                            whole_last_day: bool = False) -> DataFrame:
    """Per loan: principal, interest and penalties on the deferred ledger in the period."""
    return _ledger_totals(book, True, opening, closing, whole_last_day)


def _at(day: dt.date, value: Column) -> Column:
    return F.max(F.when(F.col("snapshot_date") == F.lit(day), value))


def _two_dates(book: PortfolioBook, opening: dt.date, closing: dt.date) -> DataFrame:
    return book.loan_snapshots.filter(F.col("snapshot_date").isin([opening, closing]))


def deferred_snapshot_pivot(book: PortfolioBook, opening: dt.date, closing: dt.date) -> DataFrame:
    """Deferred principal and its paid part at the opening and closing month-ends."""
    rows = _two_dates(book, opening, closing).filter(
        F.col("deferred_principal").isNotNull() | F.col("deferred_paid").isNotNull()
    )
    return rows.groupBy(*LOAN_KEY).agg(
        _at(opening, F.col("deferred_principal")).alias("deferred_opening"),
        _at(closing, F.col("deferred_principal")).alias("deferred_closing"),
        _at(opening, F.col("deferred_paid")).alias("deferred_paid_opening"),
        _at(closing, F.col("deferred_paid")).alias("deferred_paid_closing"),
    )


def post_deferred_snapshot_pivot(book: PortfolioBook, opening: dt.date, closing: dt.date) -> DataFrame:
    """Post-deferral paid principal and paid interest (two parts, NULL if either is) per date."""
    rows = _two_dates(book, opening, closing).filter(F.col("post_paid_principal").isNotNull())
    interest = F.col("post_paid_accrued_interest") + F.col("post_paid_interest")
    return rows.groupBy(*LOAN_KEY).agg(
        _at(opening, F.col("post_paid_principal")).alias("principal_opening"),
        _at(closing, F.col("post_paid_principal")).alias("principal_closing"),
        _at(opening, interest).cast(D17).alias("interest_opening"),
        _at(closing, interest).cast(D17).alias("interest_closing"),
    )


def period_movements(book: PortfolioBook, opening: dt.date, closing: dt.date) -> DataFrame:
    """Four movements per closing-image loan; missing rows and NULL values count 0.

    The principal movement is closing minus opening of (paid - deferred); the other three
    are opening minus closing. One aggregation over the two dates also marks which loans are
    in the closing image, so the snapshots are shuffled once.
    """
    zero = F.lit(0).cast(D16)

    def z(c: Column) -> Column:
        return F.coalesce(c, zero)

    interest = F.coalesce(F.col("post_paid_accrued_interest") + F.col("post_paid_interest"), zero.cast(D17))
    pivot = _two_dates(book, opening, closing).groupBy(*LOAN_KEY).agg(
        F.max(F.when((F.col("snapshot_date") == F.lit(closing))
                     & exact_in("status", REPORTABLE_SNAPSHOT_STATUSES), F.lit(True))).alias("_in_closing"),
        _at(opening, z(F.col("paid_principal")) - z(F.col("deferred_principal"))).alias("_net_open"),
        _at(closing, z(F.col("paid_principal")) - z(F.col("deferred_principal"))).alias("_net_close"),
        _at(opening, z(F.col("deferred_paid"))).alias("_dp_open"),
        _at(closing, z(F.col("deferred_paid"))).alias("_dp_close"),
        _at(opening, z(F.col("post_paid_principal"))).alias("_pp_open"),
        _at(closing, z(F.col("post_paid_principal"))).alias("_pp_close"),
        _at(opening, interest).alias("_pi_open"),
        _at(closing, interest).alias("_pi_close"),
    )
    zero17 = F.lit(0).cast(D17)
    return pivot.filter(F.col("_in_closing")).select(
        *LOAN_KEY,
        (F.coalesce("_net_close", zero17) - F.coalesce("_net_open", zero17)).cast(D18).alias("principal_movement"),
        (F.coalesce("_dp_open", zero) - F.coalesce("_dp_close", zero)).cast(D17).alias("deferred_paid_movement"),
        (F.coalesce("_pp_open", zero) - F.coalesce("_pp_close", zero)).cast(D17).alias("post_principal_movement"),
        (F.coalesce("_pi_open", zero17) - F.coalesce("_pi_close", zero17)).cast(D18).alias("post_interest_movement"),
    )


RECEIPT_COLUMNS = (
    "principal_paid", "interest_paid", "penalties",
    "deferred_principal_paid", "deferred_interest_paid", "deferred_penalties",
)
MOVEMENT_COLUMNS = ("principal_movement", "deferred_paid_movement", "post_principal_movement", "post_interest_movement")


def period_receipts(book: PortfolioBook, opening: dt.date, closing: dt.date, whole_last_day: bool = False) -> DataFrame:
    """Both ledgers' sums per loan, from one scan and one aggregation of the receipts."""
    main = ~F.col("deferred_ledger")
    deferred = F.col("deferred_ledger")
    rows = book.receipts.filter(_in_period(opening, closing, whole_last_day))
    return rows.groupBy(*LOAN_KEY).agg(
        F.sum(F.when(main, F.col("principal"))).cast(TOTAL).alias("principal_paid"),
        F.sum(F.when(main, F.col("interest"))).cast(TOTAL).alias("interest_paid"),
        F.sum(F.when(main, F.col("penalty"))).cast(TOTAL).alias("penalties"),
        F.sum(F.when(deferred, F.col("principal"))).cast(TOTAL).alias("deferred_principal_paid"),
        F.sum(F.when(deferred, F.col("interest"))).cast(TOTAL).alias("deferred_interest_paid"),
        F.sum(F.when(deferred, F.col("penalty"))).cast(TOTAL).alias("deferred_penalties"),
    )


def loan_collections_of(portfolio: DataFrame, book: PortfolioBook, opening: dt.date, closing: dt.date,
                        whole_last_day: bool = False) -> DataFrame:
    """Receipt sums and movements for the given portfolio rows; zeros where nothing happened."""
    zero_total = F.lit(0).cast(TOTAL)
    out = portfolio.join(
        period_receipts(book, opening, closing, whole_last_day).hint("merge"), LOAN_KEY, "left"
    ).join(period_movements(book, opening, closing).hint("merge"), LOAN_KEY, "left")
    fills = {c: F.coalesce(F.col(c), zero_total) for c in RECEIPT_COLUMNS}
    fills["principal_movement"] = F.coalesce("principal_movement", F.lit(0).cast(D18))
    fills["deferred_paid_movement"] = F.coalesce("deferred_paid_movement", F.lit(0).cast(D17))
    fills["post_principal_movement"] = F.coalesce("post_principal_movement", F.lit(0).cast(D17))
    fills["post_interest_movement"] = F.coalesce("post_interest_movement", F.lit(0).cast(D18))
    return out.withColumns(fills)


def loan_collections(book: PortfolioBook, opening: dt.date, closing: dt.date, employer: str = DEFAULT_EMPLOYER,
                     roles=DEFAULT_ROLES, whole_last_day: bool = False) -> DataFrame:
    """Monthly collections per officer-portfolio loan: six receipt sums, four movements."""
    portfolio = officer_portfolio(book, closing, employer, roles).select(*LOAN_KEY, "role_id")
    return loan_collections_of(portfolio, book, opening, closing, whole_last_day).select(
        *LOAN_KEY, "role_id", *RECEIPT_COLUMNS, *MOVEMENT_COLUMNS
    )


# Descriptive columns ------------------------------------------------------------------------

def organisation(book: PortfolioBook) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Agencies and business units by executing unit, and branches; None for a book without them."""
    units = book.optional("org_units")
    if units is None:
        return None
    kind = lambda name: units.where(F.col("kind") == name)
    return (
        kind("agency").select("company_id", "unit_code", "branch_code", F.col("description").alias("agency")),
        kind("branch").select("company_id", "branch_code", F.col("description").alias("branch")),
        kind("business_unit").select("company_id", "unit_code", F.col("description").alias("business_unit")),
    )


def org_hierarchy(book: PortfolioBook, loans: DataFrame) -> DataFrame:
    """Attach status, company, product, agency, branch and business-unit descriptions.

    `loans` carries company_id, operation_id and the loan's status. The report shows only loans
    that have each of these, so every lookup is an inner join; a unit of two business units shows
    its loans under both. In a book without organisation tables these three are NULL.
    """
    codes = book.codes
    status = (
        codes.filter(F.col("domain") == "status").groupBy(F.col("code").alias("_st"))
        .agg(F.max("abbreviation").alias("status_abbreviation"), F.max("description").alias("status_name")))
    company = (
        codes.filter(F.col("domain") == "company").groupBy(F.col("code").alias("_co"))
        .agg(F.max("description").alias("company")))
    product = (
        codes.filter(F.col("domain") == "product")
        .groupBy(F.col("company_id").alias("_pc"), F.col("scope_code").alias("_ps"), F.col("code").alias("_pk"))
        .agg(F.max("description").alias("product")))
    ops = book.operations.select(
        "company_id", "operation_id", "operation_type", "product_code", "unit_code"
    )
    out = loans.join(ops.hint("merge"), ["company_id", "operation_id"], "inner")
    out = out.join(status, F.col("status") == F.col("_st"), "inner").drop("_st")
    out = out.join(company, F.col("company_id") == F.col("_co"), "inner").drop("_co")
    out = out.join(
        product,
        (F.col("company_id") == F.col("_pc")) & (F.col("operation_type") == F.col("_ps"))
        & (F.col("product_code").cast(T.StringType()) == F.col("_pk")),
        "inner",
    ).drop("_pc", "_ps", "_pk")
    parts = organisation(book)
    if parts is None:
        return out.withColumns({name: F.lit(None).cast(T.StringType()) for name in ("agency", "branch", "business_unit")})
    agencies, branches, business_units = parts
    return (
        out.join(agencies, ["company_id", "unit_code"])
        .join(branches, ["company_id", "branch_code"])
        .join(business_units, ["company_id", "unit_code"])
    )


def collections_organisation(book: PortfolioBook, closing: dt.date, employer: str = DEFAULT_EMPLOYER,
                             roles=DEFAULT_ROLES) -> DataFrame:
    """Organisation and code descriptions of each loan of the collections report."""
    return org_hierarchy(book, officer_portfolio(book, closing, employer, roles)).select(
        "company_id", "loan_id", "operation_id", "status", "status_abbreviation", "status_name", "company",
        "product", "unit_code", "agency", "branch", "business_unit",
    )


def regulatory_class(book: PortfolioBook) -> DataFrame:
    """Each operation's supervisory credit class and its optional label.

    In a book without supervisory tables, the class is the operation's credit type (its
    instrument code) and the label the instrument's description.
    """
    classes, labels = book.optional("operation_classes"), book.optional("class_labels")
    ops = book.operations.select("company_id", "operation_id", "credit_type")
    if classes is None or labels is None:
        classes = ops.withColumn("class_code", F.col("credit_type").cast(T.StringType()))
        labels = book.codes.filter(F.col("domain") == "instrument").select(
            "company_id", F.col("code").alias("class_code"), F.col("description").alias("label")
        )
    labels = labels.groupBy("company_id", "class_code").agg(F.max("label").alias("class_label"))
    classes = classes.select("company_id", "operation_id", "class_code").distinct()
    return (
        ops.select("company_id", "operation_id")
        .join(classes.hint("merge"), ["company_id", "operation_id"], "left")
        .join(labels, ["company_id", "class_code"], "left")
        .select("company_id", "operation_id", "class_code", "class_label")
    )


REPORT_COLUMNS = (
    "role_id", "company", "branch", "agency", "operation_id", "loan_id", "debtor_id", "debtor_name",
    "class_code", "class_label", "status", "product", "business_unit", "officer_name", "role",
    "principal_paid", "interest_paid", "deferred_principal_paid", "deferred_interest_paid", "penalties",
    "deferred_penalties", "principal_movement", "deferred_paid_movement", "post_principal_movement",
    "post_interest_movement",
)


def collections_report(book: PortfolioBook, opening: dt.date, closing: dt.date, employer: str = DEFAULT_EMPLOYER,
                       roles=DEFAULT_ROLES, whole_last_day: bool = False) -> DataFrame:
    """The 25-column monthly collections report per officer-portfolio loan.

    15 descriptive columns (role, organisation, operation, loan, primary debtor, supervisory
    class, status, product, officer), then six receipt sums and four snapshot movements.
    Debtors are the operation's primary-holder rows: a loan with two holder rows appears twice
    and one with none is left out, as in the report's definition.
    """
    portfolio = officer_portfolio(book, closing, employer, roles)
    base = loan_collections_of(portfolio, book, opening, closing, whole_last_day)
    base = org_hierarchy(book, base)
    holders = book.parties.filter((F.col("role") == "D") & (F.col("holder_flag") == "S")).select(
        "company_id", "operation_id", F.col("person_id").alias("debtor_id")
    )
    persons = book.persons.select("person_id", "name")
    # Employees have a register of their own; a book without it may list them as persons.
    staff = book.optional("staff_persons")
    staff = persons.hint("merge") if staff is None else staff.select("person_id", "name")
    role_names = (
        book.codes.filter((F.col("domain") == "role") & (F.col("company_id") == employer))
        .groupBy(F.col("code").alias("role_id")).agg(F.max("description").alias("role")))
    out = base.join(holders.hint("merge"), ["company_id", "operation_id"], "inner")
    out = out.join(regulatory_class(book).hint("merge"), ["company_id", "operation_id"], "left")
    out = relations.with_person_name(out, book, "debtor_id", "debtor_name")
    # Officer names and role titles are resolved on the small officer table first, so the
    # portfolio meets them by a join on a table of officers, not on the whole persons table;
    # an officer handling a large share of the loans then adds no skew.
    officer_names = (
        officers(book, employer, roles)
        .join(staff.withColumnRenamed("person_id", "officer_id").withColumnRenamed("name", "officer_name"),
              "officer_id", "left")
        .join(role_names, "role_id", "left")
        .select("officer_id", "officer_name", "role")
    )
    out = out.join(officer_names, "officer_id", "left")
    return out.select(
        *[F.col("status_abbreviation").alias("status") if c == "status" else F.col(c) for c in REPORT_COLUMNS]
    )


CLOSING_SNAPSHOT_SQL = """
SELECT company_id, loan_id, max(status) AS status, max(paid_principal) AS paid_principal
FROM loan_snapshots WHERE snapshot_date = DATE '2026-03-31'
  AND status IN ('D','E','V','J','G','I','L','T','C')
GROUP BY company_id, loan_id
"""

OFFICER_PORTFOLIO_SQL = f"""
WITH emp AS (SELECT employee_id, max(role_id) AS role_id FROM employees
             WHERE company_id = '1' AND active_flag = 'S' AND role_id IN ('R1','R2','R3') GROUP BY employee_id),
cs AS ({CLOSING_SNAPSHOT_SQL})
SELECT l.company_id, l.loan_id, l.operation_id, coalesce(l.analyst_id, l.executive_id) AS officer_id,
       emp.role_id, l.status
FROM loans l JOIN emp ON emp.employee_id = coalesce(l.analyst_id, l.executive_id)
WHERE EXISTS (SELECT 1 FROM cs WHERE cs.company_id = l.company_id AND cs.loan_id = l.loan_id)
"""

PORTFOLIO_RECEIPTS_SQL = f"""
WITH op AS ({OFFICER_PORTFOLIO_SQL})
SELECT r.receipt_id, r.company_id, r.loan_id, r.deferred_ledger, r.created_at, r.principal, r.interest, r.penalty
FROM receipts r WHERE EXISTS (SELECT 1 FROM op WHERE op.company_id = r.company_id AND op.loan_id = r.loan_id)
"""

_TOTALS_SQL = """
SELECT company_id, loan_id, CAST(sum(principal) AS DECIMAL(26,2)) AS principal,
       CAST(sum(interest) AS DECIMAL(26,2)) AS interest, CAST(sum(penalty) AS DECIMAL(26,2)) AS penalties
FROM receipts
WHERE deferred_ledger = {ledger} AND created_at >= TIMESTAMP '2026-03-01 00:00:00'
  AND created_at <= TIMESTAMP '2026-03-31 00:00:00'
GROUP BY company_id, loan_id
"""
RECEIPT_TOTALS_SQL = _TOTALS_SQL.format(ledger="false")
DEFERRED_RECEIPT_TOTALS_SQL = _TOTALS_SQL.format(ledger="true")

DEFERRED_SNAPSHOT_PIVOT_SQL = """
SELECT company_id, loan_id,
       max(CASE WHEN snapshot_date = DATE '2026-02-28' THEN deferred_principal END) AS deferred_opening,
       max(CASE WHEN snapshot_date = DATE '2026-03-31' THEN deferred_principal END) AS deferred_closing,
       max(CASE WHEN snapshot_date = DATE '2026-02-28' THEN deferred_paid END) AS deferred_paid_opening,
       max(CASE WHEN snapshot_date = DATE '2026-03-31' THEN deferred_paid END) AS deferred_paid_closing
FROM loan_snapshots
WHERE snapshot_date IN (DATE '2026-02-28', DATE '2026-03-31')
  AND (deferred_principal IS NOT NULL OR deferred_paid IS NOT NULL)
GROUP BY company_id, loan_id
"""

POST_DEFERRED_SNAPSHOT_PIVOT_SQL = """
SELECT company_id, loan_id,
       max(CASE WHEN snapshot_date = DATE '2026-02-28' THEN post_paid_principal END) AS principal_opening,
       max(CASE WHEN snapshot_date = DATE '2026-03-31' THEN post_paid_principal END) AS principal_closing,
       max(CASE WHEN snapshot_date = DATE '2026-02-28' THEN post_paid_accrued_interest + post_paid_interest END) AS interest_opening,
       max(CASE WHEN snapshot_date = DATE '2026-03-31' THEN post_paid_accrued_interest + post_paid_interest END) AS interest_closing
FROM loan_snapshots
WHERE snapshot_date IN (DATE '2026-02-28', DATE '2026-03-31') AND post_paid_principal IS NOT NULL
GROUP BY company_id, loan_id
"""

PERIOD_MOVEMENTS_SQL = """
WITH s AS (
  SELECT DISTINCT company_id, loan_id, snapshot_date, paid_principal, deferred_principal, deferred_paid,
         post_paid_principal, post_paid_accrued_interest, post_paid_interest
  FROM loan_snapshots WHERE snapshot_date IN (DATE '2026-02-28', DATE '2026-03-31')
), cs AS (
  SELECT DISTINCT company_id, loan_id FROM loan_snapshots
  WHERE snapshot_date = DATE '2026-03-31' AND status IN ('D','E','V','J','G','I','L','T','C')
), o AS (SELECT * FROM s WHERE snapshot_date = DATE '2026-02-28'),
   c AS (SELECT * FROM s WHERE snapshot_date = DATE '2026-03-31')
SELECT cs.company_id, cs.loan_id,
  CAST((coalesce(c.paid_principal, 0) - coalesce(c.deferred_principal, 0))
     - (coalesce(o.paid_principal, 0) - coalesce(o.deferred_principal, 0)) AS DECIMAL(18,2)) AS principal_movement,
  CAST(coalesce(o.deferred_paid, 0) - coalesce(c.deferred_paid, 0) AS DECIMAL(17,2)) AS deferred_paid_movement,
  CAST(coalesce(o.post_paid_principal, 0) - coalesce(c.post_paid_principal, 0) AS DECIMAL(17,2)) AS post_principal_movement,
  CAST(coalesce(o.post_paid_accrued_interest + o.post_paid_interest, 0)
     - coalesce(c.post_paid_accrued_interest + c.post_paid_interest, 0) AS DECIMAL(18,2)) AS post_interest_movement
FROM cs LEFT JOIN o ON o.company_id = cs.company_id AND o.loan_id = cs.loan_id
LEFT JOIN c ON c.company_id = cs.company_id AND c.loan_id = cs.loan_id
"""

LOAN_COLLECTIONS_SQL = f"""
WITH op AS ({OFFICER_PORTFOLIO_SQL}),
rt AS ({RECEIPT_TOTALS_SQL}), dt AS ({DEFERRED_RECEIPT_TOTALS_SQL}), pm AS ({PERIOD_MOVEMENTS_SQL})
SELECT op.company_id, op.loan_id, op.role_id,
  coalesce(rt.principal, 0) AS principal_paid, coalesce(rt.interest, 0) AS interest_paid,
  coalesce(rt.penalties, 0) AS penalties,
  coalesce(dt.principal, 0) AS deferred_principal_paid, coalesce(dt.interest, 0) AS deferred_interest_paid,
  coalesce(dt.penalties, 0) AS deferred_penalties,
  coalesce(pm.principal_movement, 0) AS principal_movement,
  coalesce(pm.deferred_paid_movement, 0) AS deferred_paid_movement,
  coalesce(pm.post_principal_movement, 0) AS post_principal_movement,
  coalesce(pm.post_interest_movement, 0) AS post_interest_movement
FROM op LEFT JOIN rt ON rt.company_id = op.company_id AND rt.loan_id = op.loan_id
LEFT JOIN dt ON dt.company_id = op.company_id AND dt.loan_id = op.loan_id
LEFT JOIN pm ON pm.company_id = op.company_id AND pm.loan_id = op.loan_id
"""

_REPORT_CODES_SQL = """
  st AS (SELECT code, max(abbreviation) AS a, max(description) AS d FROM codes WHERE domain = 'status' GROUP BY code),
  co AS (SELECT code, max(description) AS d FROM codes WHERE domain = 'company' GROUP BY code),
  pr AS (SELECT company_id, scope_code, code, max(description) AS d FROM codes WHERE domain = 'product' GROUP BY ALL)
"""

# Without organisation tables, agency, branch and business unit are NULL.
_ORGANISATION_JOINS = """
JOIN operations o ON o.company_id = l.company_id AND o.operation_id = l.operation_id
JOIN st ON st.code = l.status
JOIN co ON co.code = l.company_id
JOIN pr ON pr.company_id = l.company_id AND pr.scope_code = o.operation_type
       AND pr.code = CAST(o.product_code AS VARCHAR)
JOIN org_units ag ON ag.kind = 'agency' AND ag.company_id = l.company_id AND ag.unit_code = o.unit_code
JOIN org_units br ON br.kind = 'branch' AND br.company_id = l.company_id AND br.branch_code = ag.branch_code
JOIN org_units bu ON bu.kind = 'business_unit' AND bu.company_id = l.company_id AND bu.unit_code = o.unit_code
"""

ORG_HIERARCHY_SQL = f"""
WITH {_REPORT_CODES_SQL}, l AS ({OFFICER_PORTFOLIO_SQL})
SELECT l.company_id, l.loan_id, l.operation_id, l.status, st.a AS status_abbreviation, st.d AS status_name,
       co.d AS company, pr.d AS product, o.unit_code, ag.description AS agency, br.description AS branch,
       bu.description AS business_unit
FROM l {_ORGANISATION_JOINS}
"""

REGULATORY_CLASS_SQL = """
SELECT o.company_id, o.operation_id, c.class_code, lab.label AS class_label
FROM operations o
LEFT JOIN operation_classes c ON c.company_id = o.company_id AND c.operation_id = o.operation_id
LEFT JOIN class_labels lab ON lab.company_id = c.company_id AND lab.class_code = c.class_code
"""

COLLECTIONS_REPORT_SQL = f"""
WITH l AS ({OFFICER_PORTFOLIO_SQL}),
  rt AS ({RECEIPT_TOTALS_SQL}), dt AS ({DEFERRED_RECEIPT_TOTALS_SQL}), pm AS ({PERIOD_MOVEMENTS_SQL}),
  {_REPORT_CODES_SQL},
  rc AS ({REGULATORY_CLASS_SQL}),
  emp AS (SELECT employee_id, max(role_id) AS role_id FROM employees
          WHERE company_id = '1' AND active_flag = 'S' AND role_id IN ('R1','R2','R3') GROUP BY employee_id),
  rn AS (SELECT code, max(description) AS d FROM codes WHERE domain = 'role' AND company_id = '1' GROUP BY code),
  onm AS (SELECT emp.employee_id AS officer_id, pe.name AS officer_name, rn.d AS role
          FROM emp LEFT JOIN staff_persons pe ON pe.person_id = emp.employee_id LEFT JOIN rn ON rn.code = emp.role_id)
SELECT l.role_id, co.d AS company, br.description AS branch, ag.description AS agency,
       l.operation_id, l.loan_id, h.person_id AS debtor_id, pe.name AS debtor_name, rc.class_code, rc.class_label,
       st.a AS status, pr.d AS product, bu.description AS business_unit, onm.officer_name, onm.role,
       coalesce(rt.principal, 0) AS principal_paid, coalesce(rt.interest, 0) AS interest_paid,
       coalesce(dt.principal, 0) AS deferred_principal_paid, coalesce(dt.interest, 0) AS deferred_interest_paid,
       coalesce(rt.penalties, 0) AS penalties, coalesce(dt.penalties, 0) AS deferred_penalties,
       coalesce(pm.principal_movement, 0) AS principal_movement,
       coalesce(pm.deferred_paid_movement, 0) AS deferred_paid_movement,
       coalesce(pm.post_principal_movement, 0) AS post_principal_movement,
       coalesce(pm.post_interest_movement, 0) AS post_interest_movement
FROM l {_ORGANISATION_JOINS}
LEFT JOIN rt ON rt.company_id = l.company_id AND rt.loan_id = l.loan_id
LEFT JOIN dt ON dt.company_id = l.company_id AND dt.loan_id = l.loan_id
LEFT JOIN pm ON pm.company_id = l.company_id AND pm.loan_id = l.loan_id
JOIN parties h ON h.company_id = l.company_id AND h.operation_id = l.operation_id
              AND h.role = 'D' AND h.holder_flag = 'S'
LEFT JOIN persons pe ON pe.person_id = h.person_id
LEFT JOIN onm ON onm.officer_id = l.officer_id
LEFT JOIN rc ON rc.company_id = l.company_id AND rc.operation_id = l.operation_id
"""
