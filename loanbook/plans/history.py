"""Multi-company credit history: what each customer owes or guarantees, in USD, with the
lateness of their recent payments.

Four sections share one row shape (`HISTORY_SCHEMA`), told apart by `record_type`:

- `LIN`  live credit lines the customer is a debtor on;
- `BL`   active drawings under those lines, found through the line alone;
- `FL`   the customer's active operations not drawn under a line;
- `IND`  operations the customer guarantees, with the debtor's name.

Plan shape: every per-operation and per-loan feature (code lookups, dated position, USD
conversion, next due date, lateness slots) is computed once per operation, and only then
joined to the customer keys; the customer fan-out is the last join. The drawing, standalone
and guarantee sections first union their narrow customer keys and then meet the feature frame
in a single join, so each source table is read once for all three.
Errors are a column: one bad operation marks its own rows, it does not stop every customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expressions import GUARANTEE_STATUSES, exact_in
from loanbook.operators import enrich, relations, schedule
from loanbook.operators.scope import in_group, group_list
from loanbook.sources.portfolio import MONEY, PortfolioBook
from loanbook.sources.sinks import stored

RECORD_TYPES = ("LIN", "BL", "FL", "IND")

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", _S),
        T.StructField("company_id", _S),
        T.StructField("record_type", _S),
        T.StructField("operation_id", _L),
        T.StructField("account_no", _S),
        T.StructField("operation_code", _S),
        T.StructField("currency", _S),
        T.StructField("start_date", _D),
        T.StructField("maturity_date", _D),
        T.StructField("direct_usd", MONEY),
        T.StructField("contingent_usd", MONEY),
        T.StructField("disbursed_usd", MONEY),
        T.StructField("product", _S),
        T.StructField("status", _S),
        T.StructField("instrument", _S),
        T.StructField("debtor_name", _S),
        T.StructField("next_review_date", _D),
        T.StructField("parent_operation_id", _L),
        T.StructField("amendment_id", _L),
        T.StructField("next_due_date", _D),
        *[T.StructField(f"paid_at_{i}", _TS) for i in range(1, 5)],
        *[T.StructField(f"days_late_{i}", _I) for i in range(1, 7)],
        T.StructField("days_overdue", _L),
        T.StructField("line_position", _I),
        T.StructField("error", _S),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)
OP_KEY = ["company_id", "operation_id"]


def _shape(df: DataFrame, record_type: str) -> DataFrame:
    """Project one section onto the history row, with its tag and typed NULL defaults."""
    have = set(df.columns)
    cols = []
    for f in HISTORY_SCHEMA.fields:
        if f.name == "record_type":
            cols.append(F.lit(record_type).alias(f.name))
        elif f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _first(*checks: tuple[Column, str | Column]) -> Column:
    expr = None
    for failed, label in checks:
        value = F.lit(label) if isinstance(label, str) else label
        expr = F.when(failed, value) if expr is None else expr.when(failed, value)
    return expr


# Lines --------------------------------------------------------------------------------------

def line_rows(book: PortfolioBook, as_of: dt.date, line_type: int = 9, usd: str = enrich.USD) -> DataFrame:
    """`LIN` rows: one per (customer, company, line operation) of a live line."""
    lines = relations.live_line_loans(book)
    lines = enrich.attach_product(lines, book, F.lit(line_type), F.col("credit_type"))
    lines = enrich.attach_status(lines, book)
    lines = enrich.attach_currency(lines, book)
    lines = enrich.with_usd(
        lines, enrich.rates_at(book, as_of, usd),
        {"balance_current": "direct_usd", "balance_available": "contingent_usd", "credit_amount": "disbursed_usd"},
        usd=usd,
    )
    amendments = relations.latest_amendment(book, line_type).withColumnRenamed("line_operation_id", "operation_id")
    lines = lines.join(amendments, OP_KEY, "left")
    error = _first(
        (F.col("product").isNull(), "UNKNOWN_PRODUCT"),
        (F.col("status_abbreviation").isNull(), "UNKNOWN_STATUS"),
        (F.col("currency_abbreviation").isNull(), "UNKNOWN_CURRENCY"),
        (F.col("fx_error").isNotNull(), F.col("fx_error")),
    )
    features = lines.select(
        *OP_KEY,
        F.col("loan_id").cast(_S).alias("account_no"),
        F.col("currency_name").alias("currency"),
        F.col("opened_on").alias("start_date"),
        F.col("matures_on").alias("maturity_date"),
        F.col("next_review_on").alias("next_review_date"),
        "direct_usd", "contingent_usd", "disbursed_usd", "product",
        F.col("status_abbreviation").alias("status"),
        "amendment_id",
        error.alias("error"),
    )
    customers = relations.debtor_keys(book).withColumnRenamed("person_id", "customer_id")
    return _shape(customers.join(features, OP_KEY, "inner"), "LIN")


LINE_COLUMNS = (
    "customer_id", "company_id", "operation_id", "account_no", "currency", "start_date", "maturity_date",
    "next_review_date", "direct_usd", "contingent_usd", "disbursed_usd", "product", "status", "amendment_id",
    "error",
)


def history_lines(book: PortfolioBook, as_of: dt.date, line_type: int = 9, usd: str = enrich.USD) -> DataFrame:
    return line_rows(book, as_of, line_type, usd).select(*LINE_COLUMNS)


# Operation features shared by drawings, standalone and guaranteed rows ----------------------

def operation_features(book: PortfolioBook, as_of: dt.date, loan_type: int = 1, usd: str = enrich.USD,
                       payments: bool = True) -> DataFrame:
    """Per operation that a section can show: decoded codes, its loan's dated position in USD, disbursed amount in USD,
    next due date and the recent-payment pivot of its loan, both for type `loan_type` only.

    Without `payments`, the installments are not read and what comes from them is NULL.
    """
    ops = book.operations.where(exact_in("status", GUARANTEE_STATUSES)).select(
        *OP_KEY, "status", "operation_type", "product_code", "credit_type", "currency_code", "amount", "start_date",
    )
    ops = enrich.decode_operations(ops, book)
    # Positions and payments meet the loans first: an operation without a loan takes no part in
    # joins on the loan, where all of them would share one NULL key.
    loans = book.loans.select("company_id", "operation_id", "loan_id", "opened_on", "matures_on")
    loans = loans.join(enrich.latest_snapshots(book, as_of), "loan_id", "left")
    if payments:
        loans = loans.join(schedule.loan_schedule_summary(book), ["company_id", "loan_id"], "left")
    ops = ops.join(loans, OP_KEY, "left")
    rates = enrich.rates_at(book, as_of, usd)
    ops = enrich.with_usd(
        ops, rates, {"amount": "disbursed_usd", "direct_balance": "direct_usd", "contingent_balance": "contingent_usd"},
        usd=usd,
    )
    # One read of the installments gives both the due-date bounds and the recent payments. Only
    # operations of the loan type show them: other types keep no due date, zero slots and no
    # payment times.
    of_type = F.col("operation_type") == loan_type
    if not payments:
        names = {"_last_paid_due": _D, "_first_open_due": _D, **{f"_late_{r}": _I for r in range(1, 5)}, **{f"_paid_{r}": _TS for r in range(1, 5)}}
        ops = ops.withColumns({name: F.lit(None).cast(kind) for name, kind in names.items()})
    ops = ops.withColumns({
        "next_due_date": F.when(
            of_type, F.when(F.col("status") == "C", F.col("_last_paid_due")).otherwise(F.col("_first_open_due"))
        ),
        **{f"_late_{r}": F.when(of_type, F.col(f"_late_{r}")) for r in range(1, 5)},
        **{f"_paid_{r}": F.when(of_type, F.col(f"_paid_{r}")) for r in range(1, 5)},
    })
    return ops.select(
        *OP_KEY, "operation_type", "start_date", "opened_on", "matures_on", "loan_id",
        "operation_type_name", "product", "status_abbreviation", "currency_abbreviation", "instrument",
        "decode_error", "fx_error", "disbursed_usd", "direct_usd", "contingent_usd", "account_no", "days_overdue",
        "next_due_date", *[f"_late_{r}" for r in range(1, 5)], *[f"_paid_{r}" for r in range(1, 5)],
    )


def _section_keys(book: PortfolioBook) -> DataFrame:
    """Who sees which operation, and in which section: one narrow union of the three selections.

    `BL` active drawings of every line customer, `FL` each customer's active standalone
    operations, `IND` each secured guarantee entry with the guaranteed debtor's name.
    """
    none_s, none_l = F.lit(None).cast(_S), F.lit(None).cast(_L)
    order = relations.chronological_operations(book).select("company_id", "drawing_operation_id", "position")
    drawings = relations.customer_line_drawings(book).join(order, ["company_id", "drawing_operation_id"], "left").select(
        "customer_id", "company_id", F.col("drawing_operation_id").alias("operation_id"), F.lit("BL").alias("record_type"),
        F.col("line_operation_id").alias("parent_operation_id"), none_s.alias("debtor_name"),
        none_s.alias("holder_error"), "position",
    )
    standalone = relations.chronological_standalone_operations(book).select(
        "customer_id", *OP_KEY, F.lit("FL").alias("record_type"), none_l.alias("parent_operation_id"),
        none_s.alias("debtor_name"), none_s.alias("holder_error"), "position",
    )
    guarantees = relations.guaranteed_debtors(book).select(
        F.col("guarantor_id").alias("customer_id"), *OP_KEY, F.lit("IND").alias("record_type"),
        none_l.alias("parent_operation_id"), "debtor_name", F.col("error").alias("holder_error"),
        F.lit(None).cast(_I).alias("position"),
    )
    return drawings.unionByName(standalone).unionByName(guarantees)


def operation_rows(book: PortfolioBook, features: DataFrame) -> DataFrame:
    """`BL`, `FL` and `IND` rows from one join of the section keys to the operation features.

    The features are computed once for all three sections (one scan of each source table),
    then each column takes its section's rule:

    - `BL`: instrument, due date, six lateness slots with rank r in slot 7 - r (slots 1-2
      always 0), overdue days and the drawing's position in its line;
    - `FL`: instrument, due date, four payment times and slots with rank r in slot 5 - r
      (slots 5-6 always 0), overdue days and the operation's position within customer and company;
    - `IND`: the debtor's name; no instrument, dates of payments or lateness.
    """
    rt = F.col("record_type")
    bl, fl, ind = rt == "BL", rt == "FL", rt == "IND"
    zero = F.lit(0).cast(_I)
    rows = _section_keys(book).join(features, OP_KEY, "inner")

    def slot(s: int) -> Column:
        drawing = zero if s <= 2 else F.coalesce(F.col(f"_late_{7 - s}"), zero)
        alone = zero if s >= 5 else F.coalesce(F.col(f"_late_{5 - s}"), zero)
        return F.when(bl, drawing).when(fl, alone).alias(f"days_late_{s}")

    error = F.when(
        ind,
        _first(
            (F.col("operation_type_name").isNull(), "UNKNOWN_TYPE"),
            (F.col("product").isNull(), "UNKNOWN_PRODUCT"),
            (F.col("status_abbreviation").isNull(), "UNKNOWN_STATUS"),
            (F.col("currency_abbreviation").isNull(), "UNKNOWN_CURRENCY"),
            (F.col("holder_error").isNotNull(), F.col("holder_error")),
            (F.col("fx_error").isNotNull(), F.col("fx_error")),
        ),
    ).otherwise(F.coalesce("decode_error", "fx_error"))
    return rows.select(
        "customer_id", "company_id", "record_type", "operation_id", "account_no",
        F.lit(None).cast(_S).alias("operation_code"),
        F.col("currency_abbreviation").alias("currency"),
        F.coalesce("opened_on", "start_date").alias("start_date"),
        F.col("matures_on").alias("maturity_date"),
        "direct_usd", "contingent_usd", "disbursed_usd", "product",
        F.col("status_abbreviation").alias("status"),
        F.when(~ind, F.col("instrument")).alias("instrument"),
        "debtor_name",
        F.lit(None).cast(_D).alias("next_review_date"),
        "parent_operation_id",
        F.lit(None).cast(_L).alias("amendment_id"),
        F.when(~ind, F.col("next_due_date")).alias("next_due_date"),
        *[F.when(fl, F.col(f"_paid_{5 - s}")).alias(f"paid_at_{s}") for s in range(1, 5)],
        *[slot(s) for s in range(1, 7)],
        F.when(~ind, F.col("days_overdue")).alias("days_overdue"),
        F.col("position").alias("line_position"),
        error.alias("error"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])


# Whole history --------------------------------------------------------------------------

def of_company(book: PortfolioBook, company: str) -> PortfolioBook:
    """The book with one company's operations and ledgers only."""
    tables = ("operations", "loans", "parties", "installments", "loan_snapshots")
    return book.replaced(**{name: book.table(name).where(F.col("company_id") == company) for name in tables})


def of_customers(book: PortfolioBook, customers: DataFrame) -> PortfolioBook:
    """The book with what the customers' history needs: the operations they take part in, the
    drawings and amendments of their lines, and the ledgers of these operations' loans."""
    people = customers.select(F.col("customer_id").alias("person_id")).distinct()
    own = book.parties.join(people, "person_id", "left_semi").select(*OP_KEY).distinct()
    keys = own
    for line in ("parent_operation_id", "amended_operation_id"):
        under = book.operations.where(F.col(line).isNotNull()).select(
            "company_id", F.col(line).alias("operation_id"), F.col("operation_id").alias("_own")
        )
        keys = keys.unionByName(
            under.join(own, OP_KEY, "left_semi").select("company_id", F.col("_own").alias("operation_id"))
        )
    # Five tables are cut down by these keys, so they are found once; Spark then knows their size.
    keys = stored(keys.distinct())
    loans = book.loans.join(keys, OP_KEY, "left_semi")
    accounts = loans.select("company_id", "loan_id")
    return book.replaced(
        loans=loans,
        **{name: book.table(name).join(keys, OP_KEY, "left_semi") for name in ("operations", "parties")},
        **{
            name: book.table(name).join(accounts, ["company_id", "loan_id"], "left_semi")
            for name in ("installments", "loan_snapshots")
        },
    )


def credit_history(book: PortfolioBook, as_of: dt.date, company: str | None = None,
                   customers: DataFrame | None = None, line_type: int = 9, loan_type: int = 1,
                   usd: str = enrich.USD) -> DataFrame:
    """All four sections, optionally of one company and of some customers (`customer_id`).

    The tables are cut down first, so that features are computed for what is shown only.
    """
    if company is not None:
        book = of_company(book, company)
    if customers is not None:
        book = of_customers(book, customers)
    features = operation_features(book, as_of, loan_type, usd)
    out = line_rows(book, as_of, line_type, usd).unionByName(operation_rows(book, features))
    if customers is not None:
        out = out.join(customers.select("customer_id").distinct(), "customer_id", "left_semi").select(*HISTORY_COLUMNS)
    return out


def group_credit_history(book: PortfolioBook, as_of: dt.date, customers: DataFrame | None = None,
                         **kwargs) -> DataFrame:
    """Credit history of every customer across the companies of the group parameter list."""
    group = group_list(book)
    out = credit_history(book, as_of, None, customers, **kwargs)
    return out.filter(in_group(F.col("company_id"), group))


def credit_history_company(book: PortfolioBook, as_of: dt.date, company: str,
                           customers: DataFrame | None = None, **kwargs) -> DataFrame:
    """The four sections for every customer of one company: the per-company entry point."""
    return credit_history(book, as_of, company, customers, **kwargs)


def customer_credit_history(book: PortfolioBook, as_of: dt.date, customer_id: str, **kwargs) -> DataFrame:
    """Credit history of one customer across the group, from that customer's operations only."""
    one = book.spark.createDataFrame([(customer_id,)], "customer_id string")
    return group_credit_history(book, as_of, one, **kwargs)


def section(book: PortfolioBook, as_of: dt.date, record_type: str, **kwargs) -> DataFrame:
    """One section of the history for all companies."""
    if record_type == "LIN":
        return line_rows(book, as_of, kwargs.get("line_type", 9), kwargs.get("usd", enrich.USD))
    features = operation_features(
        book, as_of, kwargs.get("loan_type", 1), kwargs.get("usd", enrich.USD), payments=record_type != "IND"
    )
    return operation_rows(book, features).filter(F.col("record_type") == record_type)


# Reference SQL (DuckDB) for the sections, written from the rules above rather than from the
# DataFrame code, over the tables registered as views. Report date 2026-03-31, USD code '2',
# line type 9, loan type 1.

_LINE_FEATURES_SQL = """
  am AS (SELECT company_id, line_operation_id, amendment_id FROM (
           SELECT company_id, amended_operation_id AS line_operation_id, operation_id AS amendment_id,
                  row_number() OVER (PARTITION BY company_id, amended_operation_id
                                     ORDER BY approved_on DESC NULLS FIRST, operation_id DESC) AS rn
           FROM operations WHERE amendment_flag = 'S' AND operation_type = 9 AND status = 'M'
             AND amended_operation_id IS NOT NULL) WHERE rn = 1),
  lf AS (
    SELECT l.company_id, l.operation_id, CAST(l.loan_id AS VARCHAR) AS account_no, cu.d AS currency,
           l.opened_on AS start_date, l.matures_on AS maturity_date, l.next_review_on AS next_review_date,
           CASE WHEN l.currency_code = '2' OR l.currency_code IS NULL THEN l.balance_current
                ELSE CAST(round(l.balance_current * fx.rate, 2) AS DECIMAL(16,2)) END AS direct_usd,
           CASE WHEN l.currency_code = '2' OR l.currency_code IS NULL THEN l.balance_available
                ELSE CAST(round(l.balance_available * fx.rate, 2) AS DECIMAL(16,2)) END AS contingent_usd,
           CASE WHEN l.currency_code = '2' OR l.currency_code IS NULL THEN l.credit_amount
                ELSE CAST(round(l.credit_amount * fx.rate, 2) AS DECIMAL(16,2)) END AS disbursed_usd,
           pr.d AS product, st.a AS status, am.amendment_id,
           CASE WHEN pr.d IS NULL THEN 'UNKNOWN_PRODUCT' WHEN st.a IS NULL THEN 'UNKNOWN_STATUS'
                WHEN cu.a IS NULL THEN 'UNKNOWN_CURRENCY'
                WHEN l.currency_code <> '2' AND fx.rate IS NULL THEN 'NO_RATE' END AS error
    FROM loans l
    LEFT JOIN fx ON fx.company_id = l.company_id AND fx.from_currency = l.currency_code
    LEFT JOIN pr ON pr.company_id = l.company_id AND pr.scope_code = 9 AND pr.code = CAST(l.credit_type AS VARCHAR)
    LEFT JOIN st ON st.code = l.status
    LEFT JOIN cu ON cu.code = l.currency_code
    LEFT JOIN am ON am.company_id = l.company_id AND am.line_operation_id = l.operation_id
    WHERE l.line_flag = 'S' AND l.status = 'P'),
  debtors AS (SELECT DISTINCT company_id, operation_id, person_id FROM parties WHERE role = 'D')
"""

HISTORY_LINES_SQL = f"""
WITH {enrich.CODE_DIMS_SQL}, {enrich.RATES_AT_SQL}, {_LINE_FEATURES_SQL}
SELECT d.person_id AS customer_id, f.*
FROM lf f JOIN debtors d ON d.company_id = f.company_id AND d.operation_id = f.operation_id
"""

# Per operation: codes, its loan's dated position, USD amounts, next due date and payment pivot.
_OPERATION_FEATURES_SQL = f"""
  {schedule.RECENT_PAID_SQL},
  {enrich.POSITION_SQL},
  bounds AS (SELECT company_id, loan_id,
                    min(CASE WHEN status = 'A' THEN due_on END) AS first_open_due,
                    max(CASE WHEN status = 'C' THEN due_on END) AS last_paid_due
             FROM installments WHERE installment_no <> 0 GROUP BY ALL),
  slots AS (SELECT company_id, loan_id,
                   max(CASE WHEN rank = 1 THEN days_late END) AS late_1, max(CASE WHEN rank = 2 THEN days_late END) AS late_2,
                   max(CASE WHEN rank = 3 THEN days_late END) AS late_3, max(CASE WHEN rank = 4 THEN days_late END) AS late_4,
                   max(CASE WHEN rank = 1 THEN paid_at END) AS paid_1, max(CASE WHEN rank = 2 THEN paid_at END) AS paid_2,
                   max(CASE WHEN rank = 3 THEN paid_at END) AS paid_3, max(CASE WHEN rank = 4 THEN paid_at END) AS paid_4
            FROM recent GROUP BY ALL),
  opf AS (
    SELECT o.company_id, o.operation_id, tn.d AS type_name, pr.d AS product, st.a AS status_abbr,
           cu.a AS currency_abbr, ins.d AS instrument,
           CASE WHEN tn.d IS NULL THEN 'UNKNOWN_TYPE' WHEN pr.d IS NULL THEN 'UNKNOWN_PRODUCT'
                WHEN st.a IS NULL THEN 'UNKNOWN_STATUS' WHEN cu.a IS NULL THEN 'UNKNOWN_CURRENCY'
                WHEN ins.d IS NULL THEN 'UNKNOWN_INSTRUMENT' END AS decode_error,
           CASE WHEN o.currency_code <> '2' AND fx.rate IS NULL THEN 'NO_RATE' END AS fx_error,
           CASE WHEN o.currency_code = '2' OR o.currency_code IS NULL THEN o.amount
                ELSE CAST(round(o.amount * fx.rate, 2) AS DECIMAL(16,2)) END AS disbursed_usd,
           CASE WHEN o.currency_code = '2' OR o.currency_code IS NULL THEN pos.p.direct_balance
                ELSE CAST(round(pos.p.direct_balance * fx.rate, 2) AS DECIMAL(16,2)) END AS direct_usd,
           CASE WHEN o.currency_code = '2' OR o.currency_code IS NULL THEN pos.p.contingent_balance
                ELSE CAST(round(pos.p.contingent_balance * fx.rate, 2) AS DECIMAL(16,2)) END AS contingent_usd,
           pos.p.account_no AS account_no, pos.p.days_overdue AS days_overdue,
           coalesce(l.opened_on, o.start_date) AS start_date, l.matures_on AS maturity_date,
           CASE WHEN o.operation_type = 1 THEN
                CASE WHEN o.status = 'C' THEN b.last_paid_due ELSE b.first_open_due END END AS next_due_date,
           CASE WHEN o.operation_type = 1 THEN s.late_1 END AS late_1,
           CASE WHEN o.operation_type = 1 THEN s.late_2 END AS late_2,
           CASE WHEN o.operation_type = 1 THEN s.late_3 END AS late_3,
           CASE WHEN o.operation_type = 1 THEN s.late_4 END AS late_4,
           CASE WHEN o.operation_type = 1 THEN s.paid_1 END AS paid_1,
           CASE WHEN o.operation_type = 1 THEN s.paid_2 END AS paid_2,
           CASE WHEN o.operation_type = 1 THEN s.paid_3 END AS paid_3,
           CASE WHEN o.operation_type = 1 THEN s.paid_4 END AS paid_4
    FROM operations o
    LEFT JOIN tn ON tn.code = CAST(o.operation_type AS VARCHAR)
    LEFT JOIN pr ON pr.company_id = o.company_id AND pr.scope_code = o.operation_type
                AND pr.code = CAST(o.product_code AS VARCHAR)
    LEFT JOIN st ON st.code = o.status
    LEFT JOIN cu ON cu.code = o.currency_code
    LEFT JOIN ins ON ins.company_id = o.company_id AND ins.code = CAST(o.credit_type AS VARCHAR)
    LEFT JOIN loans l ON l.company_id = o.company_id AND l.operation_id = o.operation_id
    LEFT JOIN pos ON pos.loan_id = l.loan_id
    LEFT JOIN fx ON fx.company_id = o.company_id AND fx.from_currency = o.currency_code
    LEFT JOIN bounds b ON b.company_id = o.company_id AND b.loan_id = l.loan_id
    LEFT JOIN slots s ON s.company_id = o.company_id AND s.loan_id = l.loan_id)
"""

_DRAWINGS_SQL = f"""
  cld AS ({relations.CUSTOMER_LINE_DRAWINGS_SQL}),
  chrono AS ({relations.CHRONOLOGICAL_OPERATIONS_SQL})
"""

_UNDER_LINE_SELECT = """
SELECT d.customer_id, f.company_id, 'BL' AS record_type, f.operation_id, f.account_no,
       CAST(NULL AS VARCHAR) AS operation_code, f.currency_abbr AS currency, f.start_date, f.maturity_date,
       f.direct_usd, f.contingent_usd, f.disbursed_usd, f.product, f.status_abbr AS status, f.instrument,
       CAST(NULL AS VARCHAR) AS debtor_name, CAST(NULL AS DATE) AS next_review_date,
       d.line_operation_id AS parent_operation_id, CAST(NULL AS BIGINT) AS amendment_id, f.next_due_date,
       CAST(NULL AS TIMESTAMP) AS paid_at_1, CAST(NULL AS TIMESTAMP) AS paid_at_2,
       CAST(NULL AS TIMESTAMP) AS paid_at_3, CAST(NULL AS TIMESTAMP) AS paid_at_4,
       0 AS days_late_1, 0 AS days_late_2, coalesce(f.late_4, 0) AS days_late_3, coalesce(f.late_3, 0) AS days_late_4,
       coalesce(f.late_2, 0) AS days_late_5, coalesce(f.late_1, 0) AS days_late_6,
       f.days_overdue, c.position AS line_position, coalesce(f.decode_error, f.fx_error) AS error
FROM cld d JOIN opf f ON f.company_id = d.company_id AND f.operation_id = d.drawing_operation_id
LEFT JOIN chrono c ON c.company_id = d.company_id AND c.drawing_operation_id = d.drawing_operation_id
"""

_STANDALONE_SELECT = f"""
SELECT d.customer_id, f.company_id, 'FL' AS record_type, f.operation_id, f.account_no,
       CAST(NULL AS VARCHAR) AS operation_code, f.currency_abbr AS currency, f.start_date, f.maturity_date,
       f.direct_usd, f.contingent_usd, f.disbursed_usd, f.product, f.status_abbr AS status, f.instrument,
       CAST(NULL AS VARCHAR) AS debtor_name, CAST(NULL AS DATE) AS next_review_date,
       CAST(NULL AS BIGINT) AS parent_operation_id, CAST(NULL AS BIGINT) AS amendment_id, f.next_due_date,
       f.paid_4 AS paid_at_1, f.paid_3 AS paid_at_2, f.paid_2 AS paid_at_3, f.paid_1 AS paid_at_4,
       coalesce(f.late_4, 0) AS days_late_1, coalesce(f.late_3, 0) AS days_late_2,
       coalesce(f.late_2, 0) AS days_late_3, coalesce(f.late_1, 0) AS days_late_4, 0 AS days_late_5, 0 AS days_late_6,
       f.days_overdue, d.position AS line_position, coalesce(f.decode_error, f.fx_error) AS error
FROM ({relations.CHRONOLOGICAL_STANDALONE_OPERATIONS_SQL}) d
JOIN opf f ON f.company_id = d.company_id AND f.operation_id = d.operation_id
"""

_INDIRECT_SELECT = f"""
SELECT g.guarantor_id AS customer_id, f.company_id, 'IND' AS record_type, f.operation_id, f.account_no,
       CAST(NULL AS VARCHAR) AS operation_code, f.currency_abbr AS currency, f.start_date, f.maturity_date,
       f.direct_usd, f.contingent_usd, f.disbursed_usd, f.product, f.status_abbr AS status,
       CAST(NULL AS VARCHAR) AS instrument, g.debtor_name, CAST(NULL AS DATE) AS next_review_date,
       CAST(NULL AS BIGINT) AS parent_operation_id, CAST(NULL AS BIGINT) AS amendment_id,
       CAST(NULL AS DATE) AS next_due_date,
       CAST(NULL AS TIMESTAMP) AS paid_at_1, CAST(NULL AS TIMESTAMP) AS paid_at_2,
       CAST(NULL AS TIMESTAMP) AS paid_at_3, CAST(NULL AS TIMESTAMP) AS paid_at_4,
       CAST(NULL AS INTEGER) AS days_late_1, CAST(NULL AS INTEGER) AS days_late_2,
       CAST(NULL AS INTEGER) AS days_late_3, CAST(NULL AS INTEGER) AS days_late_4,
       CAST(NULL AS INTEGER) AS days_late_5, CAST(NULL AS INTEGER) AS days_late_6,
       CAST(NULL AS BIGINT) AS days_overdue, CAST(NULL AS INTEGER) AS line_position,
       CASE WHEN f.type_name IS NULL THEN 'UNKNOWN_TYPE' WHEN f.product IS NULL THEN 'UNKNOWN_PRODUCT'
            WHEN f.status_abbr IS NULL THEN 'UNKNOWN_STATUS' WHEN f.currency_abbr IS NULL THEN 'UNKNOWN_CURRENCY'
            WHEN g.error IS NOT NULL THEN g.error WHEN f.fx_error IS NOT NULL THEN f.fx_error END AS error
FROM ({relations.GUARANTEED_DEBTORS_SQL}) g
JOIN opf f ON f.company_id = g.company_id AND f.operation_id = g.operation_id
"""

_LINE_SELECT = """
SELECT d.person_id AS customer_id, f.company_id, 'LIN' AS record_type, f.operation_id, f.account_no,
       CAST(NULL AS VARCHAR) AS operation_code, f.currency, f.start_date, f.maturity_date,
       f.direct_usd, f.contingent_usd, f.disbursed_usd, f.product, f.status, CAST(NULL AS VARCHAR) AS instrument,
       CAST(NULL AS VARCHAR) AS debtor_name, f.next_review_date, CAST(NULL AS BIGINT) AS parent_operation_id,
       f.amendment_id, CAST(NULL AS DATE) AS next_due_date,
       CAST(NULL AS TIMESTAMP) AS paid_at_1, CAST(NULL AS TIMESTAMP) AS paid_at_2,
       CAST(NULL AS TIMESTAMP) AS paid_at_3, CAST(NULL AS TIMESTAMP) AS paid_at_4,
       CAST(NULL AS INTEGER) AS days_late_1, CAST(NULL AS INTEGER) AS days_late_2,
       CAST(NULL AS INTEGER) AS days_late_3, CAST(NULL AS INTEGER) AS days_late_4,
       CAST(NULL AS INTEGER) AS days_late_5, CAST(NULL AS INTEGER) AS days_late_6,
       CAST(NULL AS BIGINT) AS days_overdue, CAST(NULL AS INTEGER) AS line_position, f.error
FROM lf f JOIN debtors d ON d.company_id = f.company_id AND d.operation_id = f.operation_id
"""

_FEATURES_WITH = f"WITH {enrich.CODE_DIMS_SQL}, {enrich.RATES_AT_SQL}, {_OPERATION_FEATURES_SQL}"

HISTORY_UNDER_LINE_SQL = f"{_FEATURES_WITH}, {_DRAWINGS_SQL} {_UNDER_LINE_SELECT}"
HISTORY_STANDALONE_SQL = f"{_FEATURES_WITH} {_STANDALONE_SELECT}"
HISTORY_INDIRECT_SQL = f"{_FEATURES_WITH} {_INDIRECT_SELECT}"

# Every customer's four sections in all companies (CTE `h`), with the group parameter list (`grp`).
ALL_SECTIONS_WITH_SQL = f"""
{_FEATURES_WITH}, {_DRAWINGS_SQL}, {_LINE_FEATURES_SQL},
  grp AS (SELECT max(description) AS list FROM codes WHERE domain = 'parameter' AND code = 'ANTECEDENTES_CRED'),
  h AS ({_LINE_SELECT} UNION ALL {_UNDER_LINE_SELECT} UNION ALL {_STANDALONE_SELECT} UNION ALL {_INDIRECT_SELECT})
"""

# The sections kept for the companies named in the group parameter list.
GROUP_CREDIT_HISTORY_SQL = f"""
{ALL_SECTIONS_WITH_SQL}
SELECT h.* FROM h, grp WHERE coalesce(contains(grp.list, '|' || h.company_id || '|'), false)
"""
