"""Payment schedules: the next due date and the lateness of the most recent payments.

The recent-payment rule works on installment numbers, not on a count: with m the highest paid
number above 0, installments m-3..m that are paid are kept, so gaps give fewer than four.
The per-loan maximum is a partial aggregation joined back to the paid rows, which leaves at
most four rows per loan before anything is ranked or pivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expressions import days_between
from loanbook.operators.relations import line_drawings
from loanbook.sources.portfolio import PortfolioBook

LOAN_KEY = ["company_id", "loan_id"]
SPAN = 4


def recent_paid_installments(book: PortfolioBook, span: int = SPAN) -> DataFrame:
    """The last paid installments of every loan, ranked oldest first, with days late."""
    paid = book.installments.filter((F.col("status") == "C") & (F.col("installment_no") > 0)).select(
        *LOAN_KEY, "installment_no", "due_on", "paid_at"
    )
    highest = paid.groupBy(*LOAN_KEY).agg(F.max("installment_no").alias("_max_no"))
    kept = paid.join(highest, LOAN_KEY, "inner").filter(F.col("installment_no") >= F.col("_max_no") - (span - 1))
    w = Window.partitionBy(*LOAN_KEY).orderBy("installment_no")
    return kept.select(
        *LOAN_KEY,
        "installment_no",
        F.row_number().over(w).cast(T.IntegerType()).alias("rank"),
        "due_on",
        "paid_at",
        days_between(F.col("due_on"), F.col("paid_at")).alias("days_late"),
    )


def _loans_with_schedule(book: PortfolioBook) -> DataFrame:
    return book.installments.select(*LOAN_KEY).distinct()


def _by_rank(recent: DataFrame, value: str, ranks: range) -> list:
    return [F.max(F.when(F.col("rank") == r, F.col(value))).alias(f"_{value}_{r}") for r in ranks]


def lateness_slots_under_line(book: PortfolioBook) -> DataFrame:
    """Six days-late slots as drawings show them: rank r in slot 7 - r; slots 1-2 always 0."""
    recent = recent_paid_installments(book)
    pivot = recent.groupBy(*LOAN_KEY).agg(*_by_rank(recent, "days_late", range(1, SPAN + 1)))
    out = _loans_with_schedule(book).join(pivot, LOAN_KEY, "left")
    zero = F.lit(0).cast(T.IntegerType())
    slots = [zero.alias("days_late_1"), zero.alias("days_late_2")]
    for s in range(3, 7):
        slots.append(F.coalesce(F.col(f"_days_late_{7 - s}"), zero).alias(f"days_late_{s}"))
    return out.select(*LOAN_KEY, *slots)


def lateness_slots_standalone(book: PortfolioBook) -> DataFrame:
    """Four days-late slots and payment times as standalone operations show them.

    Rank r goes to slot 5 - r; slots 5-6 are always 0; a missing rank gives 0 and NULL.
    """
    recent = recent_paid_installments(book)
    pivot = recent.groupBy(*LOAN_KEY).agg(
        *_by_rank(recent, "days_late", range(1, SPAN + 1)), *_by_rank(recent, "paid_at", range(1, SPAN + 1))
    )
    out = _loans_with_schedule(book).join(pivot, LOAN_KEY, "left")
    zero = F.lit(0).cast(T.IntegerType())
    paid = [F.col(f"_paid_at_{5 - s}").alias(f"paid_at_{s}") for s in range(1, 5)]
    late = [F.coalesce(F.col(f"_days_late_{5 - s}"), zero).alias(f"days_late_{s}") for s in range(1, 5)]
    return out.select(*LOAN_KEY, *paid, *late, zero.alias("days_late_5"), zero.alias("days_late_6"))


def loan_schedule_summary(book: PortfolioBook, span: int = SPAN) -> DataFrame:
    """Per loan, from one read of the installments: the due-date bounds and the recent payments.

    Columns: `_first_open_due`, `_last_paid_due` (as in `due_date_bounds`) and, for ranks r = 1..4
    of `recent_paid_installments`, `_late_r` (days late) and `_paid_r` (payment time).

    Installments are first grouped by (loan, block of `span` consecutive numbers), each block
    keeping its paid rows, at most `span`. Every block is also copied to the next block key, so
    a key holds its own block and the one before. Per loan, the highest key with paid rows of its
    own then holds every number from the highest paid one down to `span` - 1 below it. All three
    steps are aggregations that combine map-side, so a loan with a large share of the rows stays
    parallel.
    """
    row_type = T.StructType([
        T.StructField("installment_no", T.IntegerType()),
        T.StructField("due_on", T.DateType()),
        T.StructField("paid_at", T.TimestampNTZType()),
    ])
    rows_type = T.ArrayType(row_type)
    none = F.lit(None).cast(rows_type)
    inst = book.installments.filter(F.col("installment_no") != 0)
    is_paid = (F.col("status") == "C") & (F.col("installment_no") > 0)
    paid_row = F.struct(
        F.col("installment_no").cast(T.IntegerType()).alias("installment_no"), "due_on", "paid_at"
    ).cast(row_type)
    per_block = inst.groupBy(*LOAN_KEY, F.floor(F.col("installment_no") / F.lit(span)).alias("_block")).agg(
        F.min(F.when(F.col("status") == "A", F.col("due_on"))).alias("_first_open_due"),
        F.max(F.when(F.col("status") == "C", F.col("due_on"))).alias("_last_paid_due"),
        F.collect_list(F.when(is_paid, paid_row)).alias("_own"),
    )
    copies = per_block.select(*LOAN_KEY, F.explode(F.array(
        F.struct(F.col("_block").alias("k"), F.col("_own").alias("own"), none.alias("before"),
                 F.col("_first_open_due").alias("first_open"), F.col("_last_paid_due").alias("last_paid")),
        F.struct((F.col("_block") + 1).alias("k"), none.alias("own"), F.col("_own").alias("before"),
                 F.lit(None).cast(T.DateType()).alias("first_open"), F.lit(None).cast(T.DateType()).alias("last_paid")),
    )).alias("c")).select(*LOAN_KEY, "c.*")
    # At most one own and one earlier block per key, so `max` just picks the one present.
    per_key = copies.groupBy(*LOAN_KEY, "k").agg(
        F.max("own").alias("own"), F.max("before").alias("before"),
        F.min("first_open").alias("first_open"), F.max("last_paid").alias("last_paid"),
    )
    has_paid = F.size(F.coalesce(F.col("own"), F.array())) > 0
    per_loan = per_key.groupBy(*LOAN_KEY).agg(
        F.min("first_open").alias("_first_open_due"),
        F.max("last_paid").alias("_last_paid_due"),
        F.max_by(F.struct("own", "before"), F.when(has_paid, F.col("k"))).alias("_top"),
    )
    own, before = F.col("_top.own"), F.coalesce(F.col("_top.before"), F.array().cast(rows_type))
    highest = F.array_max(F.transform(own, lambda x: x["installment_no"]))
    kept = F.array_sort(F.filter(F.concat(own, before), lambda x: x["installment_no"] >= highest - (span - 1)))
    ranked = per_loan.withColumn("_kept", kept)
    return ranked.select(
        *LOAN_KEY, "_first_open_due", "_last_paid_due",
        *[days_between(F.get("_kept", r - 1)["due_on"], F.get("_kept", r - 1)["paid_at"]).alias(f"_late_{r}")
          for r in range(1, span + 1)],
        *[F.get("_kept", r - 1)["paid_at"].alias(f"_paid_{r}") for r in range(1, span + 1)],
    )


def due_date_bounds(book: PortfolioBook) -> DataFrame:
    """Per loan: earliest open due date and latest paid due date, installment 0 ignored."""
    inst = book.installments.filter(F.col("installment_no") != 0)
    return inst.groupBy(*LOAN_KEY).agg(
        F.min(F.when(F.col("status") == "A", F.col("due_on"))).alias("_first_open_due"),
        F.max(F.when(F.col("status") == "C", F.col("due_on"))).alias("_last_paid_due"),
    )


def next_due_date_of(loans: DataFrame, book: PortfolioBook) -> DataFrame:
    """Adds `next_due_date` to loans rows carrying their operation's `operation_status`."""
    return loans.join(due_date_bounds(book), LOAN_KEY, "left").withColumn(
        "next_due_date",
        F.when(F.col("operation_status") == "C", F.col("_last_paid_due")).otherwise(F.col("_first_open_due")),
    ).drop("_first_open_due", "_last_paid_due")


def next_due_date(book: PortfolioBook, loan_type: int = 1) -> DataFrame:
    """For each loan of operation type `loan_type`, its next due date (last paid if cancelled)."""
    ops = book.operations.filter(F.col("operation_type") == loan_type).select(
        "company_id", "operation_id", F.col("status").alias("operation_status")
    )
    loans = book.loans.select(*LOAN_KEY, "operation_id").join(ops, ["company_id", "operation_id"], "inner")
    return next_due_date_of(loans, book).select(*LOAN_KEY, "next_due_date")


def drawing_lateness(book: PortfolioBook, loan_type: int = 1) -> DataFrame:
    """Every active drawing's loan with its next due date and six under-line lateness slots.

    Only drawings of type `loan_type` show them; for others the date is NULL and the slots are 0.
    """
    loans = book.loans.select(
        "company_id", F.col("operation_id").alias("drawing_operation_id"), "loan_id"
    )
    drawn = line_drawings(book).join(loans, ["company_id", "drawing_operation_id"], "inner")
    # Due dates exist for loans of the type alone, so they tell which loans show slots.
    due = next_due_date(book, loan_type)
    shown = due.join(lateness_slots_under_line(book), LOAN_KEY, "left")
    zero = F.lit(0).cast(T.IntegerType())
    return drawn.join(shown, LOAN_KEY, "left").select(
        "company_id", "line_operation_id", "drawing_operation_id", "loan_id", "next_due_date",
        *[F.coalesce(F.col(f"days_late_{s}"), zero).alias(f"days_late_{s}") for s in range(1, 7)],
    )


RECENT_PAID_SQL = """
  paid AS (SELECT * FROM installments WHERE status = 'C' AND installment_no > 0),
  mx AS (SELECT company_id, loan_id, max(installment_no) AS m FROM paid GROUP BY ALL),
  recent AS (
    SELECT p.company_id, p.loan_id, p.installment_no,
           CAST(row_number() OVER (PARTITION BY p.company_id, p.loan_id ORDER BY p.installment_no) AS INTEGER) AS rank,
           p.due_on, p.paid_at,
           CAST(CASE WHEN p.paid_at IS NULL THEN NULL ELSE
             round(CAST(epoch(p.paid_at) - epoch(CAST(p.due_on AS TIMESTAMP)) AS DECIMAL(20,0)) / 86400, 0) END AS INTEGER) AS days_late
    FROM paid p JOIN mx ON mx.company_id = p.company_id AND mx.loan_id = p.loan_id
    WHERE p.installment_no >= mx.m - 3)
"""

RECENT_PAID_INSTALLMENTS_SQL = f"WITH {RECENT_PAID_SQL} SELECT * FROM recent"

LATENESS_SLOTS_UNDER_LINE_SQL = f"""
WITH {RECENT_PAID_SQL},
  loans_ AS (SELECT DISTINCT company_id, loan_id FROM installments)
SELECT l.company_id, l.loan_id, 0 AS days_late_1, 0 AS days_late_2,
       coalesce(max(CASE WHEN r.rank = 4 THEN r.days_late END), 0) AS days_late_3,
       coalesce(max(CASE WHEN r.rank = 3 THEN r.days_late END), 0) AS days_late_4,
       coalesce(max(CASE WHEN r.rank = 2 THEN r.days_late END), 0) AS days_late_5,
       coalesce(max(CASE WHEN r.rank = 1 THEN r.days_late END), 0) AS days_late_6
FROM loans_ l LEFT JOIN recent r ON r.company_id = l.company_id AND r.loan_id = l.loan_id
GROUP BY l.company_id, l.loan_id
"""

LATENESS_SLOTS_STANDALONE_SQL = f"""
WITH {RECENT_PAID_SQL},
  loans_ AS (SELECT DISTINCT company_id, loan_id FROM installments)
SELECT l.company_id, l.loan_id,
       max(CASE WHEN r.rank = 4 THEN r.paid_at END) AS paid_at_1,
       max(CASE WHEN r.rank = 3 THEN r.paid_at END) AS paid_at_2,
       max(CASE WHEN r.rank = 2 THEN r.paid_at END) AS paid_at_3,
       max(CASE WHEN r.rank = 1 THEN r.paid_at END) AS paid_at_4,
       coalesce(max(CASE WHEN r.rank = 4 THEN r.days_late END), 0) AS days_late_1,
       coalesce(max(CASE WHEN r.rank = 3 THEN r.days_late END), 0) AS days_late_2,
       coalesce(max(CASE WHEN r.rank = 2 THEN r.days_late END), 0) AS days_late_3,
       coalesce(max(CASE WHEN r.rank = 1 THEN r.days_late END), 0) AS days_late_4,
       0 AS days_late_5, 0 AS days_late_6
FROM loans_ l LEFT JOIN recent r ON r.company_id = l.company_id AND r.loan_id = l.loan_id
GROUP BY l.company_id, l.loan_id
"""

NEXT_DUE_DATE_SQL = """
SELECT l.company_id, l.loan_id,
       CASE WHEN o.status = 'C'
            THEN (SELECT max(due_on) FROM installments i WHERE i.company_id = l.company_id
                  AND i.loan_id = l.loan_id AND i.installment_no <> 0 AND i.status = 'C')
            ELSE (SELECT min(due_on) FROM installments i WHERE i.company_id = l.company_id
                  AND i.loan_id = l.loan_id AND i.installment_no <> 0 AND i.status = 'A') END AS next_due_date
FROM loans l JOIN operations o ON o.company_id = l.company_id AND o.operation_id = l.operation_id
WHERE o.operation_type = 1
"""

DRAWING_LATENESS_SQL = f"""
WITH {RECENT_PAID_SQL},
  d AS (SELECT DISTINCT o.company_id, o.parent_operation_id AS line_operation_id, o.operation_id AS drawing_operation_id
        FROM operations o JOIN loans l ON l.company_id = o.company_id AND l.operation_id = o.parent_operation_id
        WHERE l.line_flag = 'S' AND l.status = 'P' AND o.status IN ('D','E','V','J','G','I','L','T')),
  nd AS ({NEXT_DUE_DATE_SQL}),
  s AS (SELECT company_id, loan_id,
               max(CASE WHEN rank = 4 THEN days_late END) AS r4, max(CASE WHEN rank = 3 THEN days_late END) AS r3,
               max(CASE WHEN rank = 2 THEN days_late END) AS r2, max(CASE WHEN rank = 1 THEN days_late END) AS r1
        FROM recent GROUP BY ALL)
SELECT d.company_id, d.line_operation_id, d.drawing_operation_id, l.loan_id, nd.next_due_date,
       0 AS days_late_1, 0 AS days_late_2, coalesce(s.r4, 0) AS days_late_3, coalesce(s.r3, 0) AS days_late_4,
       coalesce(s.r2, 0) AS days_late_5, coalesce(s.r1, 0) AS days_late_6
FROM d JOIN loans l ON l.company_id = d.company_id AND l.operation_id = d.drawing_operation_id
LEFT JOIN nd ON nd.company_id = l.company_id AND nd.loan_id = l.loan_id
LEFT JOIN s ON s.company_id = l.company_id AND s.loan_id = l.loan_id
  AND (SELECT o.operation_type = 1 FROM operations o WHERE o.company_id = l.company_id AND o.operation_id = l.operation_id)
"""
