"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(16, 2)
TOTAL = T.DecimalType(26, 2)

# Status classes. Codes compare exactly: lower case 'd' or a padded code belongs to no class.
ACTIVE_STATUSES = ("D", "E", "V", "J", "G", "I", "L", "T")
LIVE_LINE_STATUSES = ("P",)
# Statuses that make an operation count as not open for the customer cohorts.
NOT_OPEN_STATUSES = ("C", "B", "X", "N", "M", "O", "R")
# Statuses kept in the month-end closing image of the collections report.
REPORTABLE_SNAPSHOT_STATUSES = ACTIVE_STATUSES + ("C",)
# Operations whose guarantees count in the credit history: active or pending.
GUARANTEE_STATUSES = ACTIVE_STATUSES + ("P",)


def exact_in(column: str | Column, values: Iterable[str]) -> Column:
    """True when the value is exactly one of `values`; NULL never matches."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.isin(list(values)), F.lit(False))


def is_open(column: str = "status") -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(NOT_OPEN_STATUSES))


def to_money(amount: Column) -> Column:
    """Round half up to cents and store as decimal(16,2)."""
    return F.round(amount, 2).cast(MONEY)


def days_between(due_on: Column, paid_at: Column) -> Column:
    """Days from a due date (at 00:00) to a payment time, halves rounded away from zero.

    A payment 42 hours late is 2 days late (1.75 rounds up), one two days early is -2.
    """
    seconds = F.timestamp_diff("SECOND", due_on.cast(T.TimestampNTZType()), paid_at)
    return F.round(seconds.cast(T.DecimalType(20, 0)) / F.lit(86400), 0).cast(T.IntegerType())


def clean_text(text: Column) -> Column:
    """Control characters become spaces, then surrounding blanks are removed. NULL stays NULL."""
    return F.trim(F.regexp_replace(text, r"\p{Cc}", " "))


def ordered_label_list(sort_key: Column, label: Column) -> Column:
    """Aggregate: distinct labels ordered by `sort_key`, joined by ', '.

    The set is bounded by the dimension (companies, operation types), so a customer with many
    operations still yields a handful of items; `collect_set` combines map-side.
    """
    items = F.array_sort(F.collect_set(F.struct(sort_key.alias("k"), label.alias("v"))))
    return F.array_join(F.transform(items, lambda x: x["v"]), ", ")


def code_label(code: Column, title: Column) -> Column:
    """'code - title', with an empty title when the lookup found none."""
    return F.concat(code, F.lit(" - "), F.coalesce(title, F.lit("")))
