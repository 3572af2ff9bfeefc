"""The collections report on sf0.01: its rows follow the primary-holder rows of the officer
portfolio, and its money columns are those of the per-loan collections."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from loanbook.plans import collections
from loanbook.sources.portfolio import load_book
from tests.books import make_book

REPORT, OPENING = dt.date(2026, 3, 31), dt.date(2026, 2, 28)


def test_report_rows_and_amounts(spark):
    book = load_book(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    report = collections.collections_report(book, OPENING, REPORT)
    assert len(report.columns) == 25
    holders = book.parties.filter((F.col("role") == "D") & (F.col("holder_flag") == "S"))
    placed = collections.collections_organisation(book, REPORT)
    expected = placed.join(holders, ["company_id", "operation_id"]).count()
    assert report.count() == expected
    per_loan = {r["loan_id"]: r for r in collections.loan_collections(book, OPENING, REPORT).collect()}
    for r in report.collect():
        source = per_loan[r["loan_id"]]
        for c in collections.RECEIPT_COLUMNS + collections.MOVEMENT_COLUMNS:
            assert r[c] == source[c], (r["loan_id"], c)
        assert r["role_id"] == source["role_id"]


def test_no_task_of_the_report_holds_a_whole_table_of_the_book(spark):
    book = make_book(spark)
    for name, columns in {
        "org_units": "kind string, company_id string, unit_code int, branch_code int, description string",
        "operation_classes": "company_id string, operation_id long, class_code string",
        "class_labels": "company_id string, class_code string, label string",
        "staff_persons": "person_id string, name string",
    }.items():
        spark.createDataFrame([], columns).coalesce(1).write.parquet(f"{book.location}/{name}.parquet")
    plan = collections.collections_report(book, OPENING, REPORT)._jdf.queryExecution().executedPlan().toString()
    broadcast, within = set(), None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-*"))
        if within is not None and depth <= within:
            within = None
        if within is None and "BroadcastExchange" in line:
            within = depth
        if within is not None:
            broadcast.update(re.findall(r"(\w+)\.parquet", line))
    assert broadcast == {"employees", "codes", "org_units", "class_labels", "staff_persons"}
