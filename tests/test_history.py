"""Invariants of the credit history on sf0.01: the group is the union of its companies, one
customer is a filter of the group, sections agree with their selections, and plans stay free
of Python UDFs and cartesian products."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanbook.operators import relations, scope
from loanbook.plans import cohorts, history, provisions, quality
from loanbook.sources.portfolio import load_book
from tests.books import PARAMETERS, make_book

REPORT = dt.date(2026, 3, 31)


@pytest.fixture(scope="module")
def book(spark):
    return load_book(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def group(book):
    return [tuple(r) for r in history.group_credit_history(book, REPORT).collect()]


def test_group_is_union_of_member_companies(book, group):
    parts = Counter()
    members = scope.company_in_group(book).where("in_group").collect()
    for company in (row["company_id"] for row in members):
        parts.update(tuple(r) for r in history.credit_history_company(book, REPORT, company).collect())
    assert parts == Counter(group)


def test_one_customer_is_a_filter_of_the_group(book, group):
    customer = cohorts.top_customers(cohorts.multi_company_cohort(book), 1).first()["person_id"]
    mine = Counter(tuple(r) for r in history.customer_credit_history(book, REPORT, customer).collect())
    assert mine and mine == Counter(r for r in group if r[0] == customer)


def test_sections_follow_their_selections(book):
    rows = history.credit_history(book, REPORT)
    drawings = rows.filter("record_type = 'BL'").select(
        "customer_id", "company_id", F.col("parent_operation_id").alias("line_operation_id"),
        F.col("operation_id").alias("drawing_operation_id"))
    expected = relations.customer_line_drawings(book)
    assert Counter(map(tuple, drawings.collect())) == Counter(map(tuple, expected.collect()))
    standalone = rows.filter("record_type = 'FL'").select("customer_id", "company_id", "operation_id")
    chosen = relations.customer_standalone_operations(book).select("customer_id", "company_id", "operation_id")
    assert Counter(map(tuple, standalone.collect())) == Counter(map(tuple, chosen.collect()))
    guarantees = rows.filter("record_type = 'IND'").count()
    assert guarantees == relations.guaranteed_operations(book).count()


def test_unused_slots_are_zero_for_drawings_and_null_for_lines(book):
    rows = history.credit_history(book, REPORT)
    bl = rows.filter("record_type = 'BL'").agg(F.max("days_late_1"), F.max("days_late_2")).first()
    assert tuple(bl) == (0, 0)
    lin = rows.filter("record_type = 'LIN'").filter(F.col("days_late_1").isNotNull()).count()
    assert lin == 0


def test_history_rows_keep_the_table_rules(book):
    assert quality.check_history_contract(history.group_credit_history(book, REPORT)).count() == 0


def test_validation_marks_every_subject(book):
    results = quality.validate_portfolio(book, REPORT)
    summary = quality.validation_summary(results).first()
    assert summary["checked"] == results.count() == min(500, cohorts.multi_company_cohort(book).count())
    assert summary["passed"] + summary["failed"] == summary["checked"]


@pytest.mark.parametrize("build", [
    lambda b: history.group_credit_history(b, REPORT),
    lambda b: quality.validate_portfolio(b, REPORT),
])
def test_plans_have_no_python_or_cartesian_steps(spark, book, build):
    plan = build(book)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_history_reads_each_ledger_a_bounded_number_of_times(book):
    # The three operation sections share one feature join, and one read of the installments
    # gives both the due-date bounds and the recent payments; month-end snapshots are read once.
    plan = history.group_credit_history(book, REPORT)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("installments.parquet") == 1
    assert plan.count("loan_snapshots.parquet") == 1
    assert plan.count("fx_rates.parquet") <= 2


def test_customer_exposure_matches_a_brute_force_sum(book):
    from loanbook.plans import exposure

    rows = history.group_credit_history(book, REPORT)
    got = {(r["customer_id"], r["company_id"]): r.asDict() for r in exposure.customer_exposure(rows).collect()}
    want = {}
    for r in rows.collect():
        key = (r["customer_id"], r["company_id"])
        w = want.setdefault(key, {"own": Decimal(0), "lines": 0, "guaranteed": Decimal(0), "overdue": None, "errors": 0})
        if r["record_type"] in ("BL", "FL"):
            w["own"] += r["direct_usd"] or 0
            if r["days_overdue"] is not None:
                w["overdue"] = max(w["overdue"] or r["days_overdue"], r["days_overdue"])
        if r["record_type"] == "LIN":
            w["lines"] += 1
        if r["record_type"] == "IND":
            w["guaranteed"] += r["direct_usd"] or 0
        w["errors"] += r["error"] is not None
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g["own_direct_usd"], g["lines"], g["guaranteed_usd"], g["max_days_overdue"], g["error_rows"]) == (
            w["own"], w["lines"], w["guaranteed"], w["overdue"], w["errors"]), key


def test_contract_check_reports_each_broken_rule(spark):
    # Made-up history rows: one clean, one breaking every kind of rule.
    def row(**values):
        base = {c: None for c in history.HISTORY_COLUMNS}
        base.update(customer_id="P1", company_id="1", record_type="FL", operation_id=7)
        base.update(values)
        return tuple(base[c] for c in history.HISTORY_COLUMNS)

    rows = [
        row(),
        row(company_id=None, record_type="XX", operation_id=12_345_678_901, currency="é" * 31,
            days_late_3=-100_000, account_no="1" * 21),
    ]
    broken = quality.check_history_contract(spark.createDataFrame(rows, history.HISTORY_SCHEMA))
    found = sorted((r["rule"], r["column"]) for r in broken.collect())
    assert found == sorted([
        ("NOT_NULL", "company_id"), ("RECORD_TYPE", "record_type"), ("WIDTH", "operation_id"),
        ("WIDTH", "currency"), ("WIDTH", "days_late_3"), ("WIDTH", "account_no"),
    ])


def test_provision_coverage_matches_a_brute_force_join(spark, book):
    from decimal import ROUND_HALF_UP, Decimal

    from loanbook import jobs

    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {(r["customer_id"], r["company_id"]): r.asDict() for r in jobs.provision_coverage(spark, location).collect()}
    members = {row["company_id"] for row in scope.company_in_group(book).where("in_group").collect()}
    want = {}

    def entry(key):
        return want.setdefault(key, {"direct": Decimal(0), "contingent": Decimal(0), "held": Decimal(0),
                                     "held_contingent": Decimal(0)})

    for r in history.group_credit_history(book, REPORT).collect():
        if r["record_type"] in ("BL", "FL"):
            w = entry((r["customer_id"], r["company_id"]))
            w["direct"] += r["direct_usd"] or 0
            w["contingent"] += r["contingent_usd"] or 0
        else:
            entry((r["customer_id"], r["company_id"]))
    for r in provisions.provision_detail(book, REPORT).collect():
        if r["company_id"] in members:
            w = entry((r["person_id"], r["company_id"]))
            w["held"] += r["direct_usd"] or 0
            w["held_contingent"] += r["contingent_usd"] or 0

    def ratio(a, b):
        return None if b == 0 else (a / b).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)

    assert set(got) == set(want)
    assert any(w["held"] and w["direct"] for w in want.values())
    for key, w in want.items():
        g = got[key]
        assert (g["own_direct_usd"], g["own_contingent_usd"], g["total_provision"], g["total_contingent"]) == (
            w["direct"], w["contingent"], w["held"], w["held_contingent"]), key
        assert g["direct_coverage"] == ratio(w["held"], w["direct"]), key
        assert g["contingent_coverage"] == ratio(w["held_contingent"], w["contingent"]), key


def test_first_error_follows_the_load_order(spark):
    # Made-up history rows of one customer: line 10 with a failing drawing, line 20 failing
    # itself, and a failing standalone operation; the drawing comes first in a load.
    def row(record_type, op, error, parent=None, position=None, start=None):
        base = {c: None for c in history.HISTORY_COLUMNS}
        base.update(customer_id="P1", company_id="1", record_type=record_type, operation_id=op, error=error,
                    parent_operation_id=parent, line_position=position, start_date=start)
        return tuple(base[c] for c in history.HISTORY_COLUMNS)

    rows = spark.createDataFrame([
        row("FL", 5, "NO_RATE", position=1, start=dt.date(2020, 1, 1)),
        row("LIN", 20, "UNKNOWN_PRODUCT"),
        row("LIN", 10, None),
        row("BL", 99, "UNKNOWN_STATUS", parent=10, position=2),
        row("BL", 98, None, parent=10, position=1),
    ], history.HISTORY_SCHEMA)
    subjects = spark.createDataFrame([("P1",)], "person_id string")
    got = quality.validate_customers(rows, subjects).first()
    assert (got["result"], got["error_rows"], got["error_record_type"], got["error_operation_id"]) == (
        "FAIL", 3, "BL", 99)


def test_standalone_errors_follow_the_operations_own_start(spark):
    # Made up: operation 2 started first, but its loan was opened last; both lack a rate.
    def operation(number, start):
        return (number, "1", "D", 1, 1, 1, "3", Decimal(100), start, "N", None, "N", None, None, 1)

    def loan(number, opened):
        return (number, "1", number, "D", "N", 1, "3", Decimal(100), opened, opened, None, None, "E1", Decimal(100), None)

    named = [("operation_type", None, None, "1", "Loans", None), ("instrument", "1", None, "1", "One", None),
             ("product", "1", 1, "1", "One", None), ("status", None, None, "D", "Disbursed", "DES"),
             ("currency", None, None, "3", "Other", "OTH")]
    book = make_book(
        spark,
        codes=PARAMETERS + named,
        operations=[operation(1, dt.date(2025, 2, 1)), operation(2, dt.date(2025, 1, 1)), operation(3, dt.date(2025, 3, 1))],
        loans=[loan(1, dt.date(2025, 2, 1)), loan(2, dt.date(2025, 6, 1))],
        parties=[("1", number, "P1", "D", "S", None) for number in (1, 2, 3)],
    )
    rows = history.credit_history(book, dt.date(2026, 3, 31))
    assert {row["operation_id"]: row["line_position"] for row in rows.collect()} == {2: 1, 1: 2, 3: 3}
    subjects = spark.createDataFrame([("P1",)], "person_id string")
    assert quality.validate_customers(rows, subjects).first()["error_operation_id"] == 2
    # Operation 3 has no loan, and no join goes by the loans of operations.
    plan = history.operation_features(book, dt.date(2026, 3, 31))._jdf.queryExecution().optimizedPlan().toString()
    on_loan = [line for line in plan.splitlines() if "Join" in line and "loan_id" in line]
    assert on_loan and not any("operation_id" in line for line in on_loan)


def test_coverage_edge_cases(spark):
    # Made-up exposure and provision totals for three customers.
    from loanbook.plans import exposure

    own = spark.createDataFrame(
        [("A", "1", Decimal("200.00"), Decimal("0.00")), ("B", "1", Decimal("-50.00"), Decimal("10.00"))],
        "customer_id string, company_id string, own_direct_usd decimal(26,2), own_contingent_usd decimal(26,2)",
    )
    held = spark.createDataFrame(
        [("1", "A", Decimal("3.00"), Decimal("1.00"), None), ("1", "C", Decimal("7.00"), Decimal("0.00"), "NO_RATE")],
        "company_id string, person_id string, total_provision decimal(26,2), total_contingent decimal(26,2), "
        "error string",
    )
    got = {r["customer_id"]: r for r in exposure.provision_coverage(own, held).collect()}
    assert (got["A"]["direct_coverage"], got["A"]["contingent_coverage"]) == (Decimal("0.0150"), None)
    assert (got["B"]["total_provision"], got["B"]["direct_coverage"]) == (Decimal("0.00"), Decimal("0.0000"))
    assert got["B"]["own_direct_usd"] == Decimal("-50.00")
    assert (got["C"]["own_direct_usd"], got["C"]["direct_coverage"], got["C"]["provision_error"]) == (
        Decimal("0.00"), None, "NO_RATE")
