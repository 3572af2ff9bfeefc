"""Result tables, staged copies, the CSV export and the receipt stream."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal as Dec

import pytest

from loanbook import jobs
from loanbook.plans import quality
from loanbook.sources import sinks
from loanbook.sources.portfolio import TABLE_SCHEMAS
from loanbook.streaming import receipts as stream
from tests.books import make_book


def _rows(spark, data):
    return spark.createDataFrame(data, "company_id string, customer_id string, error string")


def _new_table() -> str:
    return f"written_{uuid.uuid4().hex}"


def _content(spark, table):
    return sorted(tuple(row) for row in spark.table(table).select("company_id", "customer_id").collect())


def test_second_write_replaces_the_first(spark, scratch_dir):
    table = _new_table()
    sinks.write_table(_rows(spark, [("1", "a", None), ("5", "b", "E")]), table, scratch_dir, ("customer_id",))
    sinks.write_table(_rows(spark, [("1", "x", None), ("5", "y", None)]), table, scratch_dir, ("customer_id",))
    assert _content(spark, table) == [("1", "x"), ("5", "y")]
    folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), table)
    assert spark.read.parquet(folder).count() == 2
    assert os.listdir(scratch_dir) == []


def test_refresh_replaces_one_company(spark, scratch_dir):
    table = _new_table()
    sinks.write_table(_rows(spark, [("1", "x", None), ("5", "y", None)]), table, scratch_dir)
    for _ in range(2):
        sinks.refresh_company(_rows(spark, [("1", "z", None), ("5", "other", None)]), table, scratch_dir, "1")
        assert _content(spark, table) == [("1", "z"), ("5", "y")]
    sinks.refresh_company(_rows(spark, []), table, scratch_dir, "5")
    assert _content(spark, table) == [("1", "z")]


def test_empty_result_makes_an_empty_table(spark, scratch_dir):
    table = _new_table()
    sinks.write_table(_rows(spark, []), table, scratch_dir)
    assert _content(spark, table) == []


def test_refused_write_leaves_earlier_output(spark, scratch_dir):
    table = _new_table()
    sinks.write_table(_rows(spark, [("1", "a", None)]), table, scratch_dir, validate=quality.require_no_errors)
    with pytest.raises(quality.HistoryErrors):
        sinks.write_table(_rows(spark, [("1", "b", "NO_RATE")]), table, scratch_dir, validate=quality.require_no_errors)
    assert _content(spark, table) == [("1", "a")]


def test_csv_export_has_one_folder_per_value_with_header(spark, scratch_dir):
    df = spark.createDataFrame([("R1", 2), ("R1", 1), ("R2", 3)], "role_id string, operation_id int")
    path = sinks.export_csv_by_partition(df, scratch_dir, "role_id", "operation_id")
    back = spark.read.option("header", True).csv(path)
    assert sorted(n for n in os.listdir(path) if not n.startswith(".")) == [
        "_SUCCESS", "role_id_part=R1", "role_id_part=R2"]
    assert [r["operation_id"] for r in back.filter("role_id = 'R1'").collect()] == ["1", "2"]


def _run_stream(spark, location, tables, files_per_batch=1):
    receipts, totals, checkpoint = tables
    stream.run_monthly_totals(stream.read_receipt_stream(spark, location, files_per_batch), receipts, totals, checkpoint)
    return sorted(tuple(row) for row in stream.read_monthly_totals(spark, totals).collect())


def test_stream_loses_nothing_in_any_order_of_files(spark, scratch_dir):
    # Made-up receipts over five months, arriving up to 40 days late; every tenth one comes twice.
    start, rows = dt.datetime(2026, 1, 1, 9), []
    for i in range(200):
        made = start + dt.timedelta(hours=17 * i)
        row = (i, "1", 100 + i % 3, i % 2 == 0, made, made + dt.timedelta(days=i * 7 % 41), Dec("10.00"), Dec("1.00"), None, "X")
        rows += [row, row] if i % 10 == 0 else [row]
    whole = make_book(spark, receipts=rows)
    expected = _run_stream(spark, whole.location, (_new_table(), _new_table(), os.path.join(scratch_dir, "one")))
    assert sum(row[4] for row in expected) == 200 and len({row[:4] for row in expected}) == len(expected)

    parts = make_book(spark)
    tables = (_new_table(), _new_table(), os.path.join(scratch_dir, "four"))
    for k in range(4):
        # The newest arrivals first, with a restart after each file.
        part = spark.createDataFrame(rows[3 - k :: 4], TABLE_SCHEMAS["receipts"])
        part.coalesce(1).write.parquet(os.path.join(parts.location, f"receipts_{k}.parquet"))
        got = _run_stream(spark, parts.location, tables)
    assert got == expected


def test_replayed_batch_counts_once(spark):
    # Made-up receipts of one batch, stored twice as a restart after a failure would.
    at = dt.datetime(2026, 3, 5, 10)
    batch = spark.createDataFrame(
        [(1, "1", 100, False, at, at, Dec("10.00"), Dec("1.00"), None, "X")], TABLE_SCHEMAS["receipts"]
    )
    receipts, totals = _new_table(), _new_table()
    for _ in range(2):
        stream.store_batch(batch, 0, receipts, totals)
    got = [tuple(r) for r in stream.read_monthly_totals(spark, totals).collect()]
    assert got == [("1", 100, False, dt.date(2026, 3, 1), 1, Dec("10.00"), Dec("1.00"), None)]


def test_quarantine_withholds_whole_customers(spark):
    rows = spark.createDataFrame(
        [("A", "1", "FL", 1, None), ("A", "5", "BL", 2, "NO_RATE"), ("B", "1", "FL", 3, None)],
        "customer_id string, company_id string, record_type string, operation_id bigint, error string",
    )
    kept = sorted(r["customer_id"] for r in quality.withhold_failing_customers(rows).collect())
    assert kept == ["B"]
    withheld = quality.failing_customers(rows).first()
    assert (withheld["customer_id"], withheld["error"]) == ("A", "NO_RATE")


def test_strict_validation_summary_fails_on_any_failure(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    summary = jobs.validation_summary(spark, location).first()
    assert summary["failed"] > 0
    spark.conf.set("loanbook.strict", "true")
    try:
        with pytest.raises(quality.ValidationFailed, match=f"{summary['failed']} of {summary['checked']}"):
            jobs.validation_summary(spark, location)
    finally:
        spark.conf.unset("loanbook.strict")


def test_missing_parameter_fails_even_a_count(spark):
    with pytest.raises(Exception, match="missing parameter"):
        jobs.scope.resolve_parameters(make_book(spark)).count()
