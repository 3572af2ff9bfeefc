"""Types of stored tables: narrower ones are widened, others are refused."""

from __future__ import annotations

import os

import pytest

from loanbook.sources.portfolio import TABLE_SCHEMAS, SchemaMismatch, read_table


def _store(spark, folder, **kinds):
    table = spark.createDataFrame([], TABLE_SCHEMAS["installments"])
    table.selectExpr(*(f"CAST({c} AS {kinds.get(c, table.schema[c].dataType.simpleString())}) AS {c}" for c in table.columns)).write.parquet(
        os.path.join(folder, "installments.parquet")
    )


def test_narrower_numbers_are_widened(spark, scratch_dir):
    _store(spark, scratch_dir, loan_id="int", installment_no="smallint")
    assert read_table(spark, scratch_dir, "installments").schema["loan_id"].dataType.simpleString() == "bigint"


def test_other_types_are_refused(spark, scratch_dir):
    _store(spark, scratch_dir, loan_id="string")
    with pytest.raises(SchemaMismatch, match="loan_id"):
        read_table(spark, scratch_dir, "installments")
