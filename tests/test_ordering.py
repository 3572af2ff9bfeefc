"""Sliced positions equal a plain row_number window, also for a line holding most rows.

The lines, dates and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators.ordering import position_by_day_and_id

SCHEMA = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("op_id", T.LongType()),
    T.StructField("start", T.DateType()),
])


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot line with most rows: sparse and dense ids, repeated days, missing days.
    for i in range(3000):
        day = None if i % 97 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(40))
        rows.append(("1", 10, rnd.randrange(10**6) if i % 3 else i, day))
    # Copies of one row, and small lines in two companies.
    rows += [("1", 10, 5, dt.date(2020, 1, 2))] * 3
    for line in range(20):
        for j in range(rnd.randrange(1, 6)):
            rows.append((rnd.choice(["1", "2"]), 100 + line, 1000 * line + j, dt.date(2021, 1, 1 + j % 3)))
    return rows


def test_sliced_positions_match_window(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    w = Window.partitionBy("company_id", "line_id").orderBy(F.col("start").asc_nulls_last(), "op_id")
    want = sorted(tuple(r) for r in df.select("*", F.row_number().over(w).alias("position")).collect())
    for block in (1, 7, 4096):
        got = position_by_day_and_id(df, ["company_id", "line_id"], "start", "op_id", block=block)
        assert got.columns == ["company_id", "line_id", "op_id", "start", "position"]
        assert sorted(tuple(r) for r in got.collect()) == want


def test_row_ranking_is_partitioned_by_slice(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    plan = position_by_day_and_id(df, ["company_id", "line_id"], "start", "op_id")._jdf.queryExecution()
    windows = [line for line in plan.executedPlan().toString().splitlines() if "Window [" in line]
    ranking = [line for line in windows if "row_number()" in line]
    assert len(ranking) == 1
    # Partition spec: the line plus its day and id block, so a hot line spreads over many tasks.
    spec = ranking[0].split("], [")[1]
    assert "_day_no" in spec and "_block" in spec
    # The other windows sum sizes: per line over its days, per line and day over its id blocks.
    others = [line for line in windows if line not in ranking]
    assert len(others) == 2 and all("sum(_" in line for line in others)
