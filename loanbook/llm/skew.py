"""Joins that stay spread over tasks although a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key counts as frequent if it holds more than this share of all rows, so fewer than 1000 do.
FREQUENT = 1 / 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Every row with what `table` holds for its key.

    `table` has each key of `rows` once, and in the column `count` how many rows have it. Fewer
    than 1000 keys can be frequent, so these are sent to every task, and their rows stay where
    they are; only the rows of other keys are shuffled. Both tables are read twice.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = table.where(F.col(count) > total * FREQUENT)
    other = table.where(F.col(count) <= total * FREQUENT)
    return rows.join(F.broadcast(frequent), key).unionByName(
        rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(other, key)
    )
