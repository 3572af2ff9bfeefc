"""Tiny portfolio books written from rows built inside a test."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from loanbook.sources.portfolio import PORTFOLIO_TABLES, TABLE_SCHEMAS, load_book

# Parameter rows every book needs; made up for the tests.
PARAMETERS = [
    ("parameter", None, None, "COD_MONEDA_DOLAR", "2", None),
    ("parameter", None, None, "COD_OPER_LINEAS_CR", "9", None),
    ("parameter", None, None, "COD_OPER_CARTERA", "1", None),
    ("parameter", None, None, "COD_OPER_COMEX", "2", None),
    ("parameter", None, None, "COD_OPER_SOBREGIRO", "3", None),
    ("parameter", None, None, "COD_OPER_TARJETA", "4", None),
    ("parameter", None, None, "COD_OPER_FACTORAJE", "5", None),
    ("parameter", None, None, "ANTECEDENTES_CRED", "|1|5|10|", None),
]


def make_book(spark: SparkSession, **tables):
    """Write the given rows (tuples in declared column order) and load them as a book."""
    folder = tempfile.mkdtemp(prefix="book-")
    for name in PORTFOLIO_TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return load_book(spark, folder)
