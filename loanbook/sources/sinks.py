"""Writers for the results: Spark tables partitioned by company, and CSV exports.

A result is first computed into a staging folder of its own, checked there, and then replaces
the table's rows (all of them, or one company's). Run again after a stop, a write gives the same
table. Only rows of the library's own tables are ever replaced, by table name; folders are
removed only if the same run made them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _new_folder(root: str) -> str:
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read back, so that they are computed once.

    Unlike `checkpoint()`, this tells Spark how large the rows are, which steps that are repeated
    many times need for good joins. A lost executor costs nothing that was stored before.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return Staged(df, root).rows


class Staged:
    """A result written to a new folder and read back, for several readers; `release` removes it.

    Leaving a `with` block releases it too. A lost executor reads from the copy again.
    """

    def __init__(self, df: DataFrame, root: str):
        self._spark, self._path = df.sparkSession, _new_folder(root)
        df.write.mode("errorifexists").parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def release(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.release()


def _in_order(df: DataFrame, sort_cols: tuple[str, ...]) -> DataFrame:
    """Range-partitioned, so that a company with a large share of the rows has several files."""
    columns = ("company_id", *sort_cols)
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_table(
    df: DataFrame, table: str, staging: str, sort_cols: tuple[str, ...] = (),
    validate: Callable[[DataFrame], None] | None = None,
) -> None:
    """Replace all rows of `table`, which is partitioned by company_id.

    `validate` gets the computed rows and raises to refuse them; the table then stays as it is.
    """
    with Staged(df, staging) as rows:
        if validate is not None:
            validate(rows)
        _in_order(rows, sort_cols).write.mode("overwrite").format("parquet").partitionBy("company_id").saveAsTable(table)


def refresh_company(
    df: DataFrame, table: str, staging: str, company: str, sort_cols: tuple[str, ...] = (),
    validate: Callable[[DataFrame], None] | None = None,
) -> None:
    """Replace one company's rows in an existing table and keep all others.

    Without rows for the company, the table has none afterwards either.
    """
    spark = df.sparkSession
    with Staged(df.where(F.col("company_id") == company), staging) as rows:
        if validate is not None:
            validate(rows)
        columns = [F.col(name) for name in spark.table(table).columns if name != "company_id"]
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (company_id = {{company}}) SELECT * FROM {{rows}}",
            company=company, rows=_in_order(rows, sort_cols).select(*columns),
        )


def replace_partitions(df: DataFrame, table: str, partition_cols: tuple[str, ...]) -> None:
    """Replace the partitions that occur in `df`; the table is made if it doesn't exist."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.limit(0).write.format("parquet").partitionBy(*partition_cols).saveAsTable(table)
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def partition_counts(table: DataFrame, error_col: str = "error") -> DataFrame:
    """Rows and error rows per company of a written table."""
    return table.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(error_col).alias("error_rows")
    )


def export_csv_by_partition(df: DataFrame, root: str, partition_col: str, order_col: str) -> str:
    """One header CSV folder per value of `partition_col`, rows ordered by `order_col`.

    Each export goes to a new run folder under `root`, which is returned. The partition value
    is copied to a separate column for the layout, so the original column stays in the files.
    A global sort range-partitions the rows, so a large role is split over several files whose
    numbered order is the row order, instead of funnelling through one task.
    """
    path = _new_folder(root)
    part = f"{partition_col}_part"
    (
        df.withColumn(part, F.col(partition_col))
        .orderBy(part, order_col)
        .write.mode("errorifexists")
        .option("header", True)
        .partitionBy(part)
        .csv(path)
    )
    return path
