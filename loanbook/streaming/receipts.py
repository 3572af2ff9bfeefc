"""Monthly collected amounts per loan and ledger, maintained from receipts arriving as a stream.

A receipt can arrive weeks after it was made, in any order of files, and the feed can deliver one
receipt twice. So no receipt is ever too late: each micro-batch stores its receipts by the month
they were made in, and then rewrites the totals of the months it touched from all receipts stored
for them, each receipt id once. Copies of a receipt share their creation time, so they meet in one
month. Both steps replace whole partitions, so a batch that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.sources.portfolio import TABLE_SCHEMAS
from loanbook.sources.sinks import replace_partitions

TOTAL = T.DecimalType(26, 2)


def read_receipt_stream(spark: SparkSession, location: str, files_per_batch: int = 1000) -> DataFrame:
    """The receipts files of `location` as a stream, with their declared schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS["receipts"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{location.rstrip('/')}/receipts*.parquet")
    )


def month_sums(receipts: DataFrame) -> DataFrame:
    """Count and sums of the given receipts per company, loan, ledger and month of creation."""
    return receipts.groupBy(
        "company_id", "loan_id", "deferred_ledger", F.trunc("created_at", "month").cast(T.DateType()).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("receipt_count"),
        F.sum("principal").cast(TOTAL).alias("principal"),
        F.sum("interest").cast(TOTAL).alias("interest"),
        F.sum("penalty").cast(TOTAL).alias("penalties"),
    )


def store_batch(batch: DataFrame, batch_id: int, receipts_table: str, totals_table: str) -> None:
    """Store one batch's receipts and bring the totals of its months up to date."""
    spark = batch.sparkSession
    dated = batch.withColumns({
        "batch": F.lit(batch_id).cast(T.LongType()), "month": F.trunc("created_at", "month").cast(T.DateType()),
    })
    replace_partitions(dated, receipts_table, ("month", "batch"))
    stored = spark.table(receipts_table)
    touched = [row["month"] for row in stored.where(F.col("batch") == batch_id).select("month").distinct().collect()]
    if touched:
        once = stored.where(F.col("month").isin(touched)).dropDuplicates(["month", "receipt_id"])
        replace_partitions(month_sums(once), totals_table, ("month",))


def run_monthly_totals(receipts: DataFrame, receipts_table: str, totals_table: str, checkpoint_path: str) -> None:
    """Process everything available now into the two tables, resuming from the checkpoint."""
    query = (
        receipts.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, receipts_table, totals_table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


TOTALS_COLUMNS = (
    "company_id", "loan_id", "deferred_ledger", "month", "receipt_count", "principal", "interest", "penalties"
)


def read_monthly_totals(spark: SparkSession, totals_table: str) -> DataFrame:
    """The maintained table: one row per company, loan, ledger and month."""
    spark.catalog.refreshTable(totals_table)  # the stream replaces files behind this session's back
    return spark.table(totals_table).select(*TOTALS_COLUMNS)


STREAM_RECEIPT_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT receipt_id, company_id, loan_id, deferred_ledger, created_at, principal, interest, penalty
           FROM receipts)
SELECT company_id, loan_id, deferred_ledger, CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*)::BIGINT AS receipt_count,
       CAST(sum(principal) AS DECIMAL(26,2)) AS principal, CAST(sum(interest) AS DECIMAL(26,2)) AS interest,
       CAST(sum(penalty) AS DECIMAL(26,2)) AS penalties
FROM u GROUP BY ALL
"""
