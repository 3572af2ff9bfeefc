"""Alerts for installments that weren't paid by their due date, from a stream of installments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.sources.portfolio import TABLE_SCHEMAS
from loanbook.sources.sinks import replace_partitions

KEY = ["company_id", "loan_id", "installment_no"]
COLUMNS = (*KEY, "due_on", "paid_at", "days_open")


def read_installment_stream(spark: SparkSession, location: str, files_per_batch: int = 1000) -> DataFrame:
    """The installments files of `location` as a stream, with their declared schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS["installments"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{location.rstrip('/')}/installments*.parquet")
    )


def missed_payments(installments: DataFrame, as_of: dt.date) -> DataFrame:
    """Installments due before `as_of` that are open, or were paid on a later day than due.

    Installment 0 is no payment. A paid installment without a payment time counts as paid in time.
    Whether an installment raises an alert depends on its own row alone, so the order of arrival
    doesn't matter and no state is kept between batches.
    """
    paid_late = (F.col("status") == "C") & (F.to_date("paid_at") > F.col("due_on"))
    paid_at = F.when(F.col("status") == "C", F.col("paid_at"))
    return installments.where(
        (F.col("installment_no") > 0) & (F.col("due_on") < F.lit(as_of)) & ((F.col("status") == "A") | paid_late)
    ).select(
        *KEY, "due_on", paid_at.alias("paid_at"),
        F.date_diff(F.coalesce(F.to_date(paid_at), F.lit(as_of)), "due_on").alias("days_open"),
    )


def run_alerts(installments: DataFrame, alerts_table: str, checkpoint_path: str, as_of: dt.date) -> None:
    """Write the alerts of everything available now, going on from the checkpoint.

    Each batch has a partition of its own, which it replaces if it runs again after a stop.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        alerts = missed_payments(batch, as_of).withColumn("batch", F.lit(batch_id).cast("long"))
        replace_partitions(alerts, alerts_table, ("batch",))

    query = (
        installments.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(store).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_alerts(spark: SparkSession, alerts_table: str) -> DataFrame:
    """The alerts raised so far; an installment that was delivered twice has one."""
    spark.catalog.refreshTable(alerts_table)  # the stream replaces files behind this session's back
    return spark.table(alerts_table).select(*COLUMNS).dropDuplicates(KEY)


STREAM_MISSED_PAYMENTS_SQL = """
SELECT DISTINCT company_id, loan_id, installment_no, due_on, CASE WHEN status = 'C' THEN paid_at END AS paid_at,
       CAST(CASE WHEN status = 'C' THEN CAST(paid_at AS DATE) ELSE DATE '2026-03-31' END - due_on AS INTEGER) AS days_open
FROM installments
WHERE installment_no > 0 AND due_on < DATE '2026-03-31'
  AND (status = 'A' OR (status = 'C' AND CAST(paid_at AS DATE) > due_on))
"""
