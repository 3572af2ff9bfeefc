"""Paths that every executor sees, and small files that the driver hands to them."""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """A vocabulary or settings file, read once by the driver from any file system."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names unless one is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A path of its own for this run under the checkpoint folder, which all executors share.

    Without a checkpoint folder, a local session gets a temporary one; a cluster is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = f"file://{tempfile.mkdtemp(prefix='loanbook-')}"
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared folder and read back, so that it is computed once."""
    path = new_shared_path(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python workers get at most this many rows at once from what runs inside, which bounds their memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(rows, int(before)) if int(before) > 0 else rows)  # without a limit, it is 0 or less
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def free_memory() -> None:
    """Give back to the system what a task has freed.

    Python workers live on for later tasks and would keep it, next to what those need.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)
