"""Exactly-once micro-batch output: one folder per batch id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/{BATCH_COLUMN}={batch_id:012d}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write a micro-batch's rows to its own folder; a replayed batch overwrites it."""
    df.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All committed batch folders as one table, with ``batch_id`` as a column."""
    return spark.read.parquet(out_dir).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))
