"""Writers for the datasets the jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet_replace(df: DataFrame, path: str) -> None:
    """Replace a Parquet dataset whole. A rerun after a stop writes the same table."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_append(df: DataFrame, path: str) -> None:
    """Append to a Parquet dataset."""
    df.write.mode("append").parquet(path)


def write_text_lines(df: DataFrame, path: str) -> None:
    """Write one line per row of a single string column; fails if ``path`` exists."""
    if len(df.columns) != 1:
        raise ValueError(f"text output needs one string column, got {df.columns}")
    df.write.mode("errorifexists").text(path)
