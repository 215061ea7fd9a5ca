"""Locate and read the named Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``feed_lines``, ``news_articles``, ``tagged_articles`` and ``lexicon_entries``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir`` (local path or URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; columns are pruned and filters pushed down by the planner."""
    return spark.read.parquet(table_path(tables_dir, name))
