"""Small helpers that several document jobs use."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.session import new_run_dir, work_root


def renewed(df: DataFrame) -> DataFrame:
    """The same rows and names, with columns that are new to Spark, so that ``df`` can be joined with its own source."""
    return df.select([F.col(c).alias(c) for c in df.columns])


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there."""
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    return renewed(df.checkpoint(eager=True))


class RunTables:
    """Tables that one run of a job writes for itself, each dropped after its last reader to free the disk."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_dir(spark, label)
        self.names: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to shared storage and read back from there."""
        df.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        self.names.add(name)
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote, and the shuffle files of steps that are over.

        Spark deletes shuffle files once the driver's JVM has collected the
        plans that made them, which it would otherwise rarely do.
        """
        self.names.remove(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        jvm.System.gc()


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; a null text is empty."""
    return F.coalesce(text.cast("string").cast("binary"), F.lit(b""))


def text_hash(text: Column) -> Column:
    """The first 16 digits of the text's SHA-256, which tell the texts of one doc_id apart; a null text is empty."""
    return F.substring(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256), 1, 16)


def take_rows(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``copies`` says, with all their columns.

    ``copies``: ``doc_id, text_hash, copies``, one row for each pair at most.
    Rows of ``docs`` that agree in doc_id and text count as one. Rows that are
    not listed are left out.
    """
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id")]
    wanted = copies.where(F.col("copies") > 0).select(*key, F.col("text_hash").alias("_text"), F.col("copies").alias("_copies"))
    rows = docs.select(F.struct("*").alias("_row"), *key, text_hash(F.col("text")).alias("_text"))
    found = rows.join(wanted, ["_id", "_text"]).dropDuplicates(["_id", "_text"])
    return found.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("_row.*")


def ascii_words(data: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and every other byte as it is."""
    return data.lower().split()


def slices_of(texts: pd.Series, most_bytes: int = 4_000_000) -> Iterator[slice]:
    """Cuts a batch into runs of whole texts that stay within ``most_bytes``, or hold one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most_bytes:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if len(texts):
        yield slice(start, len(texts))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    own = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = (total ^ own[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total
