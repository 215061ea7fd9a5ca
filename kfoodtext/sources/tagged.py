"""The tag table: one row per tagged article, ``uid`` and an ordered tag list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.functions.tagging import as_token_tag_list


def normalize_tag_table(df: DataFrame) -> DataFrame:
    """Give ``tags`` the fields ``token`` and ``tag``.

    Tag tables written from Python tuples carry fields ``_1`` and ``_2``; both
    layouts are read by position.
    """
    return df.select(F.col("uid"), as_token_tag_list(F.col("tags")).alias("tags"))


def read_tag_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet tag table in either struct layout."""
    return normalize_tag_table(spark.read.parquet(path))


def distinct_tag_lists(tagged: DataFrame) -> DataFrame:
    """Exact repeated rows (same uid and same list) once; other lists of a uid kept."""
    return tagged.select("uid", "tags").distinct()


def tag_elements(tagged: DataFrame) -> DataFrame:
    """One row per list element: ``uid, pos`` (0-based), ``token``, ``tag``.

    The outer form keeps Spark from testing the lists for elements first, which
    would compute lists that are not stored, as a tagger's, twice.
    """
    return tagged.select(
        "uid", F.posexplode_outer("tags").alias("pos", "element")
    ).where(F.col("pos").isNotNull()).select(
        "uid",
        F.col("pos").cast("int").alias("pos"),
        F.col("element.token").alias("token"),
        F.col("element.tag").alias("tag"),
    )
