"""An article table that is kept up to date in place, partition by partition.

The table holds the latest version of each article and the publication times of
all versions seen. It is partitioned by a hash of ``uid``, so an update reads
and rewrites only the partitions where something changes. All others keep their
files, and taking in the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.operators.articles import row_fingerprint
from kfoodtext.session import work_root
from kfoodtext.sources.feed import ARTICLE_COLUMNS

PARTITION = "uid_bucket"


def _partition(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("uid"), F.lit(buckets)).cast("int").alias(PARTITION)


def _latest(rows: DataFrame) -> DataFrame:
    """Per uid the row with the latest datetime (null loses; on ties a new row wins), and the times of all versions."""
    order = F.struct("datetime", "is_new", row_fingerprint(*ARTICLE_COLUMNS))
    return rows.groupBy(PARTITION, "uid").agg(
        F.max_by(F.struct(*ARTICLE_COLUMNS), order).alias("row"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"),
        F.max(F.when(~F.col("is_new"), F.col("state"))).alias("before"),
    )


def upsert_articles(table_path: str, articles: DataFrame, buckets: int = 256) -> list[int]:
    """Take ``articles`` into the table at ``table_path``, which the first call creates; returns the partitions rewritten.

    ``buckets`` is the number of partitions and must stay the same for a table.
    The write is committed at once for all partitions; a run that stops before
    that leaves the table as it was. There may be only one writer at a time.
    """
    spark = articles.sparkSession
    work_root(spark)  # makes sure a checkpoint folder is set
    # Repeated versions are dropped before the shuffle by key, and only their times are gathered.
    own = F.when(F.col("datetime").isNotNull(), F.array("datetime")).otherwise(F.array().cast("array<timestamp>"))
    fresh = articles.select(*ARTICLE_COLUMNS).dropDuplicates().select(
        *ARTICLE_COLUMNS, own.alias("versions"), F.lit(True).alias("is_new"), F.lit(None).cast("string").alias("state"), _partition(buckets)
    )
    rows = fresh
    if _exists(spark, table_path):
        touched = [r[0] for r in fresh.select(PARTITION).distinct().collect()]  # at most ``buckets`` numbers
        current = spark.read.parquet(table_path).where(F.col(PARTITION).isin(touched))
        state = row_fingerprint(*ARTICLE_COLUMNS, "versions")
        rows = current.select(*ARTICLE_COLUMNS, "versions", F.lit(False).alias("is_new"), state.alias("state"), PARTITION).unionByName(fresh)
    merged = _latest(rows).select("row.*", "versions", "before", PARTITION).checkpoint()
    is_changed = ~F.col("before").eqNullSafe(row_fingerprint(*ARTICLE_COLUMNS, "versions"))
    changed = sorted(r[0] for r in merged.where(is_changed).select(PARTITION).distinct().collect())
    if changed:
        merged.where(F.col(PARTITION).isin(changed)).drop("before").repartition(PARTITION).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(PARTITION).parquet(table_path)
    return changed


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_upserted_articles(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of each article, with the ``versions`` seen."""
    return spark.read.parquet(table_path).select(*ARTICLE_COLUMNS, "versions")
