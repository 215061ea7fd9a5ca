"""Hourly lexicon-mention counts per category, kept up to date as article rows arrive.

Each row's matches are found inside the row (see
:func:`kfoodtext.operators.lexicon.with_row_matches`), so the stream has one
stateful operator: the aggregation by (UTC hour, category). It runs without a
watermark, so a late row is still added to its own hour; the state holds one
entry per hour and category, which grows with the time span covered, not
with the number of rows. Updated counts of each micro-batch are written to the
batch's own folder, and the current count of a window is its row in the
latest batch that updated it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kfoodtext.functions.tagging import rule_tokens
from kfoodtext.functions.text import utc_hour_start
from kfoodtext.operators.lexicon import lexicon_lookup, with_row_matches
from kfoodtext.streaming.articles import article_stream
from kfoodtext.streaming.sinks import read_batches, write_batch


def hourly_category_counts(articles: DataFrame, lookup) -> DataFrame:
    """Per (UTC hour, category): ``n_mentions`` and ``n_rows``; works on a batch or a stream."""
    rows = articles.where(F.col("datetime").isNotNull()).select(
        utc_hour_start(F.col("datetime")).alias("window_start"),
        rule_tokens(F.col("content")).alias("tokens"),
    )
    matched = with_row_matches(rows, "tokens", lookup).select("window_start", "matches")
    # The outer form keeps Spark from matching every row twice, first to see whether it has matches.
    per_row = matched.select(
        "window_start",
        "matches",
        F.explode_outer(F.array_distinct(F.transform("matches", lambda m: m["category"]))).alias("category"),
    ).where(F.col("category").isNotNull()).select(
        "window_start",
        "category",
        F.size(F.filter("matches", lambda m: m["category"] == F.col("category"))).alias("n"),
    )
    return per_row.groupBy("window_start", "category").agg(
        F.sum("n").cast("bigint").alias("n_mentions"), F.count(F.lit(1)).alias("n_rows")
    )


def start_hourly_category_stream(spark: SparkSession, source_dir: str, lexicon: DataFrame, out_dir: str,
                                 checkpoint_dir: str, files_per_batch: int = 100, available_now: bool = False,
                                 processing_time: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Start the hourly counts over article rows landing in ``source_dir``.

    ``state_partitions`` sets how many partitions hold the window state when
    the stream first starts (later restarts keep the number recorded in the
    checkpoint); by default the session's ``spark.sql.shuffle.partitions``.
    """
    counts = hourly_category_counts(article_stream(spark, source_dir, files_per_batch), lexicon_lookup(lexicon))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count of every window: its row from the latest batch that updated it."""
    w = Window.partitionBy("window_start", "category").orderBy(F.col("batch_id").desc())
    return (
        read_batches(spark, out_dir)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("window_start", "category", "n_mentions", "n_rows")
    )
