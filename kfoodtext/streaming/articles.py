"""Streams over article rows arriving as Parquet files: tagging, annotation and latest versions.

Tagging and annotation are stateless per row, so they append through Spark's file sink, which
records committed batches in the output's ``_spark_metadata`` log and, with
the checkpoint, writes each input row exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kfoodtext.operators.lexicon import annotate_tokens
from kfoodtext.operators.tagging import tag_articles, with_rule_tags
from kfoodtext.sources.tagged import tag_elements
from kfoodtext.sources.upsert import upsert_articles

ARTICLE_SCHEMA = "idx int, media string, url string, title string, content string, datetime timestamp, uid string"


def article_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 100) -> DataFrame:
    return (
        spark.readStream.schema(ARTICLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _start_append(df: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool,
                  processing_time: str) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(out_dir)


def start_tag_stream(spark: SparkSession, source_dir: str, tags_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 100, available_now: bool = False,
                     processing_time: str = "1 minute") -> StreamingQuery:
    """Tag article rows by the built-in rules as they arrive; append ``uid, tags``."""
    tagged = tag_articles(article_stream(spark, source_dir, files_per_batch))
    return _start_append(tagged, tags_dir, checkpoint_dir, available_now, processing_time)


def start_annotate_stream(spark: SparkSession, source_dir: str, lexicon: DataFrame, out_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 100, available_now: bool = False,
                          processing_time: str = "1 minute") -> StreamingQuery:
    """Append lexicon matches of rule-tagged tokens as article rows arrive.

    The lexicon is a static table fixed for the run; each micro-batch is
    joined to it (a stream-static join keeps no state).
    """
    articles = article_stream(spark, source_dir, files_per_batch).select("uid", "content")
    elements = tag_elements(with_rule_tags(articles).select("uid", "tags"))
    matches = annotate_tokens(elements, lexicon, dedupe=False)
    return _start_append(matches, out_dir, checkpoint_dir, available_now, processing_time)


def start_latest_article_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                                files_per_batch: int = 100, available_now: bool = False,
                                processing_time: str = "1 minute", buckets: int = 256) -> StreamingQuery:
    """Keep the latest version of every article that lands in ``source_dir``.

    Each micro-batch is taken into the table of :mod:`kfoodtext.sources.upsert`.
    The table itself is the state, so it outlives the checkpoint, and a batch
    that is replayed after a restart changes nothing.
    """

    def take_in(batch: DataFrame, _: int) -> None:
        upsert_articles(table_path, batch, buckets)

    writer = article_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
