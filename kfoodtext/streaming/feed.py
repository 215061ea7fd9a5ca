"""Continuous ingest of export files as they land in a folder.

The stream lists new files with the ``binaryFile`` source, selecting only
their paths, so file contents are not read by the stream itself. Each
micro-batch then reads its files whole (gzip text cannot be split, and whole
files keep line numbers), applies the ingest rules and writes the kept rows,
with provenance, to the batch's own folder of the article table. The
checkpoint records which files were handed to which batch, so each file is
picked up once, and a replayed batch rewrites its folder instead of
appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kfoodtext.sources.feed import ingest_feed_lines, read_feed_files
from kfoodtext.streaming.sinks import read_batches, write_batch

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_feed_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 100,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start ingesting export files (``*.csv.gz`` or plain text) landing in ``landing_dir``."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
        .select("path")
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        # The paths of one micro-batch are bounded by files_per_batch.
        paths = [r.path for r in batch.collect()]
        if not paths:
            return
        rows = ingest_feed_lines(read_feed_files(spark, paths), provenance=True)
        write_batch(rows, table_dir, batch_id)

    writer = files.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended article table without its batch column."""
    return read_batches(spark, table_dir).drop("batch_id")
