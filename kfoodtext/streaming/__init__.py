"""Structured Streaming jobs: continuous ingest, tagging, annotation and hourly mention counts.

Every job keeps its progress in a checkpoint folder and writes through a sink
that is exactly-once across restarts: Spark's file sink for plain appends, or
``foreachBatch`` writing each micro-batch to its own folder (overwritten if the
batch is replayed) where a batch needs more than one step.
"""
