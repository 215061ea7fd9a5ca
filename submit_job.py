"""Run one job of the pipeline from the command line, from files to files.

    spark-submit --py-files kfoodtext.zip submit_job.py ingest EXPORTS ARTICLES
    spark-submit --py-files kfoodtext.zip submit_job.py tag ARTICLES TAGS
    spark-submit --py-files kfoodtext.zip submit_job.py export TAGS TEXT
    spark-submit --py-files kfoodtext.zip submit_job.py count TEXT COUNTS
    spark-submit --py-files kfoodtext.zip submit_job.py annotate TAGS LEXICON LABELS

Paths may lie on any storage that Spark reads. Master, memory and other settings
are those of spark-submit.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kfoodtext.functions.tagging import NOUN_PARTICLE_TAG_PATTERN
from kfoodtext.plans.ingest import run_ingest_job, run_word_count_job
from kfoodtext.plans.lexicon import run_annotate_job
from kfoodtext.plans.tagging import run_export_job, run_tag_job


def parse_arguments(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Run one job of the article pipeline.")
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, purpose: str, **paths: str) -> argparse.ArgumentParser:
        added = jobs.add_parser(name, help=purpose, description=purpose)
        for path, meaning in paths.items():
            added.add_argument(path, help=meaning)
        return added

    ingest = job("ingest", "Load tab-separated exports into the article table.", exports="export files", articles="Parquet table to replace")
    ingest.add_argument("--rejects", help="Parquet table for the lines left out, to replace")
    job("tag", "Tag the article table with parts of speech.", articles="Parquet article table", tags="Parquet tag table to replace")
    export = job("export", "Write the tag table as lines of token_TAG items.", tags="Parquet tag table", text="new text folder")
    export.add_argument("--nouns", action="store_true", help="keep only nouns, pronouns, numerals and particles")
    job("count", "Count the words of text files.", text="text files", counts="new text folder for 'word: count' lines")
    job("annotate", "Label tagged tokens that are lexicon terms.", tags="Parquet tag table", lexicon="lexicon file with a header",
        labels="Parquet table to replace")
    return parser.parse_args(arguments)


def main(arguments: Sequence[str] | None = None) -> None:
    given = parse_arguments(arguments)
    spark = SparkSession.builder.appName(f"kfoodtext {given.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    if given.job == "ingest":
        run_ingest_job(spark, given.exports, given.articles, given.rejects)
    elif given.job == "tag":
        run_tag_job(spark, given.articles, given.tags)
    elif given.job == "export":
        run_export_job(spark, given.tags, given.text, NOUN_PARTICLE_TAG_PATTERN if given.nouns else None)
    elif given.job == "count":
        run_word_count_job(spark, given.text, given.counts)
    else:
        run_annotate_job(spark, given.tags, given.lexicon, given.labels)


if __name__ == "__main__":
    main()
