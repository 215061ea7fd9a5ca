"""File-to-file jobs: ingest from gzip exports, text export, trial files and upsert versions."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from kfoodtext.functions.tagging import NOUN_PARTICLE_TAG_PATTERN
from kfoodtext.operators.tagging import filter_tags, render_tagged_text
from kfoodtext.plans import tagging
from kfoodtext.sources.tables import read_table, table_path
from kfoodtext.sources.tagged import normalize_tag_table


def write_exports(spark, data_dir, folder):
    lines = read_table(spark, data_dir, "feed_lines").toPandas()
    for name, group in lines.groupby("file_name"):
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(group.sort_values("line_no")["value"]) + "\n")


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_job_writes_lines_once(spark, data_dir, scratch):
    out = os.path.join(scratch, "text")
    tagging.run_export_job(spark, table_path(data_dir, "tagged_articles"), out, NOUN_PARTICLE_TAG_PATTERN)
    tags = normalize_tag_table(read_table(spark, data_dir, "tagged_articles"))
    want = render_tagged_text(filter_tags(tags), keep_uid=False)
    assert same(spark.read.text(out), want)
    with pytest.raises(Exception):
        tagging.run_export_job(spark, table_path(data_dir, "tagged_articles"), out)


def test_trial_writes_three_files(spark, data_dir):
    df = tagging.tag_articles_trial(spark, data_dir)
    files = df.inputFiles()
    assert df.count() >= 3 and len(files) == 3
