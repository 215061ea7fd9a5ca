"""Streams over landing folders: same rows as the batch jobs, across a restart."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from kfoodtext.operators.lexicon import build_lexicon, candidate_spans, longest_matches
from kfoodtext.operators.tagging import tag_articles
from kfoodtext.plans import tagging as tag_jobs
from kfoodtext.sources.lexicon import lexicon_entries
from kfoodtext.sources.tables import read_table
from kfoodtext.functions.tagging import rule_tokens
from kfoodtext.functions.text import utc_hour_start
from kfoodtext.streaming.articles import start_tag_stream
from kfoodtext.streaming.mentions import read_current_counts, start_hourly_category_stream


def land(spark, data_dir, landing, wave):
    rows = read_table(spark, data_dir, "news_articles").where(F.pmod(F.xxhash64("uid"), F.lit(2)) == wave)
    rows.repartition(2).write.mode("append").parquet(landing)


def run_waves(spark, data_dir, landing, start):
    for wave in (0, 1):
        land(spark, data_dir, landing, wave)
        q = start()
        q.awaitTermination()


def test_tag_stream_survives_restart(spark, data_dir, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    run_waves(spark, data_dir, landing, lambda: start_tag_stream(spark, landing, out, ck, files_per_batch=1, available_now=True))
    got = spark.read.parquet(out)
    want = tag_articles(read_table(spark, data_dir, "news_articles"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_counts_equal_batch_counts(spark, data_dir, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    lexicon = build_lexicon(lexicon_entries(read_table(spark, data_dir, "lexicon_entries")))
    run_waves(spark, data_dir, landing, lambda: start_hourly_category_stream(
        spark, landing, lexicon, out, ck, files_per_batch=1, available_now=True))
    got = {(r.window_start, r.category): (r.n_mentions, r.n_rows) for r in read_current_counts(spark, out).collect()}

    # Batch reference: the join-based matcher, every row counted with its own key.
    arts = read_table(spark, data_dir, "news_articles").where(F.col("datetime").isNotNull())
    keyed = arts.select(F.monotonically_increasing_id().alias("row_id"), "datetime",
                        rule_tokens(F.col("content")).alias("tokens")).cache()
    matches = longest_matches(candidate_spans(keyed, "tokens", keep=("row_id",)), lexicon, key=("row_id",))
    hours = {r.row_id: r.h for r in keyed.select("row_id", utc_hour_start(F.col("datetime")).alias("h")).collect()}
    want = defaultdict(lambda: [0, set()])
    for r in matches.collect():
        w = want[(hours[r.row_id], r.category)]
        w[0] += 1
        w[1].add(r.row_id)
    assert got == {k: (a, len(b)) for k, (a, b) in want.items()}


def test_resumable_tagging_finishes_after_a_stop(spark, data_dir, scratch):
    source = f"{scratch}/articles"
    read_table(spark, data_dir, "news_articles").repartition(4).write.parquet(source)
    tables = f"{scratch}/tables"
    import os

    os.makedirs(tables)
    os.symlink(source, f"{tables}/news_articles.parquet")
    out = f"{scratch}/tags"
    from kfoodtext.plans.resume import is_complete, run_in_units

    stopped = run_in_units(spark, source, out, tag_articles, target_unit_bytes=1, max_units=2)
    assert stopped is None and not is_complete(spark, out)
    done = tag_jobs.tag_articles_resume(spark, tables, out_dir=out)
    assert is_complete(spark, out)
    want = tag_articles(read_table(spark, data_dir, "news_articles"))
    assert done.count() == want.count()
    assert done.exceptAll(want).count() == 0 and want.exceptAll(done).count() == 0
