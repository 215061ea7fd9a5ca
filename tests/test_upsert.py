"""The article table that is updated in place: latest versions, untouched partitions, reruns and restarts."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from kfoodtext.operators.articles import latest_article_per_uid
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.upsert import read_upserted_articles, upsert_articles
from kfoodtext.streaming.articles import start_latest_article_stream


def files(table):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{table}/*/*.parquet")}


def check_latest(spark, table, articles):
    found = {r.uid: r for r in read_upserted_articles(spark, table).collect()}
    wanted = {r.uid: r.datetime for r in latest_article_per_uid(articles).collect()}
    assert {uid: r.datetime for uid, r in found.items()} == wanted
    times = {r.uid: sorted(r.times) for r in articles.groupBy("uid").agg(F.collect_set("datetime").alias("times")).collect()}
    assert {uid: r.versions for uid, r in found.items()} == times


def test_updates_rewrite_only_what_changes(spark, small_dir, scratch):
    articles, table = read_table(spark, small_dir, "news_articles"), os.path.join(scratch, "table")
    old = articles.where("datetime < '2016-06-01' OR datetime IS NULL")
    assert len(upsert_articles(table, old, buckets=16)) > 1
    check_latest(spark, table, old)
    before = files(table)
    newer = articles.where("datetime >= '2016-06-01'").limit(2)
    changed = upsert_articles(table, newer, buckets=16)
    after = files(table)
    assert 1 <= len(changed) <= 2
    assert {p for p in before if after.get(p) != before[p]} <= {p for p in before for n in changed if f"uid_bucket={n}/" in p}
    upsert_articles(table, articles, buckets=16)
    check_latest(spark, table, articles)
    settled = files(table)
    assert upsert_articles(table, articles, buckets=16) == [] and files(table) == settled
    assert upsert_articles(table, articles.limit(0), buckets=16) == []


def test_stream_goes_on_after_a_restart(spark, small_dir, scratch):
    articles = read_table(spark, small_dir, "news_articles")
    landing, table, checkpoint = (os.path.join(scratch, name) for name in ("landing", "table", "checkpoint"))
    for part in ("idx % 2 = 0", "idx % 2 = 1 OR idx IS NULL"):
        articles.where(part).repartition(2).write.mode("append").parquet(landing)
        start_latest_article_stream(spark, landing, table, checkpoint, files_per_batch=1, available_now=True, buckets=4).awaitTermination()
    check_latest(spark, table, articles)
