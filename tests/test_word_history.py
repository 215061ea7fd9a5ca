"""Frequent words from daily sketches, against exact counts."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from kfoodtext.operators.word_history import daily_word_sketches, frequent_words
from kfoodtext.operators.words import text_word_count
from kfoodtext.plans import articles
from kfoodtext.sources.sinks import write_parquet_append
from kfoodtext.sources.tables import read_table

DAYS = ("2020-01-01", "2020-01-31")


def test_small_vocabularies_are_counted_exactly(spark, scratch):
    # Made-up texts; the second batch adds to a day that the first one has.
    first = [("2020-01-01 23:59:59", "a b  a"), ("2020-01-02 00:00:00", "b\nb"), (None, "z z z z"), ("2020-01-02 01:00:00", None)]
    late = [("2020-01-01 08:00:00", "a c"), ("2020-02-01 08:00:00", "d d d d d d")]
    for rows in (first, late):
        df = spark.createDataFrame(rows, "time string, content string")
        write_parquet_append(daily_word_sketches(df.withColumn("datetime", F.col("time").cast("timestamp"))), f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    january = frequent_words(days.where(F.col("day").between(*DAYS)), k=3)
    assert [tuple(r) for r in january.orderBy("rank").collect()] == [(1, "a", 3, 8), (2, "b", 3, 8), (3, "", 1, 8)]
    by_day = frequent_words(days, "day", k=1)
    assert {(r.day, r.word, r.n_est) for r in by_day.collect()} == {
        (date(2020, 1, 1), "a", 3), (date(2020, 1, 2), "b", 2), (date(2020, 2, 1), "d", 6), (None, "z", 4)
    }
    assert frequent_words(days.limit(0)).collect() == []


def test_estimates_keep_their_bound_when_the_vocabulary_overflows(spark, data_dir):
    rows = read_table(spark, data_dir, "news_articles")
    exact = {r.word: r["count"] for r in text_word_count(rows).collect()}
    tracked, size = 384, 512
    assert len(exact) > 4 * size
    found = frequent_words(daily_word_sketches(rows, tracked), k=50).collect()
    assert found[0].n_words == sum(exact.values())
    for r in found:
        assert exact[r.word] <= r.n_est <= exact[r.word] + 3.5 / size * r.n_words


def test_monthly_words_equal_exact_counts(spark, data_dir):
    want = {}
    for r in read_table(spark, data_dir, "news_articles").where("content is not null and datetime is not null").collect():
        lines = r.content.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        want.setdefault(r.datetime.strftime("%Y-%m"), Counter()).update(w for line in lines for w in line.split(" "))
    got = articles.frequent_words_by_month(spark, data_dir).collect()
    assert {r.month for r in got} == set(want)
    for r in got:
        assert (r.n_est, r.n_words) == (want[r.month][r.word], want[r.month].total())
        assert r.n_est == sorted(want[r.month].values(), reverse=True)[r.rank - 1]
