"""Reports over the small tables that are simple enough to state in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from kfoodtext.functions.text import is_blank
from kfoodtext.plans import articles as article_jobs
from kfoodtext.plans import tagging as tagging_jobs
from kfoodtext.sources.tables import read_table
from tests import brute


def line(tags):
    return brute.strip(" ".join(f"{token}_{tag}" for token, tag in tags))


def test_tagged_rows_and_their_word_count(spark, small_dir):
    lists = [(r.uid, [tuple(t) for t in r.tags]) for r in read_table(spark, small_dir, "tagged_articles").collect()]
    rows = tagging_jobs.tagged_token_rows(spark, small_dir).select("uid", "pos", "token", "tag").collect()
    assert Counter(map(tuple, rows)) == Counter((uid, i, *t) for uid, tags in lists for i, t in enumerate(tags))
    counts = {r.word: r["count"] for r in tagging_jobs.tagged_text_word_count(spark, small_dir).collect()}
    assert counts == Counter(word for _, tags in lists for word in line(tags).split(" "))


def test_articles_per_media_month(spark, small_dir):
    groups = defaultdict(list)
    for r in read_table(spark, small_dir, "news_articles").collect():
        groups[r.media, r.datetime and f"{r.datetime:%Y-%m}"].append(r)
    want = {key: (len(own), len({r.uid for r in own}), sum(not (r.content or "").strip("\t\n\x0b\x0c\r ") for r in own)) for key, own in groups.items()}
    got = {(r.media, r.month): (r.n_rows, r.n_uids, r.n_empty) for r in article_jobs.articles_per_media_month(spark, small_dir).collect()}
    assert got == want


def test_blank_means_ascii_white_space_only(spark):
    texts = [None, "", " \t\r\n\x0b\x0c", "\x85", " \u2028", "\n ", "a"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(is_blank(df.t)).collect()] == [True] * 3 + [False] * 4
