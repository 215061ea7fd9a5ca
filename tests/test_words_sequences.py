"""Word counts, look-ahead windows and chunks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from kfoodtext.functions.tagging import rule_tokens
from kfoodtext.operators.amounts import amounts_in_text
from kfoodtext.operators.lexicon import build_lexicon, candidate_spans, lexicon_lookup
from kfoodtext.operators.tagging import tag_articles
from kfoodtext.sources.tagged import tag_elements
from kfoodtext.streaming.mentions import hourly_category_counts
from kfoodtext.operators.sequences import token_chunks, token_lookahead
from kfoodtext.operators.words import text_word_count, word_count, word_count_report
from kfoodtext.sources.tables import read_table


def test_word_count_keeps_empty_words(spark):
    lines = spark.createDataFrame([(" a  b ",), ("",)], "value string")
    got = {r.word: r["count"] for r in word_count(lines).collect()}
    assert got == {"": 4, "a": 1, "b": 1}
    report = {r.value for r in word_count_report(word_count(lines)).collect()}
    assert report == {": 4", "a: 1", "b: 1"}


def test_text_word_count_cuts_lines(spark):
    texts = spark.createDataFrame([("a\nb",), ("a\r\n",), (None,), ("",)], "content string")
    got = {r.word: r["count"] for r in text_word_count(texts).collect()}
    assert got == {"a": 2, "b": 1, "": 2}


def tagged(spark, lists):
    rows = [(f"u{i}", [(str(t), "X") for t in items]) for i, items in enumerate(lists)]
    return spark.createDataFrame(rows, "uid string, tags array<struct<token:string,tag:string>>")


def test_lookahead_and_chunks(spark):
    df = tagged(spark, [[0, 1, 2, 3], [0, 1], []])
    look = sorted((r.uid, r.pos, r.tokens) for r in token_lookahead(df, 3).collect())
    assert look == [("u0", 0, ["0", "1", "2"]), ("u0", 1, ["1", "2", "3"])]
    chunks = sorted((r.uid, r.chunk, r.pos, r.tokens) for r in token_chunks(df, 3).collect())
    assert chunks == [("u0", 0, 0, ["0", "1", "2"]), ("u0", 1, 3, ["3"]), ("u1", 0, 0, ["0", "1"])]
    full = sorted((r.uid, r.chunk) for r in token_chunks(df, 3, keep_remainder=False).collect())
    assert full == [("u0", 0)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=12), min_size=1, max_size=6), st.integers(1, 4))
def test_chunks_rebuild_lists(spark, lists, n):
    df = tagged(spark, lists)
    rows = token_chunks(df, n).collect()
    rebuilt = {}
    for r in sorted(rows, key=lambda r: (r.uid, r.chunk)):
        rebuilt.setdefault(r.uid, []).extend(r.tokens)
    for i, items in enumerate(lists):
        assert rebuilt.get(f"u{i}", []) == [str(t) for t in items]
    windows = token_lookahead(df, n).count()
    assert windows == sum(max(len(items) - n + 1, 0) for items in lists)


def _times_tokenised(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("{2,}?)")  # the pattern that detaches particles


def test_texts_are_tokenised_once(spark):
    articles = spark.createDataFrame([("u", "김치 x", None)], "uid string, content string, datetime timestamp")
    entries = spark.createDataFrame([(1, "food", "김치")], "ordinal int, category string, word string")
    assert _times_tokenised(tag_elements(tag_articles(articles))) == 1
    assert _times_tokenised(hourly_category_counts(articles, lexicon_lookup(build_lexicon(entries)))) == 1
    assert _times_tokenised(amounts_in_text(articles.select(F.col("uid").alias("body"), "content"))) == 1
    tokens = articles.select("uid", rule_tokens(F.col("content")).alias("tokens"))
    assert _times_tokenised(candidate_spans(tokens, "tokens")) == 1
