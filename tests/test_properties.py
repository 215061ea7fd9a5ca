"""Property tests on random text: the tagger, normalisation and word counts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kfoodtext.functions.text import normalize_term
from kfoodtext.operators.tagging import RuleAnalyser, tag_articles
from kfoodtext.operators.words import word_count

# Made-up text: Hangul syllables and jamo, particles, Latin and accented
# letters, digits, punctuation, spaces, tabs, line breaks and an emoji.
PIECES = st.sampled_from(
    ["김치", "수원시", "에서", "을", "를", "은", "는", "의", "와", "가", "ㄱ", "é", "Ω", "abc", "Z", "42", "-", ".",
     "!", "?", "_", " ", "  ", "\t", "\n", "\r\n", " ", "​", "🙂", "×", "강남구의", "고등어는"]
)
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=20)


@settings(max_examples=12, deadline=None)
@given(TEXTS)
def test_spark_tagger_equals_python_rules(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "uid string, content string")
    got = {r.uid: [(t.token, t.tag) for t in r.tags] for r in tag_articles(df).collect()}
    analyser = RuleAnalyser()
    assert got == {str(i): analyser.pos(t) for i, t in enumerate(texts)}


@settings(max_examples=12, deadline=None)
@given(TEXTS)
def test_normalise_is_idempotent_and_counts_sum(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    once = df.select(normalize_term(F.col("value")).alias("n"))
    assert once.where(normalize_term(F.col("n")) != F.col("n")).count() == 0
    counts = word_count(df).agg(F.sum("count")).first()[0]
    assert counts == sum(t.count(" ") + 1 for t in texts)
