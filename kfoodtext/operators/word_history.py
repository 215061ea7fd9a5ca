"""Frequent words of any range of days, from small daily sketches instead of the texts.

A day's words are counted once into a sketch of bounded size. Sketches of any
days can be merged, so a question about a week, a year or one outlet's
archive reads a few rows per day and no article body. Articles that arrive
late add another row for their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kfoodtext.functions.text import split_lines, split_on_spaces, utc_day


def daily_word_sketches(articles: DataFrame, tracked: int = 10_000) -> DataFrame:
    """``day, n_words, words``: the words of each UTC day's bodies, counted by the rules of the word count.

    ``articles``: ``datetime, content``. ``words`` follows up to ``tracked``
    words at a time. Articles without a time are kept under a null day, and
    null bodies add nothing. A day that holds most of the articles sends one
    sketch per partition.
    """
    lines = articles.where(F.col("content").isNotNull()).select(
        utc_day(F.col("datetime")).alias("day"), F.explode(split_lines(F.col("content"))).alias("line")
    )
    words = lines.select("day", F.explode(split_on_spaces(F.col("line"))).alias("word"))
    return words.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_words"), F.expr(f"approx_top_k_accumulate(word, {int(tracked)})").alias("words")
    )


def frequent_words(sketches: DataFrame, *by: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of all given days, or of each group of them.

    ``sketches``: rows of :func:`daily_word_sketches`, filtered to the days
    asked for, with any columns ``by`` to group them. Output: ``*by, rank,
    word, n_est, n_words`` (all words of the group). ``n_est`` is never below
    the true count, and above it by at most ``3.5 / s`` of ``n_words``, where
    ``s`` is the first power of two from ``tracked / 0.75`` on. Ties are
    ordered by word. No days give no rows.
    """
    groups = by or ("all_days",)
    merged = sketches.withColumn("all_days", F.lit(True)).groupBy(*groups).agg(
        F.sum("n_words").alias("n_words"), F.expr("approx_top_k_combine(words)").alias("words")
    )
    found = F.expr(f"approx_top_k_estimate(words, {int(k)})")
    ordered = F.array_sort(F.transform(found, lambda w: F.struct((-w["count"]).alias("minus"), w["item"].alias("word"))))
    return merged.select(*by, "n_words", F.posexplode(ordered).alias("pos", "found")).select(
        *by, (F.col("pos") + 1).alias("rank"), F.col("found.word").alias("word"), (-F.col("found.minus")).alias("n_est"), "n_words"
    )
