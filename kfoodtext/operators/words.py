"""Exact word counts: split on every single space, keep empty words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kfoodtext.functions.text import split_lines, split_on_spaces


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """``word, count`` over the lines of ``col``; case, tabs and punctuation count.

    A blank line or a double space yields the empty word, which is counted.
    Counting is partial per input partition and final per word, so even a word
    that makes up a third of the text leaves each task one row to send.
    """
    words = lines.select(F.explode(split_on_spaces(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def text_word_count(texts: DataFrame, col: str = "content") -> DataFrame:
    """Word count over multi-line texts: cut at LF, CRLF or CR, then at spaces.

    Null texts add nothing; the empty text adds one empty word.
    """
    lines = texts.where(F.col(col).isNotNull()).select(F.explode(split_lines(F.col(col))).alias("value"))
    return word_count(lines)


def word_count_report(counts: DataFrame) -> DataFrame:
    """Printable ``word: count`` lines, one per word."""
    return counts.select(F.format_string("%s: %d", F.col("word"), F.col("count")).alias("value"))
