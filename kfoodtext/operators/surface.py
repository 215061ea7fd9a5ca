"""Lexicon terms in running text that whole-token matching misses: inside compounds, and misspelt by one slip."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kfoodtext.functions.text import normalize_term, strip_unicode_space
from kfoodtext.operators.lexicon import build_lexicon, matchable
from kfoodtext.session import ship_library_by_value, work_root

_WORD_RUN = re.compile("[가-힣A-Za-z]+")
_FRAME_ROWS = 20_000  # found words are handed on once there are so many


# --- words anywhere in a text -------------------------------------------------------


def search_words(entries: DataFrame, least_length: int = 2) -> DataFrame:
    """The words to look for, as written, with the category of their term: ``word, category``."""
    words = entries.select(strip_unicode_space(F.col("word")).alias("word")).distinct().where(F.length("word") >= least_length)
    return words.withColumn("term", normalize_term(F.col("word"))).join(matchable(build_lexicon(entries)), "term").select("word", "category")


def longest_occurrences(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans ``(start, stop)`` that do not lie wholly within a longer one, in order."""
    kept: list[tuple[int, int]] = []
    for start, stop in sorted(found, key=lambda span: (span[0], -span[1])):
        if not kept or stop > kept[-1][1]:
            kept.append((start, stop))
    return kept


def terms_in_text(articles: DataFrame, entries: DataFrame, most_words: int = 500_000) -> DataFrame:
    """Lexicon words wherever they stand in ``content``, also inside longer words and across tokens.

    Of occurrences within each other the longest stays. Output: one row per
    distinct ``uid, start, word, compound, category``; ``compound`` is the
    whole run of Hangul syllables and Latin letters around the word. Null
    content has none.

    All words are searched for at once by an automaton that every task builds,
    so a lexicon of more than ``most_words`` words is refused.
    """
    ship_library_by_value()
    words = search_words(entries)
    if (n := words.count()) > most_words:
        raise ValueError(f"the lexicon has {n} words, more than the {most_words} that are searched for at once")
    categories = {r["word"]: r["category"] for r in words.collect()}
    columns = ["uid", "start", "word", "compound", "category"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for word in categories:
            automaton.add_word(word, len(word))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for uid, text in zip(batch["uid"], batch["content"]):
                found = longest_occurrences([(end + 1 - size, end + 1) for end, size in automaton.iter(text)])
                runs = [run.span() for run in _WORD_RUN.finditer(text)] if found else []
                starts = [start for start, _ in runs]
                for start, stop in found:
                    before, after = bisect_right(starts, start - 1) - 1, bisect_right(starts, stop) - 1
                    left = runs[before][0] if before >= 0 and runs[before][1] >= start else start
                    right = runs[after][1] if after >= 0 and runs[after][1] > stop else stop
                    word = text[start:stop]
                    rows.append((uid, start, word, text[left:right], categories[word]))
                if len(rows) >= _FRAME_ROWS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    texts = articles.where(F.col("content").isNotNull()).select("uid", "content")
    if not categories:
        texts = texts.limit(0)
    return texts.mapInPandas(search, "uid string, start long, word string, compound string, category string").distinct()


# --- words one slip away from a term ------------------------------------------------


def decomposed(text: str) -> Column:
    """The column in Unicode NFD: a Hangul syllable becomes the two or three letters that are typed for it."""

    def decompose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")

    return F.pandas_udf(decompose, T.StringType())(text)


def one_left_out(units: Column) -> Column:
    """Every way to leave out one character: structs of its place ``at`` and the ``rest``."""
    places = F.sequence(F.lit(1), F.length(units))
    return F.transform(places, lambda i: F.struct(
        i.alias("at"), F.concat(F.substring(units, F.lit(1), i - 1), F.substring(units, i + 1, F.length(units))).alias("rest")
    ))


def misspelt_terms(tagged: DataFrame, lexicon: DataFrame, least_units: int = 4, word_tags: tuple[str, ...] = ("NNG", "SL")) -> DataFrame:
    """Words in articles that one typing slip turns into a lexicon term.

    ``tagged``: ``uid, tags``. Words and terms are compared as typed letters;
    one letter is inserted, missing or replaced. Two strings differ by a
    replaced letter if they agree when the same place is left out of both, and
    by a missing one if the shorter is the longer without some letter, so plain
    joins on the strings that are left find all pairs. Texts are read once, and
    the counts of their words are kept for all joins. Output: ``token, term,
    category, n_uids`` (articles with the word) and ``n_term_uids`` (articles
    with the term as a token).
    """
    ship_library_by_value()
    work_root(tagged.sparkSession)  # makes sure a checkpoint folder is set
    # The outer form keeps Spark from testing the lists for elements first, which would tag every text twice.
    elements = tagged.select("uid", F.explode_outer("tags").alias("t")).where(F.col("t.token").isNotNull())
    tokens = elements.select("uid", "t.token", F.col("t.tag").isin(*word_tags).alias("is_word"))
    per_uid = tokens.groupBy("token", "uid").agg(F.max("is_word").alias("is_word"))
    used = per_uid.groupBy("token").agg(F.count_if("is_word").alias("n_uids"), F.count(F.lit(1)).alias("n_any")).checkpoint()
    terms = matchable(lexicon)
    # Longer words are more than one letter away from every term; a word has as many ways to leave one out as letters.
    longest = terms.select(decomposed("term").alias("units")).agg(F.coalesce(F.max(F.length("units")), F.lit(0))).first()[0]
    words = used.where((F.col("n_uids") > 0) & (F.length("token") <= longest + 1)).join(terms, F.col("token") == F.col("term"), "left_anti").select(
        "token", F.col("n_any").alias("n_uids"), decomposed("token").alias("units")
    ).where(F.length("units") <= longest + 1)
    near = terms.select("term", "category", decomposed("term").alias("term_units")).where(F.length("term_units") >= least_units)
    shorter = near.select("*", F.explode(one_left_out(F.col("term_units"))).alias("cut")).select("*", "cut.*").drop("cut")
    cuts = words.select("*", F.explode(one_left_out(F.col("units"))).alias("cut")).select("*", "cut.*").drop("cut")
    columns = ["token", "n_uids", "term", "category"]
    replaced = cuts.join(shorter, ["at", "rest"]).where(F.col("units") != F.col("term_units")).select(columns)
    missing = words.join(shorter, F.col("units") == F.col("rest")).select(columns)
    inserted = cuts.join(near, F.col("rest") == F.col("term_units")).select(columns)
    pairs = replaced.unionByName(missing).unionByName(inserted).distinct()
    known = used.select(F.col("token").alias("term"), F.col("n_any").alias("n_term_uids"))
    return pairs.join(known, "term", "left").select(
        "token", "term", "category", "n_uids", F.coalesce("n_term_uids", F.lit(0)).alias("n_term_uids")
    )
