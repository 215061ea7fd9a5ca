"""Statistics jobs over the analyser's tag table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kfoodtext.operators import corpus
from kfoodtext.operators.lexicon import build_lexicon
from kfoodtext.sources.lexicon import lexicon_entries
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.tagged import distinct_tag_lists, normalize_tag_table


def distinct_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_tag_lists(normalize_tag_table(read_table(spark, tables_dir, "tagged_articles")))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements and uids per part-of-speech tag."""
    return corpus.tag_frequency(distinct_lists(spark, tables_dir))


def token_tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements and uids per (token, tag) pair."""
    return corpus.token_tag_frequency(distinct_lists(spark, tables_dir))


def article_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uid: lists, tokens, nouns and distinct tokens."""
    return corpus.article_token_stats(distinct_lists(spark, tables_dir))


def tag_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive tag pairs."""
    return corpus.tag_transition_counts(distinct_lists(spark, tables_dir))


def most_frequent_tag_per_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token's most frequent tag."""
    return corpus.most_frequent_tag_per_token(distinct_lists(spark, tables_dir))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of adjacent token pairs."""
    return corpus.bigram_counts(distinct_lists(spark, tables_dir))


def noun_collocations_pmi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent noun pairs scored by pointwise mutual information."""
    return corpus.noun_collocations_pmi(distinct_lists(spark, tables_dir))


def tfidf_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five TF-IDF keywords per uid."""
    return corpus.tfidf_top_terms(distinct_lists(spark, tables_dir))


def frequent_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter tokens in one bounded-memory pass."""
    return corpus.frequent_tokens_approx(distinct_lists(spark, tables_dir))


def unmatched_frequent_nouns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 nouns in most uids that are not lexicon terms: candidates to add."""
    lex = build_lexicon(lexicon_entries(read_table(spark, tables_dir, "lexicon_entries")))
    return corpus.unmatched_frequent_nouns(distinct_lists(spark, tables_dir), lex)


# Reference SQL (DuckDB, tables as views of the same names) over distinct tag lists.
TAG_FREQUENCY_SQL = """
WITH lists AS (SELECT DISTINCT uid, tags FROM tagged_articles),
     elements AS (SELECT uid, unnest(tags) AS e FROM lists)
SELECT struct_extract(e, '_2') AS tag, count(*) AS n_tokens, count(DISTINCT uid) AS n_uids
FROM elements GROUP BY 1
"""

TOKEN_TAG_FREQUENCY_SQL = """
WITH lists AS (SELECT DISTINCT uid, tags FROM tagged_articles),
     elements AS (SELECT uid, unnest(tags) AS e FROM lists)
SELECT struct_extract(e, '_1') AS token, struct_extract(e, '_2') AS tag, count(*) AS n, count(DISTINCT uid) AS n_uids
FROM elements GROUP BY 1, 2
"""

BIGRAM_COUNTS_SQL = """
WITH lists AS (SELECT DISTINCT uid, tags FROM tagged_articles),
     starts AS (SELECT tags, unnest(generate_series(1, len(tags) - 1)) AS i FROM lists WHERE len(tags) >= 2)
SELECT struct_extract(tags[i], '_1') AS first, struct_extract(tags[i + 1], '_1') AS second, count(*) AS n
FROM starts GROUP BY 1, 2
"""

TAG_TRANSITION_COUNTS_SQL = """
WITH lists AS (SELECT DISTINCT uid, tags FROM tagged_articles),
     starts AS (SELECT tags, unnest(generate_series(1, len(tags) - 1)) AS i FROM lists WHERE len(tags) >= 2)
SELECT struct_extract(tags[i], '_2') AS prev_tag, struct_extract(tags[i + 1], '_2') AS next_tag, count(*) AS n
FROM starts GROUP BY 1, 2
"""
