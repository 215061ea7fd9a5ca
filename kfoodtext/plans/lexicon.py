"""Lexicon jobs: build and check the lexicon, annotate the corpus, and report on mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kfoodtext.operators import lexicon as lex
from kfoodtext.operators import mentions as men
from kfoodtext.operators import surface
from kfoodtext.operators.tagging import tag_articles, with_rule_tags
from kfoodtext.session import spread, work_root
from kfoodtext.sources.lexicon import lexicon_entries as select_entries
from kfoodtext.sources.lexicon import read_lexicon_tsv
from kfoodtext.sources.sinks import write_parquet_replace
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.tagged import normalize_tag_table, read_tag_table, tag_elements


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_entries(read_table(spark, tables_dir, "lexicon_entries"))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.build_lexicon(entries(spark, tables_dir))


def tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_tag_table(read_table(spark, tables_dir, "tagged_articles"))


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles")


def tagged_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase matches over the analyser's tag table, one per (uid, pos)."""
    return lex.phrase_matches(spread(tagged(spark, tables_dir)), lexicon(spark, tables_dir))


def body_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase matches over article bodies tagged by the built-in rules, one per distinct row and start."""
    return men.article_mentions(spread(articles(spark, tables_dir)), lexicon(spark, tables_dir))


def run_annotate_job(spark: SparkSession, tags_path: str, lexicon_path: str, labels_path: str) -> None:
    """Label the tokens of a tag table that are terms of a lexicon file, and replace the table of labels."""
    terms = lex.build_lexicon(select_entries(read_lexicon_tsv(spark, lexicon_path)))
    write_parquet_replace(lex.annotate_tokens(tag_elements(read_tag_table(spark, tags_path)), terms), labels_path)


# --- the lexicon itself -----------------------------------------------------------


def build_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted lexicon: one category per normalised term, the last listing winning."""
    return lexicon(spark, tables_dir)


def lexicon_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms listed under more than one category, with the winning one."""
    return lex.lexicon_conflicts(entries(spark, tables_dir))


def lexicon_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries that normalise to nothing, change when normalised, have padded
    categories or are overridden later."""
    return lex.lexicon_quality_report(entries(spark, tables_dir))


# --- annotation --------------------------------------------------------------------


def annotate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each analyser token that is a whole lexicon term."""
    return lex.annotate_tokens(tag_elements(spread(tagged(spark, tables_dir))), lexicon(spark, tables_dir))


def annotate_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon terms spanning 1 to 5 adjacent analyser tokens, longest at each start."""
    return tagged_matches(spark, tables_dir)


def annotate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag article bodies by the built-in rules and label tokens that are lexicon terms."""
    tags = with_rule_tags(spread(articles(spark, tables_dir).select("uid", "content"))).select("uid", "tags")
    return lex.annotate_tokens(tag_elements(tags), lexicon(spark, tables_dir))


# --- reports over the analyser's tag table -------------------------------------------


def category_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, distinct terms and uids per lexicon category."""
    return men.category_mentions(tagged_matches(spark, tables_dir))


def term_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions and mentioning uids of every matched term."""
    return men.term_mentions(tagged_matches(spark, tables_dir))


def top_terms_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most widely mentioned terms of each category."""
    return men.top_terms_per_category(men.term_mentions(tagged_matches(spark, tables_dir)))


def article_entity_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uid, the distinct foods, hazards and places it mentions."""
    return men.article_entity_sets(tagged_matches(spark, tables_dir))


def food_hazard_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uids mentioning each (food, hazard) pair."""
    return men.co_mention_pairs(tagged_matches(spark, tables_dir), "food", "hazard", "food", "hazard")


def place_hazard_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uids mentioning each (place, hazard) pair."""
    return men.co_mention_pairs(tagged_matches(spark, tables_dir), "place", "hazard", "place", "hazard")


def food_hazard_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food and hazard mentions within ten tokens of each other in one uid."""
    return men.food_hazard_events(tagged_matches(spark, tables_dir))


# --- reports over article bodies ------------------------------------------------------


def category_mentions_by_media_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mentions per outlet and category in the article bodies."""
    return men.category_mentions_by_media_month(body_mentions(spark, tables_dir))


def term_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mentions of each term in the article bodies."""
    return men.term_daily_trend(body_mentions(spark, tables_dir))


def term_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days when a term is named in far more rows than over its previous four weeks."""
    return men.term_spikes(men.term_daily_trend(body_mentions(spark, tables_dir)))


def first_mention_of_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each term first appeared in the article bodies."""
    return men.first_mention_of_term(body_mentions(spark, tables_dir))


def media_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each outlet's rows that mention each category."""
    return men.media_category_share(
        articles(spark, tables_dir), body_mentions(spark, tables_dir), lexicon(spark, tables_dir)
    )



def term_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon terms ranked by PageRank over their article co-mention graph.

    Edge weight between two terms: the uids matching both. Pairs are built
    from distinct (uid, term) rows, so a uid adds at most |terms|^2 edges, a
    bound set by the lexicon.
    """
    from pyspark.sql import functions as F

    from kfoodtext.operators.graph import pagerank

    # The matches feed the node count, the edge count and the ranks; they are
    # written once to the checkpoint folder (they are far smaller than the
    # corpus) instead of being recomputed for each.
    matches = tagged_matches(spark, tables_dir).select("uid", "term", "category").distinct()
    work_root(spark)
    matches = matches.checkpoint(eager=True)
    per_uid = matches.select("uid", "term").distinct()
    a = per_uid.select("uid", F.col("term").alias("src"))
    b = per_uid.select("uid", F.col("term").alias("dst"))
    weights = a.join(b, "uid").where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    terms = matches.groupBy("term").agg(F.first("category").alias("category"))
    ranks = pagerank(weights, terms.select(F.col("term").alias("node")))
    return ranks.join(terms, ranks["node"] == terms["term"]).select("term", "category", "rank")


# Reference SQL (DuckDB, tables as views of the same names) for the lexicon.
_STRIP = (
    "'^[\\t-\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
    "|[\\t-\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$'"
)

BUILD_LEXICON_SQL = f"""
WITH e AS (
  SELECT regexp_replace(word, '[^가-힣a-zA-Z]+', '', 'g') AS term,
         regexp_replace(category, {_STRIP}, '', 'g') AS category, ordinal
  FROM lexicon_entries)
SELECT term, arg_max(category, ordinal) AS category, CAST(max(ordinal) AS INTEGER) AS ordinal
FROM e GROUP BY term
"""

LEXICON_CONFLICTS_SQL = f"""
WITH e AS (
  SELECT regexp_replace(word, '[^가-힣a-zA-Z]+', '', 'g') AS term,
         regexp_replace(category, {_STRIP}, '', 'g') AS category, ordinal
  FROM lexicon_entries)
SELECT term, list_sort(list(DISTINCT category)) AS categories, arg_max(category, ordinal) AS winner,
       count(*) AS n_rows
FROM e GROUP BY term HAVING count(DISTINCT category) > 1
"""


# --- terms that whole tokens miss -------------------------------------------------


def lexicon_terms_in_compounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon words anywhere in article bodies, also inside compounds and before particles."""
    return surface.terms_in_text(spread(articles(spark, tables_dir).select("uid", "content")), entries(spark, tables_dir))


def misspelt_lexicon_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in article bodies that are one typing slip away from a lexicon term."""
    tags = tag_articles(spread(articles(spark, tables_dir).select("uid", "content")))
    return surface.misspelt_terms(tags, lexicon(spark, tables_dir))
