"""Tagging and export jobs, and token-level views of the tag table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.functions.keys import hashed_sample_predicate
from kfoodtext.operators import sequences
from kfoodtext.operators.articles import articles_missing_tags as missing_tags
from kfoodtext.operators.articles import orphan_tagged_rows as orphan_rows
from kfoodtext.operators.tagging import (
    RuleAnalyser,
    filter_tags,
    render_tagged_text,
    tag_with_analyser,
)
from kfoodtext.operators.tagging import tag_articles as rule_tag_articles
from kfoodtext.operators.words import word_count
from kfoodtext.plans.resume import run_in_units
from kfoodtext.session import new_run_dir, spread
from kfoodtext.sources.sinks import write_parquet_replace, write_text_lines
from kfoodtext.sources.tables import read_table, table_path
from kfoodtext.sources.tagged import normalize_tag_table, tag_elements


def news_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles")


def tagged_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_tag_table(read_table(spark, tables_dir, "tagged_articles"))


# --- tagging jobs ---------------------------------------------------------------


def run_tag_job(spark: SparkSession, articles_path: str, tags_path: str) -> None:
    """Read the Parquet article table, tag by the built-in rules, replace the tag table."""
    write_parquet_replace(rule_tag_articles(spread(spark.read.parquet(articles_path))), tags_path)


def tag_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every article row by the built-in rules and write the tag table whole."""
    out = new_run_dir(spark, "tag") + "/tagged_articles.parquet"
    run_tag_job(spark, table_path(tables_dir, "news_articles"), out)
    return spark.read.parquet(out)


def tag_articles_analyser(spark: SparkSession, tables_dir: str, factory=RuleAnalyser) -> DataFrame:
    """Tag every article with a user-supplied analyser, one instance per task.

    ``factory`` builds the analyser on each executor; the default is the
    built-in rules as an analyser object, and
    :func:`kfoodtext.operators.tagging.mecab_factory` gives MeCab where it is
    installed.
    """
    articles = spread(news_articles(spark, tables_dir))
    out = new_run_dir(spark, "tag_analyser") + "/tagged_articles.parquet"
    write_parquet_replace(tag_with_analyser(articles, factory), out)
    return spark.read.parquet(out)


def tag_articles_trial(spark: SparkSession, tables_dir: str, fraction: float = 0.01, salt: int = 42,
                       files: int = 3) -> DataFrame:
    """Trial run: tag a repeatable hashed sample of articles, written as ``files`` files."""
    sample = news_articles(spark, tables_dir).where(hashed_sample_predicate(F.col("uid"), fraction, salt))
    out = new_run_dir(spark, "tag_trial") + "/tagged_articles.parquet"
    write_parquet_replace(rule_tag_articles(sample).repartition(files), out)
    return spark.read.parquet(out)


def tag_articles_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_units: int | None = None) -> DataFrame:
    """Tag the whole article table in restartable units.

    Units are groups of input files; each unit's output is committed once,
    finished units are skipped on restart, and the table is marked complete
    at the end. ``max_units`` stops after that many units, as a stopped run would.
    """
    out = out_dir or new_run_dir(spark, "tag_resume")
    return run_in_units(
        spark,
        source_path=table_path(tables_dir, "news_articles"),
        out_dir=out,
        transform=rule_tag_articles,
        max_units=max_units,
    )


# --- exports ----------------------------------------------------------------------


def article_tagged_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article row, its tagged text line by the built-in rules: ``uid, line``."""
    return render_tagged_text(rule_tag_articles(spread(news_articles(spark, tables_dir))))


def run_export_job(spark: SparkSession, tags_path: str, text_path: str, pattern: str | None = None) -> None:
    """Write one ``token_TAG`` line per tagged article; fails if ``text_path`` exists.

    With ``pattern`` only elements whose whole tag matches are written.
    """
    tagged = read_table_path_tags(spark, tags_path)
    if pattern is not None:
        tagged = filter_tags(tagged, pattern)
    write_text_lines(render_tagged_text(tagged, keep_uid=False), text_path)


def read_table_path_tags(spark: SparkSession, path: str) -> DataFrame:
    return normalize_tag_table(spark.read.parquet(path))


def export_tagged_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag table as text lines of ``token_TAG`` items, written to a new text folder."""
    out = new_run_dir(spark, "export") + "/tagged_text"
    run_export_job(spark, table_path(tables_dir, "tagged_articles"), out)
    return render_tagged_text(tagged_articles(spark, tables_dir), keep_uid=False)


def export_tagged_text_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged text of nouns, pronouns, numerals and particles only, written as text."""
    from kfoodtext.functions.tagging import NOUN_PARTICLE_TAG_PATTERN

    out = new_run_dir(spark, "export") + "/tagged_text_filtered"
    run_export_job(spark, table_path(tables_dir, "tagged_articles"), out, NOUN_PARTICLE_TAG_PATTERN)
    return render_tagged_text(filter_tags(tagged_articles(spark, tables_dir)), keep_uid=False)


def filter_tagged_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag list reduced to noun, pronoun, numeral and particle elements."""
    return filter_tags(tagged_articles(spark, tables_dir))


def tagged_text_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the exported tagged text: frequency of each ``token_TAG`` item."""
    return word_count(render_tagged_text(tagged_articles(spark, tables_dir), keep_uid=False))


# --- token views -------------------------------------------------------------------


def tagged_token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per list element: ``uid, pos, token, tag``."""
    return tag_elements(tagged_articles(spark, tables_dir))


def token_lookahead(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Every full window of ``n`` consecutive tokens of each tag list."""
    return sequences.token_lookahead(tagged_articles(spark, tables_dir), n)


def token_chunks(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Consecutive chunks of ``n`` tokens of each tag list, the short remainder kept."""
    return sequences.token_chunks(tagged_articles(spark, tables_dir), n, keep_remainder=True)


def articles_missing_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles with no row in the tag table: the tagging backlog."""
    return missing_tags(news_articles(spark, tables_dir), tagged_articles(spark, tables_dir))


def complete_tag_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag table brought up to date: the analyser's rows, and rule tags for every article without one.

    The table is written whole to a new folder, so a rerun after a stop gives the same one.
    """
    known = tagged_articles(spark, tables_dir)
    missing = news_articles(spark, tables_dir).join(known.select("uid"), "uid", "left_anti")
    out = new_run_dir(spark, "complete_tags") + "/tagged_articles.parquet"
    write_parquet_replace(known.unionByName(rule_tag_articles(spread(missing))), out)
    return spark.read.parquet(out)


def orphan_tagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-table keys that match no article."""
    return orphan_rows(tagged_articles(spark, tables_dir), news_articles(spark, tables_dir))


# Reference SQL (DuckDB, tables as views of the same names) for key checks.
ARTICLES_MISSING_TAGS_SQL = """
SELECT uid, count(*) AS n_rows FROM news_articles
WHERE uid NOT IN (SELECT uid FROM tagged_articles)
GROUP BY uid
"""

ORPHAN_TAGGED_ROWS_SQL = """
SELECT uid, count(*) AS n_rows, sum(len(tags)) AS n_tokens FROM tagged_articles
WHERE uid NOT IN (SELECT uid FROM news_articles)
GROUP BY uid
"""
