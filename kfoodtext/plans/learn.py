"""Jobs that learn from the analyser's tag table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.functions.keys import hashed_sample_predicate
from kfoodtext.operators import learn, morphology
from kfoodtext.operators.articles import latest_article_per_uid
from kfoodtext.operators.lexicon import build_lexicon
from kfoodtext.operators.tagging import tag_articles
from kfoodtext.session import new_run_dir, spread
from kfoodtext.sources.lexicon import lexicon_entries
from kfoodtext.sources.sinks import write_parquet_replace
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.tagged import distinct_tag_lists, normalize_tag_table

TEST_SHARE = 0.2


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_tag_lists(normalize_tag_table(read_table(spark, tables_dir, "tagged_articles")))


def compare_taggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement between the built-in rules and the analyser, per article and per tag.

    Each uid is compared once: its latest version with its longest analyser
    list. The empty uid, which pools unrelated articles, is left out.
    """
    articles = read_table(spark, tables_dir, "news_articles").where(F.col("uid") != "")
    lists = normalize_tag_table(read_table(spark, tables_dir, "tagged_articles")).where(F.col("uid") != "")
    longest = lists.groupBy("uid").agg(F.max(F.struct(F.size("tags").alias("n"), "tags"))["tags"].alias("tags"))
    return learn.compare_taggers(tag_articles(spread(latest_article_per_uid(articles))), longest)


def learned_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag article bodies with a lookup tagger trained on the analyser's tag table.

    Known tokens get their most frequent analyser tag, unknown ones the
    built-in rule tag. One row per distinct (uid, body): ``uid, tags``.
    """
    model = learn.train_lookup_tagger(_lists(spark, tables_dir))
    articles = spread(read_table(spark, tables_dir, "news_articles").select("uid", "content"))
    return learn.tag_texts_with_model(articles, model)


def learned_tagger_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the lookup tagger on one fifth of the analyser's uids."""
    return learn.held_out_accuracy(_lists(spark, tables_dir))


def lexicon_term_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A suggested category for each frequent unlisted noun, from its contexts."""
    lexicon = build_lexicon(lexicon_entries(read_table(spark, tables_dir, "lexicon_entries")))
    return learn.suggest_categories(_lists(spark, tables_dir), lexicon)


def _complete_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    lists = _lists(spark, tables_dir).select("uid", morphology.complete_tokens(F.col("tags")).alias("tags"))
    return lists.where(F.size("tags") > 0)


def learned_morphology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts split into tokens and tagged by an analyser learned from other articles' tag lists.

    The model is trained on four fifths of the uids, written, and read back to
    tag the text of the others. One row per distinct (uid, text): ``uid, text, tags``.
    """
    lists = _complete_lists(spark, tables_dir)
    is_test = hashed_sample_predicate(F.col("uid"), TEST_SHARE)
    path = f"{new_run_dir(spark, 'morphology')}/model.parquet"
    write_parquet_replace(morphology.train_lattice_model(lists.where(~is_test)), path)
    texts = lists.where(is_test).select("uid", morphology.joined_text(F.col("tags")).alias("text")).distinct()
    return morphology.tag_with_lattice(spread(texts), spark.read.parquet(path))


def learned_morphology_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out agreement of ``learned_morphology`` with the analyser: ``n_tokens, n_found, n_right, f1``."""
    is_test = hashed_sample_predicate(F.col("uid"), TEST_SHARE)
    true = _complete_lists(spark, tables_dir).where(is_test).select(
        "uid", morphology.joined_text(F.col("tags")).alias("text"), F.col("tags").alias("true_tags")
    )
    return morphology.token_f1(true.join(learned_morphology(spark, tables_dir), ["uid", "text"]))
