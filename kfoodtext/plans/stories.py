"""Jobs that follow food safety stories through the article table and the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.functions.tagging import rule_tokens
from kfoodtext.operators import articles as art
from kfoodtext.operators import stories
from kfoodtext.operators.lexicon import candidate_spans, longest_matches
from kfoodtext.operators.mentions import article_mentions
from kfoodtext.plans.ingest import feed_lines
from kfoodtext.plans.lexicon import articles, body_mentions, lexicon
from kfoodtext.session import spread
from kfoodtext.sources.feed import ARTICLE_COLUMNS, KEPT, classify_feed_lines, ingest_feed_lines


def story_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each story's outlets, first and last publication, foods and hazards."""
    rows = articles(spark, tables_dir)
    return stories.story_cluster_summary(art.story_clusters(rows), rows, body_mentions(spark, tables_dir))


def hazard_story_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each story's first and last publication, and its hazards in the order in which they came up."""
    rows = articles(spark, tables_dir)
    return stories.hazard_story_timeline(art.story_clusters(rows), rows, body_mentions(spark, tables_dir))


def article_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms that each correction of an article added or dropped, over the article table and the exports."""
    rows = articles(spark, tables_dir).select(*ARTICLE_COLUMNS).unionByName(ingest_feed_lines(feed_lines(spark, tables_dir)))
    versions = rows.where(F.col("idx").isNotNull() & F.col("media").isNotNull() & F.col("datetime").isNotNull())
    return stories.article_revisions(versions, article_mentions(spread(versions), lexicon(spark, tables_dir)))


def food_hazard_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated incidents: runs of days on which articles name the same food and hazard close together."""
    return stories.food_hazard_incidents(body_mentions(spark, tables_dir))


def new_food_hazard_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported articles that name a food and a hazard together for the first time."""
    lines = classify_feed_lines(feed_lines(spark, tables_dir)).where(F.col("status") == KEPT).withColumn(
        "line_key", F.struct("file_name", "line_no")
    )
    terms = lexicon(spark, tables_dir)
    tokens = spread(lines.select("line_key", "content")).select("line_key", rule_tokens(F.col("content")).alias("tokens"))
    mentions = longest_matches(candidate_spans(tokens, "tokens", keep=("line_key",)), terms, key=("line_key",))
    return stories.new_food_hazard_alerts(lines, mentions, body_mentions(spark, tables_dir))


def outlet_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each outlet is first with a hazard story, and how many hours it lags otherwise."""
    rows = articles(spark, tables_dir)
    return stories.outlet_lead_times(art.story_clusters(rows), rows, body_mentions(spark, tables_dir))
