"""Jobs over the article table: quality, deduplication, volumes and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kfoodtext.functions.tagging import rule_tokens
from kfoodtext.operators import articles as art
from kfoodtext.operators.tagging import with_rule_tags
from kfoodtext.operators.word_history import daily_word_sketches, frequent_words
from kfoodtext.operators.words import text_word_count
from kfoodtext.session import new_run_dir, spread
from kfoodtext.sources.sinks import write_parquet_replace
from kfoodtext.sources.tables import read_table


def news_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles")


def validate_article_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of data-quality counts for the article table."""
    return art.validate_article_table(news_articles(spark, tables_dir))


def duplicate_uids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on more than one row, with rows, versions and time range."""
    return art.duplicate_uids(news_articles(spark, tables_dir))


def latest_article_per_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each article key, written as a deduplicated table."""
    out = new_run_dir(spark, "latest") + "/news_articles_latest.parquet"
    write_parquet_replace(art.latest_article_per_uid(news_articles(spark, tables_dir)), out)
    return spark.read.parquet(out)


def syndicated_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies published word for word under several keys."""
    return art.syndicated_articles(news_articles(spark, tables_dir))


def content_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet body length statistics in code points."""
    return art.content_length_stats(news_articles(spark, tables_dir))


def content_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile body lengths."""
    return art.content_length_quantiles_approx(news_articles(spark, tables_dir))


def articles_per_media_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys and empty bodies per outlet and month."""
    return art.articles_per_media_month(news_articles(spark, tables_dir))


def sample_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 1% sample of article keys."""
    return art.sample_articles(news_articles(spark, tables_dir))


def content_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact counts of space-separated words of the bodies, line by line."""
    return text_word_count(news_articles(spark, tables_dir).select("content"))


def frequent_words_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's 20 most frequent words, from a written table of daily sketches that answers any other range too."""
    path = new_run_dir(spark, "words") + "/daily_words.parquet"
    write_parquet_replace(daily_word_sketches(spread(news_articles(spark, tables_dir))), path)
    days = spark.read.parquet(path).where(F.col("day").isNotNull())
    return frequent_words(days.withColumn("month", F.date_format("day", "yyyy-MM")), "month")


def _media_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(news_articles(spark, tables_dir)).select("media", rule_tokens(F.col("content")).alias("tokens"))


def distinct_tokens_per_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: rows, tokens and distinct tokens by the built-in rules.

    Distinct tokens are counted from (media, token) pairs reduced per
    partition first, so a big outlet does not send all its tokens to one task.
    """
    toks = _media_tokens(spark, tables_dir)
    rows = toks.groupBy("media").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.size("tokens")).cast("bigint").alias("n_tokens")
    )
    vocab = (
        toks.select("media", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("media").agg(F.count_distinct("token").alias("n_distinct_tokens"))
    )
    return _join_on_media(rows, vocab, "n_distinct_tokens")


def _join_on_media(left: DataFrame, right: DataFrame, col: str) -> DataFrame:
    joined = left.join(right, left["media"].eqNullSafe(right["media"]), "left")
    return joined.select(
        left["media"], *[left[c] for c in left.columns if c != "media"],
        F.coalesce(right[col], F.lit(0)).cast("bigint").alias(col),
    )


def distinct_tokens_per_media_approx(spark: SparkSession, tables_dir: str, log_entries: int = 14) -> DataFrame:
    """Per outlet vocabulary size from a theta sketch of up to ``2^log_entries`` hashes, in one pass.

    A vocabulary that fits the sketch is counted exactly; for larger ones the
    error is about ``2^(-log_entries / 2)``.
    """
    words = _media_tokens(spark, tables_dir).select("media", F.posexplode_outer("tokens").alias("pos", "token"))
    return words.groupBy("media").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("token", log_entries)).alias("n_distinct_est"),
    )


def top_nouns_per_media(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per outlet, the ``k`` most frequent common nouns (NNG) by the built-in rules."""
    tags = with_rule_tags(spread(news_articles(spark, tables_dir).select("media", "content")))
    nouns = tags.select("media", F.explode(F.filter("tags", lambda t: t["tag"] == "NNG")).alias("t")).select(
        "media", F.col("t.token").alias("token")
    )
    counts = nouns.groupBy("media", "token").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("media").orderBy(F.col("n").desc(), F.col("token"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("media", F.col("rank").cast("int"), "token", "n")
    )


def story_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories: connected components of keys sharing a url or an identical body."""
    return art.story_clusters(news_articles(spark, tables_dir))


def near_duplicate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of keys whose bodies are nearly identical by shingle overlap."""
    from kfoodtext.operators.similarity import near_duplicate_pairs

    return near_duplicate_pairs(spread(news_articles(spark, tables_dir)))
