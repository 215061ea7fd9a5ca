"""Lexicon mentions: where foods, hazards and places are named, and reports on them.

Two sources of mentions share one definition of a match (longest lexicon
term spanning 1 to 5 adjacent tokens at each start, see
:func:`kfoodtext.operators.lexicon.phrase_matches`):

* the analyser's tag table, keyed by ``(uid, pos)``;
* article bodies tagged by the built-in rules, where each distinct article
  row counts once. Rows are keyed by a fingerprint, and only the matches are
  deduplicated, never the bodies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kfoodtext.functions.tagging import rule_tokens
from kfoodtext.functions.text import utc_day, utc_month
from kfoodtext.operators.articles import row_fingerprint
from kfoodtext.operators.lexicon import (
    DEFAULT_MAX_TOKENS,
    candidate_spans,
    longest_matches,
    matchable,
    with_category_group,
)
from kfoodtext.session import work_root
from kfoodtext.sources.feed import ARTICLE_COLUMNS


def article_mentions(articles: DataFrame, lexicon: DataFrame, max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """Matches in article bodies tagged by the built-in rules, one per distinct row and start.

    Output: ``row_fp, uid, media, datetime, pos, n_tokens, term, category``.
    Exact repeated rows share a fingerprint and so merge.
    """
    keyed = articles.select(
        row_fingerprint(*ARTICLE_COLUMNS).alias("row_fp"), "uid", "media", "datetime",
        rule_tokens(F.col("content")).alias("tokens"),
    )
    spans = candidate_spans(keyed, "tokens", max_tokens, keep=("row_fp", "uid", "media", "datetime"))
    return longest_matches(spans, lexicon, key=("row_fp", "uid", "media", "datetime"))


def distinct_article_rows(articles: DataFrame) -> DataFrame:
    """``row_fp, uid, media, datetime`` once per distinct article row."""
    return articles.select(row_fingerprint(*ARTICLE_COLUMNS).alias("row_fp"), "uid", "media", "datetime").distinct()


def category_mentions(matches: DataFrame) -> DataFrame:
    """Per category: ``n_mentions`` (match rows), ``n_terms``, ``n_uids``."""
    return matches.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("term").alias("n_terms"),
        F.count_distinct("uid").alias("n_uids"),
    )


def term_mentions(matches: DataFrame) -> DataFrame:
    """Per matched term: ``term, category, n_mentions, n_uids``."""
    return matches.groupBy("term").agg(
        F.first("category").alias("category"),
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_distinct("uid").alias("n_uids"),
    )


def top_terms_per_category(term_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms of each category in most uids, then most mentions, then by term."""
    w = Window.partitionBy("category").orderBy(F.col("n_uids").desc(), F.col("n_mentions").desc(), F.col("term"))
    return (
        term_counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "term", "n_uids", "n_mentions")
    )


def article_entity_sets(matches: DataFrame) -> DataFrame:
    """Per uid with a match: sorted distinct ``foods``, ``hazards`` and ``places``.

    Each array is bounded by the lexicon, whatever the number of rows of a uid.
    """
    g = with_category_group(matches).select("uid", "grp", "term").distinct()

    def terms_of(group: str):
        return F.array_sort(F.collect_list(F.when(F.col("grp") == group, F.col("term"))))

    return g.groupBy("uid").agg(
        terms_of("food").alias("foods"), terms_of("hazard").alias("hazards"), terms_of("place").alias("places")
    )


def co_mention_pairs(matches: DataFrame, left_group: str, right_group: str,
                     left_name: str, right_name: str) -> DataFrame:
    """Per (left term, right term): ``n_uids`` that mention both.

    Terms are first reduced to distinct (uid, term) per group, so a uid
    contributes at most |left terms| x |right terms| pairs, a bound set by the
    lexicon rather than by the number of rows.
    """
    g = with_category_group(matches).select("uid", "grp", "term").distinct()
    left = g.where(F.col("grp") == left_group).select("uid", F.col("term").alias(left_name))
    right = g.where(F.col("grp") == right_group).select("uid", F.col("term").alias(right_name))
    return left.join(right, "uid").groupBy(left_name, right_name).agg(F.count(F.lit(1)).alias("n_uids"))


def food_hazard_events(matches: DataFrame, window: int = 10, key: str = "uid") -> DataFrame:
    """Food and hazard matches under one ``key`` whose starts are at most ``window`` apart.

    A band join: both sides are bucketed by ``pos // window`` and joined on
    (key, bucket) with the hazard side copied to its neighbouring buckets, so
    no key's matches are paired all against all. The matches are kept first, so
    that texts are not searched once for each side.
    """
    work_root(matches.sparkSession)
    g = with_category_group(matches).where(F.col("grp").isin("food", "hazard")).select(key, "pos", "term", "grp").distinct().checkpoint()
    food = g.where(F.col("grp") == "food").select(
        key, F.col("pos").alias("food_pos"), F.col("term").alias("food"),
        F.floor(F.col("pos") / window).alias("bucket"),
    )
    hazard = g.where(F.col("grp") == "hazard").select(
        key, F.col("pos").alias("hazard_pos"), F.col("term").alias("hazard"),
        F.explode(F.array(*[F.floor(F.col("pos") / window) + d for d in (-1, 0, 1)])).alias("bucket"),
    )
    return (
        food.join(hazard, [key, "bucket"])
        .where(F.abs(F.col("hazard_pos") - F.col("food_pos")) <= window)
        .select(
            key, F.col("food_pos").cast("int"), "food", F.col("hazard_pos").cast("int"), "hazard",
            (F.col("hazard_pos") - F.col("food_pos")).cast("int").alias("distance"),
        )
    )


# --- reports over article bodies ------------------------------------------


def category_mentions_by_media_month(mentions: DataFrame) -> DataFrame:
    """Per (media, UTC month, category): ``n_mentions`` and ``n_rows`` with a mention."""
    return (
        mentions.where(F.col("datetime").isNotNull())
        .groupBy("media", utc_month(F.col("datetime")).alias("month"), "category")
        .agg(F.count(F.lit(1)).alias("n_mentions"), F.count_distinct("row_fp").alias("n_rows"))
    )


def term_daily_trend(mentions: DataFrame) -> DataFrame:
    """Per (term, UTC day): ``category, n_mentions, n_rows``."""
    return (
        mentions.where(F.col("datetime").isNotNull())
        .groupBy("term", utc_day(F.col("datetime")).alias("day"))
        .agg(
            F.first("category").alias("category"),
            F.count(F.lit(1)).alias("n_mentions"),
            F.count_distinct("row_fp").alias("n_rows"),
        )
    )


def term_spikes(daily: DataFrame, days: int = 28, min_rows: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Days when a term is named in far more rows than over its previous ``days`` days.

    The baseline covers the ``days`` calendar days before, a day without rows
    counting 0: a range window over the day number sums n and n^2, and the
    mean and population deviation are taken over ``days`` values.
    """
    day_no = F.unix_date(F.col("day"))
    w = Window.partitionBy("term").orderBy(day_no).rangeBetween(-days, -1)
    n = F.col("n_rows").cast("double")
    staged = daily.select(
        "term", "day", "n_rows",
        F.coalesce(F.sum(n).over(w), F.lit(0.0)).alias("s1"),
        F.coalesce(F.sum(n * n).over(w), F.lit(0.0)).alias("s2"),
    )
    mean = F.col("s1") / days
    var = F.greatest(F.col("s2") * days - F.col("s1") * F.col("s1"), F.lit(0.0)) / (days * days)
    return (
        staged.select("term", "day", "n_rows", mean.alias("baseline_mean"), F.sqrt(var).alias("baseline_std"))
        .where((F.col("n_rows") >= min_rows) & (F.col("n_rows") > F.col("baseline_mean") + sigmas * F.col("baseline_std")))
    )


def first_mention_of_term(mentions: DataFrame) -> DataFrame:
    """Per term: earliest mentioning row's datetime and uid (smallest uid on ties), and rows."""
    dated = mentions.where(F.col("datetime").isNotNull())
    return dated.groupBy("term").agg(
        F.first("category").alias("category"),
        F.min(F.struct("datetime", "uid")).alias("first"),
        F.count_distinct("row_fp").alias("n_rows"),
    ).select("term", "category", F.col("first.datetime").alias("first_datetime"),
             F.col("first.uid").alias("uid"), "n_rows")


def media_category_share(articles: DataFrame, mentions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per (media, category): the outlet's distinct rows, those naming the category, and the share.

    Every category of a non-empty term appears for every outlet, 0 allowed.
    The category list comes from a scalar subquery over the lexicon and is
    exploded per outlet, so no join pairs every outlet with every category.
    """
    outlets = distinct_article_rows(articles).groupBy("media").agg(F.count(F.lit(1)).alias("n_rows"))
    categories = matchable(lexicon).select(F.array_sort(F.collect_set("category"))).scalar()
    grid = outlets.select("media", "n_rows", F.explode(categories).alias("category"))
    with_cat = mentions.groupBy("media", "category").agg(F.count_distinct("row_fp").alias("n_with"))
    joined = grid.join(
        with_cat,
        grid["media"].eqNullSafe(with_cat["media"]) & (grid["category"] == with_cat["category"]),
        "left",
    )
    return joined.select(
        grid["media"], grid["category"], grid["n_rows"],
        F.coalesce(with_cat["n_with"], F.lit(0)).alias("n_with"),
        (F.coalesce(with_cat["n_with"], F.lit(0)) / grid["n_rows"]).alias("share"),
    )
