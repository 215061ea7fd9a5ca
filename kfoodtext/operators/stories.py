"""Food safety stories over time: clusters, revisions, incidents and alerts.

All of these start from lexicon mentions in article bodies, one row per match,
keyed by the article row or export line that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kfoodtext.functions.text import utc_day
from kfoodtext.operators.lexicon import with_category_group
from kfoodtext.operators.mentions import food_hazard_events
from kfoodtext.session import work_root


def _sorted_set(col: F.Column) -> F.Column:
    return F.array_sort(F.collect_set(col))


def cluster_rows(clusters: DataFrame, articles: DataFrame, mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Articles and grouped mentions with the ``cluster`` of their uid."""
    named = clusters.select("uid", "cluster")
    rows = articles.select("uid", "media", "datetime").join(named, "uid")
    terms = with_category_group(mentions).select("uid", "datetime", "term", "grp").join(named, "uid")
    return rows, terms


def _publication(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cluster").agg(
        _sorted_set(F.col("media")).alias("media"), F.min("datetime").alias("first_datetime"), F.max("datetime").alias("last_datetime")
    )


def story_cluster_summary(clusters: DataFrame, articles: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per story: ``cluster, media, first_datetime, last_datetime, foods, hazards``; the lists are sorted and may be empty."""
    rows, terms = cluster_rows(clusters, articles, mentions)
    named = terms.groupBy("cluster").agg(*[
        _sorted_set(F.when(F.col("grp") == group, F.col("term"))).alias(name) for group, name in (("food", "foods"), ("hazard", "hazards"))
    ])
    empty = F.array().cast("array<string>")
    return _publication(rows).join(named, "cluster", "left").select(
        "cluster", "media", "first_datetime", "last_datetime", *[F.coalesce(c, empty).alias(c) for c in ("foods", "hazards")]
    )


def hazard_story_timeline(clusters: DataFrame, articles: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per story: ``cluster, first_datetime, last_datetime, hazards``, the hazards in the order in which they came up.

    A hazard that only undated rows name comes last; ties go by the term.
    """
    rows, terms = cluster_rows(clusters, articles, mentions)
    first = terms.where(F.col("grp") == "hazard").groupBy("cluster", "term").agg(F.min("datetime").alias("first"))
    order = F.array_sort(F.collect_list(F.struct(F.col("first").isNull().alias("undated"), "first", "term")))
    hazards = first.groupBy("cluster").agg(F.transform(order, lambda h: h["term"]).alias("hazards"))
    return _publication(rows).join(hazards, "cluster", "left").select(
        "cluster", "first_datetime", "last_datetime", F.coalesce("hazards", F.array().cast("array<string>")).alias("hazards")
    )


def article_revisions(versions: DataFrame, mentions: DataFrame) -> DataFrame:
    """What each correction of an article newly names or no longer names.

    A revision is all versions of a uid with one datetime. Output, for all but
    a uid's first revision: ``uid, revision, datetime, previous_datetime,
    terms_added, terms_dropped``.
    """
    terms = mentions.groupBy("uid", "datetime").agg(_sorted_set(F.col("term")).alias("terms"))
    revisions = versions.select("uid", "datetime").distinct().join(terms, ["uid", "datetime"], "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<string>"))
    )
    in_time = Window.partitionBy("uid").orderBy("datetime")
    numbered = revisions.select(
        "*", F.row_number().over(in_time).alias("revision"), F.lag("datetime").over(in_time).alias("previous_datetime"),
        F.lag("terms").over(in_time).alias("previous"),
    )
    return numbered.where(F.col("revision") > 1).select(
        "uid", "revision", "datetime", "previous_datetime", F.array_except("terms", "previous").alias("terms_added"),
        F.array_except("previous", "terms").alias("terms_dropped"),
    )


def food_hazard_incidents(mentions: DataFrame, most_days_apart: int = 7, window: int = 10) -> DataFrame:
    """Runs of days on which articles name the same food and hazard close together.

    ``mentions`` are those of ``article_mentions``; undated rows are left out. A
    run ends when the pair is not reported for more than ``most_days_apart``
    days. Output: ``food, hazard, first_day, last_day, n_uids, n_media, places``.
    """
    work_root(mentions.sparkSession)
    dated = mentions.where(F.col("datetime").isNotNull()).checkpoint()  # searched for once, used three times
    pairs = food_hazard_events(dated, window, key="row_fp").select("row_fp", "food", "hazard").distinct()
    rows = dated.select("row_fp", "uid", "media", utc_day(F.col("datetime")).alias("day")).distinct()
    reports = pairs.join(rows, "row_fp").checkpoint()
    by_day = Window.partitionBy("food", "hazard").orderBy("day")
    days = reports.select("food", "hazard", "day").distinct()
    starts = days.withColumn("starts", F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > most_days_apart, F.lit(True)).cast("int"))
    runs = starts.select("food", "hazard", "day", F.sum("starts").over(by_day).alias("run"))
    reports = reports.join(runs, ["food", "hazard", "day"])
    incident = ["food", "hazard", "run"]
    totals = reports.groupBy(incident).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count_distinct("uid").alias("n_uids"), F.count_distinct("media").alias("n_media")
    )
    # Single places, not the lists of all articles, are gathered, so that an incident's set is bounded by the lexicon.
    places = with_category_group(dated).where(F.col("grp") == "place").select("row_fp", "term").distinct()
    named = reports.select("row_fp", *incident).join(places, "row_fp").groupBy(incident).agg(_sorted_set(F.col("term")).alias("places"))
    return totals.join(named, incident, "left").withColumn("places", F.coalesce("places", F.array().cast("array<string>"))).drop("run")


def new_food_hazard_alerts(records: DataFrame, record_mentions: DataFrame, history_mentions: DataFrame, window: int = 10) -> DataFrame:
    """Food and hazard pairs that new records report and no earlier article did.

    ``records``: ``line_key, file_name, line_no, uid, url, datetime``; its
    mentions carry ``line_key``, those of the history ``row_fp``.
    """
    known = food_hazard_events(history_mentions, window, key="row_fp").select("food", "hazard").distinct()
    pairs = food_hazard_events(record_mentions, window, key="line_key").select("line_key", "food", "hazard").distinct()
    return pairs.join(known, ["food", "hazard"], "left_anti").join(records, "line_key").select(
        "file_name", "line_no", "food", "hazard", "uid", "url", "datetime"
    )


def outlet_lead_times(clusters: DataFrame, articles: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per outlet: ``media, n_stories, n_first, median_lag_hours`` over the hazard stories that several outlets ran.

    An outlet's lag is the time from a story's first publication to its own
    first one; outlets that were first together both count as first. Rows
    without an outlet or a date don't count, nor do the dates of 1970 that stand
    for a missing one.
    """
    rows, terms = cluster_rows(clusters, articles, mentions)
    hazardous = terms.where(F.col("grp") == "hazard").select("cluster").distinct()
    in_1970 = F.unix_seconds("datetime").between(0, 365 * 86_400 - 1)
    dated = rows.where(F.col("media").isNotNull() & ~in_1970)
    own = dated.groupBy("cluster", "media").agg(F.min(F.unix_micros("datetime")).alias("own"))
    story = own.groupBy("cluster").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    lags = own.join(story.join(hazardous, "cluster", "left_semi"), "cluster").select("media", (F.col("own") - F.col("first")).alias("lag"))
    return lags.groupBy("media").agg(
        F.count(F.lit(1)).alias("n_stories"), F.count_if(F.col("lag") == 0).alias("n_first"),
        (F.median("lag") / 3.6e9).alias("median_lag_hours"),
    )
