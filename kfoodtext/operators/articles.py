"""Quality checks, deduplication and volume reports over the article table.

"Distinct rows" compare all seven columns with nulls equal to nulls. Instead
of shuffling whole rows (bodies can be tens of thousands of characters), rows
are identified by a SHA-256 fingerprint of their JSON form, and only
``(uid, fingerprint)`` keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kfoodtext.functions.keys import hashed_sample_predicate
from kfoodtext.functions.text import (
    code_point_length,
    is_blank,
    utc_month,
)
from kfoodtext.sources.feed import ARTICLE_COLUMNS


def row_fingerprint(*cols: str) -> F.Column:
    """SHA-256 of the row's JSON form, times to the microsecond; equal rows (nulls equal) give equal keys."""
    to_the_microsecond = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), to_the_microsecond), 256)


def with_row_fingerprint(articles: DataFrame, name: str = "row_fp") -> DataFrame:
    return articles.withColumn(name, row_fingerprint(*ARTICLE_COLUMNS))


def _versions(articles: DataFrame) -> DataFrame:
    """One row per (uid, distinct row): its row count and a few of its values."""
    fp = with_row_fingerprint(articles)
    return fp.groupBy("uid", "row_fp").agg(
        F.count(F.lit(1)).alias("c"),
        F.first("datetime").alias("datetime"),
        F.first(F.col("idx").isNull().cast("int")).alias("null_idx"),
        F.first(F.col("media").isNull().cast("int")).alias("null_media"),
        F.first(F.col("content").isNull().cast("int")).alias("null_content"),
        F.first(F.col("datetime").isNull().cast("int")).alias("null_datetime"),
        F.first((F.col("content").isNotNull() & is_blank(F.col("content"))).cast("int")).alias("blank_content"),
    )


def validate_article_table(articles: DataFrame) -> DataFrame:
    """One row of data-quality counts: rows, distinct rows, keys, repeats and nulls.

    Three aggregation levels (uid and row, uid, all) replace several distinct
    counts over whole rows.
    """
    v = _versions(articles)
    per_uid = v.groupBy("uid").agg(
        F.sum("c").alias("n"),
        F.count(F.lit(1)).alias("versions"),
        *[F.sum(F.col(c) * F.col("c")).alias(c) for c in
          ("null_idx", "null_media", "null_content", "null_datetime", "blank_content")],
        F.min("datetime").alias("min_dt"),
        F.max("datetime").alias("max_dt"),
    )
    return per_uid.agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("versions").cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_uids"),
        F.count(F.when(F.col("n") > 1, True)).alias("n_uids_repeated"),
        F.coalesce(F.sum(F.when(F.col("uid") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("n_empty_uid"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"n_{c}") for c in
          ("null_idx", "null_media", "null_content", "null_datetime", "blank_content")],
        F.min("min_dt").alias("min_datetime"),
        F.max("max_dt").alias("max_datetime"),
    )


def duplicate_uids(articles: DataFrame) -> DataFrame:
    """Keys on more than one row: ``uid, n_rows, n_versions, min_datetime, max_datetime``."""
    v = _versions(articles)
    return (
        v.groupBy("uid")
        .agg(
            F.sum("c").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("datetime").alias("min_datetime"),
            F.max("datetime").alias("max_datetime"),
        )
        .where(F.col("n_rows") > 1)
    )


def latest_article_per_uid(articles: DataFrame) -> DataFrame:
    """One row per uid: the row with the latest datetime (null loses), plus ``n_versions``.

    The ranked window keeps one row per uid; Spark applies the limit within
    each input partition before the shuffle, so a hot key sends one row per
    task, not all of its rows.
    """
    w = Window.partitionBy("uid").orderBy(F.col("datetime").desc_nulls_last())
    latest = articles.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    versions = (
        with_row_fingerprint(articles).select("uid", "row_fp").distinct()
        .groupBy("uid").agg(F.count(F.lit(1)).alias("n_versions"))
    )
    return latest.join(versions, "uid").select(*ARTICLE_COLUMNS, "n_versions")


def syndicated_bodies(articles: DataFrame, min_chars: int = 50) -> DataFrame:
    """Rows whose body counts for syndication: non-null, at least ``min_chars``
    code points and not only ASCII white space; with ``content_hash``."""
    body = F.col("content")
    ok = (code_point_length(body) >= min_chars) & ~is_blank(body)
    return articles.where(ok).select(
        "uid", "datetime", "url", F.sha2(body, 256).alias("content_hash")
    )


def syndicated_articles(articles: DataFrame, min_chars: int = 50) -> DataFrame:
    """Bodies published word for word under at least two uids.

    Output: ``content_hash, n_uids, uids, first_uid, first_datetime``. Bodies
    are grouped by their SHA-256, so only 64-character keys are shuffled; the
    (body, uid) pairs are reduced first, so repeats of one article cost nothing.
    """
    rows = syndicated_bodies(articles, min_chars)
    per_uid = rows.groupBy("content_hash", "uid").agg(F.min("datetime").alias("dt"))
    first = F.min(F.when(F.col("dt").isNotNull(), F.struct("dt", "uid")))
    return (
        per_uid.groupBy("content_hash")
        .agg(
            F.count(F.lit(1)).alias("n_uids"),
            F.array_sort(F.collect_list("uid")).alias("uids"),
            first.alias("first"),
        )
        .where(F.col("n_uids") >= 2)
        .select(
            "content_hash", "n_uids", "uids",
            F.col("first.uid").alias("first_uid"), F.col("first.dt").alias("first_datetime"),
        )
    )


def content_length_stats(articles: DataFrame) -> DataFrame:
    """Per media: ``n_rows, n_null, min_chars, max_chars, avg_chars`` in code points."""
    length = code_point_length(F.col("content"))
    return articles.groupBy("media").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("content").isNull(), True)).alias("n_null"),
        F.min(length).alias("min_chars"),
        F.max(length).alias("max_chars"),
        F.avg(length).alias("avg_chars"),
    )


def content_length_quantiles_approx(articles: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of body length in one pass (Greenwald-Khanna sketch).

    With ``accuracy`` A, the returned value's rank is within n / A of q * n.
    """
    length = code_point_length(F.col("content"))
    est = F.percentile_approx(length, list(quantiles), accuracy)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        articles.where(F.col("content").isNotNull())
        .agg(est.alias("est"))
        .select(F.inline(F.arrays_zip(qs.alias("q"), F.col("est").alias("length_est"))))
        .where(F.col("length_est").isNotNull())
        .select(F.col("q").cast("double"), F.col("length_est").cast("bigint"))
    )


def articles_per_media_month(articles: DataFrame) -> DataFrame:
    """Per (media, UTC month): ``n_rows, n_uids, n_empty`` (null or blank bodies)."""
    return articles.groupBy("media", utc_month(F.col("datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("uid").alias("n_uids"),
        F.count(F.when(is_blank(F.col("content")), True)).alias("n_empty"),
    )


def sample_articles(articles: DataFrame, fraction: float = 0.01, salt: int = 42) -> DataFrame:
    """Repeatable sample by hashed uid; all rows of a kept uid, columns unchanged."""
    return articles.where(hashed_sample_predicate(F.col("uid"), fraction, salt))


def articles_missing_tags(articles: DataFrame, tagged: DataFrame) -> DataFrame:
    """Article keys with no row in the tag table: ``uid, n_rows``.

    Both sides are reduced to one row per uid before the anti-join, so a key
    with many rows is counted map-side and shuffled once.
    """
    counts = articles.groupBy("uid").agg(F.count(F.lit(1)).alias("n_rows"))
    tagged_uids = tagged.select("uid").distinct()
    return counts.join(tagged_uids, "uid", "left_anti")


def orphan_tagged_rows(tagged: DataFrame, articles: DataFrame) -> DataFrame:
    """Tag-table keys that match no article: ``uid, n_rows, n_tokens``."""
    counts = tagged.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.size("tags")).cast("bigint").alias("n_tokens")
    )
    return counts.join(articles.select("uid").distinct(), "uid", "left_anti")


def story_clusters(articles: DataFrame, min_chars: int = 50) -> DataFrame:
    """Connected components of non-empty uids that share a url or a syndicated body.

    Each uid joins a hub per url and per body hash; hubs with a single uid
    link nothing. Output, for components of two or more uids: ``uid, cluster``
    (its smallest uid) and ``cluster_size``.
    """
    from kfoodtext.operators.graph import connected_components, hub_links

    keyed = articles.where(F.col("uid") != "")
    by_url = keyed.where(F.col("url").isNotNull()).select(
        F.col("uid").alias("node"), F.concat(F.lit("u:"), F.col("url")).alias("hub")
    )
    by_body = syndicated_bodies(keyed, min_chars).select(
        F.col("uid").alias("node"), F.concat(F.lit("b:"), F.col("content_hash")).alias("hub")
    )
    members = by_url.unionByName(by_body).distinct()
    comps = connected_components(hub_links(members))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("uid"), F.col("component").alias("cluster"), "cluster_size"
    )
