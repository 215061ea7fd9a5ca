"""Statistics over the analyser's tag table.

Unless stated otherwise, these take the tag table after
:func:`kfoodtext.sources.tagged.distinct_tag_lists`: an exact repeated row
counts once, while a uid with different lists counts each list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kfoodtext.functions.tagging import NOUN_TAGS
from kfoodtext.functions.text import normalize_term
from kfoodtext.operators.sequences import neighbour_pairs
from kfoodtext.operators.skew import lookup_join
from kfoodtext.session import ship_library_by_value, work_root
from kfoodtext.sources.tagged import tag_elements

# Noun tags used by collocation, keyword and lexicon-gap reports.
CONTENT_NOUN_TAGS = ("NNG", "NNP")


def tag_frequency(lists: DataFrame) -> DataFrame:
    """``tag, n_tokens, n_uids``: elements per tag and distinct uids having it."""
    return tag_elements(lists).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count_distinct("uid").alias("n_uids")
    )


def token_tag_frequency(lists: DataFrame) -> DataFrame:
    """``token, tag, n, n_uids`` per exact (token, tag) pair."""
    return tag_elements(lists).groupBy("token", "tag").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("uid").alias("n_uids")
    )


def article_token_stats(lists: DataFrame) -> DataFrame:
    """Per uid: ``n_lists, n_tokens, n_nouns, n_distinct_tokens``.

    List-level counts are summed per uid; distinct tokens are counted from
    (uid, token) pairs, which Spark aggregates in two steps, so a uid with a
    huge number of lists does not land whole on one task.
    """
    per_list = lists.select(
        "uid",
        F.size("tags").alias("n"),
        F.size(F.filter("tags", lambda t: t["tag"].isin(*NOUN_TAGS))).alias("nn"),
    )
    counts = per_list.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.sum("nn").cast("bigint").alias("n_nouns"),
    )
    distinct_tokens = (
        lists.select("uid", F.explode(F.array_distinct(F.transform("tags", lambda t: t["token"]))).alias("token"))
        .groupBy("uid")
        .agg(F.count_distinct("token").alias("n_distinct_tokens"))
    )
    return counts.join(distinct_tokens, "uid", "left").select(
        "uid", "n_lists", "n_tokens", "n_nouns",
        F.coalesce("n_distinct_tokens", F.lit(0)).cast("bigint").alias("n_distinct_tokens"),
    )


def tag_transition_counts(lists: DataFrame) -> DataFrame:
    """``prev_tag, next_tag, n`` over neighbouring elements of each list."""
    tags = lists.select(F.transform("tags", lambda t: t["tag"]).alias("t"))
    return neighbour_pairs(tags, "t").groupBy(F.col("a").alias("prev_tag"), F.col("b").alias("next_tag")).agg(
        F.count(F.lit(1)).alias("n")
    )


def bigram_counts(lists: DataFrame) -> DataFrame:
    """``first, second, n`` over neighbouring tokens of each list."""
    toks = lists.select(F.transform("tags", lambda t: t["token"]).alias("t"))
    return neighbour_pairs(toks, "t").groupBy(F.col("a").alias("first"), F.col("b").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def most_frequent_tag_per_token(lists: DataFrame) -> DataFrame:
    """``token, tag, n_tag, n_token``: each token's most frequent tag, ties to the
    smallest tag in binary order."""
    pairs = tag_elements(lists).groupBy("token", "tag").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct("tag", "n"), F.struct((-F.col("n")).alias("neg_n"), F.col("tag")))
    return pairs.groupBy("token").agg(best.alias("b"), F.sum("n").alias("n_token")).select(
        "token", F.col("b.tag").alias("tag"), F.col("b.n").alias("n_tag"), F.col("n_token").cast("bigint")
    )


def noun_collocations_pmi(lists: DataFrame, min_count: int = 5) -> DataFrame:
    """Neighbouring noun pairs seen at least ``min_count`` times, scored by PMI.

    ``pmi = ln(n * N / (c1(first) * c2(second)))`` where N counts all noun pairs
    and c1, c2 count pairs by their first and second token. N is a scalar
    subquery, so no row is joined to every other.
    """
    pairs = neighbour_pairs(lists.select("tags"), "tags").where(
        F.col("a.tag").isin(*CONTENT_NOUN_TAGS) & F.col("b.tag").isin(*CONTENT_NOUN_TAGS)
    ).select(F.col("a.token").alias("first"), F.col("b.token").alias("second"))
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    c1 = counts.groupBy("first").agg(F.sum("n").alias("c1"))
    c2 = counts.groupBy("second").agg(F.sum("n").alias("c2"))
    kept = counts.where(F.col("n") >= min_count)
    return (
        kept.join(c1, "first").join(c2, "second")
        .select(
            "first", "second", "n",
            F.log(F.col("n").cast("double") * total / (F.col("c1").cast("double") * F.col("c2"))).alias("pmi"),
        )
    )


def tfidf_top_terms(lists: DataFrame, k: int = 5) -> DataFrame:
    """Per uid its ``k`` nouns with the highest ``tf * ln(N / df)``.

    A document is a uid (all its distinct lists); N counts distinct uids.
    Ties go to the smaller token in binary order. The per-uid limit is a
    ranked window, which Spark also applies before the shuffle. Nouns that very
    many uids hold are looked up without one.
    """
    nouns = tag_elements(lists).where(F.col("tag").isin(*CONTENT_NOUN_TAGS))
    work_root(lists.sparkSession)  # makes sure a checkpoint folder is set
    tf = nouns.groupBy("uid", "token").agg(F.count(F.lit(1)).alias("tf")).checkpoint()
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    n_docs = lists.select(F.count_distinct("uid")).scalar()
    scored = lookup_join(tf, df, "token", "df", tf.count()).select(
        "uid", "token", (F.col("tf") * F.log(n_docs / F.col("df").cast("double"))).alias("score")
    )
    w = Window.partitionBy("uid").orderBy(F.col("score").desc(), F.col("token"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("uid", F.col("rank").cast("int"), "token", "score")
    )


def unmatched_frequent_nouns(lists: DataFrame, lexicon: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` normalised nouns in most uids that are not lexicon terms.

    Ranked by ``n_uids``, then ``n`` (elements), then token; an anti-join
    against the lexicon removes known terms.
    """
    nouns = (
        tag_elements(lists)
        .where(F.col("tag").isin(*CONTENT_NOUN_TAGS))
        .select("uid", normalize_term(F.col("token")).alias("token"))
        .where(F.col("token") != "")
    )
    unknown = nouns.join(lexicon.select(F.col("term").alias("token")), "token", "left_anti")
    counts = unknown.groupBy("token").agg(F.count_distinct("uid").alias("n_uids"), F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n_uids").desc(), F.col("n").desc(), F.col("token"))
    top = counts.orderBy(F.col("n_uids").desc(), F.col("n").desc(), F.col("token")).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("token", "rank", "n_uids", "n")


# --- heavy hitters -------------------------------------------------------


def _misra_gries_partition(capacity: int):
    """Per-partition Misra-Gries summary over batches of tokens.

    Each batch's exact counts are merged into the summary; whenever more than
    ``capacity`` counters remain, the (capacity+1)-th largest count is
    subtracted from all and non-positive counters dropped. Each counter then
    underestimates its token's count by at most n / (capacity + 1), where n is
    the partition's element count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            tokens = batch.column("token").to_pandas()
            counts = tokens.value_counts(dropna=False)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = np.partition(summary.to_numpy(), len(summary) - capacity - 1)[len(summary) - capacity - 1]
                summary = summary - cut
                summary = summary[summary > 0]
        if len(summary):
            yield pa.RecordBatch.from_arrays(
                [pa.array(summary.index.to_list(), type=pa.string()), pa.array(summary.to_numpy(), type=pa.int64())],
                names=["token", "n_est"],
            )

    return run


def frequent_tokens_approx(lists: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Tokens with at least ``support * N`` elements, in one bounded-memory pass.

    Every partition keeps a Misra-Gries summary of ``ceil(1/error)`` counters;
    summaries are summed per token, so each estimate lies in
    ``[f - error * N, f]``. Reported: estimates of at least
    ``(support - error) * N``, so every token at the support is reported and
    none below ``support - error`` is.
    """
    ship_library_by_value()
    capacity = int(np.ceil(1.0 / error))
    elements = lists.select(F.explode(F.transform("tags", lambda t: t["token"])).alias("token"))
    summaries = elements.mapInArrow(_misra_gries_partition(capacity), "token string, n_est bigint")
    total = elements.select(F.count(F.lit(1))).scalar()
    merged = summaries.groupBy("token").agg(F.sum("n_est").cast("bigint").alias("n_est"))
    return merged.where(F.col("n_est") >= total * F.lit(support - error))
