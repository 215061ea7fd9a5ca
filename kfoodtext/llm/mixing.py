"""Mix sources to target weights by fitting each source's word budget.

Documents are counted by source and exact length. Most of a source's budget is
met by an even share of each length; a bounded knapsack over the lengths that
remain fits the rest, to the word where the lengths allow it. The documents of
each length are then chosen by a seeded hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kfoodtext.llm.shared import settled, take_rows, text_hash
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 1024


@dataclass(frozen=True)
class MixSettings:
    """What a mix aims at.

    ``weights`` go to the sources in code point order and repeat; the source
    null comes last. ``share`` is the size of the mix relative to all words,
    ``most_repeats`` the most copies of a document, and ``seed`` picks the
    documents. ``knapsack_words`` is the part of each budget left to the
    knapsack.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    most_repeats: int = 2
    seed: int = 7
    knapsack_words: int = 8192


def source_targets(sizes: list[int], settings: MixSettings) -> list[float]:
    """Words to take from each source, in the given order.

    The total is shared by weight. A source whose share is above its limit
    gets the limit, and the excess goes to the others by weight, until none is
    above.
    """
    weights = [settings.weights[i % len(settings.weights)] for i in range(len(sizes))]
    limits = [settings.most_repeats * s for s in sizes]
    budget, open_weight = settings.share * sum(sizes), sum(weights)
    targets = [0.0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: limits[i] / weights[i]):
        targets[i] = min(float(limits[i]), budget * weights[i] / open_weight)
        budget -= targets[i]
        open_weight -= weights[i]
    return targets


def knapsack(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many items of each length to take so that their sum is as near ``budget`` as can be.

    ``counts`` has the number of items by length. Bit s of ``reach`` says
    whether the lengths seen so far can add up to s; sums above twice the
    budget are no nearer than none at all and are left out.
    """
    window = (1 << 2 * budget + 1) - 1
    reach, steps = 1, []
    for length in sorted((n for n in counts if 0 < n <= 2 * budget), reverse=True):
        left, part = min(counts[length], 2 * budget // length), 1
        while left and not reach >> budget & 1:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= reach << length * part & window
            left, part = left - part, part * 2
    below, above = (reach & (1 << budget + 1) - 1).bit_length() - 1, reach >> budget
    more = (above & -above).bit_length() - 1  # -1 if no sum reaches the budget
    total = budget + more if 0 <= more < budget - below else below
    taken: dict[int, int] = {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + part
            total -= length * part
    return taken


def fit_budget(counts: dict[int, int], budget: int, knapsack_words: int) -> dict[int, int]:
    """How many documents of each length meet ``budget``, each document once at most."""
    total = sum(length * n for length, n in counts.items())
    share = max(0, budget - knapsack_words) / max(total, 1)
    taken = {length: int(n * share) for length, n in counts.items()}
    rest = budget - sum(length * n for length, n in taken.items())
    for length in sorted(counts, reverse=True):
        more = min(counts[length] - taken[length], max(0, rest - knapsack_words) // length)
        taken[length] += more
        rest -= more * length
    for length, n in knapsack({length: n - taken[length] for length, n in counts.items()}, rest).items():
        taken[length] += n
    return taken


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs``: ``doc_id, text, source``; other columns are ignored. A
    document's size is its number of words between ASCII white space; a null
    text has size 0 and adds nothing. The list of sources, one row each, is
    handled on the driver. The same rows and settings give the same mix on every
    run. Rows that repeat are documents of their own. Output, one row per input
    row: ``doc_id, size, source_size, target`` (both of its source), ``taken``
    (the document's size times its copies in the mix), ``copies`` and
    ``text_hash``. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_library_by_value()
    sized = settled(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        text_hash(F.col("text")).alias("text_hash"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    sources = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()]
    sources.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    targets = source_targets([size for _, size in sources], settings)
    plans = []
    for number, ((source, size), target) in enumerate(zip(sources, targets)):
        whole = min(int(target // size), settings.most_repeats) if size else 0
        plans.append((source, number, size, target, whole, round(target - whole * size)))
    plan = spark.createDataFrame(
        plans, "source string, number int, source_size long, target double, whole long, budget long"
    )
    rows = sized.withColumnRenamed("source", "own_source").join(
        F.broadcast(plan), F.col("own_source").eqNullSafe(F.col("source"))
    )
    rank_key = F.xxhash64(F.col("doc_id"), F.lit(settings.seed))
    rows = rows.withColumn("rank_key", rank_key).withColumn("bucket", F.pmod("rank_key", F.lit(_BUCKETS)))
    buckets = settled(rows.groupBy("number", "size", "bucket", "budget").agg(F.count(F.lit(1)).alias("n")))

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(lengths["size"].tolist(), lengths["n"].tolist()))
        extra = fit_budget(counts, int(lengths["budget"].iloc[0]), settings.knapsack_words)
        return pd.DataFrame({"number": lengths["number"].iloc[0], "size": list(extra), "extra": list(extra.values())})

    lengths = buckets.where("size > 0").groupBy("number", "size", "budget").agg(F.sum("n").alias("n"))
    extra = lengths.groupBy("number").applyInPandas(choose, "number int, size long, extra long")
    earlier = Window.partitionBy("number", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quotas = buckets.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(extra, ["number", "size"]).select(
        "number", "size", "bucket", (F.col("extra") - F.col("before")).alias("quota")
    )
    in_bucket = Window.partitionBy("number", "size", "bucket").orderBy("rank_key", "doc_id")
    picked = rows.withColumn("place", F.row_number().over(in_bucket)).join(quotas, ["number", "size", "bucket"], "left")
    copies = F.col("whole") + F.when(F.col("place") <= F.col("quota"), 1).otherwise(0)
    return picked.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "text_hash"
    )


def mixed_rows(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix itself: each row of ``docs`` with all its columns, as often as the mix takes it."""
    return take_rows(docs, mix_sources(docs, settings).groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("copies")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table: 150% of its words, no document more than twice."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
