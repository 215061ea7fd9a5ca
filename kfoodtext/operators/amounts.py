"""Amounts that article bodies report beside a hazard, such as 0.34 mg/kg."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kfoodtext.functions.tagging import DEFAULT_PARTICLES, LATIN, TOKEN_PATTERN, particle_split_pattern, rule_tokens
from kfoodtext.operators.lexicon import HAZARD_CATEGORIES, candidate_spans, longest_matches

UNITS = ("mg", "kg", "g", "ml", "L", "ppm", "Bq")

# Digits with commas and points between them. What has several points is a date or a version, not a number.
NUMBER_RUN = "(?>[0-9](?:[0-9.,]*[0-9])?)"
_UNIT = f"(?:{'|'.join(UNITS)})(?![{LATIN}])"
_AMOUNT = f"{NUMBER_RUN} ?{_UNIT}(?:/{_UNIT})?"


def amounts_in_text(bodies: DataFrame) -> DataFrame:
    """Every amount in ``content``: ``body, pos, value, unit``, ``pos`` being the place of its first token.

    A text is read once as a row of amounts and other tokens, and the tokens
    within an amount count on.
    """
    detached = F.regexp_replace("content", particle_split_pattern(tuple(DEFAULT_PARTICLES)), "$1 $2")
    items = F.regexp_extract_all(detached, F.lit(f"{_AMOUNT}|{TOKEN_PATTERN}"), F.lit(0))
    start = F.struct(F.lit(0).alias("pos"), F.array().cast("array<struct<pos: int, amount: string>>").alias("found"))

    def read(so_far, item):
        is_amount = item.rlike(f"^{_AMOUNT}\\z")
        found = F.when(is_amount, F.array_append(so_far["found"], F.struct(so_far["pos"].alias("pos"), item.alias("amount"))))
        tokens = F.when(is_amount, F.regexp_count(item, F.lit(TOKEN_PATTERN))).otherwise(1)
        return F.struct((so_far["pos"] + tokens).alias("pos"), F.coalesce(found, so_far["found"]).alias("found"))

    # The outer form keeps Spark from reading every text twice, first to see whether it has amounts.
    found = bodies.select("body", F.explode_outer(F.aggregate(items, start, read)["found"]).alias("a")).select("body", "a.*")
    number = F.regexp_replace(F.regexp_extract("amount", f"^{NUMBER_RUN}", 0), ",", "")
    return found.select(
        "body", "pos", number.try_cast("double").alias("value"), F.regexp_extract("amount", f"{_UNIT}(?:/{_UNIT})?\\z", 0).alias("unit")
    ).where("value IS NOT NULL")


def hazard_amounts(articles: DataFrame, lexicon: DataFrame, window: int = 10) -> DataFrame:
    """The hazards of each article with the amounts reported for them: distinct ``uid, hazard, value, unit``.

    An amount belongs to the hazard that starts nearest to its first token, at
    most ``window`` tokens away; of two equally near ones, to the earlier. Null
    content has no amounts. Each distinct body of a uid is read once.
    """
    bodies = articles.where(F.col("content").isNotNull()).select("uid", "content", F.sha2("content", 256).alias("body"))
    texts = bodies.select("body", "content").dropDuplicates(["body"])
    spans = candidate_spans(texts.select("body", rule_tokens(F.col("content")).alias("tokens")), "tokens", keep=("body",))
    hazards = longest_matches(spans, lexicon, key=("body",)).where(F.col("category").isin(*HAZARD_CATEGORIES))
    block = lambda pos: F.floor(pos / (window + 1))
    near_blocks = F.explode(F.sequence(block(F.col("pos")) - 1, block(F.col("pos")) + 1)).alias("block")
    amounts = amounts_in_text(texts).select("*", near_blocks)
    starts = hazards.select("body", F.col("pos").alias("at"), F.col("term").alias("hazard"), block(F.col("pos")).alias("block"))
    away = F.abs(F.col("at") - F.col("pos"))
    nearest = amounts.join(starts, ["body", "block"]).where(away <= window).groupBy("body", "pos", "value", "unit").agg(
        F.min(F.struct(away.alias("away"), "at", "hazard"))["hazard"].alias("hazard")
    )
    named = nearest.select("body", "hazard", "value", "unit").distinct()
    return named.join(bodies.select("uid", "body").distinct(), "body").select("uid", "hazard", "value", "unit").distinct()
