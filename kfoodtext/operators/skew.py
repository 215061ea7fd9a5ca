"""Joins that hold up when one key has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(rows: DataFrame, table: DataFrame, key: str, rows_per_key: str, total: int,
                frequent_share: float = 0.001) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that has one row per key.

    ``table.rows_per_key`` says how many of the ``total`` rows hold the key.
    At most ``1 / frequent_share`` keys can each hold more than that share of
    the rows, so those keys are broadcast and their rows stay where they are;
    all other keys are joined by a shuffle, which they cannot unbalance. Both
    inputs are read more than once and should be written or checkpointed. A
    null key matches nothing. Output: the columns of ``rows``, then the other
    columns of ``table``.
    """
    is_frequent = F.col(rows_per_key) > F.lit(total * frequent_share)
    frequent = table.where(is_frequent)
    near = rows.join(F.broadcast(frequent), key)
    far = rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(table.where(~is_frequent), key)
    return near.unionByName(far)
