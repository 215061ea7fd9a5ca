"""Look-ahead windows and chunks over each list of tokens.

Both build their windows inside each row with ``slice`` and ``sequence`` and
then ``inline`` them, so a list is never re-sorted or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _token_array(tagged: DataFrame) -> DataFrame:
    return tagged.select("uid", F.transform("tags", lambda t: t["token"]).alias("_tokens"))


def token_lookahead(tagged: DataFrame, n: int = 3) -> DataFrame:
    """Every full run of ``n`` consecutive tokens: ``uid, pos, tokens``.

    A list of length L gives L - n + 1 rows; shorter lists give none. This is
    a look-ahead of ``n`` items from each position, without consuming them.
    """
    toks = _token_array(tagged)
    size = F.size("_tokens")
    windows = F.when(
        size >= n,
        F.transform(
            F.sequence(F.lit(1), size - n + 1),
            lambda i: F.struct((i - 1).cast("int").alias("pos"), F.slice("_tokens", i, n).alias("tokens")),
        ),
    )
    return toks.select("uid", F.inline_outer(windows)).where(F.col("pos").isNotNull())


def token_chunks(tagged: DataFrame, n: int = 3, keep_remainder: bool = True) -> DataFrame:
    """Consecutive non-overlapping chunks of ``n`` tokens: ``uid, chunk, pos, tokens``.

    With ``keep_remainder`` the last chunk may be short, and the chunks of a
    row rebuild its token list; without it only full chunks are given.
    """
    toks = _token_array(tagged)
    size = F.size("_tokens")
    n_chunks = F.ceil(size / F.lit(n)) if keep_remainder else F.floor(size / F.lit(n))
    n_chunks = n_chunks.cast("int")
    chunks = F.when(
        n_chunks > 0,
        F.transform(
            F.sequence(F.lit(0), n_chunks - 1),
            lambda c: F.struct(
                c.cast("int").alias("chunk"),
                (c * n).cast("int").alias("pos"),
                F.slice("_tokens", c * n + 1, n).alias("tokens"),
            ),
        ),
    )
    return toks.select("uid", F.inline_outer(chunks)).where(F.col("chunk").isNotNull())


def neighbour_pairs(df: DataFrame, array_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``keep..., pos, a, b`` for every two neighbouring elements of an array column.

    An array of length L gives L - 1 rows; pairs never cross rows.
    """
    arr = F.col(array_col)
    size = F.size(arr)
    pairs = F.when(
        size >= 2,
        F.transform(
            F.sequence(F.lit(1), size - 1),
            lambda i: F.struct(
                (i - 1).cast("int").alias("pos"),
                F.element_at(arr, i).alias("a"),
                F.element_at(arr, i + 1).alias("b"),
            ),
        ),
    )
    return df.select(*keep, F.inline_outer(pairs)).where(F.col("pos").isNotNull())
