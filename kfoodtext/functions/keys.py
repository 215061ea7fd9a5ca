"""Key, provenance and sampling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def article_uid(media: Column, idx: Column) -> Column:
    """The article key ``<media>_<idx>``; nulls are skipped, two nulls give ''."""
    return F.concat_ws("_", media, idx.cast("string"))


def file_stem(file_name: Column) -> Column:
    """A file name up to, not including, its first dot; no dot keeps it whole."""
    return F.substring_index(file_name, ".", 1)


def base_name(path: Column) -> Column:
    """The last path segment of a file path or URI."""
    return F.substring_index(path, "/", -1)


def hashed_sample_predicate(key: Column, fraction: float = 0.01, salt: int = 42) -> Column:
    """Repeatable sample by key: keep when md5('<salt>:' || key)'s first 32 bits < fraction * 2^32.

    Every row of a kept key is kept, so repeats and versions stay together, and
    the same key is kept on every run and at every scale.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bucket < F.lit(fraction * 2**32)
