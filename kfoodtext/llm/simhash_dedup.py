"""Near duplicates by SimHash fingerprints, searched with BK-trees.

A fingerprint has 8 bytes. Two fingerprints that differ in at most r bits agree
on every byte outside some r bytes, so each distinct fingerprint joins one
shard for every choice of r bytes to leave out. A shard's fingerprints differ
in r bytes only, which bounds a shard to 256^r members however many documents
are alike. Each shard gets its own BK-tree, in the task that searches it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.shared import ascii_words, renewed, settled, take_rows, text_hash, utf8
from kfoodtext.operators.graph import connected_components
from kfoodtext.operators.skew import lookup_join
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_SHINGLES_AT_ONCE = 1 << 16


def simhash(data: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as an unsigned integer.

    A text with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = ascii_words(data)
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = len(words) - size + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        to = min(n, at + _SHINGLES_AT_ONCE)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1 : to + size - 1].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance from parent to child."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the stored fingerprints that differ from ``value`` in at most ``radius`` bits."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            other, position, children = todo.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(position)
            for edge in range(max(distance - radius, 1), distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])
        return found

    def add(self, value: int, position: int) -> None:
        """Store a fingerprint that the tree does not hold yet."""
        leaf = (value, position, {})
        if self.root is None:
            self.root = leaf
            return
        node = self.root
        while (edge := (value ^ node[0]).bit_count()) in node[2]:
            node = node[2][edge]
        node[2][edge] = leaf


def _links_in_shard(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Pairs of positions within ``radius`` bits that connect a shard's groups; pairs already connected are left out."""
    tree, parent, links = BKTree(), list(range(len(values))), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            a, b = top(i), top(j)
            if a != b:
                parent[a] = b
                links.append((i, j))
        tree.add(value, i)
    return links


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) and ``text_hash`` of every whole text."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        values = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), of_texts(utf8(F.col("text"))).alias("fingerprint"),
        text_hash(F.col("text")).alias("text_hash"),
    )


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the rows of ``fingerprint, first_id`` that differ in at most ``max_bits`` bits.

    A link names the first_ids. Not every close pair is listed, but each is
    connected through the links.
    """
    every_bit = (1 << 64) - 1
    masks = [every_bit ^ sum(0xFF << 8 * byte for byte in left_out) for left_out in combinations(range(8), max_bits)]
    keys = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("rest"))
        for i, m in enumerate(masks)
    ])

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def link(shards: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([
            [{"a": int(own[i]), "b": int(own[j])}
             for i, j in _links_in_shard(np.asarray(values, dtype=np.int64).view(np.uint64).tolist(), max_bits)]
            for values, own in zip(shards, ids)
        ])

    shards = (
        distinct.select("fingerprint", "first_id", F.explode(keys).alias("key")).groupBy("key")
        .agg(F.collect_list(F.struct("fingerprint", "first_id")).alias("members")).where(F.size("members") > 1)
    )
    return shards.select(F.explode(link("members.fingerprint", "members.first_id")).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked.

    ``docs``: ``doc_id, text``; other columns are ignored. Two fingerprints are
    linked when they differ in at most ``max_bits`` bits, and a group holds all
    that links reach. Null, empty and blank texts have fingerprint zero and are
    linked like any other. Equal fingerprints are searched once, whatever
    number of documents has them. Output, one row per input row: ``doc_id,
    fingerprint`` (16 hexadecimal digits), ``component_id`` (the group's smallest
    doc_id) and ``text_hash``. An empty table gives no rows.
    """
    ship_library_by_value()
    prints = settled(fingerprints(docs, shingle_words))
    distinct = settled(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    )
    groups = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "first_id")
    named = settled(
        renewed(distinct).join(groups, "first_id", "left")
        .select("fingerprint", F.coalesce("component", "first_id").alias("component_id"), "n")
    )
    return lookup_join(prints, named, "fingerprint", "n", prints.count()).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns: the one with the smallest doc_id."""
    first = near_duplicates(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return take_rows(docs, first.select("doc_id", "text_hash").distinct().withColumn("copies", F.lit(1)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates in the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
