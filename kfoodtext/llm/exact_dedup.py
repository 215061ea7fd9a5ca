"""Exact duplicates by a minimal perfect hash over the digests of known texts.

The history maps each known text to the row that stays. It is cut into shards
by digest. The task that looks up a shard's documents builds the shard's
perfect hash: n digests fill n slots, and a slot holds the whole digest with
its winner. A lookup reads one slot and compares all 32 bytes, so a document
whose text is not in the history cannot match by chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.shared import renewed, settled, take_rows
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15  # odd, so that trial values run through all of 0..2^64-1


def _as_words(digests: pd.Series) -> np.ndarray:
    """32-byte digests as rows of four unsigned 64-bit integers."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


class PerfectHash:
    """Maps n distinct digests to the slots 0..n-1, one each.

    Digests fall into n buckets. A bucket of several digests gets the first
    trial value that sends them all to free slots; the largest buckets choose
    first. A bucket with one digest points straight at a slot that is left.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.size = n
        self.trial = np.zeros(n, dtype=np.uint64)
        self.direct = np.zeros(n, dtype=bool)
        taken = np.zeros(n, dtype=bool)
        home = (keys[:, 0] % np.uint64(max(n, 1))).astype(np.int64)
        order = np.argsort(home, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(home[order]) != 0]) if n else np.zeros(0, dtype=np.int64)
        buckets = sorted(np.split(order, starts[1:]), key=len, reverse=True) if n else []
        free = None
        for members in buckets:
            bucket = home[members[0]]
            if len(members) == 1:
                if free is None:
                    free = iter(np.flatnonzero(~taken))
                self.direct[bucket] = True
                self.trial[bucket] = next(free)
                continue
            pairs = [(int(keys[i, 1]), int(keys[i, 2]) | 1) for i in members]
            trial = 0
            while True:
                slots = {(((a + trial * _STEP) * b & _MASK) >> 32) % n for a, b in pairs}
                if len(slots) == len(pairs) and not any(taken[s] for s in slots):
                    break
                trial += 1
            taken[list(slots)] = True
            self.trial[bucket] = trial

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The only slot where each digest can be; also given for digests that were never added."""
        bucket = (keys[:, 0] % np.uint64(self.size)).astype(np.int64)
        trial = self.trial[bucket]
        mixed = (keys[:, 1] + trial * np.uint64(_STEP)) * (keys[:, 2] | np.uint64(1))
        hashed = (mixed >> np.uint64(32)) % np.uint64(self.size)
        return np.where(self.direct[bucket], trial, hashed).astype(np.int64)


def _look_up(documents: pd.DataFrame, history: pd.DataFrame) -> pd.DataFrame:
    """Adds the history's winner and group size to the documents of one shard; nulls where it has none."""
    found = documents[["doc_id", "digest", "keep_id", "group_size"]].copy()
    if len(history) and len(documents):
        known, asked = _as_words(history["digest"]), _as_words(documents["digest"])
        index = PerfectHash(known)
        slot_row = np.empty(len(known), dtype=np.int64)
        slot_row[index.slots(known)] = np.arange(len(known))
        row = slot_row[index.slots(asked)]
        hit = (known[row] == asked).all(axis=1)
        for name in ("keep_id", "group_size"):
            found.loc[hit, name] = history[name].to_numpy()[row[hit]]
    return found.astype({"keep_id": "Int64", "group_size": "Int64"})


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest``: SHA-256 of each whole text in UTF-8; a null text counts as empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)).alias("digest"),
    )


def repeated_texts(digests: DataFrame) -> DataFrame:
    """The history of one corpus: ``digest, keep_id, group_size`` for each text on two or more rows.

    The largest doc_id of a text stays.
    """
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.where(F.col("group_size") > 1)


def resolve_against_history(digests: DataFrame, history: DataFrame, rows_per_shard: int = 50_000,
                            frequent_share: float = 0.001) -> DataFrame:
    """The row that stays for each document, given the winners of known texts.

    ``digests``: ``doc_id, digest``. ``history``: ``digest, keep_id,
    group_size`` with distinct digests. A document whose text the history
    holds takes its winner from there. The others are grouped among
    themselves: the largest doc_id of equal texts stays. Both inputs are read
    more than once and should be written or checkpointed.

    At most ``1 / frequent_share`` texts can each hold more than that share of
    the documents; they are answered from a broadcast table, and their
    documents are dealt out evenly. Output: ``doc_id, digest, keep_id,
    group_size``, one row per input row.
    """
    ship_library_by_value()
    total = digests.count()
    shards = max(64, -(-total // rows_per_shard))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    is_frequent = F.col("group_size") > F.lit(total * frequent_share)
    frequent = renewed(history.where(is_frequent).select("digest", "keep_id", "group_size"))
    asked = digests.join(F.broadcast(frequent), "digest", "left").withColumn(
        "shard", F.when(F.col("keep_id").isNull(), shard).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    )
    looked_up = asked.groupBy("shard").cogroup(history.withColumn("shard", shard).groupBy("shard")).applyInPandas(
        _look_up, "doc_id long, digest binary, keep_id long, group_size long"
    )
    looked_up = settled(looked_up)
    new = looked_up.where(F.col("group_size").isNull()).select("doc_id", "digest")
    new_groups = new.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return looked_up.where(F.col("group_size").isNotNull()).unionByName(new.join(new_groups, "digest"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each document, the row that stays among all rows with the same text.

    ``docs``: ``doc_id, text``; other columns are ignored. Texts are equal when
    every byte is. Nulls count as the empty text, so all null and empty texts
    form one group. A row that appears twice counts twice, and both copies are
    marked as kept. Output: ``doc_id, keep_id, group_size, kept,
    text_sha256``; an empty table gives no rows.
    """
    digests = settled(text_digests(docs))
    resolved = resolve_against_history(digests, settled(repeated_texts(digests)))
    return resolved.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: the one with the largest doc_id."""
    kept = exact_duplicates(docs).where("kept").select("doc_id", F.substring("text_sha256", 1, 16).alias("text_hash"))
    return take_rows(docs, kept.distinct().withColumn("copies", F.lit(1)))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
