"""Group spelling variants: words one edit apart, led by the most frequent form.

Two words with one edit between them share their first or their last half, so
only words with the same half are compared. There the words stand in order, and
words next to each other that begin alike share the rows of the edit matrix for
their common beginning. A row has three cells, the only ones that one edit can
reach. When all three exceed one edit, every word with that beginning is
skipped at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.shared import renewed, settled
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_LETTERS = "[A-Za-zÀ-ÿ]+"
_MATRIX_DEPTH = 64  # words that still agree after so many characters are compared directly
_ROWS_AT_ONCE = 1_000_000


def common_length(a: str, b: str) -> int:
    """How many characters two strings have in common at their start."""
    return bisect_left(range(1, min(len(a), len(b)) + 1), True, key=lambda n: a[:n] != b[:n])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character lies between two strings."""
    if len(a) > len(b):
        a, b = b, a
    same = common_length(a, b)
    return a != b and (a[same + 1 :] if len(a) == len(b) else a[same:]) == b[same + 1 :]


def near_pairs(words: list[str], groups: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(i, j)`` of words of one group that are one edit apart, for each asked word i.

    ``words`` are distinct within a group, groups stand together, and the words
    of a group are in code point order. Groups are numbered from 0.
    """
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    depth = int(min(sizes.max(initial=0), _MATRIX_DEPTH))
    letters = np.array([word[: depth + 2] for word in words], dtype=f"U{depth + 2}").view(np.uint32).reshape(n, depth + 2)
    same = np.cumprod(letters[1:] == letters[:-1], axis=1).sum(axis=1)
    common = np.minimum(np.append(-1, np.where(groups[1:] == groups[:-1], np.minimum(same, np.minimum(sizes[1:], sizes[:-1])), -1)), depth)
    group_starts = np.append(np.flatnonzero(common < 0), n)
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first in range(0, len(asked), _ROWS_AT_ONCE // 16):
        query = asked[first : first + _ROWS_AT_ONCE // 16]
        start, end = group_starts[groups[query]], group_starts[groups[query] + 1]
        row = np.tile(np.array([2, 0, 1], dtype=np.int8), (len(query), 1))
        after_nothing = (sizes[start] == 0) & (sizes[query] == 1)
        found.append((query[after_nothing], start[after_nothing]))
        for place in range(depth):
            # Each range of words that begin alike is cut where the next character changes.
            heads = np.append(np.flatnonzero(common <= place), n)
            low, high = np.searchsorted(heads, start), np.searchsorted(heads, end)
            count = high - low
            parent = np.repeat(np.arange(len(query)), count)
            head = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count - low, count)
            start, end = heads[head], heads[head + 1]
            longer = sizes[start] > place
            parent, start, end = parent[longer], start[longer], end[longer]
            query, old = query[parent], row[parent]
            letter, own = letters[start, place], letters[query]
            row = np.empty_like(old)
            row[:, 0] = np.minimum(old[:, 0] + (letter != own[:, place - 1]) if place else 2, old[:, 1] + 1)
            row[:, 1] = np.minimum(np.minimum(old[:, 1] + (letter != own[:, place]), old[:, 2] + 1), row[:, 0] + 1)
            row[:, 2] = np.minimum(old[:, 2] + (letter != own[:, place + 1]), row[:, 1] + 1)
            shift = sizes[query] - place
            alive = (row.min(axis=1) <= 1) & (shift >= 0)
            query, start, end, row, shift = query[alive], start[alive], end[alive], row[alive], shift[alive]
            done = (sizes[start] == place + 1) & (shift <= 2)
            done[done] = row[done, shift[done]] == 1
            found.append((query[done], start[done]))
        left = np.repeat(np.arange(len(query)), end - start)
        other = np.arange(len(left)) - np.repeat(np.cumsum(end - start) - end, end - start)
        rest = [(i, j) for i, j in zip(query[left].tolist(), other.tolist()) if sizes[j] > depth and one_edit_apart(words[i], words[j])]
        found.append(tuple(np.array(rest, dtype=np.int64).reshape(-1, 2).T))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word, how many near words this part of the vocabulary holds, and the most frequent of them."""
    results = []
    for short, part in rows.groupby("short"):
        middle = [word[a : len(word) - b] for word, a, b in zip(part["word"], part["left"], part["right"])]
        part = part.assign(middle=middle).sort_values(["key", "middle"], ignore_index=True)
        groups = np.cumsum(part["key"].ne(part["key"].shift()).to_numpy()) - 1
        sizes, middle = part["word"].str.len().to_numpy(), part["middle"].tolist()
        i, j = near_pairs(middle, groups, np.flatnonzero(sizes == short))
        longer = sizes[j] > short
        # A letter added right before the shared last half is found through the shared first half.
        twice = longer & (part["right"].to_numpy()[i] > 0)
        twice[twice] = [middle[b].startswith(middle[a]) for a, b in zip(i[twice], j[twice])]
        i, j, longer = i[~twice], j[~twice], longer[~twice]
        i, j = np.concatenate([i, j[longer]]), np.concatenate([j, i[longer]])
        n, word = part["n"].to_numpy(), part["word"].to_numpy()
        near = pd.DataFrame({"word": word[i], "form": word[j], "form_n": n[j]}).sort_values(
            ["form_n", "form"], ascending=[False, True]
        )
        grouped = near.groupby("word", sort=False)
        results.append(grouped.first().assign(n_near=grouped.size()).reset_index())
    return pd.concat(results, ignore_index=True)[["word", "form", "form_n", "n_near"]]


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: the middle that may differ loses its first half, or its last one, to the part that must agree.

    ``short`` is the length of the shorter word of a pair; a word meets longer
    ones by its own length and shorter ones by one less.
    """
    half = F.floor((F.col("short") - F.col("left") - F.col("right")) / 2)
    sides = F.explode(F.array(
        F.struct((F.col("left") + half).alias("left"), F.col("right").alias("right")),
        F.struct(F.col("left").alias("left"), (F.col("short") - F.col("left") - half).alias("right")),
    ))
    rows = rows.select("word", "n", "short", sides.alias("side")).select(
        "word", "n", "short", F.col("side.left").cast("int").alias("left"), F.col("side.right").cast("int").alias("right")
    )
    shared = F.expr("concat(substring(word, 1, left), ' ', if(right > 0, right(word, right), ''))")
    return rows.withColumn("key", F.xxhash64("short", "left", "right", shared))


def near_words(words: DataFrame, rows_per_task: int = 200_000) -> DataFrame:
    """For each word with near words: their number and the most frequent one.

    ``words``: distinct ``word``, with ``n``. Words sharing a half are split by
    smaller parts until at most ``rows_per_task`` are left together. Output:
    ``word, form, form_n, n_near``.
    """
    ship_library_by_value()
    length = F.length("word")
    start = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"), F.lit(0).alias("left"), F.lit(0).alias("right"))
    waiting, parts = settled(_halved(start.where("short > 0"))), []
    buckets = max(1, -(-waiting.count() // rows_per_task), words.sparkSession.sparkContext.defaultParallelism * 2)
    while True:
        crowded = renewed(waiting.groupBy("key").count().where(F.col("count") > rows_per_task).select("key"))
        bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
        parts.append(waiting.join(F.broadcast(crowded), "key", "left_anti").withColumn("bucket", bucket))
        waiting = settled(_halved(waiting.join(F.broadcast(crowded), "key", "left_semi").where("short - left - right > 1")))
        if waiting.isEmpty():
            break
    found = [
        part.groupBy("bucket").applyInPandas(_near_words, "word string, form string, form_n long, n_near long") for part in parts
    ]
    near = found[0]
    for more in found[1:]:
        near = near.unionByName(more)
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form"))
    return near.groupBy("word").agg(best.alias("best"), F.sum("n_near").alias("n_near")).select(
        "word", "best.form", (-F.col("best.minus_n")).alias("form_n"), "n_near"
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: from each word, its form's form and so on to the last. ``forms``: ``word, form``.

    A step follows twice as far as the one before it.
    """
    roots = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = renewed(roots).select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settled(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, lead: float = 2.0) -> DataFrame:
    """Each word with the form it is a variant of.

    ``words``: ``word, n``, with each word once. A word's form is the most
    frequent word one edit away (ties: first in code point order), if it is at
    least ``lead`` times as frequent, which must be above 1. ``root`` follows
    the forms to the last, and is the word itself if it has none. A null word
    is dropped. Output: ``word, form, root, n, n_near`` (words one edit away)
    and ``form_n``.
    """
    words = settled(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
    near = settled(near_words(words))
    leads = F.col("form_n") >= F.col("n") * lead
    rows = settled(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("form_n")).alias("form_n"),
    ))
    return rows.join(follow_forms(rows.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3,
                change: Callable | None = None) -> DataFrame:
    """``word, n``: the runs of letters in all whole texts, with A-Z in lower case.

    ``docs``: ``doc_id, text``; null texts have no words, repeated rows count
    each. ``change`` may turn the columns doc_id and word into another word.
    """
    runs = F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(_LETTERS), F.lit(0)))
    words = docs.select("doc_id", runs.alias("word")).where(F.length("word") >= least_length)
    words = words.withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))
    if change:
        words = words.withColumn("word", change(F.col("doc_id"), F.col("word"))).where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def variants_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of the whole ``documents`` table.

    The texts hold few slips of the pen, so one run in about 97 loses a letter
    first, chosen by a checksum of its document and the word.
    """

    def slip(doc_id, word):
        draw = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word))
        at = (draw % F.length(word)).cast("int")
        shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
        return F.when(draw % 97 == 0, shorter).otherwise(word)

    return spelling_variants(word_counts(read_table(spark, tables_dir, "documents"), change=slip))
