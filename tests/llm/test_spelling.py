"""Spelling variants against every pair of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from kfoodtext.llm import spelling
from kfoodtext.llm.spelling import near_pairs, near_words, one_edit_apart, spelling_variants, variants_in_documents
from kfoodtext.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edits(word):
    """The word with one character left out, for every character, marked by its place."""
    return {(i, word[:i] + word[i + 1 :]) for i in range(len(word))}


def variants(counts):
    """The expected rows, by comparing words that agree after leaving out one character."""
    by_rest = {}
    for word in counts:
        for at, rest in edits(word):
            by_rest.setdefault(rest, set()).add((word, at))
    near = {word: set() for word in counts}
    for word in counts:
        for at, rest in edits(word):
            near[word] |= {other for other, there in by_rest[rest] if there == at and other != word}
            if rest in counts:
                near[word].add(rest)
                near[rest].add(word)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])))
    return rows


def test_pairs_equal_all_comparisons():
    pick = random.Random(5)
    words = sorted({"".join(pick.choices("abé", k=pick.randrange(9))) for _ in range(700)})
    groups = np.sort(np.array([pick.randrange(3) for _ in words]))
    groups -= groups.min()
    found = set(zip(*(side.tolist() for side in near_pairs(words, groups, np.arange(len(words))))))
    assert found == {
        (i, j) for i, a in enumerate(words) for j, b in enumerate(words) if groups[i] == groups[j] and one_edit_apart(a, b)
    }


def test_variants_of_random_words(spark):
    pick = random.Random(6)
    counts = {"".join(pick.choices("abcÀ", k=pick.randrange(1, 9))): pick.choice([3, 3, 5, 9, 20, 70, 500]) for _ in range(900)}
    counts |= {"z" * 63: 4, "z" * 64: 9, "z" * 65: 20, "z" * 140: 3, "z" * 99 + "y" + "z" * 40: 7}
    words = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int")
    assert {tuple(r) for r in spelling_variants(words).collect()} == variants(counts)


def test_very_long_words(spark):
    long, replaced, shorter = "x" * 200_000, "x" * 100_000 + "y" + "x" * 99_999, "x" * 199_999
    words = spark.createDataFrame([(long, 3), (replaced, 8), (shorter, 30), ("x", 90)], "word string, n int")
    found = {r.word: (r.form, r.n_near) for r in spelling_variants(words).collect()}
    assert found == {long: (shorter, 2), replaced: (shorter, 2), shorter: (None, 2), "x": (None, 0)}


def test_crowded_halves_are_split(spark):
    pick = random.Random(7)
    counts = {"begin" + "".join(pick.choices("ab", k=pick.randrange(1, 9))): 3 for _ in range(600)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = {(word, n_near) for word, _, _, _, n_near, _ in variants(counts) if n_near}
    assert {(r.word, r.n_near) for r in near_words(words, rows_per_task=20).collect()} == want


def test_whole_table(spark, small_dir):
    counts = Counter()
    for row in read_table(spark, small_dir, "documents").select("doc_id", "text").collect():
        for run in re.findall(spelling._LETTERS, row.text or ""):
            run = run.translate(LOWER)
            draw = zlib.crc32(f"{row.doc_id}:{run}".encode())
            at = draw % len(run)
            counts[run[:at] + run[at + 1 :] if draw % 97 == 0 else run] += 1
    counts = {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    assert {tuple(r) for r in variants_in_documents(spark, small_dir).collect()} == variants(counts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
