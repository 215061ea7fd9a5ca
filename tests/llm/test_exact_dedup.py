"""Exact duplicates against a brute-force grouping, and the perfect hash on its own."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from kfoodtext.llm.exact_dedup import PerfectHash, exact_duplicates, resolve_against_history, text_digests


def by_brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, max(ids), len(ids), i == max(ids), digest) for i in ids]
    return sorted(out)


def test_slots_are_minimal_and_perfect():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 50, 5000):
        keys = rng.integers(0, 2**63, size=(n, 4), dtype=np.uint64)
        assert sorted(PerfectHash(keys).slots(keys)) == list(range(n))


def test_matches_brute_force_with_a_frequent_text_nulls_and_extra_columns(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["", None, "same", "same", "same", "é", "é", "a ", "a", f"own {i}", "x" * 200_000 + str(i % 3)]))
            for i in range(700)]
    df = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, digest string, keep_id int")
    assert sorted(map(tuple, exact_duplicates(df).collect())) == by_brute_force(rows)


def test_repeated_rows_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "doc_id long, text string")
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(df).collect())
    assert got == [(1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)]
    assert exact_duplicates(df.limit(0)).collect() == []


def test_texts_missing_from_the_history_form_their_own_groups(spark):
    old = spark.createDataFrame([(900, "known", 4)], "keep_id long, text string, group_size long")
    history = text_digests(old.withColumnRenamed("keep_id", "doc_id")).selectExpr(
        "digest", "doc_id as keep_id", "4L as group_size"
    )
    new = text_digests(spark.createDataFrame([(1, "known"), (2, "new"), (3, "new")], "doc_id long, text string"))
    got = sorted((r.doc_id, r.keep_id, r.group_size) for r in resolve_against_history(new, history).collect())
    assert got == [(1, 900, 4), (2, 3, 2), (3, 3, 2)]
