"""Targets, the knapsack against brute force, and a mix's totals."""

from __future__ import annotations

import random
import time
from itertools import product

import pytest

from kfoodtext.llm.mixing import MixSettings, fit_budget, knapsack, mix_sources, source_targets


def test_excess_goes_to_the_others_by_weight():
    sizes = [10, 1000, 1000, 0]
    got = source_targets(sizes, MixSettings())
    assert got == pytest.approx([20.0, (3015 - 20) * 2 / 3, (3015 - 20) / 3, 0.0])
    assert sum(source_targets([5, 5], MixSettings())) == pytest.approx(15)


def test_knapsack_is_as_near_as_any_choice():
    rnd = random.Random(4)
    for _ in range(200):
        counts = {rnd.randrange(1, 30): rnd.randrange(1, 4) for _ in range(rnd.randrange(1, 5))}
        budget = rnd.randrange(0, 80)
        sums = [sum(a * b for a, b in zip(counts, n)) for n in product(*(range(c + 1) for c in counts.values()))]
        taken = knapsack(counts, budget)
        assert all(n <= counts[length] for length, n in taken.items())
        assert abs(sum(a * n for a, n in taken.items()) - budget) == min(abs(s - budget) for s in sums)


def test_large_budgets_are_met_to_the_word():
    rnd = random.Random(8)
    counts = {length: rnd.randrange(1, 50) for length in range(3, 3000, 7)}
    budget = sum(a * n for a, n in counts.items()) * 2 // 3
    taken = fit_budget(counts, budget, 8192)
    assert sum(a * n for a, n in taken.items()) == budget and all(0 <= taken[a] <= counts[a] for a in counts)


def test_a_mix_meets_its_targets_and_repeats_itself(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice([None, "", "w " * rnd.randrange(60), "same text"]), rnd.choice(["a", "a", "a", "b", None, "é"]), 0)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = [tuple(r) for r in mix_sources(df).collect()]
    assert sorted(got) == sorted(tuple(r) for r in mix_sources(df.repartition(5)).collect())
    assert sorted(r[0] for r in got) == list(range(3000))
    source = {i: s for i, _, s, _ in rows}
    for name in {"a", "b", None, "é"}:
        own = [r for r in got if source[r[0]] == name]
        assert {r[2] for r in own} == {sum(r[1] for r in own)}
        assert abs(sum(r[4] for r in own) - own[0][3]) <= 1
    assert all(r[4] in (0, r[1], 2 * r[1]) for r in got)
    assert sum(r[4] for r in got) == pytest.approx(1.5 * sum(r[1] for r in got), abs=3)


def test_an_empty_table_gives_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_a_budget_of_millions_of_words_is_fitted_at_once():
    start = time.perf_counter()
    assert knapsack({5_000_000: 1}, 2_600_000) == {5_000_000: 1}
    assert knapsack({5_000_000: 1}, 2_400_000) == {}
    assert knapsack({3: 1, 7: 1}, 5) == {3: 1}
    assert time.perf_counter() - start < 5
