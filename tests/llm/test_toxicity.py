"""The random field against an enumeration of all taggings, held-out accuracy, and odd rows."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pytest

from kfoodtext.llm.crf import Chain, Layout, train
from kfoodtext.llm.toxicity import lower_same_length, score_toxicity, train_on_labels


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    model = Chain(rng.normal(size=4), 0.4, np.array([[0.0, -0.7], [0.3, 1.1]]))
    lengths = np.array([3, 0, 5, 1, 5])
    kinds = rng.integers(0, 4, lengths.sum())
    want, at = [], 0
    for n in lengths:
        own, mass, total = kinds[at : at + n], np.zeros(n), 0.0
        for tags in product((0, 1), repeat=int(n)):
            score = sum(model.emission[k] for k, t in zip(own, tags) if t)
            score += model.start * tags[0] if n else 0.0
            score += sum(model.move[a][b] for a, b in zip(tags, tags[1:]))
            mass += np.exp(score) * np.array(tags, dtype=float)
            total += np.exp(score)
        want += (mass / total).tolist()
        at += n
    assert model.marginals(kinds, Layout(lengths)) == pytest.approx(want)


def test_training_recovers_tags_that_follow_the_word():
    rng = np.random.default_rng(1)
    kinds = rng.integers(0, 3, 4000)
    model = train(kinds, (kinds == 2).astype(np.int64), np.full(100, 40), 3)
    tagged = model.marginals(kinds, Layout(np.full(100, 40)))
    assert tagged[kinds == 2].min() > 0.8 and tagged[kinds != 2].max() < 0.2


def test_held_out_documents_are_recognised(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = train_on_labels(docs, labels)
    rows = score_toxicity(docs, model).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits > 0.9 * sum(r.predicted for r in rows)
    assert hits > 0.9 * sum(r.toxic for r in rows)


def test_odd_rows_and_spans(spark):
    # Made-up texts: "vile" marks the toxic ones.
    rows = [(i, "You VILE, vile thing of no worth" if i % 3 == 0 else "a calm and plain line of text", "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), None) for i in range(200)] + [(5, None, 1)], "doc_id long, toxic int, quality int")
    model = train_on_labels(docs, labels)
    odd = [(1, None), (2, ""), (3, "12 % \n"), (4, "İ so VILE"), (4, "İ so VILE"), (None, "calm " * 50_000)]
    got = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert len(got) == len(odd) and all(0 <= r.score <= 1 for r in got)
    assert [r.predicted for r in sorted(got, key=lambda r: r.doc_id or 0)] == [0, 0, 0, 0, 1, 1]
    assert [[tuple(s) for s in r.toxic_spans] for r in got if r.doc_id == 4] == [[(5, 9)], [(5, 9)]]
    assert lower_same_length("İA") == "İa"
    assert train_on_labels(docs, labels.limit(0)) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), model).collect() == []
