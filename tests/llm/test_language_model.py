"""The base score against its formula, the class model as a distribution, and held-out texts."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from kfoodtext.llm.language_model import (
    END, ClassModel, ModelSizes, Vocabulary, count_words, exchange_clusters, fit_classes, most_frequent, score_texts,
)


def tokens(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() + [END]


def base_scores(rows):
    kept = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    count = Counter(t for i, text in rows if not kept[i] for t in tokens(text))
    n, v = sum(count.values()), len(count)
    return {
        i: (kept[i], len(tokens(text)), sum(t in count for t in tokens(text)), n,
            sum(math.log10((count[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens(text)))
        for i, text in rows
    }


@pytest.mark.parametrize("shared_words", [1 << 19, 300])
def test_base_score_and_held_out_texts(spark, data_dir, shared_words):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    want = base_scores([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    got = score_texts(docs, ModelSizes(256, 64, 32, shared_words)).collect()
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[1:5] == want[r.doc_id][:4] and r.base_score == pytest.approx(want[r.doc_id][4], rel=1e-9)
    held_out = [r for r in got if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_few_texts_with_many_words(spark):
    """Every word is as frequent as the ends of the texts, or more, so that words alone would fill the shared counts."""
    rows = [(i, " ".join(f"w{n}" for n in range(500)) * 2) for i in range(6)]
    want = base_scores(rows)
    for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), ModelSizes(4, 2, 2, 3)).collect():
        assert tuple(r)[1:5] == want[r.doc_id][:4] and r.base_score == pytest.approx(want[r.doc_id][4], rel=1e-9)
        assert math.isfinite(r.score)


def test_probabilities_after_a_word_add_up_to_one():
    words = [END, b"a", b"b", b"c", b"d"]
    rng = np.random.default_rng(0)
    sizes = ModelSizes(5, 1, 2, 10)
    stream = rng.integers(0, 5, 5000)
    counts = np.zeros((6, 6))
    np.add.at(counts, (stream, np.roll(stream, -1)), 1)
    vocabulary = Vocabulary(words, counts.sum(axis=0)[:5], sizes)
    model = ClassModel.fit(vocabulary, counts)
    in_class = np.zeros(2)
    for unit, n in enumerate(vocabulary.counts[:5]):
        in_class[model.class_of[unit]] += (n - 0.5 + 0.5) / 10 ** model.size[model.class_of[unit]]  # itself and an unseen word
    assert (10**model.transition @ in_class) == pytest.approx([1, 1], abs=1e-3)


def test_words_used_alike_share_a_class():
    counts = np.zeros((8, 8))
    counts[np.ix_(range(4), range(4, 8))] = 50 + np.arange(16).reshape(4, 4)
    counts[np.ix_(range(4, 8), range(4))] = 70
    classes = exchange_clusters(counts, 2)
    assert len(set(classes[:4])) == 1 and len(set(classes[4:])) == 1 and classes[0] != classes[4]


def test_odd_rows(spark):
    rows = [(1, None, 1.0), (2, "", 1.0), (2, "", 1.0), (3, "É a\x0bA", 1.0), (None, "a a", 1.0), (4, "new " * 100_000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = {(r.doc_id, r.n_tokens): r for r in score_texts(docs).collect()}
    assert len(got) == 5 and score_texts(docs).count() == 6
    assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in got.values())
    assert score_texts(docs.limit(0)).collect() == []
    held_out = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 5 == 1)
    alone = score_texts(spark.createDataFrame([(held_out, "x y")], "doc_id long, text string")).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in alone] == [(3, 0, 0)]


@pytest.mark.parametrize("rounds", [1, 2])
def test_score_equals_a_direct_calculation(spark, small_dir, rounds):
    """Most words are outside the shared part, so that their counts and classes are joined."""
    sizes = ModelSizes(32, 16, 8, 100, 3, rounds)
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    texts = {r.doc_id: tokens(r.text) for r in docs.collect()}
    training = [(" ".join(t.decode() for t in words[:-1]).encode(),) for i, words in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1]
    training = spark.createDataFrame(training, "text binary")
    model, table = fit_classes(training, *most_frequent(count_words(training), sizes))
    table = {bytes(r.word): (r.n, r.own) for r in table.collect()}
    assert table.keys() == {t for i, words in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for t in words}
    size = Counter()
    for n, own in table.values():
        size[own] += n
    assert [size[c] + 0.5 for c in range(8)] == pytest.approx((10**model.size).tolist())
    for r in score_texts(docs, sizes).collect():
        want, before = 0.0, END
        for word in texts[r.doc_id]:
            context = int(model.classes(*model.vocabulary.look_up([before]), before=True)[0])
            n, own = table.get(word) or (0, int(model.classes(*model.vocabulary.look_up([word]))[0]))
            want += model.transition[context, own] - math.log10(size[own] + 0.5) + math.log10(max(n - 0.5, 0.5))
            before = word
        assert r.score == pytest.approx(want, rel=1e-9)


def test_rare_words_join_the_frequent_word_they_are_used_like(spark):
    """Made-up sentences: 40 rare colours stand where crimson does, 40 rare names where maria does; all end alike."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        kind = i % 2
        rare = f"{'cn'[kind]}{rng.integers(40)}xyz"
        rows.append((" ".join(["the", rng.choice([rare, ("crimson", "maria")[kind]]), ("stone", "runs")[kind], ("lies", "home")[kind]]).encode(),))
    training = spark.createDataFrame(rows, "text binary")
    _, table = fit_classes(training, *most_frequent(count_words(training), ModelSizes(8, 4, 10, 20)))
    own = {bytes(r.word).decode(): r.own for r in table.collect()}
    colours, names = ({c for w, c in own.items() if w.endswith("xyz") and w[0] == first} for first in "cn")
    assert colours == {own["crimson"]} and names == {own["maria"]} and colours != names
