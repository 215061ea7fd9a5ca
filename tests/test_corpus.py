"""Tag-table statistics against plain-Python counts over the distinct lists."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from kfoodtext.plans import corpus
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.tagged import normalize_tag_table

NOUNS = ("NNG", "NNP")


@pytest.fixture(scope="module")
def lists(spark, data_dir):
    rows = normalize_tag_table(read_table(spark, data_dir, "tagged_articles")).collect()
    return sorted({(r.uid, tuple((t.token, t.tag) for t in r.tags)) for r in rows})


def test_tag_and_token_frequency(spark, data_dir, lists):
    n_tokens, uids = Counter(), defaultdict(set)
    pairs, pair_uids = Counter(), defaultdict(set)
    for uid, tags in lists:
        for tok, tag in tags:
            n_tokens[tag] += 1
            uids[tag].add(uid)
            pairs[(tok, tag)] += 1
            pair_uids[(tok, tag)].add(uid)
    got = {r.tag: (r.n_tokens, r.n_uids) for r in corpus.tag_frequency(spark, data_dir).collect()}
    assert got == {t: (n, len(uids[t])) for t, n in n_tokens.items()}
    got = {(r.token, r.tag): (r.n, r.n_uids) for r in corpus.token_tag_frequency(spark, data_dir).collect()}
    assert got == {p: (n, len(pair_uids[p])) for p, n in pairs.items()}


def test_transitions_bigrams_and_stats(spark, data_dir, lists):
    trans, bigrams = Counter(), Counter()
    stats = defaultdict(lambda: [0, 0, 0, set()])
    for uid, tags in lists:
        for (t1, g1), (t2, g2) in zip(tags, tags[1:]):
            trans[(g1, g2)] += 1
            bigrams[(t1, t2)] += 1
        s = stats[uid]
        s[0] += 1
        s[1] += len(tags)
        s[2] += sum(1 for _, g in tags if g in ("NNG", "NNP", "NNB", "NNBC"))
        s[3].update(t for t, _ in tags)
    assert {(r.prev_tag, r.next_tag): r.n for r in corpus.tag_transition_counts(spark, data_dir).collect()} == dict(trans)
    assert {(r.first, r.second): r.n for r in corpus.bigram_counts(spark, data_dir).collect()} == dict(bigrams)
    got = {r.uid: (r.n_lists, r.n_tokens, r.n_nouns, r.n_distinct_tokens) for r in corpus.article_token_stats(spark, data_dir).collect()}
    assert got == {u: (a, b, c, len(d)) for u, (a, b, c, d) in stats.items()}


def test_most_frequent_tag(spark, data_dir, lists):
    counts = defaultdict(Counter)
    for _, tags in lists:
        for tok, tag in tags:
            counts[tok][tag] += 1
    want = {}
    for tok, c in counts.items():
        tag, n = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
        want[tok] = (tag, n, sum(c.values()))
    got = {r.token: (r.tag, r.n_tag, r.n_token) for r in corpus.most_frequent_tag_per_token(spark, data_dir).collect()}
    assert got == want


def test_pmi_and_tfidf(spark, data_dir, lists):
    pairs = Counter()
    for _, tags in lists:
        for (t1, g1), (t2, g2) in zip(tags, tags[1:]):
            if g1 in NOUNS and g2 in NOUNS:
                pairs[(t1, t2)] += 1
    total = sum(pairs.values())
    c1, c2 = Counter(), Counter()
    for (a, b), n in pairs.items():
        c1[a] += n
        c2[b] += n
    want = {p: math.log(n * total / (c1[p[0]] * c2[p[1]])) for p, n in pairs.items() if n >= 5}
    got = {(r.first, r.second): r.pmi for r in corpus.noun_collocations_pmi(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)

    tf = defaultdict(Counter)
    for uid, tags in lists:
        for tok, tag in tags:
            if tag in NOUNS:
                tf[uid][tok] += 1
    docs = {uid for uid, _ in lists}
    df = Counter(tok for uid in tf for tok in tf[uid])
    want = {}
    for uid, c in tf.items():
        scored = sorted(((-n * math.log(len(docs) / df[t]), t) for t, n in c.items()))[:5]
        for rank, (neg, tok) in enumerate(scored, 1):
            want[(uid, rank)] = (tok, -neg)
    got = {(r.uid, r.rank): (r.token, r.score) for r in corpus.tfidf_top_terms(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)


def test_heavy_hitter_guarantees(spark, data_dir, lists):
    counts = Counter(tok for _, tags in lists for tok, _ in tags)
    n = sum(counts.values())
    got = {r.token: r.n_est for r in corpus.frequent_tokens_approx(spark, data_dir).collect()}
    for tok, f in counts.items():
        if f >= 0.001 * n:
            assert tok in got
        if f < 0.0005 * n:
            assert tok not in got
    for tok, est in got.items():
        assert counts[tok] - 0.0005 * n <= est <= counts[tok]
