"""Article-table reports against plain-Python versions over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import pytest

from kfoodtext.operators.articles import row_fingerprint
from kfoodtext.plans import articles as jobs
from kfoodtext.sources.tables import read_table

BLANK = re.compile(r"^[\t\n\x0b\x0c\r ]*$")


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return read_table(spark, data_dir, "news_articles").collect()


def key(r):
    return (r.idx, r.media, r.url, r.title, r.content, r.datetime, r.uid)


def test_validate(spark, data_dir, rows):
    got = jobs.validate_article_table(spark, data_dir).first()
    by_uid = defaultdict(int)
    for r in rows:
        by_uid[r.uid] += 1
    dts = [r.datetime for r in rows if r.datetime is not None]
    assert got.n_rows == len(rows)
    assert got.n_distinct_rows == len({key(r) for r in rows})
    assert got.n_uids == len(by_uid) and got.n_uids_repeated == sum(1 for n in by_uid.values() if n > 1)
    assert got.n_empty_uid == sum(1 for r in rows if r.uid == "")
    assert got.n_null_idx == sum(1 for r in rows if r.idx is None)
    assert got.n_null_content == sum(1 for r in rows if r.content is None)
    assert got.n_blank_content == sum(1 for r in rows if r.content is not None and BLANK.match(r.content))
    assert (got.min_datetime, got.max_datetime) == (min(dts), max(dts))


def test_rows_a_microsecond_apart_are_two(spark):
    rows = spark.sql("SELECT 'a' AS uid, TIMESTAMP '2016-01-01 00:00:00.000001' AS datetime UNION ALL SELECT 'a', TIMESTAMP '2016-01-01 00:00:00.000002'")
    assert rows.select(row_fingerprint("uid", "datetime")).distinct().count() == 2


def test_duplicates_and_latest(spark, data_dir, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.uid].append(r)
    dup = {r.uid: (r.n_rows, r.n_versions) for r in jobs.duplicate_uids(spark, data_dir).collect()}
    assert dup == {u: (len(g), len({key(r) for r in g})) for u, g in groups.items() if len(g) > 1}
    latest = {r.uid: r for r in jobs.latest_article_per_uid(spark, data_dir).collect()}
    assert latest.keys() == groups.keys()
    for u, g in groups.items():
        dts = [r.datetime for r in g if r.datetime is not None]
        assert latest[u].datetime == (max(dts) if dts else None)
        assert key(latest[u]) in {key(r) for r in g}
        assert latest[u].n_versions == len({key(r) for r in g})


def test_syndicated(spark, data_dir, rows):
    bodies = defaultdict(list)
    for r in rows:
        if r.content is not None and len(r.content) >= 50 and not BLANK.match(r.content):
            bodies[hashlib.sha256(r.content.encode()).hexdigest()].append(r)
    want = {}
    for h, g in bodies.items():
        uids = sorted({r.uid for r in g})
        if len(uids) >= 2:
            dated = sorted((r.datetime, r.uid) for r in g if r.datetime is not None)
            want[h] = (len(uids), uids, dated[0][1] if dated else None, dated[0][0] if dated else None)
    got = {r.content_hash: (r.n_uids, r.uids, r.first_uid, r.first_datetime) for r in jobs.syndicated_articles(spark, data_dir).collect()}
    assert want and got == want


def test_sample_is_md5_bucket(spark, data_dir, rows):
    def kept(uid):
        return int(hashlib.md5(f"42:{uid}".encode()).hexdigest()[:8], 16) < 0.01 * 2**32

    got = sorted(key(r) for r in jobs.sample_articles(spark, data_dir).collect())
    assert got == sorted(key(r) for r in rows if kept(r.uid))


def test_lengths_quantiles_and_vocabulary(spark, data_dir, rows):
    lengths = sorted(len(r.content) for r in rows if r.content is not None)
    n = len(lengths)
    for r in jobs.content_length_quantiles_approx(spark, data_dir).collect():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.length_est]
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks)
    stats = {r.media: r for r in jobs.content_length_stats(spark, data_dir).collect()}
    assert sum(s.n_rows for s in stats.values()) == len(rows)
    exact = {r.media: r.n_distinct_tokens for r in jobs.distinct_tokens_per_media(spark, data_dir).collect()}
    approx = {r.media: r.n_distinct_est for r in jobs.distinct_tokens_per_media_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for m, v in exact.items():
        assert approx[m] == v if v < 100 else abs(approx[m] - v) <= 0.1 * v


def shingles(text, k=5):
    body = re.sub(r"\s+", " ", text)
    return {body[i:i + k] for i in range(len(body) - k + 1)}


def test_near_duplicates_against_all_pairs(spark, data_dir, rows):
    sets = defaultdict(list)
    for r in rows:
        if r.uid and r.content is not None:
            s = shingles(r.content)
            if s:
                sets[r.uid].append(s)
    best = {}
    for a, b in combinations(sorted(sets), 2):
        best[(a, b)] = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
    got = {(r.uid_a, r.uid_b): r.similarity for r in jobs.near_duplicate_articles(spark, data_dir).collect()}
    for pair, j in best.items():
        if j >= 0.9:
            assert pair in got
    for pair, sim in got.items():
        assert best[pair] >= 0.7 and abs(sim - best[pair]) <= 0.1


def test_story_clusters_against_union_find(spark, data_dir, rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = defaultdict(set)
    for r in rows:
        if r.uid == "":
            continue
        find(r.uid)
        if r.url is not None:
            hubs["u:" + r.url].add(r.uid)
        if r.content is not None and len(r.content) >= 50 and not BLANK.match(r.content):
            hubs["b:" + r.content].add(r.uid)
    for members in hubs.values():
        first, *rest = sorted(members)
        for m in rest:
            parent[find(m)] = find(first)
    comps = defaultdict(set)
    for u in list(parent):
        comps[find(u)].add(u)
    want = {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}
    got = {r.uid: (r.cluster, r.cluster_size) for r in jobs.story_clusters(spark, data_dir).collect()}
    assert want and got == want
