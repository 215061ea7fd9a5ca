"""Story reports, revisions, incidents and alerts against brute force over the small tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from kfoodtext.operators.stories import food_hazard_incidents
from kfoodtext.operators.tagging import RuleAnalyser
from kfoodtext.plans import articles as article_jobs
from kfoodtext.plans import stories as jobs
from kfoodtext.plans import tagging as tagging_jobs
from kfoodtext.sources.tables import read_table
from tests import brute

GROUPS = {"ingredient": "food", "dish": "food", "chemical": "hazard", "microbe": "hazard", "radiation": "hazard",
          "district": "place", "city": "place"}


def utc(dt):
    return dt and dt.replace(tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def found(spark, small_dir):
    """``(pos, term, group)`` of each match in a body, by the phrase rules."""
    rows = [tuple(r) for r in read_table(spark, small_dir, "lexicon_entries").select("ordinal", "category", "word").collect()]
    terms, analyser, known = brute.matchable_terms(brute.lexicon(rows)), RuleAnalyser(), {}

    def matches(content):
        if content not in known:
            tokens = [t for t, _ in analyser.pos(content or "")]
            known[content] = [(p, m[1], GROUPS.get(m[2])) for p, m in brute.longest_matches(tokens, terms).items()]
        return known[content]

    return matches


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return {(r.idx, r.media, r.url, r.title, r.content, utc(r.datetime), r.uid) for r in read_table(spark, small_dir, "news_articles").collect()}


@pytest.fixture(scope="module")
def records(spark, small_dir):
    lines = read_table(spark, small_dir, "feed_lines").collect()
    parsed = [(r.file_name, r.line_no, r.value, *brute.classify(r.line_no, r.value)) for r in lines]
    return [p for p in parsed if p[3] in ("kept", "rejected")]


def pairs(matches, window=10):
    return {(f, h) for p, f, g in matches if g == "food" for q, h, k in matches if k == "hazard" and abs(p - q) <= window}


def test_story_summary_and_timeline(spark, small_dir, rows, found):
    cluster = {r.uid: r.cluster for r in article_jobs.story_clusters(spark, small_dir).collect()}
    members = defaultdict(list)
    for row in rows:
        if row[6] in cluster:
            members[cluster[row[6]]].append(row)
    summary, timeline = {}, {}
    for name, own in members.items():
        dates = [r[5] for r in own if r[5]]
        span = (min(dates, default=None), max(dates, default=None))
        terms = {g: {t for r in own for _, t, k in found(r[4]) if k == g} for g in ("food", "hazard")}
        summary[name] = (sorted({r[1] for r in own if r[1] is not None}), *span, sorted(terms["food"]), sorted(terms["hazard"]))
        first = {h: min((r[5] for r in own if r[5] and h in {t for _, t, _ in found(r[4])}), default=None) for h in terms["hazard"]}
        timeline[name] = (*span, sorted(first, key=lambda h: (first[h] is None, first[h] or 0, h)))
    got = {r.cluster: (r.media, utc(r.first_datetime), utc(r.last_datetime), r.foods, r.hazards) for r in jobs.story_cluster_summary(spark, small_dir).collect()}
    assert got == summary and any(s[4] for s in summary.values())
    assert {r.cluster: (utc(r.first_datetime), utc(r.last_datetime), r.hazards) for r in jobs.hazard_story_timeline(spark, small_dir).collect()} == timeline


def test_revisions(spark, small_dir, rows, records, found):
    versions = defaultdict(lambda: defaultdict(set))
    for r in [*rows, *(p[5] for p in records if p[3] == "kept")]:
        if None not in (r[0], r[1], r[5]):
            versions[r[6]][r[5]] |= {t for _, t, _ in found(r[4])}
    want = set()
    for uid, own in versions.items():
        days = sorted(own)
        for i in range(1, len(days)):
            now, before = own[days[i]], own[days[i - 1]]
            want.add((uid, i + 1, days[i], days[i - 1], tuple(sorted(now - before)), tuple(sorted(before - now))))
    got = [(r.uid, r.revision, utc(r.datetime), utc(r.previous_datetime), tuple(r.terms_added), tuple(r.terms_dropped))
           for r in jobs.article_revisions(spark, small_dir).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_incidents(spark, small_dir, rows, found):
    reports = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r[5]:
            for pair in pairs(found(r[4])):
                reports[pair][r[5].date()].append(r)
    want = set()
    for pair, days in reports.items():
        runs = []
        for day in sorted(days):
            if not runs or day - runs[-1][-1] > timedelta(7):
                runs.append([])
            runs[-1].append(day)
        for run in runs:
            own = [r for day in run for r in days[day]]
            places = {t for r in own for _, t, g in found(r[4]) if g == "place"}
            want.add((*pair, run[0], run[-1], len({r[6] for r in own}), len({r[1] for r in own} - {None}), tuple(sorted(places))))
    got = [(*tuple(r)[:6], tuple(r.places)) for r in jobs.food_hazard_incidents(spark, small_dir).select(
        "food", "hazard", "first_day", "last_day", "n_uids", "n_media", "places").collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_completed_tag_table(spark, small_dir):
    tagged = [(r.uid, tuple(map(tuple, r.tags))) for r in read_table(spark, small_dir, "tagged_articles").collect()]
    known, analyser = {uid for uid, _ in tagged}, RuleAnalyser()
    want = tagged + [(r.uid, tuple(analyser.pos(r.content or ""))) for r in read_table(spark, small_dir, "news_articles").collect() if r.uid not in known]
    got = [(r.uid, tuple((t.token, t.tag) for t in r.tags)) for r in tagging_jobs.complete_tag_table(spark, small_dir).collect()]
    assert sorted(got) == sorted(want)


def test_incidents_read_the_mentions_once(spark):
    rows = spark.createDataFrame(
        [("r1", "a_1", "a", datetime(2016, 3, 1), 0, 1, "국", "dish"), ("r1", "a_1", "a", datetime(2016, 3, 1), 2, 1, "납", "chemical"), ("r1", "a_1", "a", datetime(2016, 3, 1), 90, 1, "읍", "city")],
        "row_fp string, uid string, media string, datetime timestamp, pos int, n_tokens int, term string, category string",
    )
    matches, read = brute.counted(spark, rows)
    found = food_hazard_incidents(matches).collect()
    assert [(r.food, r.hazard, r.n_uids, r.places) for r in found] == [("국", "납", 1, ["읍"])] and read.value == 3
