"""Amounts beside hazards, and outlets' lead times, against plain versions."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict

from kfoodtext.operators.amounts import UNITS, hazard_amounts
from kfoodtext.operators.lexicon import phrase_matches
from kfoodtext.operators.tagging import tag_articles
from kfoodtext.plans import articles as article_jobs
from kfoodtext.plans import lexicon as lexicon_jobs
from kfoodtext.plans import stories
from kfoodtext.sources.tables import read_table

HAZARDS = ("chemical", "microbe", "radiation")


def test_amounts_by_hand(spark):
    lexicon = spark.createDataFrame([("납", "chemical", 1), ("세슘", "radiation", 2), ("김치", "dish", 3)], "term string, category string, ordinal int")
    far = "가 " * 9
    texts = {
        "a": "김치에서 납 0.34 mg/kg 검출, 세슘 1,200Bq/kg.",
        "b": "납 5 kgs 6  mg 7mgx 8 MG 1.2.3 mg",
        "c": "납 3 mg 납 세슘",
        "d": f"납 {far}4 L {far}세슘",
        "e": f"납 가 {far}4 L",
        "f": None,
        "g": "납, 2 g/m 와 9ml/L",
        "h": "2016.01.02 납 .5 ppm",
    }
    rows = spark.createDataFrame([*texts.items(), ("a", texts["a"])], "uid string, content string")
    found = sorted(tuple(r) for r in hazard_amounts(rows, lexicon).collect())
    assert found == [
        ("a", "납", 0.34, "mg/kg"), ("a", "세슘", 1200.0, "Bq/kg"), ("c", "납", 3.0, "mg"), ("d", "납", 4.0, "L"),
        ("g", "납", 2.0, "g"), ("g", "납", 9.0, "ml/L"), ("h", "납", 5.0, "ppm"),
    ]


def test_amounts_in_article_bodies(spark, small_dir):
    """Every number gets a unit here; places and hazards come from the tag table and the phrase matches."""
    articles = read_table(spark, small_dir, "news_articles").selectExpr("uid", "regexp_replace(content, '([0-9]+)', '$1mg ') AS content").dropDuplicates()
    articles = articles.selectExpr("concat(uid, '#', md5(coalesce(content, ''))) AS uid", "content")
    lexicon, tags = lexicon_jobs.lexicon(spark, small_dir), tag_articles(articles)
    starts = defaultdict(list)
    for r in phrase_matches(tags, lexicon).collect():
        if r.category in HAZARDS:
            starts[r.uid].append((r.pos, r.term))
    want = set()
    for r in tags.collect():
        for i, (token, unit) in enumerate(zip(r.tags, r.tags[1:])):
            if re.fullmatch("[0-9]+", token.token) and unit.token in UNITS:
                near = min(((abs(at - i), at, term) for at, term in starts[r.uid]), default=(99,))
                if near[0] <= 10:
                    want.add((r.uid, near[2], float(token.token), unit.token))
    assert want and {tuple(r) for r in hazard_amounts(articles, lexicon).collect()} == want


def test_lead_times(spark, data_dir):
    cluster = {r.uid: r.cluster for r in article_jobs.story_clusters(spark, data_dir).collect()}
    hazards = {cluster.get(r.uid) for r in lexicon_jobs.body_mentions(spark, data_dir).collect() if r.category in HAZARDS}
    first = defaultdict(dict)
    for r in read_table(spark, data_dir, "news_articles").select("uid", "media", "datetime").collect():
        story = cluster.get(r.uid)
        if story in hazards - {None} and r.media is not None and r.datetime is not None and r.datetime.year != 1970:
            first[story][r.media] = min(r.datetime, first[story].get(r.media, r.datetime))
    lags = defaultdict(list)
    for outlets in first.values():
        for media, own in outlets.items() if len(outlets) > 1 else ():
            lags[media].append((own - min(outlets.values())).total_seconds() / 3600)
    found = {r.media: (r.n_stories, r.n_first, round(r.median_lag_hours, 9)) for r in stories.outlet_lead_times(spark, data_dir).collect()}
    assert found == {media: (len(own), own.count(0), round(statistics.median(own), 9)) for media, own in lags.items()} != {}
