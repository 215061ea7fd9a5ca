"""Tagger agreement, the learned lookup tagger and category suggestions."""

from __future__ import annotations

import datetime
import hashlib
from collections import Counter

from pyspark.sql import functions as F

from kfoodtext.operators import learn
from kfoodtext.operators.lexicon import build_lexicon
from kfoodtext.operators.tagging import RuleAnalyser, tag_articles
from kfoodtext.plans import learn as jobs
from kfoodtext.sources.lexicon import lexicon_entries
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.tagged import distinct_tag_lists, normalize_tag_table


def test_a_tagger_agrees_with_itself(spark, small_dir):
    tags = distinct_tag_lists(tag_articles(read_table(spark, small_dir, "news_articles")))
    rows = learn.compare_taggers(tags, tags).collect()
    assert rows
    assert all(r.n_rule == r.n_analyser == r.n_agree for r in rows)
    assert all(r.precision == 1.0 for r in rows if r.n_rule)


def test_agreement_counts_bags(spark):
    schema = "uid string, tags array<struct<token:string,tag:string>>"
    a = spark.createDataFrame([("u", [("김치", "NNG"), ("김치", "NNG"), ("를", "JKO")])], schema)
    b = spark.createDataFrame([("u", [("김치", "NNG"), ("를", "JX")]), ("v", [("x", "SL")])], schema)
    by_tag = {r.key: (r.n_rule, r.n_analyser, r.n_agree) for r in learn.compare_taggers(a, b).collect() if r.level == "tag"}
    assert by_tag == {"NNG": (2, 1, 1), "JKO": (1, 0, 0), "JX": (0, 1, 0)}


def test_learned_tagger_keeps_rule_tokens(spark, data_dir):
    rows = jobs.learned_tagger(spark, data_dir).collect()
    articles = read_table(spark, data_dir, "news_articles").select("uid", "content").collect()
    analyser = RuleAnalyser()
    expected = {(r.uid, tuple(t for t, _ in analyser.pos(r.content or ""))) for r in articles}
    assert {(r.uid, tuple(t.token for t in r.tags)) for r in rows} == expected
    assert len(rows) == len({(r.uid, r.content) for r in articles})


def test_null_empty_and_repeated_bodies(spark):
    texts = spark.createDataFrame([("a", None), ("a", ""), ("a", ""), ("b", "김치 x"), ("b", "김치 x"), ("b", "김치")], "uid string, content string")
    model = spark.createDataFrame([("김치", "NNP")], "token string, tag string")
    got = sorted((r.uid, [tuple(t) for t in r.tags]) for r in learn.tag_texts_with_model(texts, model).collect())
    assert got == [("a", []), ("a", []), ("b", [("김치", "NNP")]), ("b", [("김치", "NNP"), ("x", "SL")])]


def test_held_out_accuracy_by_hand(spark, data_dir):
    rows = {(r.uid, tuple((e[0], e[1]) for e in r.tags)) for r in read_table(spark, data_dir, "tagged_articles").collect()}
    is_test = lambda uid: int(hashlib.md5(f"42:{uid}".encode()).hexdigest()[:8], 16) < 0.2 * 2**32
    seen = {}
    for uid, tags in rows:
        if not is_test(uid):
            for token, tag in tags:
                seen.setdefault(token, Counter())[tag] += 1
    best = {token: min(c, key=lambda t: (-c[t], t.encode())) for token, c in seen.items()}
    test = [e for uid, tags in rows if is_test(uid) for e in tags]
    acc = jobs.learned_tagger_accuracy(spark, data_dir).first()
    assert acc.n_tokens == len(test) and acc.known_share == sum(t in best for t, _ in test) / len(test)
    assert acc.n_correct >= sum(best.get(t) == tag for t, tag in test) > 0
    lists = spark.createDataFrame([("u", [("a", "X")])], "uid string, tags array<struct<token:string,tag:string>>")
    assert learn.held_out_accuracy(lists.limit(0)).collect() == [(0, 0, None, None)]
    mixed = spark.createDataFrame([("3.5",), ("가A",), ("가나",), ("!",), ("..",)], "token string").select(learn.whole_token_tag(F.col("token")))
    assert [r[0] for r in mixed.collect()] == ["SY", "SY", "NNG", "SF", "SY"]


def test_each_uid_is_compared_once(spark, scratch):
    day = datetime.datetime(2016, 1, 1)
    rows = [("u", "김치", day), ("u", "김치 국수", day + datetime.timedelta(1)), ("", "떡", day)]
    spark.createDataFrame(
        [(1, "m", None, None, c, d, u) for u, c, d in rows],
        "idx int, media string, url string, title string, content string, datetime timestamp, uid string",
    ).write.parquet(f"{scratch}/news_articles.parquet")
    tags = [("u", [("김치", "NNG")]), ("u", [("김치", "NNG"), ("국수", "NNG")]), ("", [("떡", "NNG")])]
    spark.createDataFrame(tags, "uid string, tags array<struct<_1:string,_2:string>>").write.parquet(f"{scratch}/tagged_articles.parquet")
    got = [(r.key, r.n_rule, r.n_analyser, r.n_agree) for r in jobs.compare_taggers(spark, scratch).where("level = 'article'").collect()]
    assert got == [("u", 2, 2, 2)]


def test_contexts_stay_within_a_list(spark):
    tags = [("김치", "NNG"), ("-", "SY"), ("국수", "NNG"), ("먹", "VV"), ("떡", "NNG")]
    lists = spark.createDataFrame([("u", tags), ("u", [("빵", "NNG")])], "uid string, tags array<struct<token:string,tag:string>>")
    got = sorted((r.word, r.context) for r in learn.noun_contexts(lists).collect())
    assert got == sorted([("김치", "국수"), ("국수", "김치"), ("국수", "먹"), ("국수", "떡"), ("떡", "국수"), ("떡", "먹")])


def test_suggestions_skip_known_terms(spark, data_dir):
    lexicon = build_lexicon(lexicon_entries(read_table(spark, data_dir, "lexicon_entries")))
    lists = distinct_tag_lists(normalize_tag_table(read_table(spark, data_dir, "tagged_articles")))
    got = learn.suggest_categories(lists, lexicon)
    assert got.count() > 0
    assert got.join(lexicon.withColumnRenamed("term", "word"), "word", "left_semi").count() == 0
    cats = {r.category for r in lexicon.select("category").distinct().collect()}
    assert {r.category for r in got.select("category").distinct().collect()} <= cats
    assert got.where((F.col("score") < 0) | (F.col("score") > 1.0000001)).count() == 0
