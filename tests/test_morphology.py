"""The learned morphological analyser: cheapest path, laws of its output and held-out accuracy."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from kfoodtext.functions.tagging import TAG_LIST
from kfoodtext.operators.morphology import LatticeTagger, joined_text, tag_with_lattice, token_f1, train_lattice_model
from kfoodtext.plans import learn


@pytest.fixture(scope="module")
def tagger(spark):
    lists = [
        [("김치", "NNG"), ("에", "JKB"), ("납", "NNG"), ("이", "JKS"), ("있", "VA"), ("다", "EF"), (".", "SF")],
        [("납", "NNG"), ("은", "JX"), ("없", "VA"), ("은", "ETM"), ("김치", "NNG"), ("0.5", "SN"), ("mg", "SL")],
        [("에이", "NNP"), ("가", "JKS"), ("있", "VA"), ("다", "EF")],
    ]
    rows = spark.createDataFrame([(tags,) for tags in lists], "tags array<struct<token:string,tag:string>>")
    return LatticeTagger([tuple(r) for r in train_lattice_model(rows).collect()])


def cost_of(tagger, text, path):
    """The cost of an analysis given as edges (word number, start, end, tag, own cost)."""
    total, before = 0.0, ""
    for number, start, _, tag, own in path:
        side = "joined" if start else "space"
        total += own + tagger.follow[before][tag] + (tagger.gap[side][tag] if number or start else 0.0)
        before = tag
    return total


def all_paths(tagger, words):
    per_word = []
    for number, word in enumerate(words):
        edges = [(s, e, tag, cost + letters) for s, e, tags, letters in tagger.edges(word) for tag, cost in tags]

        def walk(at, edges=edges, word=word, number=number):
            if at == len(word):
                yield ()
            for s, e, tag, own in edges:
                if s == at:
                    for rest in walk(e):
                        yield ((number, s, e, tag, own), *rest)

        per_word.append(list(walk(0)))
    for ways in itertools.product(*per_word):
        yield [edge for way in ways for edge in way]


@pytest.mark.parametrize("text", ["납이 없다", "김치에 은", "에이가.", "a5 납은", "새말에", "없은 김치"])
def test_cheapest_of_all_paths(tagger, text):
    words = text.split(" ")
    best = min(all_paths(tagger, words), key=lambda path: cost_of(tagger, text, path))
    found = tagger.tag(text)
    want = [(words[number][start:end], tag) for number, start, end, tag, _ in best]
    assert found == want


def test_a_word_is_searched_once_whatever_precedes_it(tagger, monkeypatch):
    searched, edges = [], tagger.edges
    monkeypatch.setattr(tagger, "edges", lambda word: searched.append(word) or edges(word))
    tagger.tag("새로운 낱말은 앞말과 무관하다")
    assert len(searched) == len(set(searched))


def test_training_reads_the_lists_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lists = spark.createDataFrame([([("납", "NNG"), ("은", "JX")],)], "tags array<struct<token:string,tag:string>>")
    model = train_lattice_model(lists.mapInArrow(count, lists.schema)).collect()
    assert read.value == 1 and ("gap", "joined", "JX", 1) in map(tuple, model)


def test_odd_texts(spark, tagger):
    model = spark.createDataFrame([("token", "김치", "NNG", 3), ("after", "", "NNG", 3)], "kind string, key string, tag string, n long")
    texts = [None, "", " ", "  김치   김치 ", "x" * 3000, "김" * 3000, "\n\t😀 a"]
    tagged = tag_with_lattice(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [len(r.tags) for r in tagged][:4] == [0, 0, 0, 2]
    for row in tagged:
        assert "".join(t.token for t in row.tags) == (row.text or "").replace(" ", "")
    assert LatticeTagger([]).tag("아무 말") != []


def test_f1_counts_places_and_tags(spark):
    true = [("가나", "NNG"), ("는", "JX"), ("다", "NNG")]
    found = [("가나", "NNG"), ("는", "ETM"), ("다", "NNG")]
    shifted = [("가", "NNG"), ("나는", "JX"), ("다", "NNG")]
    rows = spark.createDataFrame([("a", "가나는 다", found, true), ("b", "가나는 다", shifted, true)],
                                 f"uid string, text string, tags {TAG_LIST.simpleString()}, true_tags {TAG_LIST.simpleString()}")
    assert tuple(token_f1(rows).first())[:3] == (6, 6, 3)
    assert rows.select(joined_text(F.col("true_tags"))).first()[0] == "가나는 다"


def test_better_than_the_lookup_tagger(spark, data_dir):
    rows = learn.learned_morphology(spark, data_dir).collect()
    assert len({(r.uid, r.text) for r in rows}) == len(rows) > 0
    assert all("".join(t.token for t in r.tags) == r.text.replace(" ", "") for r in rows)
    f1 = learn.learned_morphology_accuracy(spark, data_dir).first().f1
    assert f1 > 0.78 and f1 > learn.learned_tagger_accuracy(spark, data_dir).first().accuracy
