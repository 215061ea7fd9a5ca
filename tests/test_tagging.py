"""The built-in tagger, its rendering, the tag filter and the analyser plug-in."""

from __future__ import annotations

import sys
import time

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from kfoodtext.functions.tagging import NOUN_PARTICLE_TAG_PATTERN, keep_tags_matching, rule_tokens
from kfoodtext.operators.tagging import (
    RuleAnalyser,
    filter_tags,
    pieces,
    render_tagged_text,
    tag_articles,
    tag_with_analyser,
)
from kfoodtext.sources.tables import read_table
from kfoodtext.sources.tagged import normalize_tag_table

EXAMPLES = {
    "수원시에서 김치와 대장균을 검사.": "수원시_NNG 에서_JKB 김치_NNG 와_JC 대장균_NNG 을_JKO 검사_NNG ._SF",
    "강남구의 국수에서 바실러스 세레우스 검출.": "강남구_NNG 의_JKG 국수_NNG 에서_JKB 바실러스_NNG 세레우스_NNG 검출_NNG ._SF",
    "사과에서 클로르피리포스-메틸 3 mg 검출!": "사과_NNG 에서_JKB 클로르피리포스_NNG -_SY 메틸_NNG 3_SN mg_SL 검출_NNG !_SF",
    "고등어는 세슘 기준 이하.": "고등어_NNG 는_JX 세슘_NNG 기준_NNG 이하_NNG ._SF",
    "김을 샀다": "김을_NNG 샀다_NNG",
    "가나을을 다": "가나을_NNG 을_JKO 다_NNG",
    "café×Ω": "café_SL ×_SY Ω_SY",
    " 김치": "_SY 김치_NNG",
    " \t\r\n": "",
}


def articles(spark, texts):
    return spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "uid string, content string")


def test_rule_examples(spark):
    texts = list(EXAMPLES) + [None, ""]
    lines = {r.uid: r.line for r in render_tagged_text(tag_articles(articles(spark, texts))).collect()}
    for i, text in enumerate(EXAMPLES):
        assert lines[str(i)] == EXAMPLES[text], text
    assert lines[str(len(EXAMPLES))] == "" and lines[str(len(EXAMPLES) + 1)] == ""


def test_rules_agree_with_python_analyser(spark, data_dir):
    arts = read_table(spark, data_dir, "news_articles").select("uid", "content")
    got = tag_articles(arts).collect()
    texts = arts.collect()
    analyser = RuleAnalyser()
    assert len(got) == len(texts)
    by_pos = sorted(zip(sorted(texts, key=lambda r: (r.uid, r.content or "")),
                        sorted(got, key=lambda r: r.uid)), key=lambda p: p[0].uid)
    expected = sorted(((r.uid, tuple(analyser.pos(r.content or ""))) for r in texts))
    actual = sorted(((r.uid, tuple((t.token, t.tag) for t in r.tags)) for r in got))
    assert by_pos and expected == actual


def test_filter_keeps_whole_tag_matches(spark):
    tags = [("a", "NNG"), ("b", "JKB+JX"), ("c", "NP+JKS"), ("d", "EC+JX"), ("e", "JX"), ("f", "nng"), ("g", "NR")]
    df = spark.createDataFrame([("u", tags)], "uid string, tags array<struct<token:string,tag:string>>")
    kept = filter_tags(df).first().tags
    assert [t.token for t in kept] == ["a", "b", "e", "g"]
    line = render_tagged_text(filter_tags(df), keep_uid=False).first().value
    assert line == "a_NNG b_JKB+JX e_JX g_NR"
    assert df.select(F.size(keep_tags_matching(F.col("tags"), NOUN_PARTICLE_TAG_PATTERN))).first()[0] == 4


def test_reads_either_struct_layout(spark):
    df = spark.createDataFrame([("u", [("x_y", "NNG")])], "uid string, tags array<struct<_1:string,_2:string>>")
    out = normalize_tag_table(df)
    assert out.schema["tags"].dataType.elementType.names == ["token", "tag"]
    assert render_tagged_text(out, keep_uid=False).first().value == "x_y_NNG"


class CountingAnalyser:
    """A stand-in analyser: splits on spaces, fails on a marker text."""

    instances = 0

    def __init__(self):
        type(self).instances += 1
        self.id = type(self).instances

    def pos(self, text):
        if text is None:
            raise AttributeError("no text")
        if text == "boom":
            raise ValueError("analyser failure")
        return [(w, f"X{self.id}") for w in text.split()]


def test_analyser_plugin_behaviour(spark):
    # The stand-in class lives in this test module, which workers cannot import.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    df = articles(spark, ["a b", None, "c"] * 10).repartition(3)
    rows = tag_with_analyser(df, CountingAnalyser).collect()
    assert len(rows) == 30
    empty = [r for r in rows if r.tags == []]
    assert len(empty) == 10
    per_partition = {r.tags[0].tag for r in rows if r.tags}
    assert 1 <= len(per_partition) <= 3  # at most one analyser per task
    with pytest.raises(Exception):
        tag_with_analyser(articles(spark, ["boom"]), CountingAnalyser).collect()


def test_analyser_path_equals_rule_path(spark, small_dir):
    arts = read_table(spark, small_dir, "news_articles")
    a = tag_with_analyser(arts, RuleAnalyser)
    b = tag_articles(arts)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_distinct_lists(spark):
    from kfoodtext.sources.tagged import distinct_tag_lists

    schema = "uid string, tags array<struct<token:string,tag:string>>"
    rows = [("u", [("a", "X")]), ("u", [("a", "X")]), ("u", [("b", "X")]), ("v", [("a", "X")]), ("v", []), ("v", [])]
    df = spark.createDataFrame(rows * 3, schema).repartition(4)
    want = sorted({(u, tuple(map(tuple, t))) for u, t in rows})
    got = sorted((r.uid, tuple((e.token, e.tag) for e in r.tags)) for r in distinct_tag_lists(df).collect())
    assert got == want


def test_a_long_run_of_syllables_is_tagged_in_linear_time(spark):
    text = "가나다" * 13_000 + "에서"
    start = time.monotonic()
    tokens = spark.createDataFrame([(text,)], "content string").select(rule_tokens(F.col("content"))).first()[0]
    assert tokens == [text[:-2], "에서"] and time.monotonic() - start < 20


def test_batches_are_cut_by_their_text():
    texts = ["a" * 400, None, "b" * 700, "", "c" * 3000, "d"]
    cut = [piece.column("text").to_pylist() for piece in pieces(pa.RecordBatch.from_pydict({"text": texts}), "text", 1000)]
    assert [text for piece in cut for text in piece] == texts
    assert all(len(piece) == 1 or sum(len(text or "") for text in piece) <= 1000 for piece in cut)
