"""Fill-in-the-middle texts against a plain version, and back to the original."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kfoodtext.llm.fill_in_middle import (
    MarkedBytes,
    MiddleSettings,
    continuation_marks,
    fill_in_middle,
    line_end_marks,
    restored_text,
)
from kfoodtext.sources.tables import read_table


def plain_version(doc_id, text, percent=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or c % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    first, second = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if d % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=80))
def test_marks(data):
    words = np.frombuffer(data.ljust(len(data) // 8 * 8 + 8, b"x"), "<u8")
    for marks, wanted in (
        (line_end_marks(words), [i for i, b in enumerate(data) if b == 10]),
        (continuation_marks(words), [i for i, b in enumerate(data) if 0x80 <= b < 0xC0]),
    ):
        marked = MarkedBytes(marks)
        assert marked.select(np.arange(len(wanted))).tolist() == wanted
        places = np.arange(len(data) + 1)
        assert marked.rank(places).tolist() == [sum(w < p for w in wanted) for p in places]


def test_odd_texts(spark):
    texts = [
        None, "", "\n", "\n\n\n", "one line", "ends\n", "a\r\nb\nc", "가나\n다라é\n😀\n" * 40, "has <S> inside\nhere\n",
        "a<\nS>b\n<", "x" * 3_000_000 + "\n" + "y\n" * 500_000, "same\ntext\n", "same\ntext\n", "  is\u0085no line end\n",
    ]
    rows = [(i // 2 if i != 5 else None, text, "x") for i, text in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for percent in (100, 40):
        moved = fill_in_middle(docs, MiddleSettings(percent=percent))
        found = moved.withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
        assert sorted(map(repr, (tuple(r)[:-1] for r in found))) == sorted(repr(plain_version(i, t, percent)) for i, t, _ in rows)
        assert sorted(r.back for r in found) == sorted(t or "" for _, t, _ in rows)


def test_whole_table(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = {tuple(r) for r in fill_in_middle(docs).collect()}
    assert found == {plain_version(r.doc_id, r.text) for r in docs.collect()}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
