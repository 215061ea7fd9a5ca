"""Suffix arrays against sorting, and removed bytes against a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from kfoodtext.llm import suffix_dedup
from kfoodtext.llm.suffix_dedup import remove_repeated_strings, suffix_array


def test_suffix_arrays_equal_sorted_suffixes():
    rnd = random.Random(7)
    for n in [*range(12), 50, 400]:
        for letters in (1, 2, 20):
            s = [rnd.randint(1, letters) for _ in range(n)]
            assert suffix_array(np.array(s, dtype=np.int64)).tolist() == sorted(range(n), key=lambda i: s[i:])


def test_a_suffix_array_refuses_more_symbols_than_its_keys_hold():
    with pytest.raises(ValueError, match="2097151"):
        suffix_array(np.ones(1 << 21, dtype=np.int64))


def test_a_shard_above_the_limit_is_searched_anchor_by_anchor():
    rng = np.random.default_rng(2)
    pieces = [rng.bytes(700) for _ in range(4000)]
    repeated = range(0, 4000, 400)
    for i in repeated:
        pieces[i + 40] = pieces[i + 40][:200] + pieces[i][100:500] + pieces[i + 40][600:]
    shard = pd.DataFrame({"gram": np.arange(4000) % 40, "digest": [b"%d" % i for i in range(4000)], "piece": pieces, "n": 1})
    found = suffix_dedup._repeats_in_shard(400, (1 << 21) - 1)(shard)
    spans = {int(digest): own for digest, own in zip(found["digest"], found["spans"]) if own}
    assert spans == {i: [{"start": 100, "stop": 500}] for i in repeated} | {i + 40: [{"start": 200, "stop": 600}] for i in repeated}


def by_counting(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(text), sum(gone), spans, kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_removed_bytes_match_a_count_of_all_strings(spark, monkeypatch, crowded):
    rnd = random.Random(3)
    text = lambda n: "".join(rnd.choices("abcdefgh éü\n", k=n))
    passages = [text(n) for n in (99, 100, 101, 160, 400)]
    rows = [(0, None), (1, ""), (2, "x" * 700), (3, "ab" * 150), (4, text(5000)), (5, "x" * 99)]
    for i in range(6, 60):
        rows.append((i, "".join(part for _ in range(rnd.randrange(3)) for part in (text(rnd.randrange(200)), rnd.choice(passages))) + text(60)))
    rows += [(60, rows[20][1]), (61, rows[20][1][:-1]), (62, rows[4][1]), (63, rows[4][1].replace("a", "b", 3)), (7, rows[7][1])]
    find = suffix_dedup.repeated_spans
    monkeypatch.setattr(suffix_dedup, "repeated_spans", lambda keyed, length: find(keyed, length, 3000, crowded))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, hash int")
    got = sorted(((*tuple(r)[:4], bytes(r.kept)) for r in remove_repeated_strings(df, 100).collect()), key=str)
    assert got == by_counting(rows, 100)


def test_long_texts_are_searched_in_slices(spark):
    """A run of one character over many slices, and a string on both sides of where slices meet."""
    rng = np.random.default_rng(9)
    noise = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    border, shared = suffix_dedup._SLICE_BYTES, noise(450)
    rows = [(1, "-" * 5_000_000), (2, noise(border - 200) + shared + noise(border)), (3, noise(70) + shared + noise(70))]
    got = {r.doc_id: r for r in remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_removed, got[1].n_spans, bytes(got[1].kept)) == (5_000_000, 1, b"")
    for i, text in rows[1:]:
        assert (got[i].n_spans, bytes(got[i].kept).decode()) == (1, text.replace(shared, ""))


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
