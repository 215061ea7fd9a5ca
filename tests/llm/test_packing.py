"""Packing as an exact round trip, the word cache against the tokenizer, and BM25 against its formula."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kfoodtext.llm.packing import BM25Index, cut_lengths, pack_documents, piece_digests
from kfoodtext.llm.tokens import WordEncoder, read_tokenizer

ODD_TEXTS = [
    "", " \n\t ", "it's the dogs' $5.00, isn't it?!", "ΑΣΑΣ. ΟΔΟΣ, İstanbul ŒUVRE", "a b ́c é. x　y", "<|endoftext|> <|ENDOFTEXT|>.",
    "»quoted«. (word). 12,345.67 — dash", "汉字。テスト 한국어!", "\x1c\x85 zero​width 😀.", "'s 'LL ''' ...",
]


@pytest.fixture(scope="module")
def content():
    return read_tokenizer()


def test_cached_words_equal_whole_texts(content, data_dir):
    import pyarrow.parquet as pq

    texts = pq.read_table(os.path.join(data_dir, "documents.parquet"), columns=["text"])["text"].to_pylist()[:300]
    plain, cached = Tokenizer.from_str(content), WordEncoder(content, most_words=2000)
    for text in ODD_TEXTS + texts:
        assert cached.encode(text.encode(), 1).tolist() == plain.encode(text, add_special_tokens=False).ids + [1], text[:80]


def test_every_id_is_packed_once_without_padding(spark, content):
    rnd = random.Random(6)
    texts = ODD_TEXTS + [None, "long " * 30_000] + [" ".join(rnd.choices("red green blue cyan".split(), k=rnd.randrange(900))) for _ in range(150)]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(3, texts[3], 5)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start int"), content, shard_tokens=40_000)
    got = pieces.collect()
    plain = Tokenizer.from_str(content)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        joined = [x for _, ids, _ in sorted(documents[i]) for x in ids]
        assert sorted(joined) == sorted(want * 2) if i == 3 else joined == want
        assert {n for _, _, n in documents[i]} == {len(want)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= 2048 and total & total - 1 == 0
    assert piece_digests(pieces).columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def test_neighbours_follow_bm25():
    docs = [np.array(d) for d in ([1, 2, 2, 9], [2, 3, 3, 3], [2, 2, 2, 2], [4, 5, 6, 7])]
    index = BM25Index(docs)
    assert index.neighbours(0, np.array([False, True, True, True]), 8).tolist() == [2, 1]
    idf = math.log(1 + (4 - 3 + 0.5) / (3 + 0.5))
    at = np.flatnonzero(index.document == 2)[0]
    assert index.weight[at] == pytest.approx(idf * 4 * 2.2 / (4 + 1.2), rel=1e-5)
    assert cut_lengths(2048 * 2 + 1500, 2048) == [2048, 2048, 1024, 256, 128, 64, 16, 8, 4]


def test_an_empty_table_gives_no_rows(spark, content):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), content).collect() == []


def test_related_documents_from_different_files_share_sequences(spark, content, scratch):
    """Made-up topics of rare words; every file has one document of each topic among unrelated ones."""
    rnd = random.Random(2)
    words = [f"{a}{b}{c}" for a in ("zor", "quil", "vex", "plim") for b in ("anth", "umber", "ost", "ique") for c in ("ia", "ette", "oid", "gram", "wick")]
    rnd.shuffle(words)
    common = "the of and to in a is that for it as was with be by on not he".split()
    topic = lambda t: " ".join(rnd.choices(words[t * 4 : t * 4 + 4] + common, k=300))
    rows = [(file * 100 + t, topic(t)) for file in range(6) for t in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(6, "doc_id").write.parquet(f"{scratch}/docs")
    together = defaultdict(set)
    for r in pack_documents(spark.read.parquet(f"{scratch}/docs"), content, shard_tokens=30_000).collect():
        together[r.sequence_id].add(r.doc_id)
    pairs = [(a, b) for ids in together.values() for a in ids for b in ids if a < b]
    related = sum(a % 100 == b % 100 for a, b in pairs) / len(pairs)
    assert related > 0.3  # 0.04 by chance
    assert any(a // 100 != b // 100 for a, b in pairs if a % 100 == b % 100)


def test_only_as_many_neighbours_as_fit():
    rng = np.random.default_rng(1)
    index = BM25Index([rng.integers(0, 40, 12) for _ in range(60)])
    unused = np.arange(60) > 9
    everything = index.neighbours(3, unused, 60).tolist()
    assert min(everything) > 9 and index.neighbours(3, unused, 7).tolist() == everything[:7]
