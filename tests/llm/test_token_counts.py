"""Token counts of the compiled machine against the tokenizer itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from kfoodtext.llm.token_counts import count_tokens, read_piece_ranks
from kfoodtext.llm.transducer import TokenCounter
from kfoodtext.sources.tables import read_table


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def ranks():
    return read_piece_ranks()


def test_random_texts_in_tiny_chunks(model, ranks):
    """Chunks of 8 bytes, blocks of 100 and room for 500 states: every border falls somewhere odd."""
    pick = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCXYZ0123456789   \n\t.,-_/()éèнаято中文가나😀▁\0"
    texts = ["".join(pick.choices(letters, k=pick.randrange(300))) for _ in range(150)]
    texts += ["".join(pick.choices(list(ranks), k=pick.randrange(20))) for _ in range(150)]
    texts += ["", " ", "a" * 999, " " * 333 + "x", "=-" * 200, "가" * 300, "<s> </s> <0x0A> <unk>", "the " * 99]
    data = [text.encode() for text in texts]
    sizes = np.array([len(d) for d in data])
    joined = np.frombuffer(b"".join(data), np.uint8)
    machine = TokenCounter(ranks)
    for settings in ({}, {"chunk_bytes": 8, "block_bytes": 100, "most_states": 500}):
        found = machine.count(joined, np.cumsum(sizes) - sizes, sizes, **settings)
        assert found.tolist() == [len(ids) for ids in model.encode(texts)]


def test_odd_rows(spark, model, ranks):
    texts = [None, "", "word", "word", "very long " * 300_000, "x" * 2_000_000, "é" * 5]
    docs = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: tuple(r)[1:] for r in count_tokens(docs, ranks, limit=5).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text or ""))
        assert found[i if i else None] == (len((text or "").encode()), n, n > 5)
    assert count_tokens(docs.where("false"), ranks).count() == 0


def test_whole_table(spark, data_dir, model, ranks):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, ranks).collect()}
    assert found == dict(zip(texts, map(len, model.encode(list(texts.values())))))
