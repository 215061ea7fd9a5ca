"""Count each document's tokens with a compiled finite-state tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kfoodtext.llm.shared import utf8
from kfoodtext.llm.transducer import SPACE, TokenCounter
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_PROBE = "  A\tﬁ  é\n"


def read_piece_ranks(path: str | None = None, name: str = "piece_bpe_32k.model") -> dict[str, int]:
    """The order in which a SentencePiece byte-pair vocabulary merges, by piece; equal scores share a rank.

    By default the file ``name`` in the folder TOKENIZER_DIR is read. The model
    must take texts as they are, put a space before them and write unknown
    characters in bytes.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], name))
    if model.normalize(_PROBE) != SPACE + _PROBE.replace(" ", SPACE) or not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("the vocabulary must keep texts as they are and hold all bytes")
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)}
    places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True), 1)}
    return {piece: places[score] for piece, score in scores.items()}


def count_tokens(docs: DataFrame, ranks: dict[str, int], limit: int = 4096) -> DataFrame:
    """Tokens of each whole text, without begin or end tokens.

    ``docs``: ``doc_id, text``; other columns are ignored. ``ranks``: from
    ``read_piece_ranks``. A null or empty text has no tokens; repeated rows are
    counted each. Strings that name special tokens are ordinary text. Output,
    one row per input row: ``doc_id, n_bytes`` (in UTF-8), ``n_tokens,
    over_limit`` (more than ``limit`` tokens).

    The machine is compiled once and broadcast. The states that a Python worker
    adds to it serve all tasks that run there later.
    """
    ship_library_by_value()
    shared = docs.sparkSession.sparkContext.broadcast({"packed": cloudpickle.dumps(TokenCounter(ranks))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "packed" in kept:
            kept["machine"] = cloudpickle.loads(kept.pop("packed"))
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            tokens = kept["machine"].count(data, borders[:-1], np.diff(borders))
            yield pa.record_batch([batch.column(0), pa.array(np.diff(borders)), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_piece_ranks())
