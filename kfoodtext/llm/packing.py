"""Pack documents into training sequences beside lexically similar documents.

Documents are first sorted by the rare terms they hold, so that related ones
from the whole table lie together, and then cut into shards of bounded size with
a BM25 inverted index over each. A seed document opens a sequence; its unused
BM25 neighbours fill the rest, best first. The document that crosses the end is
cut there, and what is left of it seeds the next sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.shared import RunTables, utf8
from kfoodtext.llm.tokens import WordEncoder, read_tokenizer
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class BM25Index:
    """Inverted index over a shard's documents, given as arrays of token ids."""

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        self.size = len(documents)
        found = [np.unique(ids, return_counts=True) for ids in documents]
        self.terms_of = [terms for terms, _ in found]
        counts = np.array([len(terms) for terms in self.terms_of])
        lengths = np.array([len(ids) for ids in documents])
        term = np.concatenate(self.terms_of)
        tf = np.concatenate([n for _, n in found]).astype(np.float32)
        document = np.repeat(np.arange(self.size, dtype=np.int32), counts)
        norm = (k1 * (1 - b + b * lengths / lengths.mean())).astype(np.float32)
        order = np.argsort(term, kind="stable")
        self.document = document[order]
        self.frequency = frequency = np.bincount(term)
        self.ends = np.cumsum(frequency)
        idf = np.log1p((self.size - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
        weight = tf * (k1 + 1) / (tf + norm[document]) * idf[term]
        self.weight = weight[order]

    def neighbours(self, seed: int, unused: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` best unused documents that share a term with the seed, highest score first."""
        terms = self.terms_of[seed]
        lengths = self.frequency[terms]
        first = np.cumsum(lengths) - lengths
        postings = np.arange(int(lengths.sum())) + np.repeat(self.ends[terms] - lengths - first, lengths)
        scores = np.bincount(self.document[postings], self.weight[postings], self.size)
        found = np.flatnonzero((scores > 0) & unused)
        if len(found) > most:
            least = np.partition(scores[found], len(found) - most)[len(found) - most]
            found = found[scores[found] >= least]
        return found[np.argsort(-scores[found], kind="stable")][:most]


def reading_order(documents: list[np.ndarray], window: int) -> Iterator[int]:
    """All documents of a shard, each once, so that those in a sequence are neighbours of its seed.

    A document becomes a seed when it is the last one of a full sequence, or
    when the seed before it has no unused neighbours left.
    """
    index = BM25Index(documents)
    unused = np.ones(len(documents), dtype=bool)
    filled, following = 0, 0
    waiting: Iterator[int] = iter(())
    for _ in documents:
        current = next((i for i in waiting if unused[i]), None)
        is_seed = current is None
        if is_seed:
            while not unused[following]:
                following += 1
            current = following
        unused[current] = False
        yield current
        filled += len(documents[current])
        if is_seed or filled >= window:
            waiting = iter(index.neighbours(current, unused, window).tolist())
            filled %= window


class LexicalKeys:
    """Picks terms of a document so that documents with similar terms often get the same ones.

    Each key is the term that wins a weighted MinHash. The weight is the term's
    id, because the ids of a byte-pair vocabulary rise as its tokens get rarer.
    """

    def __init__(self, keys: int, terms: int = 1 << 17):
        chance = np.random.default_rng(5).random((keys, terms))
        self.ranks = (-np.log1p(-chance) / np.arange(1, terms + 1)).astype(np.float32)

    def of(self, ids: np.ndarray) -> list[int]:
        return [int(ids[rank[ids % rank.size].argmin()]) for rank in self.ranks]


def cut_lengths(total: int, window: int) -> list[int]:
    """Sequence lengths for a run of ``total`` ids: full windows, then powers of two, which need no padding."""
    rest = total % window
    return [window] * (total // window) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _pieces(shard: list[tuple[int | None, np.ndarray]], window: int, first_sequence: int) -> tuple[list, int]:
    """The shard's rows of ``_PIECE`` and the number of sequences."""
    documents = [ids for _, ids in shard]
    lengths = iter(cut_lengths(sum(map(len, documents)), window))
    rows, sequence, offset, room = [], first_sequence - 1, 0, 0
    for i in reading_order(documents, window):
        doc_id, ids = shard[i]
        start = 0
        while start < len(ids):
            if not room:
                sequence, offset, room = sequence + 1, 0, next(lengths)
            piece = ids[start : start + room]
            rows.append((doc_id, start, piece.tobytes(), len(ids), sequence, offset))
            start, offset, room = start + len(piece), offset + len(piece), room - len(piece)
    return rows, sequence + 1 - first_sequence


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, shard_tokens: int = 1 << 19) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` token ids.

    ``docs``: ``doc_id, text``; other columns are ignored. ``tokenizer`` is the
    content of a tokenizer file (``read_tokenizer``). A document is its text's
    ids and then ``end_id``; a null text is empty, so it is ``end_id`` alone.
    Every id lies in exactly one piece, and a repeated row is packed again.
    All sequences are full but for the last of each shard, which is cut into
    power-of-two lengths. A shard holds at least one document and otherwise at
    most ``shard_tokens`` ids. Which documents share a shard follows from their
    terms, not from the files they come from. Output, one row per piece:
    ``doc_id, start`` (ids of its document before it), ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens, sequence_id, offset`` (place in the
    sequence). An empty table gives no rows.
    """
    ship_library_by_value()
    names = [f"term_{i}" for i in range(3)]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, lexical = WordEncoder(tokenizer), LexicalKeys(len(names))
        for batch in batches:
            ids = [encoder.encode(text, end_id) for text in batch["text"]]
            terms = pd.DataFrame([lexical.of(own) for own in ids], columns=names)
            yield terms.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy(), ids=[own.tobytes() for own in ids])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40

        def packed(shard: list) -> pd.DataFrame:
            nonlocal sequence
            rows, used = _pieces(shard, window, sequence)
            sequence += used
            return pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]).astype(
                {"doc_id": "Int64"})

        shard, size = [], 0
        for batch in batches:
            ids_known = batch["doc_id"].notna()
            for doc_id, known, data in zip(batch["doc_id"], ids_known, batch["ids"]):
                ids = np.frombuffer(data, "<u4")
                if shard and size + len(ids) > shard_tokens:
                    yield packed(shard)
                    shard, size = [], 0
                shard.append((int(doc_id) if known else None, ids))
                size += len(ids)
        if shard:
            yield packed(shard)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    encoded = texts.mapInPandas(encode, ", ".join(f"{name} long" for name in names) + ", doc_id long, ids binary")
    # Written, because a range partitioning reads its input twice. The id splits large groups of copies.
    encoded = RunTables(docs.sparkSession, "packing").write(encoded, "encoded")
    order = [*names, "doc_id"]
    return encoded.repartitionByRange(*order).sortWithinPartitions(*order, "ids").select("doc_id", "ids").mapInPandas(pack, _PIECE)


def piece_digests(pieces: DataFrame, with_ids: bool = False) -> DataFrame:
    """Packed pieces with the length and a checksum of their ids; ``with_ids`` keeps the ids as the last column."""
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids,
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of at most 2048 ids."""
    return piece_digests(pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer()))
