"""Turn documents into fill-in-the-middle training texts, cut at line ends.

A batch of texts is one run of UTF-8 bytes, read as 64-bit words. Arithmetic on
whole words marks the bytes that end a line or continue a character, and the
counts of marks per word are summed up once. The k-th line end is then found by
a search in those sums and a select inside one word.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.shared import utf8
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)
_LINE_ENDS = np.uint64(0x0A0A0A0A0A0A0A0A)


@dataclass(frozen=True)
class MiddleSettings:
    """``percent`` of the texts are rearranged, ``suffix_first`` percent of those with the suffix in front."""

    seed: int = 7
    percent: int = 100
    suffix_first: int = 50


def line_end_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    other = words ^ _LINE_ENDS
    return ~(((other & _LOW) + _LOW) | other) & _HIGH


def continuation_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that continues a UTF-8 character (10xxxxxx)."""
    return words & ~(words << np.uint64(1)) & _HIGH


class MarkedBytes:
    """Counts marked bytes before a place, and finds the k-th marked byte."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` bytes are marked."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        below = (np.uint64(1) << byte * np.uint64(8)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each marked byte, given its number from 0."""
        word = np.searchsorted(self.before, numbers, side="right") - 1
        marks, skip = self.marks[word], numbers - self.before[word]
        for step in range(7):
            marks = np.where(skip > step, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def middle_cuts(data: np.ndarray, borders: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's prefix and middle end.

    Text i is ``data[borders[i]:borders[i + 1]]``. Its lines are numbered on
    from 0; ``draws`` has two numbers for each text, taken modulo one more than
    its lines. Returns the number of lines, the two byte places and the
    characters before each of them.
    """
    padded = np.zeros((len(data) >> 3) + 1 << 3, dtype=np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    lines, rest = MarkedBytes(line_end_marks(words)), MarkedBytes(continuation_marks(words))
    starts, ends = borders[:-1], borders[1:]
    ended = lines.rank(ends) - lines.rank(starts)
    open_line = (ends > starts) & (padded[np.maximum(ends, 1) - 1] != 10)
    n = ended + open_line
    chosen = np.sort((draws % (n + 1)[:, None].astype(np.uint64)).astype(np.int64), axis=1)
    cuts = np.where(chosen == 0, starts[:, None], ends[:, None])
    inside = (chosen > 0) & (chosen <= ended[:, None])
    numbers = lines.rank(starts)[:, None] + chosen - 1
    cuts[inside] = lines.select(numbers[inside]) + 1
    characters = cuts - starts[:, None] - (rest.rank(cuts) - rest.rank(starts)[:, None])
    return n, cuts, characters


def _rearrange(batch: pa.RecordBatch, settings: MiddleSettings) -> pa.RecordBatch:
    texts = batch.column(1).cast(pa.large_binary())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    digests = (sha256(f"{settings.seed}:{'' if i is None else i}".encode()).digest() for i in batch.column(0).to_pylist())
    draws = np.array([struct.unpack(">4I", digest[:16]) for digest in digests], dtype=np.uint64).reshape(-1, 4)
    n, cuts, characters = middle_cuts(data, borders, draws[:, :2])
    prefix, suffix, middle = (mark.encode() for mark in _MARKS)
    whole = memoryview(data)
    forms, outputs = [], []
    for start, end, (first, second), kept, turned in zip(
        borders[:-1].tolist(), borders[1:].tolist(), cuts.tolist(),
        (draws[:, 2] % 100 >= settings.percent).tolist(), (draws[:, 3] % 100 < settings.suffix_first).tolist(),
    ):
        text = bytes(whole[start:end])
        if kept or not text or any(mark in text for mark in (prefix, suffix, middle)):
            forms.append("plain")
            outputs.append(text)
            continue
        first, second = first - start, second - start
        front, back = prefix + text[:first], suffix + text[second:]
        forms.append("spm" if turned else "psm")
        outputs.append(b"".join([*((back, front) if turned else (front, back)), middle, text[first:second]]))
    plain = np.array([form == "plain" for form in forms], dtype=bool)
    return pa.record_batch(
        [batch.column(0), pa.array(n), pa.array(forms, pa.string()), pa.array(characters[:, 0], mask=plain),
         pa.array(characters[:, 1] - characters[:, 0], mask=plain), pa.array(outputs, pa.binary())],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(docs: DataFrame, settings: MiddleSettings = MiddleSettings()) -> DataFrame:
    """Each whole text with a middle part moved to its end, behind marks.

    ``docs``: ``doc_id, text``; other columns are ignored. Lines end after each
    line feed, and both cuts fall between lines, drawn by ``doc_id`` and the
    seed: ``psm`` puts ``<P>`` prefix, ``<S>`` suffix, ``<M>`` middle, and
    ``spm`` puts the suffix first. A text that is null or empty, holds one of
    the marks or isn't among the ``percent`` stays as it is (``plain``).
    Repeated rows are cut alike, and a null ``doc_id`` draws like an empty one.
    Output, one row per input row: ``doc_id, n`` (lines), ``form, prefix_chars,
    middle_chars`` (null if plain) and ``output``.
    """
    ship_library_by_value()

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rearrange(batch, settings)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    moved = texts.mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    )
    return moved.withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an ``output``: its parts stand between the marks, none of which the text holds."""
    parts = F.split(output, "|".join(_MARKS), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def middles_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of the whole ``documents`` table, with digests of the output and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, tables_dir, "documents"))
    output = F.col("output")
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored_text(output, F.col("form")), 256).alias("restored_sha256"),
    )
