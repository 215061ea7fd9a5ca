"""Toxicity scores and toxic spans from a conditional random field over words.

Labels are known per document, the field needs them per word. A word of a toxic
document is tagged toxic when its beginning is far more common in toxic than in
clean documents; every other word is tagged clean. The field is trained on those
tags. Its marginals say how likely each word of a text is toxic; their sum and
the text's length give the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.crf import Chain, Layout, train
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(2, 9)
_ALMOST_CLEAN = 0.1
_SCORED = ("doc_id long, held_out boolean, score double, predicted int, "
           "toxic_words long, toxic_spans array<struct<start: int, stop: int>>")


@dataclass(frozen=True)
class TrainingLimits:
    """Bounds on the labelled rows the model is fitted to.

    At most ``documents_per_label`` documents of each label, picked by a hash
    of doc_id, and of those only texts of up to ``characters``, so that they fit
    on the driver. ``common_ratio`` and ``least_documents`` say when the
    beginning of a word marks toxic text.
    """

    documents_per_label: int = 1500
    characters: int = 20_000
    common_ratio: float = 6.0
    least_documents: int = 5


def lower_same_length(text: str) -> str:
    """Lower case with every character at its old place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


@dataclass
class ToxicityModel:
    """Kinds of words by their beginning, the field over them, and the weights of a document's score."""

    kinds: dict[str, int]
    chain: Chain
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.openings = {beginning[:2] for beginning in self.kinds}

    def kind(self, word: str) -> int:
        """The kind of the longest known beginning; 0 when none is known."""
        for n in range(min(len(word), _BEGINNINGS.stop - 1), 1, -1):
            if word[:n] in self.kinds:
                return self.kinds[word[:n]]
        return 0

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each word is toxic, text by text, and the number of words of each text."""
        openings, kind, kinds, lengths = self.openings, self.kind, [], []
        for text in texts:
            words = _WORD.findall(text)
            lengths.append(len(words))
            kinds.append(np.fromiter((kind(w) if w[:2] in openings else 0 for w in words), np.int32, len(words)))
        lengths = np.array(lengths, dtype=np.int64)
        return self.chain.marginals(np.concatenate(kinds), Layout(lengths)), lengths

    def score(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-document_features(marginals, lengths) @ self.weights))


def document_features(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a document's score looks at: the expected number of toxic words, coarse and fine, and the text's length.

    Words that are almost surely clean are left out, or a long text would add them up to a toxic word.
    """
    counted = np.where(marginals >= _ALMOST_CLEAN, marginals, 0.0)
    total = np.bincount(np.repeat(np.arange(len(lengths)), lengths), weights=counted, minlength=len(lengths))
    return np.c_[np.ones(len(lengths)), np.log1p(total), np.log1p(total * 20), np.log1p(lengths) / 3]


def _beginnings(text: str) -> list[str]:
    return [w[:n] for w in _WORD.findall(text) for n in _BEGINNINGS if n <= len(w)]


def telling_beginnings(texts: list[str], toxic: np.ndarray, limits: TrainingLimits) -> list[str]:
    """Word beginnings that toxic texts have far more often, per word, than clean ones."""
    documents = Counter(b for text, label in zip(texts, toxic) if label for b in set(_beginnings(text)))
    common = {b for b, n in documents.items() if n >= limits.least_documents}
    counts, totals = (Counter(), Counter()), [1, 1]
    for text, label in zip(texts, toxic):
        own = _beginnings(text)
        totals[label] += len(own)
        counts[label].update(b for b in own if b in common)
    return sorted(b for b in common if counts[1][b] / totals[1] > limits.common_ratio * (counts[0][b] + 1) / totals[0])


def _logistic(features: np.ndarray, labels: np.ndarray, weight: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; a step that overshoots is halved."""

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, np.where(labels == 1, -1, 1) * (features @ w)) + penalty / 2 * w @ w)

    w = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weight * (labels - p)) - penalty * w
        step = np.linalg.solve((features * (weight * p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(w)), slope)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float, limits: TrainingLimits = TrainingLimits()) -> ToxicityModel:
    """Fit a model to texts labelled 0 or 1, of which ``toxic_share`` are toxic where they come from."""
    texts = [lower_same_length(t) for t in texts]
    kinds = {b: i + 1 for i, b in enumerate(telling_beginnings(texts, toxic, limits))}
    model = ToxicityModel(kinds, Chain(np.zeros(len(kinds) + 1), 0.0, np.zeros((2, 2))), np.zeros(4))
    words = [_WORD.findall(t) for t in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    seen = np.array([model.kind(w) for own in words for w in own], dtype=np.int64)
    tags = ((seen > 0) & np.repeat(toxic == 1, lengths)).astype(np.int64)
    if tags.any():
        model.chain = train(seen, tags, lengths, len(kinds) + 1)
    else:
        model.chain.emission[:] = -10.0
    shares = np.where(toxic == 1, toxic_share / max(toxic.mean(), 1e-9), (1 - toxic_share) / max(1 - toxic.mean(), 1e-9))
    model.weights = _logistic(document_features(model.chain.marginals(seen, Layout(lengths)), lengths), toxic, shares)
    return model


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: CRC-32 of its id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()) -> ToxicityModel | None:
    """Fit a model to a bounded sample of the labelled documents that are not held out; None when there are none."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not counts:
        return None
    picked = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limits.documents_per_label)
        for label in (0, 1)
    ]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = (
        texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .where(F.length("text") <= limits.characters).toPandas().sort_values(["doc_id", "text"])
    )
    if not len(rows):
        return None
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy(), counts.get(1, 0) / sum(counts.values()), limits)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3, span_probability: float = 0.5) -> DataFrame:
    """Score every whole text and name its toxic spans.

    ``docs``: ``doc_id, text``; other columns are ignored. Null texts count as
    empty; an empty text has no toxic word and gets a low score. Without a model
    every score is 0. Output, one row per input row: ``doc_id, held_out``,
    ``score`` from 0 to 1, ``predicted`` (1 from ``threshold`` on),
    ``toxic_words`` and ``toxic_spans``: the character offsets of each word
    whose probability reaches ``span_probability``.
    """
    ship_library_by_value()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [lower_same_length(t) for t in batch["text"]]
            if model is None:
                scores, spans = np.zeros(len(texts)), [[] for _ in texts]
            else:
                marginals, lengths = model.tag(texts)
                scores, spans, ends = model.score(marginals, lengths), [], np.cumsum(lengths)
                for text, start, end in zip(texts, ends - lengths, ends):
                    toxic = set(np.flatnonzero(marginals[start:end] >= span_probability).tolist())
                    found = (m.span() for i, m in enumerate(_WORD.finditer(text)) if i in toxic) if toxic else ()
                    spans.append([{"start": a, "stop": b} for a, b in found])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "held_out": batch["held_out"], "score": scores,
                "predicted": (scores >= threshold).astype("int32"), "toxic_words": [len(s) for s in spans], "toxic_spans": spans,
            })

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id")).alias("held_out"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).mapInPandas(score, _SCORED)


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    if model is None:
        return docs
    ship_library_by_value()

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(*model.tag([lower_same_length(t) for t in texts])))

    return docs.where(toxicity(F.coalesce(F.col("text").cast("string"), F.lit(""))) < threshold)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, train_on_labels(docs, read_table(spark, tables_dir, "labels")))
