"""Part-of-speech tagging of article bodies.

Two backends give the same output schema, ``uid string, tags
array<struct<token string, tag string>>``, one row per input row:

* :func:`tag_articles` applies the built-in rules as column expressions; the
  plan stays in the JVM with no Python worker.
* :func:`tag_with_analyser` runs any morphological analyser with a
  ``pos(text) -> [(token, tag), ...]`` method through ``mapInArrow``, with one
  analyser instance per task, created once before the first batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kfoodtext.session import ship_library_by_value
from kfoodtext.functions.tagging import (
    DEFAULT_PARTICLES,
    NOUN_PARTICLE_TAG_PATTERN,
    TAG_LIST,
    keep_tags_matching,
    rule_tags_from_tokens,
    rule_tokens,
    tagged_text,
)

TAG_TABLE_SCHEMA = "uid string, tags array<struct<token:string,tag:string>>"


def with_rule_tags(df: DataFrame, content_col: str = "content", out_col: str = "tags",
                   particles: dict[str, str] = DEFAULT_PARTICLES) -> DataFrame:
    """Add the built-in rule tags of ``content_col``, keeping every other column.

    Tokens are computed in their own projection so the regular expressions run
    once per row, not once per element of the lambda that tags them.
    """
    tmp = f"__{out_col}_tokens"
    staged = df.withColumn(tmp, rule_tokens(F.col(content_col), tuple(particles)))
    return staged.withColumn(out_col, rule_tags_from_tokens(F.col(tmp), particles)).drop(tmp)


def tag_articles(articles: DataFrame, particles: dict[str, str] = DEFAULT_PARTICLES) -> DataFrame:
    """Tag every article row by the built-in rules: ``uid, tags``, repeats kept.

    Null or blank content gives an empty list; the row is kept.
    """
    return with_rule_tags(articles.select("uid", "content"), particles=particles).select("uid", "tags")


def render_tagged_text(tagged: DataFrame, keep_uid: bool = True) -> DataFrame:
    """``token_TAG`` lines: ``uid, line`` (or only ``value`` for a text sink)."""
    if keep_uid:
        return tagged.select("uid", tagged_text(F.col("tags")).alias("line"))
    return tagged.select(tagged_text(F.col("tags")).alias("value"))


def filter_tags(tagged: DataFrame, pattern: str = NOUN_PARTICLE_TAG_PATTERN) -> DataFrame:
    """Keep the elements whose whole tag matches ``pattern`` (nouns, pronouns,
    numerals and particles by default), in order; lists may become empty."""
    return tagged.select("uid", keep_tags_matching(F.col("tags"), pattern).alias("tags"))


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most_bytes`` of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def with_tag_lists(batches: Iterator[pa.RecordBatch], column: str,
                   tag: Callable[[str | None], Iterable[tuple[str, str]]]) -> Iterator[pa.RecordBatch]:
    """The batches with a column ``tags``, what ``tag`` gives for each text; only some texts' tokens are held at once."""
    for batch in batches:
        for piece in pieces(batch, column):
            tokens, tags, ends = [], [], [0]
            for text in piece.column(column).to_pylist():
                for token, own in tag(text):
                    tokens.append(token)
                    tags.append(own)
                ends.append(len(tokens))
            elements = pa.StructArray.from_arrays([pa.array(tokens, pa.string()), pa.array(tags, pa.string())], names=["token", "tag"])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), elements)
            yield pa.RecordBatch.from_arrays([*piece.columns, lists], names=[*piece.schema.names, "tags"])


def _arrow_tagger(factory: Callable[[], Any]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        analyser = None

        def tag(text: str | None) -> Iterable[tuple[str, str]]:
            nonlocal analyser
            if analyser is None:
                analyser = factory()
            try:
                return analyser.pos(text)
            except AttributeError:
                # Null content makes analysers call a method on None; the
                # article is kept with an empty list.
                return []

        for batch in with_tag_lists(batches, "content", tag):
            yield batch.select(["uid", "tags"])

    return run


def tag_with_analyser(articles: DataFrame, factory: Callable[[], Any], partitions: int | None = None) -> DataFrame:
    """Tag article bodies with a user-supplied analyser, one instance per task.

    ``factory()`` builds the analyser on the executor; it must have
    ``pos(text) -> [(token, tag), ...]``. An ``AttributeError`` from the
    analyser (the usual result of null content) gives an empty list; any
    other error fails the task. Only ``uid`` and ``content`` cross into
    Python. Export files arrive gzip-compressed and unsplit, so pass
    ``partitions`` to spread a small number of large input partitions.
    """
    ship_library_by_value()
    source = articles.select("uid", "content")
    if partitions:
        source = source.repartition(partitions)
    return source.mapInArrow(_arrow_tagger(factory), TAG_TABLE_SCHEMA).select(
        "uid", F.col("tags").cast(TAG_LIST).alias("tags")
    )


class RuleAnalyser:
    """The built-in rules as an analyser object with ``pos(text)``.

    Used on executors that have no morphological analyser installed, and to
    check that the plug-in path gives the same table as the column-expression
    path. ``pos(None)`` raises ``AttributeError`` as analysers do.
    """

    def __init__(self, particles: dict[str, str] = DEFAULT_PARTICLES):
        import re

        hangul = "가-힣"
        latin = "A-Za-zÀ-ÖØ-öø-ɏ"
        alternatives = "|".join(sorted(particles, key=len, reverse=True))
        self._split = re.compile(f"(?<![{hangul}])([{hangul}]{{2,}}?)({alternatives})(?![{hangul}])")
        self._token = re.compile(f"[{hangul}]+|[{latin}]+|[0-9]+|[^ \\t\\r\\n]")
        self._hangul = re.compile(f"[{hangul}]")
        self._latin = re.compile(f"[{latin}]")
        self._particles = dict(particles)

    def _tag(self, token: str) -> str:
        if token in self._particles:
            return self._particles[token]
        first = token[0]
        if self._hangul.match(first):
            return "NNG"
        if self._latin.match(first):
            return "SL"
        if "0" <= first <= "9":
            return "SN"
        if token in (".", "!", "?"):
            return "SF"
        return "SY"

    def pos(self, text: str) -> list[tuple[str, str]]:
        if text is None:
            raise AttributeError("no text to analyse")
        detached = self._split.sub(r"\1 \2", text)
        return [(t, self._tag(t)) for t in self._token.findall(detached)]


def mecab_factory() -> Callable[[], Any]:
    """A factory for KoNLPy's MeCab analyser, when it is installed on the executors."""
    import importlib.util

    if importlib.util.find_spec("konlpy") is None:
        raise RuntimeError("KoNLPy with MeCab is not installed; use RuleAnalyser or another analyser")

    def build():
        from konlpy.tag import Mecab

        return Mecab()

    return build
