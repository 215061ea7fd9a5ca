"""A morphological analyser learned from the tag table.

A text is seen as a lattice: at every place, the known tokens that fit there and
some unknown ones are edges. An edge costs what the token costs under its tag,
and a pair of tags what it costs that one follows the other. The tokens on the
cheapest way through the text are its analysis. All costs are logarithms of
shares counted in the training lists.

The model is a table of counts, ``kind, key, tag, n``:

* ``token``: how often a token has a tag
* ``after``: how often a tag follows the tag ``key`` (empty at a text's start)
* ``gap``: how often a tag comes after a ``space`` or is ``joined`` to the token before it
* ``shape``: how often a token seen only once has a tag, by its kind of characters and length
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kfoodtext.functions.tagging import TAG_LIST
from kfoodtext.operators.tagging import with_tag_lists
from kfoodtext.session import ship_library_by_value, work_root

MODEL_SCHEMA = "kind string, key string, tag string, n long"
# Tags of particles, endings and suffixes, which are written together with the token before them.
ATTACHED_TAG = "^[JEX]"

_RUN = re.compile(r"[가-힣]+|[A-Za-z]+|[0-9]+(?:[.,][0-9]+)*|.", re.DOTALL)
_LONGEST_PART = 12  # an unknown token is the rest of its run of characters, or a beginning of it up to this length
_UNSEEN = 0.1  # what an event that never occurred in training counts as


def complete_tokens(tags: Column) -> Column:
    """The elements with a tag and a token, without those whose token holds a space."""
    return F.filter(tags, lambda t: t["tag"].isNotNull() & (t["token"] != "") & ~F.contains(t["token"], F.lit(" ")))


def joined_text(tags: Column) -> Column:
    """The tokens as running text, with a space before each token that isn't attached."""
    pieces = F.transform(tags, lambda t, i: F.when((i == 0) | t["tag"].rlike(ATTACHED_TAG), t["token"]).otherwise(F.concat(F.lit(" "), t["token"])))
    return F.array_join(pieces, "")


def train_lattice_model(lists: DataFrame, most_tokens: int = 500_000) -> DataFrame:
    """The model of ``lists`` (``tags``, complete elements only), as the table described above.

    The vocabulary grows with the corpus and the model is held in memory when
    it tags, so it keeps the ``most_tokens`` most frequent pairs of token and tag.
    """
    place = F.posexplode(F.transform("tags", lambda t, i: F.struct(
        t["token"].alias("token"), t["tag"].alias("tag"),
        F.when(i == 0, "").otherwise(F.get("tags", i - 1)["tag"]).alias("before"),
    )))
    # Every part is a sum of these counts, which grow with the vocabulary; they are kept, so that the lists are read once.
    work_root(lists.sparkSession)
    elements = lists.select(place.alias("pos", "e")).groupBy(
        (F.col("pos") > 0).alias("inside"), "e.before", "e.token", "e.tag"
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    count = F.sum("n").alias("n")
    tokens = elements.groupBy(F.col("token").alias("key"), "tag").agg(count)
    gap = F.when(F.col("tag").rlike(ATTACHED_TAG), "joined").otherwise("space")
    frequent = tokens.orderBy(F.desc("n"), "key", "tag").limit(most_tokens)
    hangul, latin, digits = (F.col("key").rlike(f"^{kind}+$") for kind in ("[가-힣]", "[A-Za-z]", "[0-9.,]"))
    shape = F.concat(
        F.when(hangul, "hangul").when(latin, "latin").when(digits, "number").otherwise("other"),
        F.when(hangul, F.least(F.char_length("key"), F.lit(_LONGEST_PART)).cast("string")).otherwise(""),
    )
    parts = {
        "token": frequent,
        "after": elements.groupBy(F.col("before").alias("key"), "tag").agg(count),
        "gap": elements.where("inside").groupBy(gap.alias("key"), "tag").agg(count),
        "shape": tokens.where("n = 1").groupBy(shape.alias("key"), "tag").agg(count),
    }
    model = None
    for kind, rows in parts.items():
        rows = rows.select(F.lit(kind).alias("kind"), "key", "tag", "n")
        model = rows if model is None else model.unionByName(rows)
    return model


def _shape(token: str) -> str:
    if "가" <= token[0] <= "힣":
        return f"hangul{min(len(token), _LONGEST_PART)}"
    return "latin" if token[0].isascii() and token[0].isalpha() else "number" if "0" <= token[0] <= "9" else "other"


class LatticeTagger:
    """Finds the cheapest analysis of a text under a model given as ``(kind, key, tag, n)`` rows."""

    def __init__(self, rows: Iterable[tuple[str, str, str, int]]):
        counts: dict[str, dict[str, dict[str, int]]] = {kind: defaultdict(dict) for kind in ("token", "after", "gap", "shape")}
        for kind, key, tag, n in rows:
            counts[kind][key][tag] = n
        totals: dict[str, float] = defaultdict(float)
        for follows in counts["after"].values():
            for tag, n in follows.items():
                totals[tag] += n
        self.tags = sorted(totals) or ["NNG"]
        once = sum(n for shapes in counts["shape"].values() for n in shapes.values())
        self.follow = {}
        for before in ["", *self.tags]:
            follows = counts["after"].get(before, {})
            total = sum(follows.values()) + _UNSEEN * len(self.tags)
            self.follow[before] = {tag: -math.log((follows.get(tag, 0) + _UNSEEN) / total) for tag in self.tags}
        self.gap = {
            side: {
                tag: -math.log((counts["gap"][side].get(tag, 0) + _UNSEEN)
                               / (counts["gap"]["space"].get(tag, 0) + counts["gap"]["joined"].get(tag, 0) + 2 * _UNSEEN))
                for tag in self.tags
            }
            for side in ("space", "joined")
        }
        self.tokens = {
            token: [(tag, -math.log(n / totals[tag])) for tag, n in tags.items() if tag in totals]
            for token, tags in counts["token"].items()
        }
        self.longest = max(map(len, self.tokens), default=1)
        # One letter of an unknown token is taken to be one of as many as the vocabulary has.
        self.letter = math.log(len({letter for token in self.tokens for letter in token}) + 1)
        self.shapes = {
            shape: [(tag, -math.log(n / (totals[tag] + once))) for tag, n in tags.items() if tag in totals]
            for shape, tags in counts["shape"].items()
        }
        self.any_shape = [(tag, -math.log(_UNSEEN / (totals.get(tag, 0) + once + 1))) for tag in self.tags]
        # The same costs as vectors over the tags in their order, after a first place for a text's start.
        self.ends = ["", *self.tags]
        self.after = np.array([[self.follow[before][tag] for before in self.ends] for tag in self.tags])
        self.frequent_steps = lru_cache(maxsize=1 << 13)(self._steps)

    def edges(self, word: str) -> Iterator[tuple[int, int, list[tuple[str, float]], float]]:
        """Every token that may stand in a word: its start and end, its tags with their costs, and a cost for its letters."""
        for run in _RUN.finditer(word):
            for start in range(*run.span()):
                stop = run.end()
                unknown = {start + 1, stop} | (set(range(start + 1, min(stop, start + _LONGEST_PART))) if "가" <= word[start] <= "힣" else set())
                for end in range(start + 1, min(len(word), start + self.longest) + 1):
                    known = self.tokens.get(word[start:end])
                    if known:
                        unknown.discard(end)
                        yield start, end, known, 0.0
                for end in sorted(unknown):
                    yield start, end, self.shapes.get(_shape(word[start:end]), self.any_shape), self.letter * min(end - start, _LONGEST_PART)

    def _steps(self, word: str, first: bool) -> tuple[list[tuple[int, slice | list[int], np.ndarray]], list[list[tuple[int, np.ndarray]]]]:
        """The edges of a word with their costs by tag: from each place all ends, and into each place all starts."""
        place = {tag: i for i, tag in enumerate(self.tags)}
        out: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        into: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(len(word) + 1)]
        for start, end, tags, letters in self.edges(word):
            side = None if start == 0 and first else self.gap["joined" if start else "space"]
            costs = np.full(len(self.tags), np.inf)
            for tag, cost in tags:
                costs[place[tag]] = cost + (letters + (side[tag] if side else 0.0))
            out[start][end] = costs
            into[end].append((start, costs))
        steps = []
        for start, costs in out.items():
            ends = sorted(costs)
            is_run = ends[-1] - ends[0] + 1 == len(ends)
            steps.append((start, slice(ends[0], ends[-1] + 1) if is_run else ends, np.array([costs[end] for end in ends])))
        return steps, into

    def steps(self, word: str, first: bool):
        """What ``_steps`` gives; kept for the words used last, unless they are long."""
        return self.frequent_steps(word, first) if len(word) <= _LONGEST_PART else self._steps(word, first)

    def tag(self, text: str) -> list[tuple[str, str]]:
        """The ``(token, tag)`` pairs of a text; no token crosses a space, and spaces belong to none."""
        words = [word for word in text.split(" ") if word]
        last = np.full(len(self.ends), np.inf)
        last[0] = 0.0
        costs = []  # of each word: by place and tag, the cheapest way to get there
        for number, word in enumerate(words):
            best = np.full((len(word) + 1, len(self.ends)), np.inf)
            best[0] = last
            for start, ends, own in self.steps(word, number == 0)[0]:
                ahead = (self.after + best[start]).min(axis=1)
                best[ends, 1:] = np.minimum(best[ends, 1:], own + ahead)
            last = best[-1]
            costs.append(best)
        found = []
        tag = int(last.argmin())
        for number in range(len(words) - 1, -1, -1):
            word, best = words[number], costs[number]
            into, end = self.steps(word, number == 0)[1], len(word)
            while end:
                starts = [start for start, _ in into[end]]
                ways = best[starts] + self.after[tag - 1]
                way = int((ways.min(axis=1) + [cost[tag - 1] for _, cost in into[end]]).argmin())
                found.append((word[starts[way] : end], self.ends[tag]))
                end, tag = starts[way], int(ways[way].argmin())
        return found[::-1]


def tag_with_lattice(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``texts`` with a column ``tags``: the analysis of each ``text`` by a written model.

    A null or empty text gets an empty list. The model is read on the driver,
    which ``most_tokens`` of the training bounds, and sent to every task.
    """
    ship_library_by_value()
    rows = texts.sparkSession.sparkContext.broadcast([tuple(r) for r in model.select("kind", "key", "tag", "n").collect()])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = LatticeTagger(rows.value)
        return with_tag_lists(batches, "text", lambda text: tagger.tag(text) if text else [])

    return texts.mapInArrow(tag, StructType([*texts.schema.fields, StructField("tags", TAG_LIST)]))


def token_f1(tagged: DataFrame) -> DataFrame:
    """How well the lists ``tags`` agree with ``true_tags`` of the same text: ``n_tokens, n_found, n_right, f1``.

    ``tagged``: ``uid, text, tags, true_tags``. A token is right if it starts at
    the same letter, spaces not counted, and has the same length and tag.
    ``f1`` is null if there are no tokens.
    """
    lists = F.explode(F.array(F.struct(F.lit(1).alias("true"), F.col("true_tags").alias("l")), F.struct(F.lit(0).alias("true"), F.col("tags").alias("l"))))
    keyed = tagged.select(F.sha2(F.to_json(F.struct("uid", "text", "true_tags")), 256).alias("id"), lists.alias("side"))
    tokens = keyed.select("id", "side.true", F.posexplode("side.l").alias("pos", "t"))
    order = Window.partitionBy("id", "true").orderBy("pos")
    placed = tokens.select("id", "true", "t.tag", F.length("t.token").alias("size"), F.sum(F.length("t.token")).over(order).alias("end"))
    both = placed.groupBy("id", "end", "size", "tag").agg(F.sum("true").alias("n_true"), F.count(F.lit(1)).alias("n"))
    right = F.least("n_true", F.col("n") - F.col("n_true"))
    sums = both.agg(
        F.sum("n_true").alias("n_tokens"), F.sum(F.col("n") - F.col("n_true")).alias("n_found"), F.sum(right).alias("n_right")
    )
    return sums.withColumn("f1", F.try_divide(2 * F.col("n_right"), F.col("n_tokens") + F.col("n_found")))
