"""Score texts with a class-based bigram model whose word classes come from exchange clustering.

A word's probability is that of its class after the class before it, times that
of the word within its class. First classes come from the most frequent words
and from groups of all others by their last letters, which are few enough to be
clustered in one place. Then Spark gathers the neighbours of every word, and
each word that is not very rare moves to the class that suits it best. All words
of a round move at once, against the classes as they were before it.

Counts and classes cover the whole vocabulary: the frequent part goes to every
task, the rest is joined. As the word before another, a word counts with the
class it had before the last round; outside the frequent part, with that of its
spelling group.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.shared import ascii_words, settled, slices_of, utf8
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

END = b""  # ends every text, and is what the first word follows
_BY_COUNT = [("n", "descending"), ("word", "ascending")]
_TOKENS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class ModelSizes:
    """Sizes of the model.

    ``single_words`` get their first class by themselves, all others in
    ``spelling_groups``; there are ``classes`` (at most 128). In each of
    ``rounds`` (one or more), every word seen ``least_count`` times or more may move. At most
    ``shared_words`` words are sent to every task with their counts and classes.
    """

    single_words: int = 1024
    spelling_groups: int = 512
    classes: int = 64
    shared_words: int = 1 << 18
    least_count: int = 5
    rounds: int = 1

    @property
    def units(self) -> int:
        return self.single_words + self.spelling_groups


class Vocabulary:
    """The counts of the most frequent words, and the unit that each word is clustered in.

    Words travel as one string. A task builds its tables from it when it first
    needs them; the driver never does.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, sizes: ModelSizes):
        self.sizes = sizes
        self.words = b" ".join(words)  # words hold no space
        self.counts = np.append(np.asarray(counts, dtype=np.int64), 0)  # the last is for words that are not here

    @cached_property
    def place(self) -> dict[bytes, int]:
        return {word: i for i, word in enumerate(self.words.split(b" "))}

    @cached_property
    def unit(self) -> np.ndarray:
        return np.array([i if i < self.sizes.single_words else self.spelling_group(w) for w, i in self.place.items()] + [0])

    def spelling_group(self, word: bytes) -> int:
        return self.sizes.single_words + zlib.crc32(word[-3:]) % self.sizes.spelling_groups

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's place, -1 for those that are not here; the positions of these, and their units."""
        place = self.place
        at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
        absent = np.flatnonzero(at < 0)
        return at, absent, np.array([self.spelling_group(words[i]) for i in absent.tolist()], dtype=np.int64)


def _tokens(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The tokens of all texts in a row, each text with its end, and the number of tokens of each."""
    tokens, lengths = [], []
    for text in texts:
        words = ascii_words(text)
        tokens += words
        tokens.append(END)
        lengths.append(len(words) + 1)
    return tokens, np.array(lengths, dtype=np.int64)


def count_words(texts: DataFrame, most_at_once: int = 300_000) -> DataFrame:
    """``word, n``: how often each token occurs in the column ``text``, ends included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for part in slices_of(batch["text"]):
                seen.update(_tokens(batch["text"].iloc[part].tolist())[0])
                if len(seen) > most_at_once:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen = Counter()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(words: DataFrame, sizes: ModelSizes) -> tuple[Vocabulary, Column]:
    """The words above a count that at most ``shared_words`` words reach, and a text's end; ties never split.

    Also returns the condition that picks them.
    """
    level = F.floor(F.log2("n")).cast("int")
    least, total = 0, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > sizes.shared_words:
            least = row["level"] + 1
            break
    shared = (level >= least) | (F.col("word") == F.lit(END))
    rows = words.where(shared).toArrow().sort_by(_BY_COUNT)
    return Vocabulary(rows["word"].to_pylist(), rows["n"].to_numpy(), sizes), shared


def count_unit_pairs(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each unit follows each other unit in the column ``text``, as a matrix [before][after]."""
    units = vocabulary.sizes.units

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, seen = vocabulary.unit[vocabulary.place[END]], np.zeros(units * units, dtype=np.int64)
        for batch in batches:
            for part in slices_of(batch["text"]):
                at, absent, groups = vocabulary.look_up(_tokens(batch["text"].iloc[part].tolist())[0])
                after = vocabulary.unit[at]
                after[absent] = groups
                seen += np.bincount(np.r_[end, after[:-1]] * units + after, minlength=units * units)
        pairs = np.flatnonzero(seen)
        for at in range(0, len(pairs), 100_000):
            yield pd.DataFrame({"pair": pairs[at : at + 100_000], "n": seen[pairs[at : at + 100_000]]})

    rows = texts.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(units * units)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(units, units)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clusters(counts: np.ndarray, classes: int, rounds: int = 10) -> np.ndarray:
    """Put each unit into the class that makes the bigrams of classes likeliest, until none moves.

    ``counts[before][after]`` are the units' bigrams. Units take turns, the most
    frequent first; each leaves its class and enters the best one.
    """
    size = counts.sum(axis=1)
    order = np.argsort(-size, kind="stable")
    own = np.empty(len(counts), dtype=np.int64)
    own[order] = np.arange(len(counts)) % classes
    member = np.eye(classes)[own]
    pairs, before, after = member.T @ counts @ member, member.T @ size, member.T @ counts.sum(axis=0)
    for _ in range(rounds):
        moved = 0
        for unit in order[size[order] > 0]:
            old, itself = own[unit], counts[unit, unit]
            right = np.bincount(own, weights=counts[unit], minlength=classes)
            left = np.bincount(own, weights=counts[:, unit], minlength=classes)
            n_right, n_left = right.sum(), left.sum()
            right[old] -= itself
            left[old] -= itself

            def change(to: int, sign: int) -> None:
                pairs[to] += sign * right
                pairs[:, to] += sign * left
                pairs[to, to] += sign * itself
                before[to] += sign * n_right
                after[to] += sign * n_left

            change(old, -1)
            now = _xlogx(pairs)
            rows, columns = _xlogx(pairs + right) - now, _xlogx(pairs + left[:, None]) - now
            gain = rows.sum(axis=1) - rows.diagonal() + columns.sum(axis=0) - columns.diagonal()
            gain += _xlogx(pairs.diagonal() + right + left + itself) - now.diagonal()
            gain -= _xlogx(before + n_right) - _xlogx(before) + _xlogx(after + n_left) - _xlogx(after)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            change(new, 1)
            own[unit] = new
            moved += new != old
        if not moved:
            break
    return own


@dataclass
class ClassModel:
    """Word classes with the logarithms (base 10) of their transitions and sizes.

    ``class_of`` has the first class of each unit, and ``pairs[before][after]``
    counts classes in training. After a round, ``own`` has the class of each
    shared word, and ``context`` the one it had before the round, which is how
    the round counted it as the word before another.

    Within a class of n training tokens, a word seen c times has (c - 0.5) / n.
    What that leaves is for as many unseen words as the class has seen ones,
    0.5 / n each.
    """

    vocabulary: Vocabulary
    class_of: np.ndarray
    pairs: np.ndarray
    context: np.ndarray | None = None
    own: np.ndarray | None = None
    smoothing: float = 5.0

    def __post_init__(self) -> None:
        size = self.pairs.sum(axis=0) + 0.5
        expected = self.smoothing * size / size.sum()
        self.transition = np.log10((self.pairs + expected) / (self.pairs.sum(axis=1, keepdims=True) + self.smoothing))
        self.size = np.log10(size)

    @classmethod
    def fit(cls, vocabulary: Vocabulary, counts: np.ndarray) -> ClassModel:
        class_of = exchange_clusters(counts, vocabulary.sizes.classes)
        member = np.eye(vocabulary.sizes.classes)[class_of]
        return cls(vocabulary, class_of, member.T @ counts @ member)

    @cached_property
    def first(self) -> np.ndarray:
        """The first class of each shared word; built in tasks only, as it needs the vocabulary's tables."""
        return self.class_of[self.vocabulary.unit]

    def classes(self, at: np.ndarray, absent: np.ndarray, groups: np.ndarray, before: bool = False) -> np.ndarray:
        """The classes of words that were looked up, each as itself or as the word ``before`` another."""
        table = self.context if before else self.own
        found = (self.first if table is None else table)[at]
        found[absent] = self.class_of[groups]
        return found


def word_contexts(texts: DataFrame, model: ClassModel) -> DataFrame:
    """``word, contexts``: the classes beside each word of the column ``text``, one row per word and run of texts.

    ``contexts`` packs 32-bit entries of a class (the one before, or the number
    of classes plus the one after) in the high 8 bits and its count in the rest.
    """
    sides = 2 * model.vocabulary.sizes.classes

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared, others, keys = list(model.vocabulary.place), {}, []

        def packed() -> Iterator[pd.DataFrame]:
            found, n = np.unique(np.concatenate(keys), return_counts=True)
            names, word, entries = list(others), found // sides, ((found % sides << 24) + n).astype("<u4").tobytes()
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            stops = np.r_[starts[1:], len(word)]
            for some in range(0, len(starts), 50_000):
                rows = slice(some, some + 50_000)
                yield pd.DataFrame({
                    "word": [shared[w] if w < len(shared) else names[w - len(shared)] for w in word[starts[rows]].tolist()],
                    "contexts": [entries[4 * a : 4 * b] for a, b in zip(starts[rows].tolist(), stops[rows].tolist())],
                })

        for batch in batches:
            for part in slices_of(batch["text"]):
                tokens = _tokens(batch["text"].iloc[part].tolist())[0]
                at, absent, groups = model.vocabulary.look_up(tokens)
                beside = model.classes(at, absent, groups)
                at[absent] = [len(shared) + others.setdefault(tokens[i], len(others)) for i in absent.tolist()]
                del tokens
                # The last end is followed by the first word, as every end is by the next text's.
                beside = np.stack([np.roll(beside, 1), np.roll(beside, -1) + sides // 2]) + at * sides
                for start in range(0, len(at), _TOKENS_AT_ONCE):
                    keys.append(beside[:, start : start + _TOKENS_AT_ONCE].ravel())
                    if sum(map(len, keys)) >= 2 * _TOKENS_AT_ONCE:
                        yield from packed()
                        keys.clear()
                if not keys:
                    others.clear()
        if keys:
            yield from packed()

    return texts.mapInPandas(gather, "word binary, contexts binary")


def _add_contexts(batches: Iterator[pd.DataFrame], sides: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words with their summed contexts, from rows sorted by word; a word may reach over several batches."""
    last, kept = None, np.zeros(sides)
    for batch in batches:
        if not len(batch):
            continue
        words = batch["word"].tolist()
        is_new = np.fromiter((a != b for a, b in zip(words, [last, *words])), bool, len(words))
        group = np.cumsum(is_new)  # 0 is the word kept from the batch before
        entries = np.frombuffer(b"".join(batch["contexts"]), "<u4").astype(np.int64)
        lengths = batch["contexts"].map(len).to_numpy() // 4
        keys = np.repeat(group, lengths) * sides + (entries >> 24)
        total = np.bincount(keys, entries & 0xFFFFFF, (group[-1] + 1) * sides).reshape(-1, sides)
        total[0] += kept
        names = [last, *(words[i] for i in np.flatnonzero(is_new).tolist())]
        skip = last is None
        last, kept = names[-1], total[-1]
        if len(names) - 1 > skip:
            yield names[skip:-1], total[skip:-1]
    if last is not None:
        yield [last], kept[None]


def best_classes(contexts: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class in which each word makes the bigrams of classes likeliest, as long as no other word moves.

    The gain is taken to first order, which is exact for words that are rare
    beside their class. A word's own bigrams do not count for its old class.
    """
    classes = len(pairs)
    left, right = contexts[:, :classes], contexts[:, classes:]
    n = left.sum(axis=1)
    log = lambda counts: np.log(np.maximum(counts, 0) + 0.5)
    before, after = pairs.sum(axis=1), pairs.sum(axis=0)
    gain = right @ log(pairs).T + left @ log(pairs) - n[:, None] * (log(before) + log(after))
    rows = np.arange(len(own))
    gain[rows, own] = (right * log(pairs[own] - right)).sum(axis=1) + (left * log(pairs.T[own] - left)).sum(axis=1)
    gain[rows, own] -= n * (log(before[own] - n) + log(after[own] - n))
    best = gain.argmax(axis=1)
    return np.where(gain[rows, best] > gain[rows, own] + 1e-9, best, own)


def move_words(contexts: DataFrame, model: ClassModel) -> DataFrame:
    """One round over all words: ``word, n, own, before``.

    A word's row has its count and new class. Rows without a word count how
    often class ``own`` now follows class ``before``. Words outside the shared
    part start each round in the class of their spelling group.
    """
    sizes = model.vocabulary.sizes

    def move(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = np.zeros((sizes.classes, sizes.classes))
        for words, total in _add_contexts(batches, 2 * sizes.classes):
            own, left = model.classes(*model.vocabulary.look_up(words)), total[:, : sizes.classes]
            n = left.sum(axis=1)
            often = n >= sizes.least_count
            own[often] = best_classes(total[often], own[often], model.pairs)
            pairs += left.T @ np.eye(sizes.classes)[own]
            yield pd.DataFrame({"word": words, "n": n.astype(np.int64), "own": own, "before": -1})
        before, after = np.nonzero(pairs)
        yield pd.DataFrame({"word": None, "n": pairs[before, after].astype(np.int64), "own": after, "before": before})

    return contexts.repartition("word").sortWithinPartitions("word").mapInPandas(move, "word binary, n long, own int, before int")


def fit_classes(training: DataFrame, vocabulary: Vocabulary, shared: Column) -> tuple[ClassModel, DataFrame]:
    """The model of the column ``text``, and ``word, n, own``: every word's count and class."""
    sizes = vocabulary.sizes
    model = ClassModel.fit(vocabulary, count_unit_pairs(training, vocabulary))
    for _ in range(sizes.rounds):
        moved = settled(move_words(word_contexts(training, model), model))
        pairs = np.zeros((sizes.classes, sizes.classes))
        for row in moved.where("word is null").groupBy("before", "own").agg(F.sum("n").alias("n")).collect():
            pairs[row["before"], row["own"]] = row["n"]
        own = moved.where(F.col("word").isNotNull() & shared).toArrow().sort_by(_BY_COUNT)["own"].to_numpy()
        model = ClassModel(vocabulary, model.class_of, pairs, model.own, np.append(own, 0))
    return model, moved.where("word is not null").select("word", "n", "own")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text leaves 1 when divided by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def _score_rows(model: ClassModel, base_total: float):
    """For each text a row with its sums, and a row for each of its words whose count is not at hand."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, row_id = model.vocabulary, TaskContext.get().partitionId() << 40
        end = model.classes(*vocabulary.look_up([END]), before=True)
        for batch in batches:
            for part in slices_of(batch["text"]):
                rows = batch.iloc[part]
                tokens, lengths = _tokens(rows["text"].tolist())
                at, absent, groups = found = vocabulary.look_up(tokens)
                count, own, text = vocabulary.counts[at], model.classes(*found), np.repeat(np.arange(len(rows)), lengths)
                before = np.r_[end, model.classes(*found, before=True)[:-1]]
                here = at >= 0
                word_score = model.transition[before, own] - model.size[own] + np.log10(np.maximum(count - 0.5, 0.5))
                total = lambda values: np.bincount(text, weights=np.where(here, values, 0), minlength=len(rows))
                ids = np.arange(row_id, row_id + len(rows))
                yield pd.DataFrame({
                    "row_id": ids, "word": [b" %d" % i for i in ids], "n": 0, "before": 0, "group": 0,
                    "doc_id": rows["doc_id"].astype("Int64").to_numpy(), "held_out": rows["held_out"].to_numpy(), "n_tokens": lengths,
                    "n_known": total(count > 0).astype(np.int64), "base_score": total(np.log10(count + 0.5)) - lengths * base_total,
                    "score": total(word_score),
                })
                missing = Counter(zip(
                    ids[text[absent]].tolist(), (tokens[i] for i in absent.tolist()), before[absent].tolist(), own[absent].tolist()
                ))
                if missing:
                    yield pd.DataFrame(list(missing), columns=["row_id", "word", "before", "group"]).assign(
                        n=list(missing.values()), doc_id=None, held_out=None, n_tokens=0, n_known=0, base_score=0.0, score=0.0
                    )
                row_id += len(rows)

    return score


def score_texts(docs: DataFrame, sizes: ModelSizes = ModelSizes()) -> DataFrame:
    """The log10 probability of every whole text, by word frequency alone and by the class model.

    ``docs``: ``doc_id, text``; other columns are ignored. The model learns from
    all documents that are not held out. A null text is empty and has one token,
    its end. Output, one row per input row: ``doc_id, held_out, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens, base_score, score``. An
    empty table gives no rows; when every document is held out, all words are
    unknown.
    """
    ship_library_by_value()
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id")).alias("held_out"), utf8(F.col("text")).alias("text")
    )
    training = texts.where(~F.col("held_out")).select("text")
    words = settled(count_words(training))
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    if tokens:
        model, words = fit_classes(training, *most_frequent(words, sizes))
    else:  # the end is the only word and has not been seen
        model = ClassModel.fit(Vocabulary([END], np.zeros(1), sizes), np.zeros((sizes.units, sizes.units)))
        words = words.withColumn("own", F.lit(0))
    sums = texts.mapInPandas(
        _score_rows(model, float(np.log10(tokens + 0.5 * (types + 1)))),
        "row_id long, word binary, n long, before int, group int, "
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    )
    joined = sums.join(words.withColumnRenamed("n", "count"), "word", "left")
    count = F.coalesce("count", F.lit(0))
    follows = F.get(F.lit((model.transition - model.size).ravel()), F.col("before") * sizes.classes + F.coalesce("own", "group"))
    return joined.groupBy("row_id").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + F.col("n") * F.log10(count + 0.5)).alias("base_score"),
        F.sum(F.col("score") + F.col("n") * (follows + F.log10(F.greatest(count - 0.5, F.lit(0.5))))).alias("score"),
    ).drop("row_id")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language model scores of the whole ``documents`` table."""
    return score_texts(read_table(spark, tables_dir, "documents"))
