"""Remove byte strings that occur more than once in a corpus, found with suffix arrays.

Each string of the given length is assigned to one anchor: the short gram in it
with the smallest hash. Equal strings have equal anchors, so only strings whose
anchor occurs more than once can repeat. Those are gathered by anchor and sorted
by the difference-cover algorithm: sampled triples first, the rest merged in.
Strings that repeat stand next to each other then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.shared import RunTables, renewed, slices_of, utf8
from kfoodtext.operators.skew import lookup_join
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_GRAM = 48
_FACTOR = 0x9E3779B97F4A7C15
_PLACE_BITS = 26
_MOST_SYMBOLS = (1 << 21) - 1
_SLICE_BYTES = 1 << 19  # as much text is searched for anchors at once
_MOST_STRINGS = 4096  # in a row that share an anchor's text, as in a run of one character


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by the difference-cover algorithm.

    ``symbols`` are positive integers below 2^21, and fewer than 2^21 of them;
    more would not fit the keys that are sorted, and are an error.
    """
    n = len(symbols)
    if n > _MOST_SYMBOLS:
        raise ValueError(f"a suffix array may have up to {_MOST_SYMBOLS} symbols, not {n}")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    s = np.r_[symbols, 0, 0, 0].astype(np.uint64)
    sampled = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]
    triples = s[sampled] << np.uint64(42) | s[sampled + 1] << np.uint64(21) | s[sampled + 2]
    order = np.argsort(triples, kind="stable")
    names = np.empty(len(sampled), dtype=np.int64)
    names[order] = np.cumsum(np.r_[1, np.diff(triples[order]) != 0])
    if names.max() < len(names):
        order = suffix_array(names)
    rank = np.zeros(n + 3, dtype=np.uint64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    by_one = lambda i: s[i] << np.uint64(22) | rank[i + 1]
    by_two = lambda i: s[i] << np.uint64(43) | s[i + 1] << np.uint64(22) | rank[i + 2]
    others = np.arange(0, n, 3)
    others = others[np.argsort(by_one(others), kind="stable")]
    ordered = sampled[order]
    ordered = ordered[ordered < n]
    first, second = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    place = np.arange(len(others)) + np.searchsorted(by_one(first), by_one(others)) + np.searchsorted(by_two(second), by_two(others))
    result = np.empty(n, dtype=np.int64)
    is_other = np.zeros(n, dtype=bool)
    is_other[place] = True
    result[place], result[~is_other] = others, ordered
    return result


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the places where a string of ``length`` bytes starts that also starts elsewhere in the pieces."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    # A separator of its own follows each piece, so that suffixes stay apart.
    symbols = np.insert(text.astype(np.int64) + 2, ends, 1)
    starts = ends - sizes + np.arange(len(pieces))
    whole = np.zeros(len(symbols) + 8, dtype=bool)
    for start, size in zip(starts.tolist(), sizes.tolist()):
        whole[start : start + max(0, size - length + 1)] = True
    order = suffix_array(symbols)
    order = order[whole[order]]
    eight = np.zeros(len(symbols) + 8, dtype=np.uint64)
    for i in range(8):
        eight[: len(symbols) - i] |= (symbols[i:] - 2).astype(np.uint8).astype(np.uint64) << np.uint64(8 * i)
    same = np.arange(len(order) - 1)
    for at in [*range(0, length - 8, 8), length - 8]:
        same = same[eight[order[same] + at] == eight[order[same + 1] + at]]
    repeated = np.zeros(len(symbols), dtype=bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return [np.flatnonzero(repeated[start : start + size]) for start, size in zip(starts.tolist(), sizes.tolist())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined into maximal ones."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def anchor_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of ``length`` bytes: text, anchor hash, the first and last string it stands for, and places.

    Neighbouring strings whose anchors have the same hash belong together, up to
    4,096 of them. ``places`` is 1 if they share one anchor and more if the same
    bytes serve them in several places, so that the strings may be equal.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 5
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    # The hash of a gram is a polynomial in its bytes modulo 2^64, taken from running sums.
    up = np.cumprod(np.full(len(data), _FACTOR, dtype=np.uint64))
    down = np.cumprod(np.full(len(data), pow(_FACTOR, -1, 1 << 64), dtype=np.uint64))
    sums = np.r_[np.zeros(1, dtype=np.uint64), np.cumsum((data + np.uint64(1)) * down)]
    grams = (sums[_GRAM:] - sums[:-_GRAM]) * up[: len(data) - _GRAM + 1]
    grams = (grams ^ grams >> np.uint64(31)) * np.uint64(_FACTOR)
    place = np.arange(len(grams), dtype=np.uint64)
    least, width, window = grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | place, 1, length - _GRAM + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends[owner]
    own = grams[anchor]
    changes = np.r_[True, (np.diff(own) != 0) | (np.diff(owner) != 0)]
    since = np.arange(len(anchor))
    since -= np.maximum.accumulate(np.where(changes, since, 0))
    changes |= since % _MOST_STRINGS == 0
    start = np.flatnonzero(inside & changes)
    last = np.flatnonzero(inside & np.r_[changes[1:] | ~inside[1:], True])
    moves = np.cumsum(np.r_[0, np.diff(anchor) != 0])
    before = (ends - sizes)[owner[start]]
    return owner[start], own[start].view(np.int64), start - before, last - before, 1 + moves[last] - moves[start]


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents under a key that is never null; rows that share it have the same text."""
    data = utf8(F.col("text"))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), data.alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64(data).alias("hash"),
    )


def _anchors_in_slices(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``anchor_runs`` of several short texts, or of one long text in slices that overlap by one byte less than a string."""
    if len(texts) > 1:
        yield anchor_runs(texts, length)
        return
    for at in range(0, max(1, len(texts[0]) - length + 1), _SLICE_BYTES):
        owner, gram, first, last, places = anchor_runs([texts[0][at : at + _SLICE_BYTES + length - 1]], length)
        yield owner, gram, first + at, last + at, places


def _find_anchors(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices_of(batch["text"], _SLICE_BYTES):
                rows = batch.iloc[part]
                for owner, gram, first, last, places in _anchors_in_slices(rows["text"].tolist(), length):
                    yield pd.DataFrame({
                        "id": rows["id"].to_numpy()[owner], "hash": rows["hash"].to_numpy()[owner], "gram": gram, "first": first, "last": last,
                        "places": places,
                    })

    return find


def _repeats_in_shard(length: int, most_symbols: int):
    """Search a shard's pieces in runs of whole anchors; a run has at most ``most_symbols`` symbols, as has each anchor."""

    def find(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("gram", kind="stable")
        pieces = [bytes(p) for p in shard["piece"]]
        symbols = np.r_[0, np.cumsum([len(p) + 1 for p in pieces])]
        edges = [*(np.flatnonzero(np.diff(shard["gram"].to_numpy())) + 1).tolist(), len(pieces)]
        found, start = [], 0
        for edge, following in zip(edges, [*edges[1:], None]):
            if following is None or symbols[following] - symbols[start] > most_symbols:
                found += repeated_starts(pieces[start:edge], length)
                start = edge
        spans = []
        for piece, n, starts in zip(pieces, shard["n"], found):
            if n > 1:  # the whole piece occurs elsewhere
                spans.append([{"start": 0, "stop": len(piece)}])
                continue
            cuts = np.flatnonzero(np.diff(starts) > 1)
            runs = zip(starts[np.r_[0, cuts + 1]], starts[np.r_[cuts, -1]] + length) if len(starts) else ()
            spans.append([{"start": int(a), "stop": int(b)} for a, b in merge_spans(list(runs))])
        return pd.DataFrame({"digest": shard["digest"].to_numpy(), "n": shard["n"].to_numpy(), "spans": spans})

    return find


def _spans_of_frequent_anchors(pieces: DataFrame, length: int) -> DataFrame:
    """The same as a shard's search for pieces whose anchor has too many bytes for one suffix array: each string is counted."""
    starts = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("start")
    strings = pieces.select("digest", "n", "piece", starts).select(
        "digest", "n", "start", F.unhex(F.sha2(F.expr(f"substring(piece, start + 1, {length})"), 256)).alias("string")
    )
    repeated = renewed(strings.groupBy("string").agg(F.sum("n").alias("times"))).where("times > 1")

    @F.pandas_udf("array<struct<start: int, stop: int>>")
    def spans_from(starts: pd.Series) -> pd.Series:
        merged = (merge_spans([(start, start + length) for start in own.tolist()]) for own in starts)
        return pd.Series([[{"start": start, "stop": stop} for start, stop in own] for own in merged])

    found = strings.join(repeated, "string").groupBy("digest", "n").agg(F.collect_list("start").alias("starts"))
    return found.select("digest", "n", spans_from("starts").alias("spans"))


def repeated_spans(keyed: DataFrame, length: int, shard_bytes: int = 1_000_000, most_symbols: int = _MOST_SYMBOLS) -> DataFrame:
    """``id, hash, spans``: for each document with repeated strings, the bytes they cover.

    Shards have ``shard_bytes`` on average. Anchors whose pieces have more than
    ``most_symbols`` bytes and ends are not sorted; their strings are counted.
    """
    tables = RunTables(keyed.sparkSession, "repeats")
    anchors = tables.write(
        keyed.select("id", "hash", "text").mapInPandas(_find_anchors(length), "id long, hash long, gram long, first int, last int, places int"),
        "anchors",
    )
    repeated = anchors.groupBy("gram").agg(F.sum("places").alias("n")).where("n > 1")
    wanted = lookup_join(anchors.drop("places"), repeated, "gram", "n", anchors.count()).distinct().groupBy("id", "hash").agg(
        F.collect_list(F.struct("gram", "first", "last")).alias("anchors")
    )
    cut = F.transform("anchors", lambda a: F.struct(
        a["gram"].alias("gram"), a["first"].alias("first"), F.substring(F.col("text"), a["first"] + 1, a["last"] - a["first"] + length).alias("piece"),
    ))
    places = tables.write(
        keyed.join(wanted, ["id", "hash"]).select("id", "hash", F.explode(cut).alias("a")).select("id", "hash", "a.*")
        .withColumn("digest", F.unhex(F.sha2("piece", 256))), "places"
    )
    tables.drop("anchors")
    pieces = tables.write(places.groupBy("gram", "digest").agg(F.first("piece").alias("piece"), F.count(F.lit(1)).alias("n")), "pieces")
    symbols = F.sum(F.octet_length("piece") + 1)
    crowded = renewed(pieces.groupBy("gram").agg(symbols.alias("symbols")).where(F.col("symbols") > most_symbols).select("gram"))
    size = pieces.agg(F.coalesce(F.sum(F.octet_length("piece")), F.lit(0))).first()[0]
    shard = F.pmod(F.xxhash64("gram"), F.lit(max(1, -(-size // shard_bytes))))
    found = tables.write(
        pieces.join(crowded, "gram", "left_anti").groupBy(shard.alias("shard"))
        .applyInPandas(_repeats_in_shard(length, most_symbols), "digest binary, n long, spans array<struct<start: int, stop: int>>")
        .unionByName(_spans_of_frequent_anchors(pieces.join(crowded, "gram"), length)), "found"
    ).where(F.size("spans") > 0)
    tables.drop("pieces")
    covered = lookup_join(places.select("id", "hash", "first", "digest"), found, "digest", "n", places.count())
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("first")).alias("start"), (s["stop"] + F.col("first")).alias("stop")))
    return covered.select("id", "hash", moved.alias("moved")).groupBy("id", "hash").agg(F.flatten(F.collect_set("moved")).alias("spans"))


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every text without the bytes that belong to a repeated string.

    ``docs``: ``doc_id, text``; other columns are ignored. A byte goes when some
    string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, the same text included; strings never reach over the end of a
    text. Null texts are empty, and a repeated row repeats every string in it.
    Output, one row per input row: ``doc_id, n_bytes`` (before), ``n_removed,
    n_spans`` (maximal removed runs) and ``kept``, the bytes that stay, which
    may begin or end within a character. An empty table gives no rows.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM}")
    ship_library_by_value()
    keyed = _keyed(docs)

    @F.pandas_udf("struct<kept: binary, n_spans: long>")
    def cut_out(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        kept, counts = [], []
        for text, own in zip(texts, spans):
            merged = merge_spans([(s["start"], s["stop"]) for s in own]) if own is not None else []
            edges = [0, *(edge for span in merged for edge in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            counts.append(len(merged))
        return pd.DataFrame({"kept": kept, "n_spans": counts})

    cut = keyed.join(repeated_spans(keyed, length), ["id", "hash"], "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut_out("text", "spans").alias("cut")
    )
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("cut.kept")).alias("n_removed"), "cut.n_spans", "cut.kept"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings of 400 bytes removed from the whole ``documents`` table, with a digest of what stays."""
    cut = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
