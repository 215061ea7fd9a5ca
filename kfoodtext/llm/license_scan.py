"""Find licence notices in texts: MinHash bands over overlapping windows, then exact shingle containment.

Templates are grouped by length. For templates of up to L shingles, a text is
cut into windows of 2L shingles, one every L, so that some window holds every
notice whole. A notice then makes up a known part of its window, and with it
the number of bands is set so that the two share a band almost surely. What the
bands find is checked on the words themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kfoodtext.llm.license_notices import LICENSE_NOTICES
from kfoodtext.llm.shared import shingle_hashes, slices_of, utf8
from kfoodtext.session import ship_library_by_value
from kfoodtext.sources.tables import read_table

_WORD = re.compile(rb"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_VERSION = re.compile(r"-[0-9.]+$")
_FIRST_BITS = 16


@dataclass(frozen=True)
class ScanSettings:
    """``shingle_words`` per shingle; ``containment`` is the part of a template's shingles that a notice must have;
    ``found`` is the least probability with which the bands retrieve a notice's template."""

    shingle_words: int = 5
    containment: float = 0.8
    found: float = 0.999


def bands_needed(sizes: list[int], span: int, settings: ScanSettings) -> int:
    """Bands of one MinHash that retrieve templates of these sizes from windows of ``2 * span`` shingles.

    A notice that is just similar enough shares ``least`` shingles with its
    template; the two sets hold at most the window and what the notice lacks.
    """
    shared = min(least / (2 * span + size - least) for size in sizes for least in [math.ceil(settings.containment * size)])
    return math.ceil(math.log(1 - settings.found) / math.log(1 - shared))


class TemplateIndex:
    """Templates in MinHash bands, by length."""

    def __init__(self, notices: dict[str, list[str]], settings: ScanSettings):
        self.settings = settings
        self.names, self.shingles = [], []
        for name, texts in notices.items():
            for text in texts:
                words = _WORD.findall(text.encode().lower())
                if len(words) < settings.shingle_words:
                    raise ValueError(f"a notice of {name} has fewer than {settings.shingle_words} words")
                self.names.append(name)
                self.shingles.append(self._runs(words))
        spans = [1 << (len(s) - 1).bit_length() for s in self.shingles]
        self.levels = []
        for span in sorted(set(spans)):
            members = [i for i, s in enumerate(spans) if s == span]
            bands = bands_needed([len(self.shingles[i]) for i in members], span, settings)
            self.levels.append((span, members, bands))
        most = max((bands for *_, bands in self.levels), default=0)
        self.factors = np.random.default_rng(3).integers(1, 2**63, most, dtype=np.uint64) | np.uint64(1)
        self.minima = []
        for shingles in self.shingles:
            hashes = np.concatenate([shingle_hashes(list(s), settings.shingle_words) for s in shingles])
            self.minima.append([(hashes * factor).min() for factor in self.factors])

    def _runs(self, words: list[bytes]) -> dict[tuple[bytes, ...], int]:
        """Each shingle's last place in a wording."""
        size = self.settings.shingle_words
        return {tuple(words[i : i + size]): i for i in range(len(words) - size + 1)}

    def candidates(self, hashes: np.ndarray, usable: np.ndarray) -> set[tuple[int, int, int]]:
        """``template, start, stop``: runs of shingles whose MinHash equals a template's in some band."""
        found = set()
        if not len(hashes):
            return found
        for band, factor in enumerate(self.factors):
            least, width = np.where(usable, hashes * factor, np.uint64(2**64 - 1)), 1
            for span, members, bands in self.levels:
                while width < span:
                    least = np.minimum.reduceat(least, np.arange(0, len(least), 2))
                    width *= 2
                if band >= bands:
                    continue
                windows = np.minimum(least, np.r_[least[1:], least[-1:]])
                known = np.zeros(1 << _FIRST_BITS, dtype=bool)
                shift = np.uint64(64 - _FIRST_BITS)
                minima = np.array([self.minima[i][band] for i in members])
                known[minima >> shift] = True
                for at in np.flatnonzero(known[windows >> shift]).tolist():
                    found.update((i, at * span, (at + 2) * span) for i, m in zip(members, minima) if m == windows[at])
        return found

    def verify(self, words: list[bytes], template: int, start: int, stop: int) -> Iterator[tuple[list[int], float]]:
        """``places, containment`` of each notice between two shingles that has enough of the template's shingles."""
        size, wanted = self.settings.shingle_words, self.shingles[template]
        runs = ((i, tuple(words[i : i + size])) for i in range(max(0, start), min(stop, len(words) - size + 1)))
        held: deque[tuple[int, tuple[bytes, ...]]] = deque()
        times: Counter[tuple[bytes, ...]] = Counter()

        def drop_first() -> None:
            run = held.popleft()[1]
            times[run] -= 1
            if not times[run]:
                del times[run]

        def notice() -> tuple[list[int], float] | None:
            part = len(times) / len(wanted)
            return ([i for i, _ in held], part) if part >= self.settings.containment else None

        for i, run in runs:
            if run not in wanted:
                continue
            # A notice is over where the wording starts again, or too far from the notice's start.
            over = held and (wanted[run] <= wanted[held[-1][1]] or i >= held[0][0] + 2 * len(wanted))
            if over and (found := notice()):
                yield found
                held.clear()
                times.clear()
            while held and i >= held[0][0] + 2 * len(wanted):
                drop_first()
            held.append((i, run))
            times[run] += 1
            while times[held[0][1]] > 1:
                drop_first()
        if held and (found := notice()):
            yield found


def _best_of_each_place(notices: list[dict], n_words: int, size: int) -> list[dict]:
    """``notices`` without those that share words with a notice of another licence with a higher containment.

    Versions of a licence are one licence here, so its name and its version can both be reported.
    """
    families = [_VERSION.sub("", notice["license"]) for notice in notices]
    numbers = {family: i for i, family in enumerate(sorted(set(families)))}
    words = [np.unique(np.add.outer(notice.pop("places"), np.arange(size))) for notice in notices]
    best, holder = np.zeros(n_words), np.full(n_words, -1)
    order = sorted(range(len(notices)), key=lambda i: notices[i]["containment"])
    for i in order:
        best[words[i]], holder[words[i]] = notices[i]["containment"], numbers[families[i]]

    def beaten(i: int) -> bool:
        return bool(np.any((best[words[i]] > notices[i]["containment"]) & (holder[words[i]] != numbers[families[i]])))

    return [notice for i, notice in enumerate(notices) if not beaten(i)]


def _notices_in(texts: list[bytes], index: TemplateIndex) -> list[list[dict]]:
    """The notices of each text. Texts are searched in one run; no shingle reaches over the end of a text."""
    size = index.settings.shingle_words
    own = [_WORD.findall(text.lower()) for text in texts]
    ends = np.cumsum([len(w) for w in own])
    hashes = shingle_hashes([w for words in own for w in words], size)
    usable = np.ones(len(hashes), dtype=bool)
    for back in range(1, size):
        last = ends - back
        usable[last[(last >= 0) & (last < len(hashes))]] = False
    spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for template, start, stop in sorted(index.candidates(hashes, usable)):
        for text in range(int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, stop - 1, "right")) + 1):
            if text < len(own):
                before = int(ends[text]) - len(own[text])
                runs = spans.setdefault((text, template), [])
                # One window more on each side, so that a notice is seen whole from any window it touches.
                width = stop - start
                low, high = start - before - width, stop - before + width
                if runs and runs[-1][1] >= low:
                    runs[-1] = (runs[-1][0], max(high, runs[-1][1]))
                else:
                    runs.append((low, high))
    found: list[dict[tuple[str, int], dict]] = [{} for _ in texts]
    for (text, template), runs in spans.items():
        for low, high in runs:
            for places, part in index.verify(own[text], template, low, high):
                first, last = places[0], places[-1] + size - 1
                notice = {"license": index.names[template], "first": first, "last": last, "containment": part, "places": places}
                best = found[text].setdefault((notice["license"], first), notice)
                if part > best["containment"]:
                    found[text][notice["license"], first] = notice
    kept = [_best_of_each_place(list(notices.values()), len(words), size) if notices else [] for notices, words in zip(found, own)]
    for text, notices in zip(texts, kept):
        if notices:
            places = [m.span() for m in _WORD.finditer(text.lower())]
            for notice in notices:
                notice["start"], notice["stop"] = places[notice.pop("first")][0], places[notice.pop("last")][1]
    return [sorted(notices, key=lambda n: (n["start"], n["license"])) for notices in kept]


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Every licence notice in every whole text.

    ``docs``: ``doc_id, text``; other columns are ignored. ``notices`` lists
    wordings by licence, each of at least one shingle. Case and punctuation do
    not count. Where notices of several licences overlap, as the headers of one
    family do, the one with the highest containment counts. Null and empty texts
    have no notice, and a repeated row reports its notices again. Output, one row per notice: ``doc_id, license, start,
    stop`` (offsets in the text's UTF-8 bytes) and ``containment``, the part of
    the wording's shingles that the text has there.
    """
    ship_library_by_value()
    index = TemplateIndex(LICENSE_NOTICES if notices is None else notices, settings)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices_of(batch["text"]):
                rows = batch.iloc[part]
                found = _notices_in(rows["text"].tolist(), index)
                listed = [{"doc_id": doc_id} | notice for doc_id, own in zip(rows["doc_id"], found) for notice in own]
                if listed:
                    yield pd.DataFrame(listed)[["doc_id", "license", "start", "stop", "containment"]].astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    return texts.mapInPandas(scan, "doc_id long, license string, start long, stop long, containment double")


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole ``documents`` table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
