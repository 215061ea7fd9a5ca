"""Plain-Python versions of the rules, used as brute-force checks in tests."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from datetime import datetime, timezone

HANGUL = "가-힣"
TERM_DROP = re.compile(f"[^{HANGUL}A-Za-z]+")


def normalize(word: str) -> str:
    return TERM_DROP.sub("", word)


def strip(s: str) -> str:
    """Python's own white space strip, the rule for categories and lines."""
    return s.strip()


def parse_line(line: str):
    """Split one export line by the ingest rules; returns the list of fields."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    break
                buf.append(line[j])
                j += 1
            if closed and (j + 1 == n or line[j + 1] == "\t"):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = line.find("\t", i)
                k = n if k < 0 else k
                fields.append(line[i:k])
                i = k
        else:
            k = line.find("\t", i)
            k = n if k < 0 else k
            fields.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return [None if f == "" else f for f in fields]


def classify(line_no: int, value: str):
    """(status, reason, row) for one feed line by the ingest rules."""
    if line_no == 1:
        return "header", None, None
    if not re.search(r"[^\x00-\x20]", value):
        return "blank", None, None
    f = parse_line(value)
    if len(f) != 6:
        return "rejected", "fields", None
    idx, media, url, title, content, dt = f
    if idx is not None:
        if not re.fullmatch(r"[+-]?[0-9]+", idx) or not (-(2**31) <= int(idx) < 2**31):
            return "rejected", "idx", None
        idx = int(idx)
    if dt is not None:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", dt):
            return "rejected", "datetime", None
        try:
            dt = datetime.strptime(dt, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        except ValueError:
            return "rejected", "datetime", None
    uid = "_".join(str(x) for x in (media, idx) if x is not None)
    return "kept", None, (idx, media, url, title, content, dt, uid)


def longest_matches(tokens: list[str], terms: dict[str, str], max_tokens: int = 5):
    """{pos: (n_tokens, term, category)} by the phrase-matching rules."""
    norm = [normalize(t) for t in tokens]
    out = {}
    for i in range(len(norm)):
        if not norm[i]:
            continue
        for n in range(min(max_tokens, len(norm) - i), 0, -1):
            if not norm[i + n - 1]:
                continue
            text = "".join(norm[i:i + n])
            if text in terms:
                out[i] = (n, text, terms[text])
                break
    return out


def lexicon(entries):
    """term -> (category, ordinal) with the last listing winning."""
    best = {}
    for ordinal, category, word in sorted(entries):
        best[normalize(word)] = (strip(category), ordinal)
    return best


def matchable_terms(lex):
    return {t: c for t, (c, _) in lex.items() if t}


def nfd(s: str) -> str:
    return unicodedata.normalize("NFD", s)


def group_count(items):
    counts = defaultdict(int)
    for it in items:
        counts[it] += 1
    return dict(counts)


def counted(spark, rows):
    """The rows, and an accumulator of how many of them have been read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read
