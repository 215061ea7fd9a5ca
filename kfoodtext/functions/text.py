"""String column expressions shared by every job.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: U+0009 to U+000D,
# U+001C to U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000 (every Zs character included).
UNICODE_SPACE_CLASS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# ASCII white space for "blank" checks: U+0009 to U+000D and U+0020.
ASCII_SPACE_CLASS = "[\\x{09}-\\x{0D}\\x{20}]"

# A lexicon term keeps only Hangul syllables (U+AC00 to U+D7A3) and ASCII letters.
TERM_DROP_PATTERN = "[^\\x{AC00}-\\x{D7A3}A-Za-z]+"


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``str.strip``.

    Spark's ``trim`` removes only U+0020, which leaves no-break spaces and tabs.
    """
    return F.regexp_replace(
        col, f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+\\z", ""
    )


def normalize_term(col: Column) -> Column:
    """Delete everything but Hangul syllables and ASCII letters; case is kept.

    Decomposed Hangul, digits, punctuation, spaces and accented letters vanish,
    so ``클로르피리포스-메틸`` and ``클로르피리포스 메틸`` give the same term.
    """
    return F.regexp_replace(col, TERM_DROP_PATTERN, "")


def is_blank(col: Column) -> Column:
    """True for null or text made only of U+0009 to U+000D and U+0020."""
    return col.isNull() | col.rlike(f"^{ASCII_SPACE_CLASS}*\\z")


def has_visible_char(col: Column) -> Column:
    """True when the text has a character above U+0020."""
    return F.coalesce(col.rlike("[^\\x{00}-\\x{20}]"), F.lit(False))


def code_point_length(col: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` already counts code points)."""
    return F.length(col).cast("bigint")


def split_on_spaces(col: Column) -> Column:
    """Split on every single U+0020 and keep empty pieces: ``' a  b '`` gives 5 words."""
    return F.split(col, " ", -1)


def split_lines(col: Column) -> Column:
    """Cut text into lines at LF, CRLF or CR; ``'a\\n'`` gives ``'a'`` and ``''``."""
    return F.split(col, "\\r\\n|\\r|\\n", -1)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_month(ts: Column) -> Column:
    """The UTC ``yyyy-MM`` of a timestamp, whatever the session time zone."""
    return F.substring(utc_day(ts).cast("string"), 1, 7)


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def parse_utc_timestamp(col: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text that must match ``pattern`` exactly, as UTC; null when it does not.

    The text is suffixed with ``Z`` so the instant does not depend on the
    session time zone. Spark resolves dates strictly, so 2016-02-30 fails.
    """
    return F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit(pattern + "X"))
