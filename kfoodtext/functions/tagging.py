"""Column expressions for part-of-speech tags.

The built-in tagger is a handful of regular expressions and a CASE over each
token. It borrows the tag names of the Sejong tag set used by Korean
morphological analysers but is only an approximation: it detaches a few common
particles and labels every other Hangul run a common noun. A real analyser can
be plugged in through :func:`kfoodtext.operators.tagging.tag_with_analyser`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kfoodtext.functions.text import UNICODE_SPACE_CLASS, strip_unicode_space

TAG_STRUCT = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("tag", T.StringType())]
)
TAG_LIST = T.ArrayType(TAG_STRUCT)

HANGUL = "\\x{AC00}-\\x{D7A3}"
# Latin letters: A-Z, a-z and U+00C0 to U+024F without U+00D7 and U+00F7.
LATIN = "A-Za-z\\x{C0}-\\x{D6}\\x{D8}-\\x{F6}\\x{F8}-\\x{24F}"

# Particles the built-in rules detach from a noun, with their tags. 이, 가 and 과
# are left out on purpose: too many nouns end in those syllables.
DEFAULT_PARTICLES = {
    "에서": "JKB",
    "을": "JKO",
    "를": "JKO",
    "은": "JX",
    "는": "JX",
    "의": "JKG",
    "와": "JC",
}

# Tokens: a run of Hangul syllables, a run of Latin letters, a run of digits,
# or any other single character except space, tab, CR and LF.
TOKEN_PATTERN = f"[{HANGUL}]+|[{LATIN}]+|[0-9]+|[^ \\t\\r\\n]"

# Sentence-final punctuation gets SF; every other symbol SY.
SENTENCE_FINAL = (".", "!", "?")

# Tags kept by the noun-and-particle filter: common, proper, bound and counter
# nouns, numerals, pronouns, and auxiliary, conjunctive and case particles.
NOUN_PARTICLE_TAG_PATTERN = "^(?:NNG|NNP|NNB|NNBC|NR|NP|JX|JC|JK.*)$"

# Tags counted as nouns in token statistics.
NOUN_TAGS = ("NNG", "NNP", "NNB", "NNBC")


def particle_split_pattern(particles: Sequence[str]) -> str:
    """Regex that finds a Hangul run ending in a particle after at least two syllables.

    The look-behind lets a match start only where a run does, so a long run is
    read once; the look-ahead forces the particle to end the run.
    """
    alternatives = "|".join(sorted(particles, key=len, reverse=True))
    return f"(?<![{HANGUL}])([{HANGUL}]{{2,}}?)({alternatives})(?![{HANGUL}])"


def rule_tokens(content: Column, particles: Sequence[str] = tuple(DEFAULT_PARTICLES)) -> Column:
    """Surface tokens of a text by the built-in rules; null reads as ''."""
    detached = F.regexp_replace(
        F.coalesce(content, F.lit("")), particle_split_pattern(particles), "$1 $2"
    )
    return F.regexp_extract_all(detached, F.lit(TOKEN_PATTERN), 0)


def _is_between(c: Column, low: str, high: str) -> Column:
    # UTF-8 byte order equals code point order, so string comparison is exact.
    return (c >= F.lit(low)) & (c <= F.lit(high))


def rule_tag(token: Column, particles: dict[str, str] = DEFAULT_PARTICLES) -> Column:
    """Tag one token by the first rule that fits."""
    first = F.substring(token, 1, 1)
    expr = None
    for particle, tag in particles.items():
        cond = token == F.lit(particle)
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    is_latin = (
        _is_between(first, "A", "Z")
        | _is_between(first, "a", "z")
        | _is_between(first, "À", "Ö")
        | _is_between(first, "Ø", "ö")
        | _is_between(first, "ø", "ɏ")
    )
    return (
        expr.when(_is_between(first, "가", "힣"), F.lit("NNG"))
        .when(is_latin, F.lit("SL"))
        .when(_is_between(first, "0", "9"), F.lit("SN"))
        .when(token.isin(*SENTENCE_FINAL), F.lit("SF"))
        .otherwise(F.lit("SY"))
    )


def rule_tags_from_tokens(tokens: Column, particles: dict[str, str] = DEFAULT_PARTICLES) -> Column:
    """Turn a token array into an ordered ``array<struct<token, tag>>``."""
    return F.transform(
        tokens,
        lambda t: F.struct(t.alias("token"), rule_tag(t, particles).alias("tag")),
    ).cast(TAG_LIST)


def tagged_text(tags: Column) -> Column:
    """Render tags as ``token_TAG`` items joined by single spaces, ends stripped.

    An empty list gives ''. Underscores inside tokens are not escaped.
    """
    items = F.transform(
        tags, lambda t: F.concat(t["token"], F.lit("_"), t["tag"])
    )
    return strip_unicode_space(F.array_join(items, " "))


def keep_tags_matching(tags: Column, pattern: str = NOUN_PARTICLE_TAG_PATTERN) -> Column:
    """Keep the elements whose whole tag matches ``pattern``, in order."""
    return F.filter(tags, lambda t: F.coalesce(t["tag"].rlike(pattern), F.lit(False)))


def as_token_tag_list(tags: Column) -> Column:
    """Read a tag list stored with fields ``_1``/``_2`` or ``token``/``tag``.

    A cast between struct types renames fields by position.
    """
    return tags.cast(TAG_LIST)


__all__ = [
    "DEFAULT_PARTICLES",
    "NOUN_PARTICLE_TAG_PATTERN",
    "NOUN_TAGS",
    "TAG_LIST",
    "TAG_STRUCT",
    "TOKEN_PATTERN",
    "UNICODE_SPACE_CLASS",
    "as_token_tag_list",
    "keep_tags_matching",
    "particle_split_pattern",
    "rule_tag",
    "rule_tags_from_tokens",
    "rule_tokens",
    "tagged_text",
]
