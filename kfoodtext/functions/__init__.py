"""Column -> Column building blocks."""

from kfoodtext.functions.keys import (
    article_uid,
    base_name,
    file_stem,
    hashed_sample_predicate,
)
from kfoodtext.functions.tagging import (
    DEFAULT_PARTICLES,
    TAG_LIST,
    as_token_tag_list,
    keep_tags_matching,
    rule_tag,
    rule_tags_from_tokens,
    rule_tokens,
    tagged_text,
)
from kfoodtext.functions.text import (
    code_point_length,
    has_visible_char,
    is_blank,
    normalize_term,
    parse_utc_timestamp,
    split_lines,
    split_on_spaces,
    strip_unicode_space,
    utc_day,
    utc_hour_start,
    utc_month,
)

__all__ = [
    "DEFAULT_PARTICLES",
    "TAG_LIST",
    "article_uid",
    "as_token_tag_list",
    "base_name",
    "code_point_length",
    "file_stem",
    "has_visible_char",
    "hashed_sample_predicate",
    "is_blank",
    "keep_tags_matching",
    "normalize_term",
    "parse_utc_timestamp",
    "rule_tag",
    "rule_tags_from_tokens",
    "rule_tokens",
    "split_lines",
    "split_on_spaces",
    "strip_unicode_space",
    "tagged_text",
    "utc_day",
    "utc_hour_start",
    "utc_month",
]
