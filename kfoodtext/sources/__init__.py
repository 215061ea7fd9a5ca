"""Readers of the raw exports, the tag table and the lexicon, and the writers."""

from kfoodtext.sources.feed import (
    ARTICLE_COLUMNS,
    FEED_COLUMNS,
    classify_feed_lines,
    ingest_feed_lines,
    kept_articles,
    read_feed_files,
)
from kfoodtext.sources.lexicon import lexicon_entries, read_lexicon_tsv
from kfoodtext.sources.sinks import write_parquet_append, write_parquet_replace, write_text_lines
from kfoodtext.sources.tables import read_table, table_path
from kfoodtext.sources.tagged import (
    distinct_tag_lists,
    normalize_tag_table,
    read_tag_table,
    tag_elements,
)

__all__ = [
    "ARTICLE_COLUMNS",
    "FEED_COLUMNS",
    "classify_feed_lines",
    "distinct_tag_lists",
    "ingest_feed_lines",
    "kept_articles",
    "lexicon_entries",
    "normalize_tag_table",
    "read_feed_files",
    "read_lexicon_tsv",
    "read_table",
    "read_tag_table",
    "tag_elements",
    "table_path",
    "write_parquet_append",
    "write_parquet_replace",
    "write_text_lines",
]
