"""Raw article exports: tab-separated text with a header, one article per line.

An export file has the header ``idx media url title content datetime`` and then
one record per physical line, fields by position. A field that holds a tab or
starts with ``"`` is quoted, inner quotes doubled. Files are gzip-compressed.

Lines are parsed one at a time, never across line breaks, and every field is
validated whatever columns a later query reads. ``spark.read.csv`` with
``DROPMALFORMED`` does not give that: it only validates the columns a query
needs, so ``count()`` and ``select('idx')`` would see different rows. Here one
pattern cuts the line into fields, and the integer and timestamp rules are
separate column expressions on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kfoodtext.functions.keys import article_uid, base_name, file_stem
from kfoodtext.functions.text import has_visible_char, parse_utc_timestamp

FEED_COLUMNS = ("idx", "media", "url", "title", "content", "datetime")
ARTICLE_COLUMNS = FEED_COLUMNS + ("uid",)

# A quoted field runs to its closing quote and may hold tabs. Text after the
# closing quote belongs to the field too, which then keeps its quotes.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f"\\t({_QUOTED}[^\\t]*+|[^\\t]*+)"

# Line states: the header (line 1), blank lines, kept records and rejects.
HEADER, BLANK, KEPT, REJECTED = "header", "blank", "kept", "rejected"

INT_TEXT = "^[+-]?[0-9]+\\z"
TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files (gzip or plain) as ``(file_name, line_no, value)`` rows.

    Lines are read one by one, whatever the size of a file. Rows of a block of
    a file follow each other within a task, so a line's number is its distance
    from the block's first line plus the lines of earlier blocks. A gzip file is
    one block. A final line break does not start an extra line, and a byte-order
    mark is not part of the first one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.regexp_replace("value", "\\r\\z", "").alias("value"),
    )
    blocks = lines.groupBy("file", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return lines.join(blocks, ["file", "block"]).select(
        F.url_decode(F.replace(base_name(F.col("file")), F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"), "value",
    )


def split_fields(line: Column) -> Column:
    """The fields of a tab-separated line, unquoted; empty ones are null."""
    fields = F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD), 1)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.nullif(F.when(f.rlike(f"^{_QUOTED}\\z"), inner(f)).otherwise(f), F.lit("")))


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and decide its fate.

    Input: ``file_name, line_no, value``. Output adds ``status`` (header,
    blank, kept or rejected), ``reason`` for rejects (``fields``, ``idx`` or
    ``datetime``, the first rule broken) and the typed article columns, which
    are filled for kept lines only.
    """
    # As the output of explode, the fields are computed once, below any filter on what follows from them.
    parsed = lines.select("*", F.explode(F.array(split_fields(F.col("value")))).alias("_fields"))
    raw = {c: F.get("_fields", F.lit(i)) for i, c in enumerate(FEED_COLUMNS)}
    idx_text = raw["idx"]
    dt_text = raw["datetime"]
    parsed_ts = parse_utc_timestamp(dt_text)
    idx_value = F.when(idx_text.rlike(INT_TEXT), idx_text.try_cast("int"))
    fields_ok = F.size("_fields") == len(FEED_COLUMNS)
    idx_ok = idx_text.isNull() | idx_value.isNotNull()
    dt_ok = dt_text.isNull() | (dt_text.rlike(TIMESTAMP_TEXT) & parsed_ts.isNotNull())
    status = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(~has_visible_char(F.col("value")), F.lit(BLANK))
        .when(fields_ok & idx_ok & dt_ok, F.lit(KEPT))
        .otherwise(F.lit(REJECTED))
    )
    reason = (
        F.when(status != F.lit(REJECTED), F.lit(None).cast("string"))
        .when(~fields_ok, F.lit("fields"))
        .when(~idx_ok, F.lit("idx"))
        .otherwise(F.lit("datetime"))
    )
    staged = parsed.select(
        "file_name",
        "line_no",
        "value",
        status.alias("status"),
        reason.alias("reason"),
        idx_value.alias("idx"),
        raw["media"].alias("media"),
        raw["url"].alias("url"),
        raw["title"].alias("title"),
        raw["content"].alias("content"),
        parsed_ts.alias("datetime"),
    )
    kept = F.col("status") == F.lit(KEPT)
    return staged.select(
        "file_name",
        "line_no",
        "value",
        "status",
        "reason",
        *[F.when(kept, F.col(c)).alias(c) for c in FEED_COLUMNS],
    ).withColumn("uid", F.when(kept, article_uid(F.col("media"), F.col("idx"))))


def kept_articles(classified: DataFrame, provenance: bool = False) -> DataFrame:
    """The typed article rows of kept lines; optionally with ``source`` and ``line_no``."""
    cols = [F.col(c) for c in ARTICLE_COLUMNS]
    if provenance:
        cols += [file_stem(F.col("file_name")).alias("source"), F.col("line_no")]
    return classified.where(F.col("status") == F.lit(KEPT)).select(*cols)


def ingest_feed_lines(lines: DataFrame, provenance: bool = False) -> DataFrame:
    """Lines -> typed article rows with ``uid``; malformed lines silently dropped."""
    return kept_articles(classify_feed_lines(lines), provenance=provenance)
