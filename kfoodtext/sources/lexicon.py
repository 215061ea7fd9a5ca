"""The lexicon: UTF-8 tab-separated files with a header naming ``category`` and
``word``, one entry per record; later entries win."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kfoodtext.functions.keys import base_name
from kfoodtext.functions.text import strip_unicode_space

LEXICON_COLUMNS = ("ordinal", "category", "word")


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read lexicon files as one table: ``ordinal, category, word``.

    ``ordinal`` counts the records from 1 through all files, in the order of
    their names. Each file's header says where its columns are. Fields may be
    quoted, inner quotes doubled, and then hold tabs and line breaks. Categories
    lose leading and trailing white space; words stay as they are.
    """
    raw = spark.read.csv(path, sep="\t", quote='"', escape='"', multiLine=True, emptyValue="", inferSchema=False)
    rows = raw.select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"),
        F.array(*[F.coalesce(F.col(c), F.lit("")) for c in raw.columns]).alias("fields"),
    )
    files = rows.groupBy("file").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"), F.min_by("fields", "row").alias("names"))
    earlier = Window.orderBy(base_name(F.col("file")), "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.withColumn("before", F.coalesce(F.sum(F.col("n") - 1).over(earlier), F.lit(0)))
    names = F.transform("names", lambda n: F.regexp_replace(n, "^\\x{FEFF}", ""))
    field = lambda name: F.element_at("fields", F.array_position(names, name).cast("int"))
    return rows.join(files, "file").where(F.col("row") > F.col("first")).select(
        (F.col("before") + F.col("row") - F.col("first")).cast("int").alias("ordinal"),
        strip_unicode_space(field("category")).alias("category"), field("word").alias("word"),
    )


def lexicon_entries(df: DataFrame) -> DataFrame:
    """Select the lexicon columns of a table already in ``(ordinal, category, word)`` form."""
    return df.select(*LEXICON_COLUMNS)
