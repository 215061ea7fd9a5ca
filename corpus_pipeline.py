"""Turn raw documents into packed training sequences, one written stage after another.

Each stage takes what the stage before it kept. Toxic documents go first, so no
later stage spends work on them; then exact and near copies; then the sources
are mixed to their target weights, and the mix is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kfoodtext.llm import exact_dedup, mixing, packing, simhash_dedup, toxicity
from kfoodtext.llm.tokens import read_tokenizer
from kfoodtext.session import new_run_dir
from kfoodtext.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the ``labels`` of ``sf_dir``, does not reject."""
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(docs, read_table(spark, sf_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are linked by two bits or fewer."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for; a document taken twice is on two rows."""
    return mixing.mixed_rows(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every training sequence, with their token ids last."""
    pieces = packing.pack_documents(docs, read_tokenizer())
    return packing.piece_digests(pieces, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; each stage's rows are written and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
