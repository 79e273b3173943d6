"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written as a
table before the next one reads it, so a lost machine costs one stage at most.

Documents without labels pass like others.  Null and empty texts go in the
first stage, repeated rows leave one row, and an empty table gives no sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelskill.llm import exact_dedup, language, mixing, packing, simhash
from panelskill.sources.tables import read_table
from panelskill.storage import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and name the language of those that lack a label."""
    return language.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the stored documents; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
