"""From raw documents to packed training sequences, one stored table per stage.

Each stage is (name, function of (spark, docs, folder of tables)) and works on all that the
stage before it kept.  All stages but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castnet.llm import exact_duplicates, near_duplicates, packing, pseudonyms, quality, queries
from castnet.session import new_output_dir, table_path


def accept_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    return quality.keep_accepted(docs, queries.trusted_documents(spark, tables))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with pseudonyms for personal data in their text."""
    return docs.withColumn("text", pseudonyms.pseudonymise(F.col("text"), queries.pseudonym_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens, and their places in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", accept_quality),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Runs all stages on the table ``documents``; each writes Parquet that the next one reads."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
