"""The text operators applied to whole tables, with their production parameters.

Every function takes a session and a folder of Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castnet.llm import (alignment, bpe, exact_duplicates, language, mixing, near_duplicates, packing, pseudonyms, quality,
                         repeats, warc)
from castnet.llm.common import for_python
from castnet.operators.ordering import dense_positions
from castnet.session import table_path

#: Session setting that holds the key of the pseudonyms; whoever has it can link them to the values.
KEY_SETTING = "spark.castnet.pseudonym.key"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, "castnet")


def trusted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ids of the documents that are labelled as good and not toxic."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=False)


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return docs.select("doc_id", pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark)).alias("text"))


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of which, by their normalised text."""
    return exact_duplicates.mark_duplicates(spark.read.parquet(table_path(tables, "documents")))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_groups(spark.read.parquet(table_path(tables, "documents")))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = for_python(docs).select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("decoded"))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to web archives and lists the records that are read back from them."""
    archives = warc.write_archives(spark.read.parquet(table_path(tables, "pages")))
    return warc.read_archives(archives).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri", "problem")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether it is accepted."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text", "lang")
    return quality.score_documents(docs, trusted_documents(spark, tables)).select("doc_id", "lang", "_quality.*")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """How often each of ``docs`` falls into repetition, its longest run, and digests of all runs and the text without them."""
    found = for_python(docs).select("doc_id", repeats.repeated_runs(F.col("text")).alias("found"))
    longest = F.array_min(F.transform("found.runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("found.runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "longest.start", (-F.col("longest.shorter")).alias("length"), "longest.period",
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies lie in every document, and how well the corpus supports each document's links."""
    docs = for_python(spark.read.parquet(table_path(tables, "documents")))
    found = alignment.align(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = docs.select("doc_id", found.alias("found")).select("doc_id", "found.*").withColumn("groups_sha256", digest)
    return alignment.add_link_support(aligned.drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources, in order, weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = docs.select("doc_id", "source", words.cast("long").alias("size"))
    order = dense_positions(docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()], "place")
    mixed = mixing.mix_sources(sized, order.select("source", (F.col("place") % 3 + 1).alias("weight")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
