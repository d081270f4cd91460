"""The name dictionary, built from hand-kept name list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castnet.functions.text import split_words
from castnet.sources.corpus import read_text_files


def read_name_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan name list files into (list_name, line_no, line), line_no counting from 0 in each file.

    A line ends with a line feed, or a carriage return and a line feed.  Everything else
    stays, a byte-order mark included.
    """
    return read_text_files(spark, path).select(
        F.col("file_name").alias("list_name"), "line_no", F.regexp_replace("line", "\r\\z", "").alias("line"))


def name_pieces(name_lists: DataFrame) -> DataFrame:
    """Every white-space separated piece of every list line: (list_name, name)."""
    return name_lists.select(
        "list_name", F.explode(split_words(F.col("line"))).alias("name"))


def load_dictionary(name_lists: DataFrame) -> DataFrame:
    """One row per distinct name with the smallest list that holds it.

    Names are the non-empty pieces of every line split on white space
    (including the ideographic space, excluding no-break spaces).  Nothing is
    folded: a byte-order mark or a full-width letter stays part of its name.
    """
    return name_pieces(name_lists).groupBy("name").agg(F.min("list_name").alias("first_list"))
