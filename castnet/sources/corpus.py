"""The corpus: ordered lines of text files, keyed by book, file and position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castnet.functions.text import book_of, clean_line
from castnet.operators.ordering import dense_positions


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of text files into (file_name, line_no, line), blank lines kept.

    Line numbers follow each file's byte order: rows are ordered by the split
    offset and by their order inside the split, then numbered per file with the
    distributed numbering, so one huge file is not read by a single task.  Spark's
    reader drops a byte-order mark; where a file is longer than its lines, it is put back.
    """
    raw = (
        spark.read.option("lineSep", "\n").text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("_metadata.file_size").alias("_size"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        )
    )
    # Spark percent-encodes file names in metadata; '+' must survive decoding.
    name = F.url_decode(F.regexp_replace(F.element_at(F.split("_path", "/"), -1), "\\+", "%2B"))
    numbered = dense_positions(raw, ["_path"], [F.col("_block"), F.col("_seq")], "line_no")
    # Every line ends with one byte, which may be missing after the last.
    marked = numbered.groupBy("_path").agg((F.max("_size") - F.sum(F.octet_length("line") + 1) >= 2).alias("_marked"))
    line = F.when(F.col("_marked") & (F.col("line_no") == 0), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    return numbered.join(marked, "_path").select(name.alias("file_name"), "line_no", line.alias("line"))


def corpus_lines(novel_lines: DataFrame) -> DataFrame:
    """Distinct lines of the corpus, keyed and ordered within their book.

    Rows repeated in (file_name, line_no) are re-deliveries and count once.
    One trailing carriage return is removed and null text becomes ''.
    ``book_pos`` numbers each book's lines 0.. by file name (byte order), then
    line number.  The books of split volumes and '.bak' copies are sequences
    of their files.
    """
    lines = (
        novel_lines.select(
            book_of(F.col("file_name")).alias("book"),
            "file_name", "line_no",
            clean_line(F.col("line")).alias("line"),
            "arrived_at",
        )
    )
    return dense_positions(lines, ["book"], [F.col("file_name"), F.col("line_no")], "book_pos",
                           unique=["file_name", "line_no"])


def read_corpus(novel_lines: DataFrame) -> DataFrame:
    """Ordered corpus lines: book, file_name, line_no, book_pos, line."""
    return corpus_lines(novel_lines).select("book", "file_name", "line_no", "book_pos", "line")


def assign_book(novel_lines: DataFrame) -> DataFrame:
    """Every distinct file name with its book, the book's file count and the file's
    1-based rank inside the book (byte order of names)."""
    files = novel_lines.select("file_name").distinct().withColumn("book", book_of(F.col("file_name")))
    w = Window.partitionBy("book")
    return files.select(
        "file_name", "book",
        F.count(F.lit(1)).over(w).alias("files_in_book"),
        F.row_number().over(w.orderBy("file_name")).alias("file_rank"),
    )
