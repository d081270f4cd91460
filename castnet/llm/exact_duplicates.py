"""Exact duplicates, found with two Bloom filter passes so that unique texts are never shuffled.

Each pass hashes every row that is still suspect to one position of a bit array and
keeps the positions that were hit more than once.  A row whose position was hit once
is certainly unique and passes straight through.  The second pass uses other hash bits
and sees only the survivors of the first, which leaves few unique rows among them.
Only the survivors are grouped by their text.

Texts are equal when they are identical after lower-casing A-Z; a null text is empty.
Of equal texts the row with the largest id stays, a null id only if there is no other.
Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castnet.llm.common import ascii_lower, join_small, stored

#: Bits per row of a filter, and the most bits of one.  A filter of 2^31 bits is broadcast as
#: 256 MB.  With more rows than it has room for, it lets more unique rows into the grouping;
#: the result stays exact.
BITS_PER_ROW = 8
MOST_BITS = 1 << 31


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, in lower-case hex."""
    return F.sha2(ascii_lower(text), 256)


def _suspects(rows: DataFrame, digest: str, seed: int, n_rows: int) -> DataFrame:
    """Adds ``_again``: whether the row's position in a fresh bit array was hit more than once."""
    bits = min(MOST_BITS, 1 << max(16, (n_rows * BITS_PER_ROW).bit_length()))
    position = F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits)) + 1
    hit_again = rows.select(position.alias("_p")).groupBy("_p").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    bitmap = stored(
        hit_again.groupBy(F.bitmap_bucket_number("_p").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_p")).alias("_bits")))
    marked = rows.withColumn("_p", position).withColumn("_bucket", F.bitmap_bucket_number("_p"))
    marked = marked.join(F.broadcast(bitmap), "_bucket", "left")
    at = F.bitmap_bit_position("_p")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    again = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return marked.withColumn("_again", again).drop("_p", "_bucket", "_bits")


def split_repeats(rows: DataFrame, digest: str) -> tuple[DataFrame, DataFrame]:
    """(certainly unique rows, rows that may repeat) by the column ``digest``."""
    n_rows = rows.count()
    first = _suspects(rows, digest, 1, n_rows)
    unique, suspect = first.where("not _again").drop("_again"), first.where("_again").drop("_again")
    second = _suspects(suspect, digest, 2, n_rows)
    return (unique.unionByName(second.where("not _again").drop("_again")),
            second.where("_again").drop("_again"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``keep_id`` (the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.

    Other columns of ``docs`` are not read.  A row delivered twice counts twice in
    ``group_size``, and both copies say ``kept`` if their id is the one that stays.
    """
    rows = stored(docs.select(F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_sha")))
    unique, suspect = split_repeats(rows, "_sha")
    groups = stored(suspect.groupBy("_sha").agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size")))
    marked = unique.select("_id", "_sha", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size")).unionByName(
        join_small(suspect, groups, ["_sha"], "left").select("_id", "_sha", "_keep", "_size"))
    return marked.select(
        F.col("_id").alias(id_col), F.col("_keep").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), F.col("_sha").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, all columns as they were.

    Unique rows stay where they are.  Rows that may repeat are reduced to one per text
    inside every task before the shuffle, so a text with very many copies moves once per task.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("_row"), F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_sha"))
    unique, suspect = split_repeats(rows, "_sha")
    best = suspect.groupBy("_sha").agg(
        F.max_by("_row", F.struct(F.col("_id").isNotNull(), F.col("_id"))).alias("_row"))
    return unique.select("_row.*").unionAll(best.select("_row.*"))
