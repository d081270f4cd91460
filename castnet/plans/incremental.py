"""Corpus pair counts maintained by merging daily arrivals.

Lines arrive in batches by the UTC date of ``arrived_at``.  Each merge folds
the pending dates into a ``BookStore``: every book with a new line gets its
scenes and per-book pair counts recomputed from all of its lines so far,
replacing its earlier rows; other books are untouched.  The last merged date
is recorded after each merge, so a rerun skips what is already merged and a
stopped run resumes after the last completed merge.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castnet.operators.rounds import path_exists
from castnet.session import checkpoint_dir, new_output_dir, table_path
from castnet.sources.dictionary import load_dictionary
from castnet.streaming.books import BookStore


def _merged_through(spark: SparkSession, state_dir: str):
    if not path_exists(spark, f"{state_dir}/merged"):
        return None
    return spark.read.schema("date date").parquet(f"{state_dir}/merged").agg(F.max("date")).first()[0]


def merge_daily(spark: SparkSession, novel_lines: DataFrame, dictionary: DataFrame, state_dir: str,
                dates_per_merge: int = 1) -> BookStore:
    """Merge every date after the last merged one, ``dates_per_merge`` dates at a time.

    Merging several pending dates at once gives the same tables as merging
    them one by one, because a touched book is always recomputed from all of
    its lines so far; the knob only trades the number of merges for their size.
    """
    if dates_per_merge < 1:
        raise ValueError("dates_per_merge must be at least 1")
    store = BookStore(spark, f"{state_dir}/books", dictionary)
    day = F.to_date(F.col("arrived_at"))
    last = _merged_through(spark, state_dir)
    pending = novel_lines.select(day.alias("date")).distinct()
    if last is not None:
        pending = pending.where(F.col("date") > F.lit(last))
    # One row per calendar day: a bounded list, even for a corpus of any size.
    dates = [r["date"] for r in pending.orderBy("date").collect()]
    for i in range(0, len(dates), dates_per_merge):
        chunk = dates[i:i + dates_per_merge]
        # Bounds on the stored column itself, so that the scan skips row groups of other days.
        arrived = F.col("arrived_at")
        end = chunk[-1] + timedelta(days=1)
        store.merge(novel_lines.where((arrived >= F.lit(str(chunk[0])).cast("timestamp_ntz"))
                                      & (arrived < F.lit(str(end)).cast("timestamp_ntz"))))
        spark.createDataFrame([(chunk[-1],)], "date date").write.mode("append").parquet(f"{state_dir}/merged")
    return store


def incremental_pair_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            merges: int = 4) -> DataFrame:
    """Replay the corpus's arrival days as a backlog of ``merges`` merges and
    return the maintained corpus pair counts (src, dst, cnt)."""
    checkpoint_dir(spark)
    state_dir = state_dir or new_output_dir(spark, "incremental-pairs")
    novel_lines = spark.read.parquet(table_path(tables_dir, "novel_lines"))
    dictionary = load_dictionary(spark.read.parquet(table_path(tables_dir, "name_lists"))).checkpoint(eager=True)
    n_days = novel_lines.select(F.to_date("arrived_at")).distinct().count()
    per_merge = max(1, -(-n_days // max(1, merges)))
    return merge_daily(spark, novel_lines, dictionary, state_dir, per_merge).pairs()
