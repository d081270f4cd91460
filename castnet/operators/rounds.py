"""Stored rounds of iterative operators, and outputs that a stopped job can continue from."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; storage that cannot be asked is an error, not an absence."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def output_folder(spark: SparkSession, path: str) -> tuple[str, bool]:
    """(folder, finished) for an output that belongs at ``path``.

    A run that was stopped may have left part of it.  Nothing is deleted: a finished output
    is used again, and beside an unfinished one the next unused name is taken.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for attempt in count(1):
        folder = path if attempt == 1 else f"{path}-{attempt}"
        if not files.exists(hadoop(folder)):
            return folder, False
        if files.exists(hadoop(f"{folder}/_SUCCESS")):
            return folder, True
    raise AssertionError("unreachable")


def write_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` read back from its finished table at ``path``, which is written unless an earlier run did."""
    folder, finished = output_folder(df.sparkSession, path)
    if not finished:
        df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def made_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Like ``write_once``, but ``make`` is called only if the table has to be written."""
    folder, finished = output_folder(spark, path)
    return spark.read.parquet(folder) if finished else write_once(make(), path)


class RoundStore:
    """Cuts the lineage of rounds: with reliable checkpoints, or with tables in ``folder`` from
    which a stopped run goes on after its last completed round."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark, self.folder = spark, folder

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return df.checkpoint(eager=True) if self.folder is None else write_once(df, f"{self.folder}/{name}")

    def kept(self, name: str) -> DataFrame:
        return self.spark.read.parquet(output_folder(self.spark, f"{self.folder}/{name}")[0])

    def kept_rounds(self, name: str, rounds: Iterable[int]) -> DataFrame:
        """The tables ``name``-00001 and so on of the given rounds as one, with their ``round``."""
        paths = [output_folder(self.spark, f"{self.folder}/{name}-{r:05d}")[0] for r in rounds]
        number = F.regexp_extract("_metadata.file_path", f"/{name}-([0-9]{{5}})[^/]*/[^/]*\\z", 1)
        return self.spark.read.parquet(*paths).withColumn("round", number.cast("int"))

    def mark(self, done: int, stopped: list[int] | None = None) -> None:
        """Notes that all rounds up to ``done`` are complete, and in which of them graphs stopped."""
        if self.folder is not None:
            row = self.spark.createDataFrame([(done, stopped or [])], "round int, stopped array<int>")
            row.coalesce(1).write.mode("append").parquet(f"{self.folder}/progress")

    def progress(self) -> tuple[int | None, list[int]]:
        """The last completed round (None at the start), and the rounds in which graphs stopped."""
        if self.folder is None or not output_folder(self.spark, f"{self.folder}/progress")[1]:
            return None, []
        rows = self.spark.read.parquet(f"{self.folder}/progress").collect()
        return max(r["round"] for r in rows), sorted({k for r in rows for k in r["stopped"]})
