"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castnet.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Largest table, in rows, that ``join_small`` sends to every executor.  Its callers join
#: narrow rows of well under 100 bytes, so a broadcast stays below 100 MB.
BROADCAST_ROWS = 1_000_000


#: Session setting for how much text waits in one batch between the JVM and Python, and its value here.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def for_python(df: DataFrame) -> DataFrame:
    """``df``, whose long texts now cross to Python in small batches unless the session sets a size itself.

    Spark's own limit lets every task hold 64 MB several times over on both sides.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def release_memory() -> None:
    """Gives memory that this Python process has freed back to the system.

    Spark's Python workers live on between stages, and what large arrays leave behind would add
    to the memory of the next stage.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, without its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(left: DataFrame, right: DataFrame, on: Sequence[str], how: str,
               rows: int = BROADCAST_ROWS) -> DataFrame:
    """Joins ``left`` with a stored table of narrow rows, without moving ``left`` where possible.

    ``right`` is counted first: up to ``rows`` rows it is broadcast, beyond that both
    sides are shuffled.  The result is the same either way.
    """
    if right.limit(rows + 1).count() <= rows:
        right = F.broadcast(right)
    return left.join(right, list(on), how)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null counts as empty."""
    t = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(t) == F.char_length(t), F.lower(t)).otherwise(
        F.translate(t, UPPER, UPPER.lower()))


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` one after another, and the n + 1 offsets between them; null is empty."""
    if not pa.types.is_large_binary(texts.type):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def padded_buffer(texts: pa.Array, before: bytes, after: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """``utf8_buffer`` of the texts with ``before`` and ``after`` around each."""
    around = [pa.scalar(x, pa.large_binary()) for x in (before, after, b"")]
    texts = pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary())
    return utf8_buffer(pc.binary_join_element_wise(around[0], texts, around[1], around[2]))


def text_blocks(texts: pa.Array, size: int = 1_000_000):
    """Consecutive slices of ``texts`` of about ``size`` bytes, at least one text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop
