"""Order-aware building blocks that stay parallel inside very large groups.

A window without a bounded partition runs in a single task, so a group that
holds a third of all rows (one huge book, one huge graph) would serialise the
job.  These operators cut every ordered group into blocks of consecutive
positions, work inside blocks, and combine small per-block summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def dense_positions(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    out: str, start: int = 0, unique: Sequence[str] = ()) -> DataFrame:
    """Number the rows of every group 0.. (or 1..) along ``order`` without gaps.

    The rows are range-partitioned on (group, order), so one large group is
    spread over many tasks.  The sorted, tagged rows are checkpointed so that
    partition ids stay fixed; a small table of per-(group, partition) counts
    gives each partition's offset.  ``order`` must make rows unique within a
    group for the numbering to be deterministic.

    ``unique`` names the columns of ``order`` when rows may repeat in them: one row of each
    is kept.  Repeated rows lie in the same range, so this needs no shuffle of its own.
    """
    keys = _cols(group) + list(order)
    ranged = df.repartitionByRange(*keys)
    if unique:
        ranged = ranged.dropDuplicates([*group, *unique])
    tagged = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy(*group, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *group, "_pid", "_m0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (
        tagged.join(offsets, [*group, "_pid"])
        .withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(start)).cast("long"))
        .drop("_pid", "_mid", "_m0", "_off")
    )


def carry_fill(df: DataFrame, group: Sequence[str], pos: str, value: Column, out: str,
               forward: bool = True, inclusive: bool = False,
               block: int = DEFAULT_BLOCK) -> DataFrame:
    """For every row, the nearest non-null ``value`` before it (forward) or after it
    (backward) within its group along the integer column ``pos``.

    Works inside blocks of ``block`` positions and carries each block's last
    (or first) value across blocks through a per-block summary, so no task
    sees more than one block of a group.
    """
    d = df.withColumn("_blk", F.expr(f"`{pos}` div {block}")).withColumn("_val", value)
    # Backward fills read in descending order: a frame up to the end of its partition would be
    # scanned anew for every row.
    along = F.asc if forward else F.desc
    w = Window.partitionBy(*group, "_blk").orderBy(along(pos)).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = F.last("_val", ignorenulls=True).over(w)
    pick = (F.max_by if forward else F.min_by)("_val", F.when(F.col("_val").isNotNull(), F.col(pos)))
    summary = d.groupBy(*group, "_blk").agg(pick.alias("_bv"))
    wb = Window.partitionBy(*group).orderBy(along("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last("_bv", ignorenulls=True).over(wb)
    summary = summary.select(*group, "_blk", carried.alias("_carry"))
    return (
        d.withColumn("_local", local)
        .join(summary, [*group, "_blk"], "left")
        .withColumn(out, F.coalesce("_local", "_carry"))
        .drop("_blk", "_val", "_local", "_carry")
    )
