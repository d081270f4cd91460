"""Set-similarity join by Jaccard threshold with prefix filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.operators.ordering import dense_positions


def jaccard_join(memberships: DataFrame, set_col: str, item_col: str, threshold: float) -> DataFrame:
    """Pairs of sets (left < right) with |A & B| / |A | B| >= threshold.

    Items are ordered globally from rare to frequent.  A set of size s keeps
    its first s - ceil(threshold * s) + 1 items as its prefix; two sets that
    meet the threshold share at least one prefix item, so candidates come
    only from prefix items, mostly rare ones.  Candidates are also filtered by
    size (threshold * |A| <= |B| <= |A| / threshold) before the exact check.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    m = memberships.select(F.col(set_col).alias("s"), F.col(item_col).alias("i")).distinct()
    # Numbered from rare to frequent, so that a sorted set begins with its prefix and sets travel as numbers.
    freq = m.groupBy("i").agg(F.count(F.lit(1)).alias("_f"))
    numbers = dense_positions(freq, [], [F.col("_f"), F.col("i")], "_k").select("i", F.col("_k").cast("int"))
    sizes = m.join(numbers, "i", "left").groupBy("s").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("_k")).alias("_items")).checkpoint(eager=True)
    prefix_len = F.col("_n") - F.ceil(F.col("_n") * F.lit(threshold) - F.lit(1e-9)) + 1
    prefix = sizes.select("s", F.explode(F.slice("_items", F.lit(1), prefix_len.cast("int"))).alias("i"), "_n")
    a, b = prefix.alias("a"), prefix.alias("b")
    eps = 1e-12
    cands = a.join(
        b,
        (F.col("a.i") == F.col("b.i")) & (F.col("a.s") < F.col("b.s"))
        & (F.col("b._n") >= F.col("a._n") * F.lit(threshold) - eps)
        & (F.col("a._n") >= F.col("b._n") * F.lit(threshold) - eps),
    ).select(F.col("a.s").alias("left"), F.col("b.s").alias("right")).distinct()
    sl = sizes.select(F.col("s").alias("left"), F.col("_n").alias("_nl"), F.col("_items").alias("_il"))
    sr = sizes.select(F.col("s").alias("right"), F.col("_n").alias("_nr"), F.col("_items").alias("_ir"))
    scored = cands.join(sl, "left").join(sr, "right").select(
        "left", "right", F.size(F.array_intersect("_il", "_ir")).cast("long").alias("shared"),
        "_nl", "_nr")
    scored = scored.withColumn("union_size", (F.col("_nl") + F.col("_nr") - F.col("shared")).cast("long"))
    return scored.withColumn("jaccard", F.col("shared") / F.col("union_size")).where(
        F.col("shared") >= F.col("union_size") * F.lit(threshold) - F.lit(eps)
    ).select("left", "right", "shared", "union_size", "jaccard")


__all__ = ["jaccard_join"]
