"""Connected components of very large link tables by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.llm.common import join_small, stored


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): equal labels mean one component.

    In each round every node merges into the member of its neighbourhood (itself
    included) that comes first in a fresh random order.  Long chains thus shrink by a
    constant factor a round, and the work of all rounds together is a small multiple of
    the first.  A node with very many links only takes part in minima, which are
    pre-aggregated, and in joins of two shuffled sides, which Spark splits when skewed.
    """
    edges = stored(links.where("a != b").select("a", "b").distinct())
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        order = F.lit(len(merges))
        both = edges.unionAll(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", order).alias("h"), F.col("b").alias("v"))).alias("m"))
        own = F.struct(F.xxhash64("a", order).alias("h"), F.col("a").alias("v"))
        merge = stored(first.select(F.col("a").alias("node"), F.least("m", own)["v"].alias("label")))
        merges.append(merge)
        moved = (
            edges.join(merge.select(F.col("node").alias("a"), F.col("label").alias("la")), "a")
            .join(merge.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
            .where("la != lb"))
        edges = stored(moved.select(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b")).distinct())
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    labels = merges.pop()
    while merges:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("_last"))
        labels = stored(join_small(merges.pop(), later, ["label"], "left").select(
            "node", F.coalesce("_last", "label").alias("label")))
    return labels
