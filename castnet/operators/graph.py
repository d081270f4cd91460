"""Co-occurrence counting and weighted graph construction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weights are held as exact decimals so that rank sums do not depend on the
# order in which a shuffle delivers them.


def expand_pairs(scenes: DataFrame, keep: Sequence[str] = (), names: str = "names") -> DataFrame:
    """Every ordered pair of different positions of each scene's name list.

    k names give k*(k-1) rows; a repeated name pairs with itself.  The work is
    per row (two explodes and a filter), with no shuffle.
    """
    first = scenes.select(*keep, F.col(names).alias("_names"),
                          F.posexplode(names).alias("_i", "src"))
    return first.select(*keep, "_i", "src", F.posexplode("_names").alias("_j", "dst")).where(
        F.col("_i") != F.col("_j")).select(*keep, "src", "dst")


def count_pairs(scenes: DataFrame, keep: Sequence[str] = (), names: str = "names") -> DataFrame:
    """Number of scenes holding each ordered pair, per ``keep`` group.

    Identical name lists are counted first, so a frequent cast is expanded
    once rather than once per scene; the final count is a partial + final
    aggregation on the pair.
    """
    lists = scenes.groupBy(*keep, names).agg(F.count(F.lit(1)).alias("_w"))
    pairs = expand_pairs(lists, keep=[*keep, "_w"], names=names)
    return pairs.groupBy(*keep, "src", "dst").agg(F.sum("_w").cast("long").alias("cnt"))


#: Pairs that the sketch of heavy pairs follows; its counts are off by 0.006% of all pairs at most.
TRACKED_PAIRS = 1 << 16


def heavy_pairs(scenes: DataFrame, share: float, names: str = "names") -> DataFrame:
    """(src, dst, cnt) for the pairs that hold at least ``share`` (0.0005 or more) of all pair counts.

    Every task keeps a sketch of its most frequent pairs, and the merged sketch names the
    candidates.  Only these, some thousands at most, are then counted exactly, so rare pairs
    are never shuffled.
    """
    if share < 0.0005:
        raise ValueError("share must be at least 0.0005, well above the error of the sketch")
    pairs = expand_pairs(scenes, names=names).withColumn("_pair", F.xxhash64("src", "dst"))
    found = pairs.agg(F.count(F.lit(1)).alias("_all"),
                      F.expr(f"approx_top_k(_pair, {int(2 / share)}, {TRACKED_PAIRS})").alias("_top")).checkpoint(eager=True)
    candidates = found.select("_all", F.explode("_top.item").alias("_pair"))
    counted = pairs.join(F.broadcast(candidates), "_pair").groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("cnt"), F.first("_all").alias("_all"))
    return counted.where(F.col("cnt") >= F.col("_all") * F.lit(share)).select("src", "dst", "cnt")


def pair_association(scenes: DataFrame, names: str = "names") -> DataFrame:
    """Per unordered pair of names that share a scene, the lift of meeting over chance.

    lift = cnt * N / (scenes_a * scenes_b) over N scenes, each with a list of distinct names:
    1 if the two meet as often as independent names would, more if they seek each other out.
    """
    total = scenes.agg(F.count(F.lit(1))).scalar()
    single = scenes.select(F.explode(names).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("scenes"))
    return (
        count_pairs(scenes, names=names).where(F.col("src") < F.col("dst"))
        .select(F.col("src").alias("name_a"), F.col("dst").alias("name_b"), "cnt")
        .join(single.select(F.col("name").alias("name_a"), F.col("scenes").alias("scenes_a")), "name_a")
        .join(single.select(F.col("name").alias("name_b"), F.col("scenes").alias("scenes_b")), "name_b")
        .select("name_a", "name_b", "cnt", "scenes_a", "scenes_b",
                (F.col("cnt").cast("double") * total / (F.col("scenes_a").cast("double") * F.col("scenes_b")))
                .alias("lift"))
    )


def out_strength(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per source node: total outgoing count (strength) and distinct targets (degree)."""
    return edges.groupBy(*group, "src").agg(
        F.sum("cnt").cast("long").alias("strength"),
        F.countDistinct("dst").alias("degree"),
    ).withColumnRenamed("src", "node")


def normalize_edges(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Adds ``weight`` = cnt / strength(src).

    The strength is aggregated per source and joined back, so a hub's edges
    are never gathered into one window partition.
    """
    strength = edges.groupBy(*group, "src").agg(F.sum("cnt").alias("_strength"))
    return edges.join(strength, [*group, "src"]).withColumn(
        "weight", (F.col("cnt") / F.col("_strength")).cast("double")).drop("_strength")


def with_strength(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Adds ``strength``, the total count leaving each edge's source, so that a
    weight cnt / strength can be applied exactly (see ranking)."""
    strength = edges.groupBy(*group, "src").agg(F.sum("cnt").cast("long").alias("strength"))
    return edges.join(strength, [*group, "src"])


def build_adjacency(weighted: DataFrame, group: Sequence[str] = (), rank: float = 1.0) -> DataFrame:
    """One row per source: starting rank and (dst, weight) list sorted by dst."""
    return weighted.groupBy(*group, "src").agg(
        F.array_sort(F.collect_list(F.struct(F.col("dst"), F.col("weight").cast("double").alias("weight"))))
        .alias("neighbors")
    ).select(*group, F.col("src").alias("node"), F.lit(rank).cast("double").alias("rank"), "neighbors")


def undirected_simple(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """The undirected simple graph: one row (a, b) with a < b per joined pair."""
    return edges.where(F.col("src") != F.col("dst")).select(
        *group, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def graph_nodes(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Every node that is a source or target of an edge."""
    return edges.select(*group, F.col("src").alias("node")).unionByName(
        edges.select(*group, F.col("dst").alias("node"))).distinct()


def symmetry_violations(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Edges (src != dst) whose reverse is missing or carries a different count."""
    rev = edges.select(*group, F.col("src").alias("dst"), F.col("dst").alias("src"),
                       F.col("cnt").alias("reverse_cnt"))
    return edges.where(F.col("src") != F.col("dst")).join(rev, [*group, "src", "dst"], "left").where(
        F.col("reverse_cnt").isNull() | (F.col("reverse_cnt") != F.col("cnt"))
    ).select(*group, "src", "dst", "cnt", "reverse_cnt")


def degree_distribution(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per degree: number of source nodes with it and their total strength."""
    return out_strength(edges, group).groupBy(*group, "degree").agg(
        F.count(F.lit(1)).alias("nodes"), F.sum("strength").cast("long").alias("cnt_total"))


__all__ = ["expand_pairs", "count_pairs", "out_strength", "normalize_edges", "with_strength",
           "build_adjacency", "undirected_simple", "graph_nodes", "symmetry_violations",
           "degree_distribution"]
