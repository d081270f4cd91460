"""Node embeddings of a weighted graph by fast random projection.

Every node gets a sparse random vector R(v) drawn from a hash of its name
(entries +sqrt(3), 0, -sqrt(3) with probabilities 1/6, 2/3, 1/6), so the
draw needs no driver-side state and is the same on every executor.  With P
the row-normalised adjacency (edge weight cnt / strength of the source),

    N_1 = normalise(P R),   N_k = normalise(P N_{k-1}),
    embedding = sum_k coefficients[k-1] * N_k,

where normalise scales each node's vector to unit length.  Names that share
many scenes, or share neighbours, get nearby vectors, so cosine similarity
of embeddings serves similarity search.

Vectors are held in long form (node, i, value): one propagation step is an
equi-join of the edges with the vectors of their targets and a partial +
final sum per (source, i), so a hub's work is spread over its edges and no
neighbour list is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.operators.graph import graph_nodes, normalize_edges

SQRT3 = 3.0 ** 0.5


def random_projection(nodes: DataFrame, dim: int, seed: int) -> DataFrame:
    """(node, i, value): the sparse random vector of every node."""
    cells = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(dim - 1))).alias("i"))
    u = F.pmod(F.xxhash64(F.col("node"), F.col("i"), F.lit(seed)), F.lit(6))
    value = F.when(u == 0, F.lit(SQRT3)).when(u == 1, F.lit(-SQRT3)).otherwise(F.lit(0.0))
    return cells.select("node", "i", value.alias("value")).where(F.col("value") != 0)


def _normalise(vectors: DataFrame) -> DataFrame:
    norms = vectors.groupBy("node").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_norm"))
    return vectors.join(norms, "node").where(F.col("_norm") > 0).select(
        "node", "i", (F.col("value") / F.col("_norm")).alias("value"))


def fastrp(edges: DataFrame, dim: int = 32, coefficients: Sequence[float] = (1.0, 1.0, 0.5),
           seed: int = 17) -> DataFrame:
    """(node, embedding array<double>) for every node of the (src, dst, cnt) edges."""
    if dim < 1 or not coefficients:
        raise ValueError("dim must be positive and coefficients non-empty")
    weighted = normalize_edges(edges.select("src", "dst", "cnt")).select("src", "dst", "weight").checkpoint(eager=True)
    nodes = graph_nodes(edges)
    current = random_projection(nodes, dim, seed)
    total = None
    for coefficient in coefficients:
        stepped = (
            weighted.join(current.withColumnRenamed("node", "dst"), "dst")
            .groupBy("src", "i").agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
            .withColumnRenamed("src", "node")
        )
        current = _normalise(stepped).checkpoint(eager=True)
        term = current.select("node", "i", (F.col("value") * F.lit(coefficient)).alias("value"))
        total = term if total is None else total.unionByName(term)
    summed = total.groupBy("node", "i").agg(F.sum("value").alias("value"))
    dense = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(dim - 1))).alias("i")).join(
        summed, ["node", "i"], "left")
    return dense.groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("i", F.coalesce("value", F.lit(0.0)).alias("value")))).alias("_v")
    ).select("node", F.transform("_v", lambda x: x["value"]).alias("embedding"))


__all__ = ["fastrp", "random_projection"]
