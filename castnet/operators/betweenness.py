"""Betweenness: how many shortest paths between other nodes lead through a node.

For a batch of source nodes, a breadth-first search counts the shortest paths to every node,
level by level, and then each node's share of the paths beyond it is added up backwards.  Both
directions are the same step: every node sends a number along its edges, and receives a sum.

Nodes are numbered and cut into blocks.  The state of a search is one row for each pair of a
source block and a node block, with a matrix of numbers in it; the edges are one row for each
pair of node blocks that has any.  A step is a join of the two and a sum of matrix products, so
a task holds a few blocks and never the graph, and nodes with very many edges are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.operators.ordering import dense_positions

#: Sources and nodes of a block; a row of the state has up to 18 bytes for each pair, 9 MB.
SOURCES, NODES = 256, 2048
#: Pairs of a source and a node that are searched at once, over all tasks.
PAIRS_AT_ONCE = 2_000_000_000

STATE = "source int, block int, level binary, paths binary, shares binary, message binary"
FIELDS = [f.split()[0] for f in STATE.split(", ")]


def _matrix(data: bytes | None, dtype: str, columns: int) -> np.ndarray | None:
    return None if data is None else np.frombuffer(data, dtype).reshape(-1, columns)


def _row(source: int, block: int, level: np.ndarray, paths: np.ndarray, shares: np.ndarray, message: np.ndarray) -> pa.RecordBatch:
    """A state row; a message of zeros only is null."""
    values = [source, block, level.tobytes(), paths.tobytes(), shares.tobytes(), message.tobytes() if message.any() else None]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [pa.int32()] * 2 + [pa.binary()] * 4)], FIELDS)


def _start(n_nodes: int, sources: int, nodes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every source has one path to itself, of level 0."""
        for batch in batches:
            for source, block in zip(*(c.to_pylist() for c in batch.columns)):
                shape = min(sources, n_nodes - source * sources), nodes
                own = np.arange(shape[0])[:, None] + source * sources == np.arange(nodes) + block * nodes
                yield _row(source, block, np.where(own, 0, -1).astype(np.int16), own.astype(float), np.zeros(shape), own.astype(float))
    return start


def _received(nodes: int, update: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``update`` to state rows with the sum of what arrives.

    Rows come sorted, a state row before the messages to it.  A message is a matrix and the
    edges on which it travels, as numbers from * nodes + to.
    """
    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, total = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["edges"] is None:
                    if state:
                        yield _row(*state[:2], *update(*state[2:], total))
                    state = row["source"], row["block"], *(_matrix(row[k], t, nodes) for k, t in (("level", "<i2"), ("paths", "<f8"), ("shares", "<f8")))
                    total = np.zeros(state[2].shape)
                else:
                    edges = np.zeros(nodes * nodes)
                    edges[np.frombuffer(row["edges"], "<i4")] = 1
                    total += _matrix(row["message"], "<f8", nodes) @ edges.reshape(nodes, nodes)
        if state:
            yield _row(*state[:2], *update(*state[2:], total))
    return receive


def _forwards(reached: int) -> Callable:
    def update(level, paths, shares, arrived):
        """Nodes that are reached for the first time have as many paths as their neighbours before them."""
        new = (level < 0) & (arrived > 0)
        return np.where(new, reached, level).astype(np.int16), np.where(new, arrived, paths), shares, np.where(new, arrived, 0.0)
    return update


def _backwards(reached: int) -> Callable:
    def update(level, paths, shares, arrived):
        """Nodes of this level take their part of the paths that go on, and send on what is theirs for each path."""
        here = level == reached
        shares = np.where(here, paths * arrived, shares)
        return level, paths, shares, np.divide(1 + shares, paths, out=np.zeros(paths.shape), where=here & (reached > 0))
    return update


def _step(state: DataFrame, edges: DataFrame, nodes: int, update: Callable) -> DataFrame:
    none = F.lit(None).cast("binary")
    sent = state.where("message is not null").select("source", F.col("block").alias("_from"), "message").join(edges, "_from").select(
        "source", F.col("_to").alias("block"), none.alias("level"), none.alias("paths"), none.alias("shares"), "message", "edges")
    rows = state.withColumn("message", none).withColumn("edges", none).unionByName(sent)
    return (rows.repartition("source", "block").sortWithinPartitions("source", "block", F.col("edges").isNotNull())
            .mapInArrow(_received(nodes, update), STATE).checkpoint(eager=True))


def betweenness(edges: DataFrame, sources: int = SOURCES, nodes: int = NODES, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """(node, betweenness) for every node of ``edges`` (src, dst), read as undirected ties of length 1.

    For each unordered pair of other nodes that a path connects, a node gets the share of their
    shortest paths that pass through it.  Self-pairs and repeated edges make no difference.
    The work grows with the number of nodes times the number of edges.
    """
    spark = edges.sparkSession
    ends = edges.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    numbers = dense_positions(ends.select(F.col("e.src").alias("node")).distinct(), [], [F.col("node")], "number").checkpoint(eager=True)
    n = numbers.count()
    ties = ends.select("e.*").where("src != dst").distinct()
    for end, name in (("src", "a"), ("dst", "b")):
        ties = ties.join(numbers.select(F.col("node").alias(end), F.col("number").alias(name)), end)

    @F.arrow_udf("binary")
    def packed(places: pa.Array) -> pa.Array:
        return pa.array([np.array(p, "<i4").tobytes() for p in places.to_pylist()], pa.binary())

    place = F.expr(f"cast((a % {nodes}) * {nodes} + b % {nodes} as int)")
    blocks = ties.groupBy(F.expr(f"cast(a div {nodes} as int)").alias("_from"), F.expr(f"cast(b div {nodes} as int)").alias("_to")).agg(
        F.collect_list(place).alias("places")).select("_from", "_to", packed("places").alias("edges")).checkpoint(eager=True)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, block, level, shares in zip(*(c.to_pylist() for c in batch.columns)):
                # A source is an end of its paths, not between.
                found = np.where(_matrix(level, "<i2", nodes) > 0, _matrix(shares, "<f8", nodes), 0.0).sum(0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(nodes) + block * nodes), pa.array(found)], ["number", "share"])

    found = []
    source_blocks, node_blocks = -(-n // sources), -(-n // nodes)
    together = max(1, pairs_at_once // max(1, sources * n))
    for first in range(0, source_blocks, together):
        count = min(together, source_blocks - first)
        pairs = spark.range(count * node_blocks).select(
            F.expr(f"cast(id div {node_blocks} + {first} as int)").alias("source"), F.expr(f"cast(id % {node_blocks} as int)").alias("block"))
        state = pairs.repartition("source", "block").mapInArrow(_start(n, sources, nodes), STATE).checkpoint(eager=True)
        level = 0
        while not state.where("message is not null").isEmpty():
            level += 1
            state = _step(state, blocks, nodes, _forwards(level))
        for back in range(level - 1, 0, -1):
            state = _step(state, blocks, nodes, _backwards(back))
        found.append(state.select("source", "block", "level", "shares").mapInArrow(sums, "number long, share double")
                     .groupBy("number").agg(F.sum("share").alias("share")).checkpoint(eager=True))
    total = numbers.select("node", "number", F.lit(0.0).alias("share"))
    for part in found:
        total = total.unionByName(part.select(F.lit(None).cast("string").alias("node"), "number", "share"))
    return total.groupBy("number").agg(F.max("node").alias("node"), (F.sum("share") / 2).alias("betweenness")).where(
        "node is not null").select("node", "betweenness")
