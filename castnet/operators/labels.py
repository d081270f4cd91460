"""Community detection by synchronous weighted label propagation.

Every node starts with its own name as label.  In a voting round each node
with out-edges takes the label with the largest total count over its edges
whose target held that label in the previous round (a self-pair votes for
the node's own label); ties go to the smallest label.  A node without
out-edges keeps its label.  All nodes update at once, so labels may
oscillate and the number of rounds matters; there is no convergence test.

A round is one equi-join of the edges with the labels of their targets, a
partial + final aggregation of votes per (node, label) and an arg-max per
node; hot targets are handled by adaptive skew-join splitting and hot
sources by the partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.operators.graph import graph_nodes
from castnet.operators.rounds import RoundStore
from castnet.operators.ordering import dense_positions


def init_labels(edges: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Every node of every graph labelled with its own name."""
    return graph_nodes(edges, list(group)).withColumn("label", F.col("node"))


def label_edges(edges: DataFrame, labels: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Edges with the current label of their target as ``dst_label``."""
    group = list(group)
    return edges.join(labels.select(*group, F.col("node").alias("dst"), F.col("label").alias("dst_label")),
                      [*group, "dst"])


def label_votes(edges: DataFrame, labels: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Total count per (node, neighbour label) over the node's out-edges."""
    group = list(group)
    return label_edges(edges, labels, group).groupBy(*group, "src", "dst_label").agg(
        F.sum("cnt").cast("long").alias("votes")).select(
        *group, F.col("src").alias("node"), F.col("dst_label").alias("label"), "votes")


def label_step(edges: DataFrame, labels: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """One synchronous voting round."""
    group = list(group)
    best = label_votes(edges, labels, group).groupBy(*group, "node").agg(
        F.min(F.struct(F.negative("votes").alias("v"), F.col("label").alias("l")))["l"].alias("_new"))
    # Merged, since a broadcast would pass through the driver in every round.
    return labels.join(best.hint("merge"), [*group, "node"], "left").select(
        *group, "node", F.coalesce("_new", "label").alias("label"))


def label_propagation(edges: DataFrame, rounds: int, group: Sequence[str] = ("run_id",),
                      labels: DataFrame | None = None, state_dir: str | None = None) -> DataFrame:
    """``rounds`` voting rounds from own-name labels (or the given ``labels``).

    The edges are stored once and reused by every round; each round's labels
    are cut from the lineage by a reliable checkpoint, or written to
    ``state_dir``/round-N so a stopped job resumes after the last completed
    round.
    """
    group = list(group)
    spark = edges.sparkSession
    # Stored as they come: a stored copy does not keep a hash partitioning under
    # adaptive execution, and hashing on the target would put a hub's edges in one task.
    edges = edges.select(*group, "src", "dst", "cnt").checkpoint(eager=True)
    store = RoundStore(spark, state_dir)
    done = store.progress()[0]
    if done is not None:
        labels = store.kept(f"round-{done:05d}")
    else:
        labels = store.keep(init_labels(edges, group) if labels is None else labels, "round-00000")
    for r in range((done or 0) + 1, rounds + 1):
        labels = store.keep(label_step(edges, labels, group), f"round-{r:05d}")
        store.mark(r)
    return labels


def label_rounds(edges: DataFrame, rounds: int, state_dir: str, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """How good the communities of each graph are after every round from 0 to ``rounds``.

    ``communities`` counts the labels, ``changed`` the nodes with another label than in the
    round before.  ``modularity`` is the share of all counts on edges inside communities, less
    the share that edges drawn at random between the same nodes would have.

    The rounds are those that ``label_propagation`` keeps in ``state_dir``.  A node carries its
    labels of all rounds as one list, so the edges meet them once instead of in every round.
    """
    group = list(group)
    edges = edges.select(*group, "src", "dst", "cnt").checkpoint(eager=True)
    label_propagation(edges, rounds, group, state_dir=state_dir)
    kept = RoundStore(edges.sparkSession, state_dir).kept_rounds("round", range(rounds + 1))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("round", "label"))), lambda r: r["label"])
    labels = kept.groupBy(*group, "node").agg(listed.alias("labels")).checkpoint(eager=True)

    ends = edges.join(labels.select(*group, F.col("node").alias("src"), F.col("labels").alias("_from")), [*group, "src"]).join(
        labels.select(*group, F.col("node").alias("dst"), F.col("labels").alias("_to")), [*group, "dst"])
    inside = [F.sum(F.when(F.get("_from", F.lit(r)) == F.get("_to", F.lit(r)), F.col("cnt")).otherwise(0)) for r in range(rounds + 1)]
    ties = ends.groupBy(*group).agg(F.sum("cnt").alias("_all"), F.array(*inside).alias("_inside")).select(
        *group, "_all", F.posexplode("_inside").alias("round", "_inside"))

    strength = edges.select(*group, F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("cnt").alias("out"), F.lit(0).cast("long").alias("in")),
        F.struct(F.col("dst").alias("node"), F.lit(0).cast("long").alias("out"), F.col("cnt").alias("in")))).alias("s")).groupBy(
        *group, F.col("s.node").alias("node")).agg(F.sum("s.out").alias("_out"), F.sum("s.in").alias("_in"))
    before = F.get("labels", F.col("round") - 1)
    each = labels.join(strength, [*group, "node"]).select(*group, "_out", "_in", "labels", F.posexplode("labels").alias("round", "label"))
    communities = each.groupBy(*group, "round", "label").agg(
        F.sum("_out").cast("double").alias("_out"), F.sum("_in").cast("double").alias("_in"),
        F.count_if(F.col("label") != before).alias("_changed"))
    found = communities.groupBy(*group, "round").agg(
        F.count(F.lit(1)).alias("communities"), F.sum("_changed").alias("changed"), F.sum(F.col("_out") * F.col("_in")).alias("_expected"))
    return found.join(ties, [*group, "round"]).select(
        *group, "round", "communities", "changed",
        (F.col("_inside") / F.col("_all") - F.col("_expected") / F.col("_all") / F.col("_all")).alias("modularity"))


def number_communities(labels: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Numbers each graph's distinct labels 1..K in ascending label order."""
    group = list(group)
    ids = dense_positions(labels.select(*group, "label").distinct(), group, [F.col("label")],
                          "community_id", start=1)
    return labels.join(ids, [*group, "label"]).select(*group, "node", "community_id", "label")


def gather_communities(members: DataFrame, group: Sequence[str] = ("run_id",),
                       order: str = "numeric") -> DataFrame:
    """Adds a 1-based ``position`` that puts each community's members together.

    ``order="numeric"`` sorts by community id as a number, then node and label;
    ``order="text"`` sorts by the text 'id label' as the stored listing does
    (so id 10 comes before 2), then node.
    """
    group = list(group)
    if order == "numeric":
        keys = [F.col("community_id"), F.col("node"), F.col("label")]
    elif order == "text":
        keys = [F.concat(F.col("community_id").cast("string"), F.lit(" "), F.col("label")), F.col("node")]
    else:
        raise ValueError("order must be 'numeric' or 'text'")
    return dense_positions(members, group, keys, "position", start=1)
