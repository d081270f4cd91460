"""Queries over text files stored by earlier runs, one graph per ``run_id``.

The tables ``scene_lines``, ``pair_lines``, ``ranked_graph_lines`` and
``community_lines`` hold those files one text line per row.  Each run is an
independent graph; every operator works on all runs at once, keyed by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castnet.operators import graph as G
from castnet.operators import labels as L
from castnet.operators import ranking as R
from castnet.operators import structure as S
from castnet.session import checkpoint_dir, new_output_dir, table_path
from castnet.sources import formats as FM

RUN = ["run_id"]
# Label rounds of the per-run community queries.
RUN_LABEL_ROUNDS = 5
# Voting rounds that the report on label rounds covers.
REPORTED_LABEL_ROUNDS = 23
# Rounds of the fixed-round ranking query.
FIXED_RANK_ROUNDS = 10


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_dir(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def pair_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _ = FM.parse_pair_lines(_table(spark, tables_dir, "pair_lines"), RUN)
    return edges


def scene_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    scenes, _ = FM.parse_scene_lines(_table(spark, tables_dir, "scene_lines"), RUN)
    return scenes


def ranked_graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    nodes, edges, _ = FM.parse_adjacency_lines(_table(spark, tables_dir, "ranked_graph_lines"), RUN)
    return nodes, edges


def community_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = FM.parse_community_lines(_table(spark, tables_dir, "community_lines"), RUN)
    return rows


def _keep_invalid(quarantine: DataFrame, name: str, out_dir: str | None) -> None:
    """Writes the invalid lines and their reasons to ``out_dir``/quarantine, by default in a new shared folder."""
    out = out_dir or new_output_dir(quarantine.sparkSession, name)
    quarantine.write.parquet(f"{out}/quarantine")


def import_pair_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed per-run edges parsed from pair text; malformed lines go to a quarantine table."""
    edges, quarantine = FM.parse_pair_lines(_table(spark, tables_dir, "pair_lines"), RUN)
    _keep_invalid(quarantine, "import-pairs", out_dir)
    return edges


def import_scene_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed per-run scenes parsed from scene text (a multiset); lines without a tab go to a quarantine table."""
    scenes, quarantine = FM.parse_scene_lines(_table(spark, tables_dir, "scene_lines"), RUN)
    _keep_invalid(quarantine, "import-scenes", out_dir)
    return scenes


def import_ranked_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed per-run adjacency rows parsed from ranked graph text; malformed lines go to a quarantine table."""
    nodes, edges, quarantine = FM.parse_adjacency_lines(_table(spark, tables_dir, "ranked_graph_lines"), RUN)
    _keep_invalid(quarantine, "import-ranked-graph", out_dir)
    return FM.adjacency_rows(nodes, edges, RUN)


def import_community_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed per-run memberships parsed from community listings; malformed lines go to a quarantine table."""
    rows, quarantine = FM.parse_community_lines(_table(spark, tables_dir, "community_lines"), RUN)
    _keep_invalid(quarantine, "import-communities", out_dir)
    return rows


def expand_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ordered position pairs of every stored scene."""
    return G.expand_pairs(scene_rows(spark, tables_dir), keep=RUN)


def out_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run outgoing count total and distinct out-neighbours of every source."""
    return G.out_strength(pair_edges(spark, tables_dir), RUN)


def normalize_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run edges with their share of the source's total count."""
    return G.normalize_edges(pair_edges(spark, tables_dir), RUN).select(
        "run_id", "src", "dst", "cnt", "weight")


def build_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run adjacency lists with starting rank 1.0."""
    return G.build_adjacency(G.normalize_edges(pair_edges(spark, tables_dir), RUN), RUN)


def graph_symmetry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run edges whose reverse is missing or differs."""
    return G.symmetry_violations(pair_edges(spark, tables_dir), RUN)


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run histogram of out-degrees with total strength per degree."""
    return G.degree_distribution(pair_edges(spark, tables_dir), RUN)


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rank round on every stored graph from its stored ranks."""
    nodes, edges = ranked_graph(spark, tables_dir)
    return R.pagerank_step(edges, nodes, RUN)


def rank_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: nodes and nodes that move by more than one millionth in one round."""
    step = pagerank_step(spark, tables_dir)
    return step.groupBy("run_id").agg(F.count(F.lit(1)).alias("nodes"),
                                      F.count_if("moved").alias("changed"))


def ranks_to_convergence(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    nodes, edges = ranked_graph(spark, tables_dir)
    return R.pagerank(edges, RUN, initial=nodes, state_dir=state_dir)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of every stored graph iterated until stable or the round cap."""
    return ranks_to_convergence(spark, tables_dir)


def pagerank_fixed_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of every stored graph after exactly ten rounds."""
    nodes, edges = ranked_graph(spark, tables_dir)
    return R.pagerank(edges, RUN, initial=nodes, tol=None, max_iter=FIXED_RANK_ROUNDS).select(
        "run_id", "node", "rank")


def sort_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored graph nodes ordered by their stored rank, with neighbours."""
    adj = import_ranked_graph(spark, tables_dir)
    return R.sort_by_rank(adj, RUN).select("run_id", "position", "node", "rank", "neighbors")


def top_ranked_entities(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` highest-ranked names of each stored graph after convergence."""
    ranks = pagerank(spark, tables_dir)
    ranked = R.sort_by_rank(ranks, RUN).where(F.col("position") <= top)
    _, edges = ranked_graph(spark, tables_dir)
    deg = edges.groupBy("run_id", "src").agg(F.count(F.lit(1)).alias("degree")).withColumnRenamed("src", "node")
    return ranked.join(deg, ["run_id", "node"], "left").select(
        "run_id", F.col("position").cast("int").alias("position"), "node", "rank",
        F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


def init_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of every stored pair graph with its own name as label."""
    return L.init_labels(pair_edges(spark, tables_dir), RUN)


def label_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after one voting round from own names."""
    edges = pair_edges(spark, tables_dir)
    return L.label_step(edges, L.init_labels(edges, RUN), RUN)


def label_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with their target's label after one voting round."""
    edges = pair_edges(spark, tables_dir)
    labels = L.label_step(edges, L.init_labels(edges, RUN), RUN)
    return L.label_edges(edges, labels, RUN).select("run_id", "src", "dst", "cnt", "dst_label")


def label_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per node and neighbour label entering the second round."""
    edges = pair_edges(spark, tables_dir)
    labels = L.label_step(edges, L.init_labels(edges, RUN), RUN)
    return L.label_votes(edges, labels, RUN)


def label_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after five voting rounds on every stored pair graph."""
    return L.label_propagation(pair_edges(spark, tables_dir), RUN_LABEL_ROUNDS, RUN)


def number_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities after five rounds, numbered 1..K per run in label order."""
    return L.number_communities(label_propagation(spark, tables_dir), RUN)


def gather_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored memberships listed community by community, numeric id order."""
    rows = community_rows(spark, tables_dir)
    return L.gather_communities(rows, RUN, order="numeric").select(
        "run_id", "position", "node", "community_id", "label")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of names of every stored pair graph."""
    return S.connected_components(pair_edges(spark, tables_dir), RUN)


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles, degree and clustering of every name of every stored graph."""
    return S.triangle_counts(pair_edges(spark, tables_dir), RUN)


def k_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every name of every stored graph."""
    return S.k_core_numbers(pair_edges(spark, tables_dir), RUN)


def hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed hops from each stored graph's strongest name to every reachable name."""
    edges = pair_edges(spark, tables_dir)
    strength = G.out_strength(edges, RUN)
    sources = strength.groupBy("run_id").agg(
        F.min(F.struct(F.negative("strength"), F.col("node")))["node"].alias("source"))
    return S.hop_distance(edges, sources, RUN)


def label_rounds_report(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """How the communities of each stored pair graph change with every voting round."""
    return L.label_rounds(pair_edges(spark, tables_dir), REPORTED_LABEL_ROUNDS, state_dir or new_output_dir(spark, "label-rounds"), RUN)
