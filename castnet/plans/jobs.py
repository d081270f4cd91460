"""Whole jobs of the flow: tables and text files in, tables and text files out.

Each job writes below ``out_dir`` (by default a new folder below the
session's shared checkpoint folder) and returns its main result, read back
from what it wrote.  Invalid input lines are written to a ``quarantine``
table with a reason instead of failing the job.  Iterative jobs keep every
completed round in ``out_dir``/state.  A job that was stopped is run again with the same
``out_dir``: it uses what is finished there and does the rest.

Jobs over stored lines take them from a table, or from the folder ``text_dir`` of text
files that an earlier job wrote, so each job can continue from the files of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castnet.functions.text import double_text, has_delimiter
from castnet.operators import graph as G
from castnet.operators import labels as L
from castnet.operators import ranking as R
from castnet.operators.rounds import made_once, output_folder, write_once
from castnet.plans.corpus import CORPUS_LABEL_ROUNDS, CorpusFlow, entity_network
from castnet.session import checkpoint_dir, new_output_dir, table_path
from castnet.sources import formats as FM

RUN = ["run_id"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    checkpoint_dir(spark)
    return out_dir or new_output_dir(spark, name)


def _write_sorted_text(df: DataFrame, text_col: str, path: str, order: list, partition_by=()) -> None:
    """Write text lines in order: range-partitioned so part files follow each other."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    FM.write_lines(ordered, text_col, path, partition_by, ordered=True)


def _stored_lines(spark: SparkSession, tables_dir: str, name: str, text_dir: str | None) -> DataFrame:
    return FM.read_stored_lines(spark, text_dir) if text_dir else spark.read.parquet(table_path(tables_dir, name))


def extract_scenes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       corpus_files: str | None = None, name_files: str | None = None) -> DataFrame:
    """Corpus and name lists in; scene table and scene text files out."""
    out = _out(spark, out_dir, "extract-scenes")

    def scenes() -> DataFrame:
        flow = CorpusFlow(spark, tables_dir, corpus_files=corpus_files, name_files=name_files)
        safe = F.filter("names", lambda n: ~has_delimiter(n))
        return flow.scenes.select(
            "book", "scene_no", "names",
            F.when(F.size(safe) >= 2, FM.scene_text(F.col("book"), safe)).alias("scene_text"))

    table = made_once(spark, f"{out}/scenes", scenes)
    FM.write_lines(table.where(F.col("scene_text").isNotNull()), "scene_text", f"{out}/scene_text")
    return table


def count_cooccurrence_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           text_dir: str | None = None) -> DataFrame:
    """Stored scene text in; per-run pair table and pair text files out."""
    out = _out(spark, out_dir, "count-cooccurrence")
    scenes, quarantine = FM.parse_scene_lines(_stored_lines(spark, tables_dir, "scene_lines", text_dir), RUN)
    write_once(quarantine, f"{out}/quarantine")
    pairs = G.count_pairs(scenes, keep=RUN).withColumn(
        "pair_text", FM.pair_text(F.col("src"), F.col("dst"), F.col("cnt")))
    table = write_once(pairs, f"{out}/pairs")
    FM.write_lines(table.where(F.col("pair_text").isNotNull()), "pair_text", f"{out}/pair_text", RUN)
    return table


def normalize_graph_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        text_dir: str | None = None) -> DataFrame:
    """Stored pair text in; per-run adjacency table and adjacency text files out."""
    out = _out(spark, out_dir, "normalize-graph")
    edges, quarantine = FM.parse_pair_lines(_stored_lines(spark, tables_dir, "pair_lines", text_dir), RUN)
    write_once(quarantine, f"{out}/quarantine")
    adj = G.build_adjacency(G.normalize_edges(edges, RUN), RUN)
    adj = adj.withColumn("adjacency_text", FM.fresh_adjacency_text(F.col("node"), F.col("neighbors")))
    table = write_once(adj, f"{out}/adjacency")
    FM.write_lines(table, "adjacency_text", f"{out}/adjacency_text", RUN)
    return table


def pagerank_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 max_iter: int = 1000, text_dir: str | None = None) -> DataFrame:
    """Stored ranked graphs in; ranks to convergence, sorted rank table and files out."""
    out = _out(spark, out_dir, "pagerank")
    nodes, edges, quarantine = FM.parse_adjacency_lines(
        _stored_lines(spark, tables_dir, "ranked_graph_lines", text_dir), RUN)
    write_once(quarantine, f"{out}/quarantine")
    adj = FM.adjacency_rows(nodes, edges, RUN).select(*RUN, "node", "neighbors")
    ranks = R.pagerank(edges, RUN, initial=nodes, max_iter=max_iter, state_dir=f"{out}/state")
    ranked = R.sort_by_rank(ranks, RUN).join(adj, [*RUN, "node"], "left").select(
        *RUN, "position", "node", "rank", double_text(F.col("rank")).alias("rank_text"), "rounds", "converged",
        F.coalesce("neighbors", F.array().cast("array<struct<dst:string,weight:double>>")).alias("neighbors"))
    table = write_once(ranked, f"{out}/ranks")
    text = table.withColumn("sorted_text", FM.sorted_adjacency_text(F.col("node"), F.col("rank"), F.col("neighbors")))
    _write_sorted_text(text, "sorted_text", f"{out}/sorted_text", [F.col("run_id"), F.col("position")], RUN)
    return table


def sort_ranks_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   text_dir: str | None = None) -> DataFrame:
    """Stored ranked graphs in; the same lines ordered by rank, highest first."""
    out = _out(spark, out_dir, "sort-ranks")
    nodes, edges, quarantine = FM.parse_adjacency_lines(
        _stored_lines(spark, tables_dir, "ranked_graph_lines", text_dir), RUN)
    write_once(quarantine, f"{out}/quarantine")
    adj = FM.adjacency_rows(nodes, edges, RUN)
    ranked = R.sort_by_rank(adj, RUN).select(
        *RUN, "position", "node", "rank",
        FM.sorted_adjacency_text(F.col("node"), F.col("rank"), F.col("neighbors")).alias("sorted_text"))
    table = write_once(ranked, f"{out}/sorted")
    _write_sorted_text(table, "sorted_text", f"{out}/sorted_text", [F.col("run_id"), F.col("position")], RUN)
    return table


def label_propagation_job(spark: SparkSession, tables_dir: str, max_jobs: int = 7,
                          out_dir: str | None = None, text_dir: str | None = None) -> DataFrame:
    """Stored pair text in; membership table and text files out.

    ``max_jobs`` counts one setup, ``max_jobs - 2`` voting rounds and one
    numbering step; ``max_jobs <= 1`` writes nothing and returns no rows.
    """
    out = _out(spark, out_dir, "label-propagation")
    edges, quarantine = FM.parse_pair_lines(_stored_lines(spark, tables_dir, "pair_lines", text_dir), RUN)
    write_once(quarantine, f"{out}/quarantine")
    schema = "run_id bigint, node string, community_id bigint, label string, member_text string"
    if max_jobs <= 1:
        return spark.createDataFrame([], schema)
    labels = L.label_propagation(edges, max_jobs - 2, RUN, state_dir=f"{out}/state")
    members = L.number_communities(labels, RUN).withColumn(
        "member_text", FM.member_text(F.col("node"), F.col("community_id"), F.col("label")))
    table = write_once(members, f"{out}/communities")
    FM.write_lines(table, "member_text", f"{out}/member_text", RUN)
    return table


def gather_communities_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           text_dir: str | None = None) -> DataFrame:
    """Stored listings in; listings in the text order of 'id label' out."""
    out = _out(spark, out_dir, "gather-communities")
    rows, quarantine = FM.parse_community_lines(
        _stored_lines(spark, tables_dir, "community_lines", text_dir), RUN)
    write_once(quarantine, f"{out}/quarantine")
    listed = L.gather_communities(rows, RUN, order="text").select(
        *RUN, "position", "node", "community_id", "label",
        FM.member_text(F.col("node"), F.col("community_id"), F.col("label")).alias("member_text"))
    table = write_once(listed, f"{out}/listing")
    _write_sorted_text(table, "member_text", f"{out}/listing_text", [F.col("run_id"), F.col("position")], RUN)
    return table


def entity_network_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus and name lists in; scene, pair, rank, community and node tables out."""
    out = _out(spark, out_dir, "entity-network")
    flow = CorpusFlow(spark, tables_dir, state_dir=f"{out}/state")
    # Each stage goes on from the table of the one before.
    for stage in ("scenes", "pairs", "ranks", "communities"):
        setattr(flow, stage, made_once(spark, f"{out}/{stage}", lambda: getattr(flow, stage)))
    return made_once(spark, f"{out}/nodes", lambda: entity_network(flow))


def text_folder_job(spark: SparkSession, corpus_files: str, name_files: str, out_dir: str | None = None) -> DataFrame:
    """Folders of novels and name lists in; the rank and community of every name out.

    Every job reads only the text files that an earlier one wrote.  Names that hold a comma
    cannot be written to them and are left out.
    """
    out = _out(spark, out_dir, "text-folders")

    def files(name: str) -> str:
        """The finished folder of text files ``name``; a run that was stopped may have left another."""
        return output_folder(spark, f"{out}/{name}")[0]

    extract_scenes_job(spark, "", f"{out}/scenes", corpus_files, name_files)
    count_cooccurrence_job(spark, "", f"{out}/pairs", text_dir=files("scenes/scene_text"))
    normalize_graph_job(spark, "", f"{out}/graph", text_dir=files("pairs/pair_text"))
    pagerank_job(spark, "", f"{out}/ranks", text_dir=files("graph/adjacency_text"))
    sort_ranks_job(spark, "", f"{out}/sorted", text_dir=files("ranks/sorted_text"))
    label_propagation_job(spark, "", CORPUS_LABEL_ROUNDS + 2, f"{out}/labels", text_dir=files("pairs/pair_text"))
    gather_communities_job(spark, "", f"{out}/listing", text_dir=files("labels/member_text"))

    nodes, _, _ = FM.parse_adjacency_lines(FM.read_stored_lines(spark, files("sorted/sorted_text")), RUN)
    members, _ = FM.parse_community_lines(FM.read_stored_lines(spark, files("listing/listing_text")), RUN)
    ranked = R.sort_by_rank(nodes.select(*RUN, "node", F.col("rank_read").alias("rank")), RUN)
    return made_once(spark, f"{out}/nodes", lambda: ranked.join(members, [*RUN, "node"]).select(
        "node", "position", "rank", "community_id", "label"))


# ---------------------------------------------------------------- round trips

def scene_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus scenes written as scene text and read back; unsafe scenes are counted."""
    out = _out(spark, out_dir, "scene-roundtrip")
    scenes = CorpusFlow(spark, tables_dir).scenes
    ok = FM.scene_is_exportable(F.col("book"), F.col("names"))
    write_once(scenes.where(~ok).agg(F.count(F.lit(1)).alias("rejected")), f"{out}/rejected")
    text = FM.write_lines(scenes.where(ok).withColumn("t", FM.scene_text(F.col("book"), F.col("names"))), "t",
                   f"{out}/scene_text")
    back, _ = FM.parse_scene_lines(FM.read_lines(spark, text), [])
    return back


def pair_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus pair counts written as pair text and read back; unsafe rows are counted."""
    out = _out(spark, out_dir, "pair-roundtrip")
    pairs = CorpusFlow(spark, tables_dir).pairs.withColumn(
        "t", FM.pair_text(F.col("src"), F.col("dst"), F.col("cnt")))
    write_once(pairs.where(F.col("t").isNull()).agg(F.count(F.lit(1)).alias("rejected")), f"{out}/rejected")
    text = FM.write_lines(pairs.where(F.col("t").isNotNull()), "t", f"{out}/pair_text")
    back, _ = FM.parse_pair_lines(FM.read_lines(spark, text), [])
    return back.select("src", "dst", "cnt")


def adjacency_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed ranked graphs written with six-decimal ranks and read back."""
    out = _out(spark, out_dir, "adjacency-roundtrip")
    nodes, edges, _ = FM.parse_adjacency_lines(
        spark.read.parquet(table_path(tables_dir, "ranked_graph_lines")), RUN)
    adj = FM.adjacency_rows(nodes, edges, RUN).withColumn(
        "t", FM.iterated_adjacency_text(F.col("node"), F.col("rank"), F.col("neighbors")))
    text = FM.write_lines(adj, "t", f"{out}/adjacency_text", RUN)
    lines = FM.read_lines(spark, text, RUN).withColumn("run_id", F.col("run_id").cast("bigint"))
    n2, e2, _ = FM.parse_adjacency_lines(lines, RUN)
    return FM.adjacency_rows(n2, e2, RUN)


def community_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus communities written as listing text and read back; unsafe rows are counted."""
    out = _out(spark, out_dir, "community-roundtrip")
    members = CorpusFlow(spark, tables_dir).communities
    ok = FM.member_is_exportable(F.col("node"), F.col("label"))
    write_once(members.where(~ok).agg(F.count(F.lit(1)).alias("rejected")), f"{out}/rejected")
    text = FM.write_lines(members.where(ok).withColumn(
        "t", FM.member_text(F.col("node"), F.col("community_id"), F.col("label"))), "t", f"{out}/member_text")
    back, _ = FM.parse_community_lines(FM.read_lines(spark, text), [])
    return back
