"""Queries over the landed corpus and name lists.

Every function takes a session and a folder of Parquet tables
(``novel_lines``, ``name_lists``, ``tagged_tokens``) and returns a lazy
DataFrame.  ``CorpusFlow`` holds the shared stages so that one query builds
each of them once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castnet.operators import graph as G
from castnet.operators import labels as L
from castnet.operators import mentions as M
from castnet.operators import ranking as R
from castnet.operators.betweenness import betweenness
from castnet.operators.neighbours import nearest_nodes
from castnet.operators.ordering import DEFAULT_BLOCK, dense_positions
from castnet.operators.scenes import assign_scenes, segment_scenes
from castnet.operators.scenes import name_timeline as scene_timeline
from castnet.functions.text import WHITESPACE_CLASS, book_of, clean_line
from castnet.session import checkpoint_dir, new_output_dir, table_path
from castnet.sources.corpus import assign_book as assign_book_op
from castnet.sources.corpus import corpus_lines, read_text_files
from castnet.sources.dictionary import load_dictionary as load_dictionary_op
from castnet.sources.dictionary import read_name_files

# The label rounds used by the community queries over the corpus graph.
CORPUS_LABEL_ROUNDS = 5


class CorpusFlow:
    """The stages of the text-to-graph flow over one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, block: int = DEFAULT_BLOCK,
                 corpus_files: str | None = None, name_files: str | None = None, state_dir: str | None = None):
        """``corpus_files`` and ``name_files`` are folders of text files to read in place of the
        tables ``novel_lines`` and ``name_lists``.  With ``state_dir`` the rounds of ranks and
        labels are kept there, for a stopped job to go on from."""
        self.state_dir = state_dir
        self.spark, self.dir, self.block = spark, tables_dir, block
        self.corpus_files, self.name_files = corpus_files, name_files
        checkpoint_dir(spark)

    def _state(self, name: str) -> str | None:
        return self.state_dir and f"{self.state_dir}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.dir, name))

    @cached_property
    def novel_lines(self) -> DataFrame:
        if self.corpus_files:
            return read_text_files(self.spark, self.corpus_files).withColumn(
                "arrived_at", F.lit(None).cast("timestamp_ntz"))
        return self.table("novel_lines")

    @cached_property
    def lines(self) -> DataFrame:
        return corpus_lines(self.novel_lines)

    @cached_property
    def dictionary(self) -> DataFrame:
        lists = read_name_files(self.spark, self.name_files) if self.name_files else self.table("name_lists")
        return load_dictionary_op(lists).checkpoint(eager=True)

    @cached_property
    def matched(self) -> DataFrame:
        """Every distinct line with the names it mentions, keyed and numbered
        within its book.

        Names are matched row by row before anything is shuffled.  One shuffle
        of (file, line number, names) rows, without line text, then serves both
        the dropping of re-deliveries (identical copies) and the numbering.
        """
        raw = self.novel_lines.select(
            "file_name", "line_no", clean_line(F.col("line")).alias("line"), "arrived_at")
        narrow = (
            M.match_names(raw, self.dictionary)
            .select("file_name", "line_no", "arrived_at", "matches")
            .withColumn("book", book_of(F.col("file_name")))
            .checkpoint(eager=True)  # dealing rows out by range reads them twice
        )
        return dense_positions(narrow, ["book"], [F.col("file_name"), F.col("line_no")],
                               "book_pos", unique=["file_name", "line_no"]).checkpoint(eager=True)

    @cached_property
    def mentions(self) -> DataFrame:
        return self.matched.select("book", "file_name", "line_no", "book_pos", "arrived_at",
                                   F.posexplode("matches").alias("pos", "name"))

    @cached_property
    def entities(self) -> DataFrame:
        return self.matched.select("book", "file_name", "line_no", "book_pos",
                                   F.array_sort(F.array_distinct("matches")).alias("names"))

    @cached_property
    def scenes(self) -> DataFrame:
        return segment_scenes(self.entities, block=self.block)

    @cached_property
    def assigned(self) -> DataFrame:
        return assign_scenes(self.entities, block=self.block, scenes=self.scenes)

    @cached_property
    def pairs(self) -> DataFrame:
        return G.count_pairs(self.scenes.select("names")).checkpoint(eager=True)

    @cached_property
    def graph(self) -> DataFrame:
        """Corpus edges keyed by a constant graph id, for the per-graph operators."""
        return self.pairs.withColumn("graph", F.lit(0))

    @cached_property
    def ranks(self) -> DataFrame:
        weighted = G.with_strength(self.graph, ["graph"])
        return R.pagerank(weighted, ["graph"], state_dir=self._state("ranks")).drop("graph").checkpoint(eager=True)

    @cached_property
    def communities(self) -> DataFrame:
        labels = L.label_propagation(self.graph, CORPUS_LABEL_ROUNDS, ["graph"], state_dir=self._state("labels"))
        return L.number_communities(labels, ["graph"]).drop("graph").checkpoint(eager=True)


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus lines with their book and gap-free position in the book."""
    return CorpusFlow(spark, tables_dir).lines.select("book", "file_name", "line_no", "book_pos", "line")


def assign_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corpus file with its book, the book's file count and the file's rank."""
    return assign_book_op(CorpusFlow(spark, tables_dir).novel_lines)


def load_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of known names with the first list that holds each."""
    return CorpusFlow(spark, tables_dir).dictionary


def extract_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dictionary-name occurrence in the corpus, in reading order."""
    return CorpusFlow(spark, tables_dir).mentions.select("book", "file_name", "line_no", "pos", "name")


def filter_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-tagged person-name tokens that are dictionary names."""
    flow = CorpusFlow(spark, tables_dir)
    return M.filter_entities(flow.table("tagged_tokens"), flow.dictionary)


def line_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line with the sorted set of names it mentions."""
    return CorpusFlow(spark, tables_dir).entities


def segment_scenes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scenes of every book."""
    return CorpusFlow(spark, tables_dir).scenes


def mention_counts_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, lines and first position of every name in every book."""
    return M.mention_counts_by_book(CorpusFlow(spark, tables_dir).mentions)


def unlisted_person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged person names missing from the name lists."""
    flow = CorpusFlow(spark, tables_dir)
    return M.unlisted_person_names(flow.table("tagged_tokens"), flow.dictionary)


def count_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered name pairs and the number of scenes they share, over all books."""
    return CorpusFlow(spark, tables_dir).pairs


def per_book_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered name pairs and their shared scenes, per book."""
    return G.count_pairs(CorpusFlow(spark, tables_dir).scenes, keep=["book"])


def corpus_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted adjacency lists of the corpus graph with starting rank 1.0."""
    pairs = CorpusFlow(spark, tables_dir).pairs
    adj = G.build_adjacency(G.normalize_edges(pairs))
    strength = G.out_strength(pairs).select("node", "strength")
    return adj.join(strength, "node").select("node", "rank", "strength", "neighbors")


def corpus_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every name of the corpus graph, iterated to convergence."""
    return CorpusFlow(spark, tables_dir).ranks


def corpus_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Community of every name after five label rounds on the corpus graph."""
    return CorpusFlow(spark, tables_dir).communities


def entity_network(flow: CorpusFlow) -> DataFrame:
    """The node table behind network figures: rank, position and community."""
    ranked = R.sort_by_rank(flow.ranks.withColumn("graph", F.lit(0)), ["graph"]).drop("graph")
    return ranked.join(flow.communities, "node").select(
        "node", "position", "rank", "community_id", "label", "rounds", "converged")


def top_cooccurring_pairs(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` strongest unordered pairs of the corpus, with their position."""
    pairs = CorpusFlow(spark, tables_dir).pairs.where(F.col("src") < F.col("dst"))
    best = pairs.orderBy(F.col("cnt").desc(), "src", "dst").limit(top)
    w = Window.orderBy(F.col("cnt").desc(), "src", "dst")
    return best.select(F.row_number().over(w).cast("int").alias("position"),
                       F.col("src").alias("name_a"), F.col("dst").alias("name_b"), "cnt")


def pair_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often two names share a scene than independent names would."""
    return G.pair_association(CorpusFlow(spark, tables_dir).scenes.select("names").checkpoint(eager=True))


def rank_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus name's rank after each ranking round, until the ranks settle."""
    weighted = G.with_strength(CorpusFlow(spark, tables_dir).graph, ["graph"])
    return R.rank_trajectory(weighted, ["graph"], new_output_dir(spark, "rank-trajectory")).select(
        "node", "round", "rank", "moved")


def community_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, internal ties, top member and rank total of each corpus community."""
    flow = CorpusFlow(spark, tables_dir)
    members = flow.communities.join(flow.ranks.select("node", "rank"), "node")
    comm = members.groupBy("community_id", "label").agg(
        F.count(F.lit(1)).alias("members"),
        F.min(F.struct(F.negative("rank"), F.col("node")))["node"].alias("top_member"),
        F.sum("rank").alias("rank_sum"))
    c = flow.communities.select("node", "community_id")
    internal = (
        flow.pairs.join(c.withColumnRenamed("node", "src"), "src")
        .join(c.select(F.col("node").alias("dst"), F.col("community_id").alias("_dc")), "dst")
        .where(F.col("community_id") == F.col("_dc"))
        .groupBy("community_id").agg(F.sum("cnt").alias("internal_cnt"))
    )
    return comm.join(internal, "community_id", "left").select(
        "community_id", "label", "members",
        F.coalesce("internal_cnt", F.lit(0)).cast("long").alias("internal_cnt"),
        "top_member", "rank_sum")


def cross_community_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total pair counts between each ordered pair of different communities."""
    flow = CorpusFlow(spark, tables_dir)
    c = flow.communities.select("node", "community_id")
    return (
        flow.pairs.join(c.select(F.col("node").alias("src"), F.col("community_id").alias("src_community")), "src")
        .join(c.select(F.col("node").alias("dst"), F.col("community_id").alias("dst_community")), "dst")
        .where(F.col("src_community") != F.col("dst_community"))
        .groupBy("src_community", "dst_community").agg(F.sum("cnt").cast("long").alias("cnt"))
        .where(F.col("cnt") > 0)
    )


def ego_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs of the most mentioned name, with their share of its total."""
    flow = CorpusFlow(spark, tables_dir)
    center = flow.mentions.groupBy("name").agg(F.count(F.lit(1)).alias("m")).agg(
        F.min(F.struct(F.negative("m"), F.col("name")))["name"].alias("center"))
    edges = flow.pairs.join(center, F.col("src") == F.col("center"))
    total = edges.groupBy("center").agg(F.sum("cnt").alias("_t"))
    return edges.join(total, "center").select(
        "center", F.col("dst").alias("neighbour"), "cnt", (F.col("cnt") / F.col("_t")).alias("weight"))


def scene_stats_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: lines, scenes, line-rule closes, largest scene and the dropped tail."""
    flow = CorpusFlow(spark, tables_dir)
    a = flow.assigned
    lines = a.groupBy("book").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("scene_end").isNull()).alias("tail_lines"),
        F.size(F.array_distinct(F.flatten(F.collect_set(
            F.when(F.col("scene_end").isNull() & (F.size("names") > 0), F.col("names")))))).alias("tail_names"))
    sc = flow.scenes.groupBy("book").agg(
        F.count(F.lit(1)).alias("scenes"),
        F.count_if(F.col("n_names") < 3).alias("by_lines"),
        F.max("n_names").alias("max_names"))
    return lines.join(sc, "book", "left").select(
        "book", "lines", F.coalesce("scenes", F.lit(0)).cast("long").alias("scenes"),
        F.coalesce("by_lines", F.lit(0)).cast("long").alias("by_lines"),
        F.coalesce("max_names", F.lit(0)).cast("int").alias("max_names"),
        F.col("tail_lines").cast("long").alias("tail_lines"), F.col("tail_names").cast("int").alias("tail_names"))


def dictionary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known name with the books and mentions that hold it and whether it pairs."""
    flow = CorpusFlow(spark, tables_dir)
    counts = flow.mentions.groupBy("name").agg(
        F.countDistinct("book").alias("books"), F.count(F.lit(1)).alias("mentions"))
    paired = flow.pairs.select(F.col("src").alias("name")).distinct().withColumn("in_pairs", F.lit(True))
    return flow.dictionary.select("name").join(counts, "name", "left").join(paired, "name", "left").select(
        "name", F.coalesce("books", F.lit(0)).cast("long").alias("books"),
        F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"),
        F.coalesce("in_pairs", F.lit(False)).alias("in_pairs"))


def per_book_rank(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Names ranked inside each book for a fixed number of rounds."""
    flow = CorpusFlow(spark, tables_dir)
    pairs = G.count_pairs(flow.scenes, keep=["book"])
    ranks = R.pagerank(G.with_strength(pairs, ["book"]), ["book"], tol=None, max_iter=rounds)
    return R.sort_by_rank(ranks, ["book"]).select("book", "node", "position", "rank")


def tagged_lines(flow: CorpusFlow) -> DataFrame:
    """Lines of the pre-tagged books with the set of dictionary names tagged as persons."""
    tokens = M.dedupe_tokens(flow.table("tagged_tokens"))
    lines = tokens.select("file_name", "line_no").distinct()
    hits = M.filter_entities(tokens, flow.dictionary).groupBy("file_name", "line_no").agg(
        F.array_sort(F.collect_set("name")).alias("names"))
    joined = lines.join(hits, ["file_name", "line_no"], "left").withColumn(
        "names", F.coalesce("names", F.array().cast("array<string>")))
    return dense_positions(joined, ["file_name"], [F.col("line_no")], "line_pos", start=0)


def tagged_scenes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenes of the pre-tagged books, from their person-name tokens."""
    flow = CorpusFlow(spark, tables_dir)
    lines = tagged_lines(flow)
    scenes = segment_scenes(lines, group="file_name", pos="line_pos", block=flow.block)
    bounds = lines.select("file_name", "line_pos", "line_no")
    return (
        scenes.join(bounds.withColumnRenamed("line_pos", "first_pos").withColumnRenamed("line_no", "first_line"),
                    ["file_name", "first_pos"])
        .join(bounds.withColumnRenamed("line_pos", "last_pos").withColumnRenamed("line_no", "last_line"),
              ["file_name", "last_pos"])
        .select("file_name", "scene_no", "first_line", "last_line", "names")
    )


def tagged_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs over the scenes of the pre-tagged books."""
    return G.count_pairs(tagged_scenes(spark, tables_dir).select("names"))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines that landed after a later line of the file, and the worst delay."""
    flow = CorpusFlow(spark, tables_dir)
    lines = flow.novel_lines.select("file_name", "line_no", "arrived_at").dropDuplicates(["file_name", "line_no"])
    later = _suffix_min(lines, "file_name", "line_no", "arrived_at", flow.block)
    late = later.where(F.col("_later_min") < F.col("arrived_at"))
    # Whole seconds, rounded down (the difference is positive for late lines).
    delay = F.timestamp_diff("SECOND", F.col("_later_min"), F.col("arrived_at"))
    return late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(delay).cast("long").alias("max_delay_seconds"))


def _suffix_min(df: DataFrame, group: str, pos: str, value: str, block: int) -> DataFrame:
    """Adds ``_later_min``: the minimum of ``value`` over rows with a larger ``pos``
    in the same group, computed inside blocks of positions plus a carry from
    later blocks, so one huge file is never a single window partition."""
    d = df.withColumn("_blk", F.expr(f"{pos} div {block}"))
    w = Window.partitionBy(group, "_blk").orderBy(F.desc(pos)).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.min(value).over(w))
    blocks = d.groupBy(group, "_blk").agg(F.min(value).alias("_bm"))
    wb = Window.partitionBy(group).orderBy(F.desc("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(group, "_blk", F.min("_bm").over(wb).alias("_carry"))
    return d.join(blocks, [group, "_blk"], "left").withColumn(
        "_later_min", F.least("_local", "_carry")).drop("_blk", "_local", "_carry")


def corpus_ingest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: stored rows, distinct lines, re-deliveries, null/blank/CR lines and gaps.

    Each row's text is reduced to three flags where it is read, so no shuffle carries text."""
    stripped = F.regexp_replace("line", "\\r\\z", "")
    flags = CorpusFlow(spark, tables_dir).novel_lines.select(
        "file_name", "line_no", F.col("line").isNull().alias("_null"),
        F.coalesce(stripped.rlike(f"^{WHITESPACE_CLASS}*\\z"), F.lit(False)).alias("_blank"),
        F.coalesce(F.col("line").endswith("\r"), F.lit(False)).alias("_cr"))
    lines = flags.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.max(c).alias(c) for c in ("_null", "_blank", "_cr")])
    per = lines.groupBy("file_name").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.count_if("_null").alias("null_lines"), F.count_if("_blank").alias("blank_lines"),
        F.count_if("_cr").alias("cr_lines"), F.max("line_no").alias("_max"))
    return per.select(
        "file_name", "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated"),
        F.col("null_lines").cast("long"), F.col("blank_lines").cast("long"), F.col("cr_lines").cast("long"),
        (F.col("_max") + 1 - F.col("lines")).cast("long").alias("missing"))


def name_list_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious name list entries: repeats, delimiters, byte-order marks,
    full-width or Latin letters, and names that prefix other names."""
    from castnet.sources.dictionary import name_pieces
    flow = CorpusFlow(spark, tables_dir)
    pieces = name_pieces(flow.table("name_lists"))
    occ = pieces.groupBy("name").agg(F.count(F.lit(1)).alias("occurrences"))
    prefixes = _prefix_names(occ.select("name"))
    flags = occ.join(prefixes, "name", "left").select(
        "name", "occurrences",
        F.array_compact(F.array(
            F.when(F.col("occurrences") > 1, F.lit("repeated")),
            F.when(F.col("name").rlike("[,\\t]"), F.lit("delimiter")),
            F.when(F.col("name").contains("﻿"), F.lit("bom")),
            F.when(F.col("name").rlike("[\\x{FF01}-\\x{FF5E}]"), F.lit("fullwidth")),
            F.when(F.col("name").rlike("[A-Za-z]"), F.lit("latin")),
            F.when(F.col("_is_prefix"), F.lit("prefix")),
        )).alias("issues"))
    return flags.select("name", F.explode("issues").alias("issue"), "occurrences")


def _prefix_names(names: DataFrame) -> DataFrame:
    """Names that are a proper prefix of another name, by joining every proper
    prefix of every name (bounded by the name length) against the names."""
    prefixes = names.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length("name") - 1, F.lit(1))),
                              lambda k: F.substr(F.col("name"), F.lit(1), k))).alias("p"),
        F.length("name").alias("_len"))
    proper = prefixes.where(F.length("p") < F.col("_len")).select(F.col("p").alias("name")).distinct()
    return names.join(proper, "name", "left_semi").withColumn("_is_prefix", F.lit(True))


def approx_distinct_names_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names per book from a theta sketch of up to 2^14 hashes, which is exact for books with fewer names."""
    mentions = CorpusFlow(spark, tables_dir).mentions.select("book", "name")
    return mentions.groupBy("book").agg(F.expr("theta_sketch_estimate(theta_sketch_agg(name, 14))").cast("long").alias("distinct_names"))


def approx_heavy_pairs(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Pairs holding at least ``share`` of all pair counts, found without counting the others."""
    return G.heavy_pairs(CorpusFlow(spark, tables_dir).scenes, share).withColumnRenamed("cnt", "cnt_estimate")


def book_cast_similarity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Book pairs whose casts have Jaccard similarity of at least ``threshold``.

    A set-similarity join with prefix filtering: names are ordered from rare
    to frequent, and each cast contributes only its first
    |cast| - ceil(threshold * |cast|) + 1 names.  Two casts meeting the
    threshold must share one of those prefix names, so candidates are
    generated only through rare names, and a name shared by every book never
    forms all pairs of books.  A length filter and an exact intersection
    finish the job.
    """
    from castnet.operators.similarity import jaccard_join
    casts = CorpusFlow(spark, tables_dir).mentions.select("book", "name").distinct()
    return jaccard_join(casts, "book", "name", threshold).select(
        F.col("left").alias("book_a"), F.col("right").alias("book_b"), "shared", "union_size", "jaccard")


def name_embeddings(spark: SparkSession, tables_dir: str, dim: int = 32) -> DataFrame:
    """A ``dim``-dimensional vector per name of the corpus co-occurrence graph,
    for cosine-similarity search (fast random projection)."""
    from castnet.operators.embeddings import fastrp
    return fastrp(CorpusFlow(spark, tables_dir).pairs, dim=dim)


def nearest_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten names that keep the most similar company to each name, such as other names of the same character."""
    return nearest_nodes(CorpusFlow(spark, tables_dir).pairs)


def name_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each name enters and leaves each book, and how long it stays away in between."""
    return scene_timeline(CorpusFlow(spark, tables_dir).scenes)


def bridge_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shortest paths between other names lead through each name of the corpus."""
    return betweenness(CorpusFlow(spark, tables_dir).pairs)
