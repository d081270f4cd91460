"""The four text formats of the flow, as distributed import and export jobs.

* scene lines      ``book<TAB>name name ... ``
* pair lines       ``src,dst<TAB>cnt``
* adjacency lines  ``node<TAB>rank|dst w dst w ``
* community lines  ``node<TAB>id label``

Importers parse a DataFrame of (group..., line) rows and return a pair
(valid rows, quarantine), the quarantine holding the group, the line and a
reason.  Exporters build the text column; writers store it with
``DataFrame.write.text`` so every task writes its own file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castnet.functions.text import (WHITESPACE_CLASS, WHITESPACE_RUN, double_text, float32_text,
                                    has_delimiter, six_decimals, split_words)
from castnet.operators.rounds import output_folder

#: Numbers for exact rank arithmetic.  Larger ones than ``LARGEST`` count as that there.
EXACT_TYPE = "decimal(38,18)"
LARGEST = 10**12

_NAME = "[^,\\t" + WHITESPACE_CLASS[1:-1] + "]+"
_PAIR_LINE = f"^({_NAME}),({_NAME})\\t([0-9]+)\\z"
_NUMBER = "^([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?\\z"


def _quarantine(df: DataFrame, group: Sequence[str], reason: Column) -> DataFrame:
    return df.where(reason.isNotNull()).select(*group, "line", reason.alias("reason"))


# ---------------------------------------------------------------- scenes

def parse_scene_lines(df: DataFrame, group: Sequence[str] = ("run_id",)) -> tuple[DataFrame, DataFrame]:
    """Scene text to (group, book, names); lines without a tab are quarantined.

    Names are the text after the first tab split on white space, order and
    repeats kept; every valid row is kept, repeated rows included.
    """
    group = list(group)
    has_tab = F.instr("line", "\t") > 0
    reason = F.when(~has_tab, F.lit("no tab"))
    parts = F.split("line", "\t", 2)
    valid = df.where(has_tab).select(
        *group, parts.getItem(0).alias("book"), split_words(F.get(parts, 1)).alias("names"))
    return valid, _quarantine(df, group, reason)


def scene_text(book: Column, names: Column) -> Column:
    """``book<TAB>`` then every name followed by one space."""
    return F.concat(book, F.lit("\t"), F.array_join(F.transform(names, lambda n: F.concat(n, F.lit(" "))), ""))


def scene_is_exportable(book: Column, names: Column) -> Column:
    """A scene can be written when its book has no tab and no name holds a delimiter."""
    return (F.instr(book, "\t") == 0) & (F.size(F.filter(names, has_delimiter)) == 0)


# ---------------------------------------------------------------- pairs

def parse_pair_lines(df: DataFrame, group: Sequence[str] = ("run_id",)) -> tuple[DataFrame, DataFrame]:
    """Pair text to per-group edges (src, dst, cnt, parallel).

    A valid line is ``src,dst<TAB>n`` with one tab, one comma, two non-empty
    names without white space and a count of at least 1 written as plain
    digits.  Repeated valid rows are parallel edges whose counts add up.
    """
    group = list(group)
    m = F.regexp_extract("line", _PAIR_LINE, 0) != ""
    cnt = F.regexp_extract("line", _PAIR_LINE, 3).try_cast("bigint")
    tabs = F.size(F.split("line", "\t")) - 1
    reason = (
        F.when(tabs == 0, F.lit("no tab"))
        .when(tabs > 1, F.lit("several tabs"))
        .when(~m, F.lit("malformed pair or count"))
        .when(cnt.isNull(), F.lit("count out of range"))
        .when(cnt < 1, F.lit("count below 1"))
    )
    parsed = df.select(
        *group, "line",
        F.regexp_extract("line", _PAIR_LINE, 1).alias("src"),
        F.regexp_extract("line", _PAIR_LINE, 2).alias("dst"),
        cnt.alias("cnt"), reason.alias("_reason"))
    edges = parsed.where(F.col("_reason").isNull()).groupBy(*group, "src", "dst").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.count(F.lit(1)).cast("int").alias("parallel"))
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        *group, "line", F.col("_reason").alias("reason"))
    return edges, quarantine


def pair_text(src: Column, dst: Column, cnt: Column) -> Column:
    """``src,dst<TAB>cnt``, or null when a name holds a delimiter."""
    return F.when(has_delimiter(src) | has_delimiter(dst), F.lit(None).cast("string")).otherwise(
        F.concat(src, F.lit(","), dst, F.lit("\t"), cnt.cast("string")))


# ---------------------------------------------------------------- adjacency

def _exact_number(text: Column) -> Column:
    return F.least(F.coalesce(text.try_cast(EXACT_TYPE), F.lit(LARGEST).cast(EXACT_TYPE)), F.lit(LARGEST).cast(EXACT_TYPE))


def parse_adjacency_lines(df: DataFrame, group: Sequence[str] = ("run_id",)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Adjacency text to (nodes, edges, quarantine).

    nodes: (group, node, rank) with the largest rank over a node's distinct
    valid lines; edges: (group, src, dst, weight) with the weights of a
    repeated neighbour added.  Ranks and weights are exact decimals for rank arithmetic, with
    18 places and at most ``LARGEST``; ``rank_read`` and ``weight_read`` are the numbers of any
    size as the text has them.
    """
    group = list(group)
    lines = df.select(*group, "line").distinct()
    tabs = F.size(F.split("line", "\t")) - 1
    parts = F.split("line", "\t", 2)
    body = F.get(parts, 1)
    bar = F.instr(body, "|")
    rank_txt = F.substring_index(body, "|", 1)
    rest = F.when(bar > 0, F.substr(body, bar + 1))
    tokens = F.filter(F.split(rest, " "), lambda t: t != "")
    parsed = lines.select(
        *group, "line", parts.getItem(0).alias("node"), rank_txt.alias("rank_txt"),
        tokens.alias("tokens"), tabs.alias("tabs"), bar.alias("bar"))
    # Neighbour and weight tokens, pairwise from the left, in one linear pass
    # each (index lookups inside a lambda would re-split the line per element).
    pair_re = "([^ ]+) +([^ ]+)"
    zipped = F.arrays_zip(F.regexp_extract_all(rest, F.lit(pair_re), 1).alias("dst"),
                          F.regexp_extract_all(rest, F.lit(pair_re), 2).alias("w"))
    parsed = parsed.withColumn(
        "pairs", F.coalesce(zipped, F.array().cast("array<struct<dst:string,w:string>>")))
    bad_weight = F.exists("pairs", lambda p: ~p["w"].rlike(_NUMBER))
    reason = (
        F.when(F.col("tabs") == 0, F.lit("no tab"))
        .when(F.col("tabs") > 1, F.lit("several tabs"))
        .when(F.length("node") == 0, F.lit("empty node"))
        .when(F.col("bar") == 0, F.lit("no '|'"))
        .when(~F.col("rank_txt").rlike(_NUMBER), F.lit("bad rank"))
        .when(F.size("tokens") % 2 == 1, F.lit("odd token count"))
        .when(bad_weight, F.lit("bad weight"))
    )
    parsed = parsed.withColumn("_reason", reason)
    valid = parsed.where(F.col("_reason").isNull())
    nodes = valid.groupBy(*group, "node").agg(
        F.max(_exact_number(F.col("rank_txt"))).alias("rank"), F.max(F.col("rank_txt").cast("double")).alias("rank_read"))
    edges = valid.select(*group, F.col("node").alias("src"), F.explode("pairs").alias("p")).select(
        *group, "src", F.col("p.dst").alias("dst"), _exact_number(F.col("p.w")).alias("weight"), F.col("p.w").cast("double").alias("_read")
    ).groupBy(*group, "src", "dst").agg(
        F.sum("weight").cast(EXACT_TYPE).alias("weight"),
        # Exact sums do not depend on the order of the lines; only numbers that need it are added as doubles.
        F.when(F.bool_and(F.col("weight").cast("double") == F.col("_read")), F.sum("weight").cast("double"))
        .otherwise(F.sum("_read")).alias("weight_read"))
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        *group, "line", F.col("_reason").alias("reason"))
    return nodes, edges, quarantine


def adjacency_rows(nodes: DataFrame, edges: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """One row per listed node: rank (double) and neighbours sorted by dst."""
    group = list(group)
    lists = edges.groupBy(*group, "src").agg(F.array_sort(F.collect_list(
        F.struct(F.col("dst"), F.col("weight_read").alias("weight")))).alias("neighbors"))
    return nodes.join(lists.withColumnRenamed("src", "node"), [*group, "node"], "left").select(
        *group, "node", F.col("rank_read").alias("rank"),
        F.coalesce("neighbors", F.array().cast("array<struct<dst:string,weight:double>>")).alias("neighbors"))


def _neighbor_text(neighbors: Column, trailing: bool) -> Column:
    parts = F.transform(neighbors, lambda n: F.concat(n["dst"], F.lit(" "), float32_text(n["weight"])))
    joined = F.array_join(parts, " ")
    return F.when(F.size(neighbors) == 0, F.lit("")).otherwise(
        F.concat(joined, F.lit(" ")) if trailing else joined)


def adjacency_text(node: Column, rank_text: Column, neighbors: Column, trailing: bool = True) -> Column:
    """``node<TAB>rank|dst w dst w `` with 32-bit float weights."""
    return F.concat(node, F.lit("\t"), rank_text, F.lit("|"), _neighbor_text(neighbors, trailing))


def fresh_adjacency_text(node: Column, neighbors: Column) -> Column:
    """A freshly normalised line: rank '1.0' and a trailing space after every pair."""
    return adjacency_text(node, F.lit("1.0"), neighbors, trailing=True)


def iterated_adjacency_text(node: Column, rank: Column, neighbors: Column) -> Column:
    """A line after a rank round: six-decimal rank."""
    return adjacency_text(node, six_decimals(rank), neighbors, trailing=True)


def sorted_adjacency_text(node: Column, rank: Column, neighbors: Column) -> Column:
    """A sorted line: shortest rank text and no trailing space."""
    return adjacency_text(node, double_text(rank), neighbors, trailing=False)


# ---------------------------------------------------------------- communities

_COMMUNITY = "(?s)^([^\\t]*)\\t([0-9]+) (.*)\\z"


def parse_community_lines(df: DataFrame, group: Sequence[str] = ("run_id",)) -> tuple[DataFrame, DataFrame]:
    """Listing text to distinct (group, node, community_id, label) memberships."""
    group = list(group)
    m = F.regexp_extract("line", _COMMUNITY, 0) != ""
    cid = F.regexp_extract("line", _COMMUNITY, 2).try_cast("bigint")
    label = F.regexp_replace(F.regexp_extract("line", _COMMUNITY, 3), WHITESPACE_RUN + "\\z", "")
    node = F.regexp_extract("line", _COMMUNITY, 1)
    tabs = F.size(F.split("line", "\t")) - 1
    reason = (
        F.when(tabs == 0, F.lit("no tab"))
        .when(~m, F.lit("malformed id or label"))
        .when(F.length(node) == 0, F.lit("empty node"))
        .when(cid.isNull(), F.lit("id out of range"))
        .when(cid < 1, F.lit("id below 1"))
        .when(F.length(label) == 0, F.lit("empty label"))
    )
    parsed = df.select(*group, "line", node.alias("node"), cid.alias("community_id"),
                       label.alias("label"), reason.alias("_reason"))
    valid = parsed.where(F.col("_reason").isNull()).select(
        *group, "node", "community_id", "label").distinct()
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        *group, "line", F.col("_reason").alias("reason"))
    return valid, quarantine


def member_text(node: Column, community_id: Column, label: Column) -> Column:
    """``node<TAB>id label``."""
    return F.concat(node, F.lit("\t"), community_id.cast("string"), F.lit(" "), label)


def member_is_exportable(node: Column, label: Column) -> Column:
    """A membership can be written when neither node nor label holds white space."""
    return ~node.rlike(WHITESPACE_CLASS) & ~label.rlike(WHITESPACE_CLASS)


# ---------------------------------------------------------------- writing

def write_lines(df: DataFrame, text_col: str, path: str, partition_by: Sequence[str] = (),
                ordered: bool = False) -> str:
    """Writes one text line per row, each task its own part files, unless an earlier run has
    finished the output at ``path``.  Returns the folder that holds it.

    Rows are gathered by partition first, so that not every task writes into every partition;
    ``ordered`` rows are sorted by it already and stay where they are."""
    folder, finished = output_folder(df.sparkSession, path)
    if finished:
        return folder
    out = df.select(*partition_by, F.col(text_col).alias("value"))
    writer = out.write
    if partition_by:
        writer = (out if ordered else out.hint("rebalance", *partition_by)).write.partitionBy(*partition_by)
    writer.text(folder)
    return folder


def read_stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files of an earlier job as (run_id, line); files outside ``run_id=`` folders are run 0."""
    df = spark.read.option("lineSep", "\n").text(path)
    run = F.col("run_id") if "run_id" in df.columns else F.lit(0)
    return df.select(run.cast("bigint").alias("run_id"), F.col("value").alias("line"))


def read_lines(spark, path: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Read text lines back as (partition columns..., line)."""
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(*partition_cols, F.col("value").alias("line"))
