"""Parsing and writing the four text formats, including malformed lines."""

from pyspark.sql import functions as F

from castnet.sources import formats as FM


def _lines(spark, lines):
    return spark.createDataFrame([(1, x) for x in lines], "run_id long, line string")


def test_pair_lines_quarantine_and_parallel_edges(spark):
    # Made-up pair lines: valid, repeated, self-pair, and every malformed kind.
    lines = ["A,B\t3", "A,B\t3", "B,A\t3", "A,A\t2", "A,B", "A,B\t", "A,B\tx", "A,B\t0", "A,B\t-3",
             "A,B\t7.5", "A, B\t1", "\tA,B\t1", "A,B,C\t1", "A\t1", "A,B\t1\t2"]
    edges, quarantine = FM.parse_pair_lines(_lines(spark, lines))
    got = sorted(tuple(r) for r in edges.select("src", "dst", "cnt", "parallel").collect())
    assert got == [("A", "A", 2, 1), ("A", "B", 6, 2), ("B", "A", 3, 1)]
    assert quarantine.count() == len(lines) - 4
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_pair_text_round_trip(spark):
    df = spark.createDataFrame([("A", "B", 3), ("a b", "C", 1), ("x,y", "C", 1)], "src string, dst string, cnt long")
    text = df.select(FM.pair_text(F.col("src"), F.col("dst"), F.col("cnt")).alias("line"))
    assert sorted(r["line"] for r in text.where(F.col("line").isNotNull()).collect()) == ["A,B\t3"]
    back, _ = FM.parse_pair_lines(text.where(F.col("line").isNotNull()).withColumn("run_id", F.lit(1)))
    assert [tuple(r) for r in back.select("src", "dst", "cnt").collect()] == [("A", "B", 3)]


def test_scene_lines(spark):
    # Made-up scene lines: spaces in the book, doubled and trailing spaces, no tab, empty name list.
    lines = ["my book\tA B ", "b\tA  A B", "b A B", "b\t"]
    scenes, quarantine = FM.parse_scene_lines(_lines(spark, lines))
    got = sorted((r["book"], tuple(r["names"])) for r in scenes.collect())
    assert got == [("b", ()), ("b", ("A", "A", "B")), ("my book", ("A", "B"))]
    assert [r["line"] for r in quarantine.collect()] == ["b A B"]


def test_adjacency_lines(spark):
    # Made-up adjacency lines: fresh, iterated, sorted, empty list, repeated node, and malformed ones.
    lines = ["A\t1.0|B 0.75 C 0.25 ", "B\t0.377578|A 1.0 ", "C\t1.8|A 5.0E-4", "D\t0.200000|",
             "D\t0.3|E 0.5", "E 1.0|A 1.0", "F\t1.0 A 1.0", "G\t1.0|A", "H\t1.0|A -0.5", "I\t-1|A 1.0",
             "J\tx|A 1.0", "A\t1.0|B 0.75 C 0.25 "]
    nodes, edges, quarantine = FM.parse_adjacency_lines(_lines(spark, lines))
    adj = {r["node"]: (r["rank"], [(n["dst"], n["weight"]) for n in r["neighbors"]])
           for r in FM.adjacency_rows(nodes, edges).collect()}
    assert adj == {"A": (1.0, [("B", 0.75), ("C", 0.25)]), "B": (0.377578, [("A", 1.0)]),
                   "C": (1.8, [("A", 0.0005)]), "D": (0.3, [("E", 0.5)])}
    assert quarantine.count() == 6


def test_adjacency_text_forms(spark):
    df = spark.createDataFrame([("A", 1.8, [("B", 0.75), ("C", 1 / 2000)]), ("D", 0.2, [])],
                               "node string, rank double, neighbors array<struct<dst:string,weight:double>>")
    out = {r["node"]: r for r in df.select(
        "node",
        FM.fresh_adjacency_text(F.col("node"), F.col("neighbors")).alias("fresh"),
        FM.iterated_adjacency_text(F.col("node"), F.col("rank"), F.col("neighbors")).alias("iterated"),
        FM.sorted_adjacency_text(F.col("node"), F.col("rank"), F.col("neighbors")).alias("sorted"),
    ).collect()}
    assert out["A"]["fresh"] == "A\t1.0|B 0.75 C 5.0E-4 "
    assert out["A"]["iterated"] == "A\t1.800000|B 0.75 C 5.0E-4 "
    assert out["A"]["sorted"] == "A\t1.8|B 0.75 C 5.0E-4"
    assert out["D"]["sorted"] == "D\t0.2|"


def test_community_lines(spark):
    # Made-up listings: trailing space, the label 'null', repeats, malformed ids and labels.
    lines = ["A\t1 A", "A\t1 A ", "B\t2 null", "C\t0 C", "D\tx D", "E 1 E", "F\t3 ", "G\t1 A"]
    members, quarantine = FM.parse_community_lines(_lines(spark, lines))
    got = sorted(tuple(r) for r in members.select("node", "community_id", "label").collect())
    assert got == [("A", 1, "A"), ("B", 2, "null"), ("G", 1, "A")]
    assert quarantine.count() == 4
