"""Imports that lose nothing, name list files, and exact rank rounding."""

from decimal import Decimal

import pytest

from castnet.operators.ranking import pagerank_step
from castnet.operators.similarity import jaccard_join
from castnet.plans import runs
from castnet.sources.dictionary import read_name_files

LINES = {
    "pair_lines": (runs.import_pair_lines, ["A,B\t3", "A,B\t3\r", "A,B", "A,B\t0"], 1),
    "scene_lines": (runs.import_scene_lines, ["book\tA B ", "no tab"], 1),
    "ranked_graph_lines": (runs.import_ranked_graph, ["A\t0.12345678|B 12345.5 ", "B\t5000000000.5|", "A\t1.0|B", "C\t1.0\n|"], 2),
    "community_lines": (runs.import_community_lines, ["A\t1 B", "C\t1 B\r", "A\tx B"], 2),
}


@pytest.mark.parametrize("table", LINES)
def test_every_line_is_imported_or_quarantined(spark, tmp_path, table):
    load, lines, valid = LINES[table]
    spark.createDataFrame([(1, line) for line in lines], "run_id long, line string").write.parquet(str(tmp_path / f"{table}.parquet"))
    rows = load(spark, str(tmp_path), str(tmp_path / "out")).collect()
    bad = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert len(rows) == valid and {r["line"] for r in bad} == set(lines[valid:]) and all(r["reason"] for r in bad)
    if table == "ranked_graph_lines":
        found = {r["node"]: (r["rank"], [tuple(n) for n in r["neighbors"]]) for r in rows}
        assert found == {"A": (0.12345678, [("B", 12345.5)]), "B": (5000000000.5, [])}


def test_numbers_of_any_size_are_read_and_ranked(spark, tmp_path):
    lines = ["A\t1e21|B 1e-20 C 2 ", "B\t0.5|A 1e30 C 0.25 C 0.25 ", "C\t1e-20|D 1 "]
    spark.createDataFrame([(1, line) for line in lines], "run_id long, line string").write.parquet(str(tmp_path / "ranked_graph_lines.parquet"))
    found = {r["node"]: (r["rank"], [tuple(n) for n in r["neighbors"]]) for r in runs.import_ranked_graph(spark, str(tmp_path)).collect()}
    assert found == {"A": (1e21, [("B", 1e-20), ("C", 2.0)]), "B": (0.5, [("A", 1e30), ("C", 0.5)]), "C": (1e-20, [("D", 1.0)])}
    # The largest inflow of a round is 10^12; D gets nothing from C, whose rank is below a millionth.
    ranks = {r["node"]: r["rank"] for r in runs.pagerank_step(spark, str(tmp_path)).collect()}
    assert ranks == {"A": 0.2 + 0.8 * 5 * 10**11, "B": 0.2, "C": 0.2 + 0.8 * 10**12, "D": 0.2}
    assert len(runs.pagerank_fixed_rounds(spark, str(tmp_path)).collect()) == 4


@pytest.mark.parametrize("split_bytes", ["128m", "7"])
def test_name_files_keep_names_and_line_positions(spark, tmp_path, split_bytes):
    long = [f"name{k}" for k in range(40)]
    (tmp_path / "名单 a+b%.txt").write_bytes("\ufeffX Y\r\n\n a\rb \nZ\n".encode())
    (tmp_path / "long.txt").write_bytes("\r\n".join(long).encode())
    (tmp_path / "empty.txt").write_bytes(b"")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = sorted(tuple(r) for r in read_name_files(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [("long.txt", k, name) for k, name in enumerate(long)] + [
        ("名单 a+b%.txt", k, line) for k, line in enumerate(["\ufeffX Y", "", " a\rb ", "Z"])]


@pytest.mark.parametrize("weight, rank, old, want, moved", [
    ("0.63500001", "0.999999", "0.707999", 0.707999, False),   # a hair below one half
    ("0.635000625", "1", "0.708001", 0.708001, False),          # exactly one half rounds up
    ("1", "1", "0.999999", 1.0, False),                         # exactly one millionth apart
    ("1.00000000001", "1", "0.999999", 1.0, True),              # just above one millionth
    ("12345.5", "2", "1", 19753.0, True),
])
def test_ranks_are_rounded_and_compared_exactly(spark, weight, rank, old, want, moved):
    edges = spark.createDataFrame([(1, "A", "B", Decimal(weight))], "run_id long, src string, dst string, weight decimal(38,18)")
    ranks = spark.createDataFrame([(1, "A", Decimal(rank)), (1, "B", Decimal(old))], "run_id long, node string, rank decimal(20,6)")
    row = pagerank_step(edges, ranks).where("node = 'B'").first()
    assert (row["rank"], row["moved"]) == (want, moved)


def test_sets_exactly_at_the_threshold_are_found(spark):
    sets = [("a", f"n{k:02}") for k in range(20)] + [("b", f"n{k:02}") for k in range(9, 20)]
    rows = jaccard_join(spark.createDataFrame(sets, "book string, name string"), "book", "name", 0.55).collect()
    assert [(r["left"], r["right"], r["shared"]) for r in rows] == [("a", "b", 11)]
