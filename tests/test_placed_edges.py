"""Rank rounds over edges that are placed by source: same ranks, and no edge is shuffled."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from castnet.operators import placed, ranking


@pytest.fixture
def graphs(spark):
    draw = random.Random(8)
    ties = {(g, f"n{draw.randint(0, 12)}", f"n{draw.randint(0, 12)}") for g in (1, 2) for _ in range(50)}
    ties |= {(1, "hub", f"n{k}") for k in range(12)} | {(1, f"n{k}", "hub") for k in range(9)}
    return spark.createDataFrame([(*t, draw.randint(1, 9)) for t in sorted(ties)], "run_id long, src string, dst string, cnt long").withColumn(
        "strength", F.expr("sum(cnt) over (partition by run_id, src)"))


def test_placed_edges_give_the_same_ranks(spark, graphs, monkeypatch, tmp_path):
    want = sorted(map(tuple, ranking.pagerank(graphs, max_iter=30).collect()))
    monkeypatch.setattr(placed.placed_by_source.__wrapped__, "__defaults__", (4,))
    folder = str(tmp_path / "ranks")
    assert sorted(map(tuple, ranking.pagerank(graphs, max_iter=30, buckets=3, state_dir=folder).collect())) == want
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("edges_")]


def _ancestors(plan, leaf):
    """The operators above the first line of ``plan`` that holds ``leaf``, nearest first."""
    lines = plan.splitlines()
    at = next(k for k, line in enumerate(lines) if leaf in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-|"))
    found, level = [], depth(lines[at])
    for line in reversed(lines[:at]):
        if depth(line) < level:
            level = depth(line)
            found.append(line.lstrip(" :+-|*"))
    return found


@pytest.mark.parametrize("again", [False, True])
def test_no_edge_is_shuffled_before_it_meets_its_rank(spark, graphs, tmp_path, again):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        state = ranking.initial_state(graphs, ["run_id"])
        want = sorted(map(tuple, ranking.rank_round(graphs, state, ["run_id"]).collect()))
        for _ in range(1 + again):  # the second time, the stored edges are used again
            with placed.placed_by_source(graphs, ["run_id"], str(tmp_path), 8, part_edges=4) as edges:
                assert edges.hubs.where("src = 'hub' and _parts = 3").count() == 1
                stepped = ranking.rank_round(edges, state, ["run_id"])
                above = _ancestors(stepped._jdf.queryExecution().executedPlan().toString(), "Bucketed: true")
                joined = next(k for k, line in enumerate(above) if "Join" in line)
                assert not any("Exchange" in line for line in above[:joined])
                assert sorted(map(tuple, stepped.collect())) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("buckets", [None, 3])
def test_rounds_hold_no_names(spark, graphs, tmp_path, buckets):
    """A graph's name and its nodes' names are long; edges and ranks must be sorted and joined by one number."""
    ranking.pagerank(graphs, max_iter=2, buckets=buckets, state_dir=str(tmp_path))
    edges = spark.read.parquet(str(tmp_path / "numbered-edges"))
    assert {c: t for c, t in edges.dtypes if c in ("run_id", "src", "dst")} == {"src": "bigint", "dst": "bigint"}
    assert dict(spark.read.parquet(str(tmp_path / "round-00002")).dtypes)["node"] == "bigint"


def test_weights_of_one_and_more_keep_every_place(spark):
    weights = ["0.123456789012345678", "1", "3.000000000000000001", "250000.5"]
    edges = spark.createDataFrame([(1, f"n{k}", "to", w) for k, w in enumerate(weights)], "run_id long, src string, dst string, w string").select(
        "run_id", "src", "dst", F.col("w").cast(ranking.WEIGHT_TYPE).alias("weight"))
    start = ranking.initial_state(edges, ["run_id"])
    ranks = {r["node"]: r["rank"] for r in ranking.rank_round(edges, start, ["run_id"]).collect()}
    exact = Decimal("0.2") + Decimal("0.8") * sum(map(Decimal, weights))
    assert ranks["to"] == exact.quantize(Decimal("0.000001"), ROUND_HALF_UP)
