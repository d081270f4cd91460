"""Betweenness against counting all shortest paths, and on graphs whose answer is known."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from castnet.operators.betweenness import betweenness


def by_definition(ties):
    """Lengths and numbers of shortest paths between all pairs, then each node's share of them."""
    near = defaultdict(set)
    for a, b in ties:
        near[a].add(b)
        near[b].add(a)
    far, paths = {}, {}
    for s in near:
        far[s], paths[s], reached = {s: 0}, {s: 1}, [s]
        for v in reached:
            for w in near[v] - {v}:
                if w not in far[s]:
                    far[s][w], paths[s][w] = far[s][v] + 1, 0
                    reached.append(w)
                if far[s][w] == far[s][v] + 1:
                    paths[s][w] += paths[s][v]
    found = dict.fromkeys(near, 0.0)
    for s, t in combinations(near, 2):
        for v in set(far[s]) - {s, t}:
            if t in far[s] and far[s][v] + far[v][t] == far[s][t]:
                found[v] += paths[s][v] * paths[v][t] / paths[s][t]
    return found


@pytest.mark.parametrize("seed, sources, nodes, at_once", [(1, 256, 2048, 10**9), (2, 4, 7, 10**9), (3, 5, 8, 200)])
def test_betweenness_equals_counting_all_paths(spark, seed, sources, nodes, at_once):
    draw = random.Random(seed)
    ties = {(f"n{draw.randint(0, 24)}", f"n{draw.randint(0, 24)}") for _ in range(34)}
    ties |= {(f"m{k}", f"m{k + 1}") for k in range(5)} | {("alone", "alone")}
    edges = spark.createDataFrame(sorted(ties) + sorted(ties)[:3], "src string, dst string")
    got = {r["node"]: r["betweenness"] for r in betweenness(edges, sources, nodes, at_once).collect()}
    want = by_definition(ties)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[v], want[v], abs_tol=1e-9) for v in want)


def test_no_ties(spark):
    assert betweenness(spark.createDataFrame([], "src string, dst string")).collect() == []
