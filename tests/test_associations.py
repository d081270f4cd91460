"""Association of names and the course of their ranks, against plain Python models."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import floor

import pytest

from castnet.operators import graph as G
from castnet.operators import ranking as R


def test_lift_of_every_pair(spark):
    scenes = [["A", "B"], ["A", "B"], ["A", "C"], ["A", "B", "D"], ["C", "D"]]
    single = Counter(n for s in scenes for n in s)
    pairs = Counter(p for s in scenes for p in combinations(s, 2))
    want = {(a, b, n, single[a], single[b], n * len(scenes) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    df = spark.createDataFrame([(s,) for s in scenes], "names array<string>")
    assert {tuple(r) for r in G.pair_association(df).collect()} == want
    assert G.pair_association(df.limit(0)).count() == 0


def _trajectory(edges, cap=1000):
    """[(node, round, rank, moved)] in exact arithmetic, ranks in millionths."""
    strength = Counter()
    for (src, _), n in edges.items():
        strength[src] += n
    ranks = {n: 1_000_000 for e in edges for n in e}
    before, out = None, []
    for k in range(1, cap + 1):
        raw = {n: Fraction(200_000) for n in ranks}
        for (src, dst), n in edges.items():
            raw[dst] += Fraction(4, 5) * Fraction(n, strength[src]) * ranks[src]
        new = {n: floor(r + Fraction(1, 2)) for n, r in raw.items()}
        moved = {n: abs(raw[n] - ranks[n]) > 1 for n in ranks}
        out += [(n, k, new[n] / 1_000_000, moved[n]) for n in ranks]
        if not any(moved.values()) or new == before:
            break
        before, ranks = ranks, new
    return sorted(out)


@pytest.mark.parametrize("undirected", [
    {"AB": 3, "BC": 1, "AC": 2, "CD": 5},
    {"AB": 1, "AC": 1, "AD": 1},  # a star, whose ranks may alternate
    {"AB": 1},
])
def test_ranks_after_every_round(spark, tmp_path, undirected):
    edges = {e: n for p, n in undirected.items() for e in ((p[0], p[1]), (p[1], p[0]))}
    df = spark.createDataFrame([(0, a, b, n) for (a, b), n in edges.items()], "graph int, src string, dst string, cnt long")
    got = R.rank_trajectory(G.with_strength(df, ["graph"]), ["graph"], str(tmp_path / "rounds"))
    assert sorted(tuple(r) for r in got.select("node", "round", "rank", "moved").collect()) == _trajectory(edges)


def test_no_edges_have_no_rounds(spark, tmp_path):
    none = spark.createDataFrame([], "graph int, src string, dst string, cnt long")
    assert R.rank_trajectory(G.with_strength(none, ["graph"]), ["graph"], str(tmp_path / "rounds")).count() == 0


def test_heavy_pairs_among_many_rare_ones(spark):
    # Made-up scenes: 60,000 pairs that occur once, and six with known counts around the limit.
    rare = [[f"r{k}", f"s{k}", f"t{k}"] for k in range(10_000)]
    heavy = {("A", "B"): 900, ("C", "D"): 70, ("E", "F"): 64, ("G", "H"): 62, ("I", "J"): 55, ("K", "L"): 300}
    scenes = rare + [list(p) for p, n in heavy.items() for _ in range(n)]
    total = sum(len(s) * (len(s) - 1) for s in scenes)
    df = spark.createDataFrame([(s,) for s in scenes], "names array<string>").repartition(7)
    want = {(*p, n) for (a, b), n in heavy.items() if n >= 0.001 * total for p in ((a, b), (b, a))}
    assert 6 <= len(want) < 12
    assert {tuple(r) for r in G.heavy_pairs(df, 0.001).collect()} == want
    assert G.heavy_pairs(df.limit(0), 0.001).collect() == []
