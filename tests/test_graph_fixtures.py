"""Ranking and label propagation on small graphs with hand-computed answers."""

import re

import pytest

from castnet.operators import graph as G
from castnet.operators import labels as L
from castnet.operators import ranking as R


def _sym(spec):
    """'AB3 AC1' -> both directions of every listed pair with its count."""
    rows = []
    for a, b, c in re.findall(r"([A-Z])([A-Z])(\d+)", spec):
        rows += [("g", a, b, int(c)), ("g", b, a, int(c))]
    return rows


def _edges(spark, rows):
    return spark.createDataFrame(rows, "g string, src string, dst string, cnt long")


def _ranks(spark, rows, **kw):
    edges = G.with_strength(_edges(spark, rows), ["g"])
    return {r["node"]: (r["rank"], r["rounds"], r["converged"]) for r in R.pagerank(edges, ["g"], **kw).collect()}


def _labels(spark, rows, rounds):
    out = L.label_propagation(_edges(spark, rows), rounds, ["g"]).collect()
    return "".join(r["label"] for r in sorted(out, key=lambda r: r["node"]))


def test_triangle_stops_after_one_round(spark):
    ranks = _ranks(spark, _sym("AB1 AC1 BC1"))
    assert {n: v[0] for n, v in ranks.items()} == {"A": 1.0, "B": 1.0, "C": 1.0}
    assert {v[1:] for v in ranks.values()} == {(1, True)}


def test_one_directed_edge(spark):
    ranks = _ranks(spark, [("g", "A", "B", 1)])
    assert ranks == {"A": (0.2, 3, True), "B": (0.36, 3, True)}


def test_star_cycles_and_answers_with_the_cap_parity(spark):
    ranks = _ranks(spark, _sym("AB3 AC1"))
    assert ranks == {"A": (1.444442, 1000, False), "B": (1.066668, 1000, False), "C": (0.488889, 1000, False)}


def test_star_first_rounds(spark):
    edges = G.with_strength(_edges(spark, _sym("AB3 AC1")), ["g"])
    one = {r["node"]: r["rank"] for r in R.pagerank(edges, ["g"], tol=None, max_iter=1).collect()}
    two = {r["node"]: r["rank"] for r in R.pagerank(edges, ["g"], tol=None, max_iter=2).collect()}
    assert one == {"A": 1.8, "B": 0.8, "C": 0.4}
    assert two == {"A": 1.16, "B": 1.28, "C": 0.56}


TWO_CLIQUES = "AB6 AC5 AD4 BC3 BD2 CD2 DE1 EF6 EG5 EH4 FG3 FH2 GH2"


def test_two_cliques_ranks(spark):
    ranks = _ranks(spark, _sym(TWO_CLIQUES))
    want = {"E": 1.370721, "A": 1.277686, "F": 0.981977, "B": 0.971684, "G": 0.909427, "C": 0.899632,
            "D": 0.826386, "H": 0.762486}
    assert {n: v[0] for n, v in ranks.items()} == want
    assert {v[1:] for v in ranks.values()} == {(24, True)}


def _tagged(graph, rows):
    return [(graph, a, b, c) for _, a, b, c in rows]


@pytest.mark.parametrize("check_every", [3, 7])
def test_graphs_stopping_at_different_rounds_of_one_batch(spark, check_every):
    # Stops after 1 round, after 3, after 24, and keeps moving until the cap.
    graphs = {"tri": _sym("AB1 AC1 BC1"), "edge": [("g", "A", "B", 1)],
              "cliques": _sym(TWO_CLIQUES), "star": _sym("AB3 AC1")}
    rows = [row for name, spec in graphs.items() for row in _tagged(name, spec)]
    edges = G.with_strength(_edges(spark, rows), ["g"])
    got = {(r["g"], r["node"]): (r["rank"], r["rounds"], r["converged"])
           for r in R.pagerank(edges, ["g"], max_iter=30, check_every=check_every).collect()}
    alone = {}
    for name, spec in graphs.items():
        for node, v in _ranks(spark, spec, max_iter=30, check_every=1).items():
            alone[(name, node)] = v
    assert got == alone
    assert got[("tri", "A")] == (1.0, 1, True)
    assert got[("edge", "B")] == (0.36, 3, True)
    assert got[("cliques", "E")] == (1.370721, 24, True)
    assert got[("star", "A")][1:] == (30, False)


@pytest.mark.parametrize("rounds,want", [(1, "BAAAFEEE"), (2, "ABAAEFEE"), (3, "AAAAEEEE"), (5, "AAAAEEEE")])
def test_two_cliques_labels(spark, rounds, want):
    assert _labels(spark, _sym(TWO_CLIQUES), rounds) == want


@pytest.mark.parametrize("spec,rounds,want", [
    ("AB1", 0, "AB"), ("AB1", 1, "BA"), ("AB1", 2, "AB"), ("AB1", 5, "BA"),
    ("AB3 AC1", 1, "BAA"), ("AB3 AC1", 2, "ABB"), ("AB3 AC1", 4, "ABB"),
    ("AB1 AC1 BC1", 1, "BAA"), ("AB1 AC1 BC1", 2, "AAA"),
])
def test_label_edge_cases(spark, spec, rounds, want):
    assert _labels(spark, _sym(spec), rounds) == want


def test_one_directed_edge_labels(spark):
    assert _labels(spark, [("g", "A", "B", 1)], 1) == "BB"
    assert _labels(spark, [("g", "A", "B", 1)], 3) == "BB"


def test_numbering_and_listing_orders(spark):
    labels = spark.createDataFrame([("g", f"x{i:02d}", f"n{i:02d}") for i in range(1, 12)],
                                   "g string, node string, label string")
    numbered = L.number_communities(labels, ["g"])
    assert sorted((r["label"], r["community_id"]) for r in numbered.collect()) == \
        [(f"n{i:02d}", i) for i in range(1, 12)]
    text = L.gather_communities(numbered, ["g"], order="text").orderBy("position").collect()
    assert [r["community_id"] for r in text] == [1, 10, 11, 2, 3, 4, 5, 6, 7, 8, 9]
    numeric = L.gather_communities(numbered, ["g"], order="numeric").orderBy("position").collect()
    assert [r["community_id"] for r in numeric] == list(range(1, 12))


def test_end_to_end_graph(spark):
    rows = _sym("AB4 AC2 BC2 CD1 DE3 DF2 EF2")
    ranks = _ranks(spark, rows)
    assert ranks == {"A": (1.057926, 29, True), "B": (1.057926, 29, True), "C": (0.917809, 29, True),
                     "D": (1.151869, 29, True), "E": (0.990384, 29, True), "F": (0.824088, 29, True)}
    labels = L.label_propagation(_edges(spark, rows), 5, ["g"])
    ids = {r["node"]: r["community_id"] for r in L.number_communities(labels, ["g"]).collect()}
    assert ids == {"A": 2, "B": 1, "C": 1, "D": 4, "E": 3, "F": 3}
