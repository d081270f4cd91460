import numpy as np
from pyspark.sql import functions as F

from castnet.operators.embeddings import fastrp, random_projection


def _brute_force(edges, nodes, projection, dim, coefficients):
    index = {n: k for k, n in enumerate(nodes)}
    p = np.zeros((len(nodes), len(nodes)))
    for s, d, c in edges:
        p[index[s], index[d]] += c
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1e-300)
    r = np.zeros((len(nodes), dim))
    for n, i, v in projection:
        r[index[n], i] = v
    out, cur = np.zeros_like(r), r
    for coefficient in coefficients:
        cur = p @ cur
        norms = np.linalg.norm(cur, axis=1, keepdims=True)
        cur = np.where(norms > 0, cur / np.where(norms > 0, norms, 1), 0)
        out += coefficient * cur
    return {n: out[index[n]] for n in nodes}


def test_fastrp_matches_dense_computation(spark):
    # Made-up names and counts; includes a repeated (parallel) edge and a hub.
    edges = [("a", "b", 3), ("b", "a", 3), ("a", "c", 1), ("c", "a", 1), ("b", "c", 2), ("c", "b", 2),
             ("d", "a", 5), ("a", "d", 5), ("e", "d", 1), ("d", "e", 1), ("a", "b", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, cnt long")
    dim, coefficients = 8, (1.0, 0.5)
    got = {r["node"]: np.array(r["embedding"]) for r in fastrp(df, dim=dim, coefficients=coefficients).collect()}
    nodes = sorted(got)
    projection = [tuple(r) for r in random_projection(
        spark.createDataFrame([(n,) for n in nodes], "node string"), dim, 17).collect()]
    want = _brute_force(edges, nodes, projection, dim, coefficients)
    for n in nodes:
        assert np.allclose(got[n], want[n], atol=1e-9), n


def test_fastrp_separates_two_cliques(spark):
    # Two made-up groups joined by one weak edge.
    left, right = ["l1", "l2", "l3", "l4"], ["r1", "r2", "r3", "r4"]
    edges = [(a, b, 5) for g in (left, right) for a in g for b in g if a != b]
    edges += [("l1", "r1", 1), ("r1", "l1", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, cnt long")
    emb = {r["node"]: np.array(r["embedding"]) for r in fastrp(df, dim=64).collect()}

    def cos(a, b):
        return float(emb[a] @ emb[b] / np.linalg.norm(emb[a]) / np.linalg.norm(emb[b]))

    assert cos("l2", "l3") > cos("l2", "r3")
    assert cos("r2", "r4") > cos("r2", "l4")
    assert all(len(v) == 64 for v in emb.values())
    assert df.select(F.col("src")).distinct().count() == len(emb)
