"""Mixed sources against targets found by resharing step by step, and rates against their definition."""

import math
import random
from collections import defaultdict

import pytest

from castnet.llm import mixing


def shares_by_steps(words, weights, most):
    """Shares all words by weight, and what exceeds a source's limit again among the rest."""
    target, open_, left = dict.fromkeys(words, 0.0), set(words), float(sum(words.values()))
    while open_ and left > 1e-9:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        above = {s for s in open_ if target[s] >= most * words[s]}
        left = sum(target[s] - most * words[s] for s in above)
        for s in above:
            target[s] = float(most * words[s])
        open_ -= above
    return target


def _documents(seed):
    draw = random.Random(seed)
    docs = []
    for k, source in enumerate(["big", "b", None, "", "tiny", "éa", "alike"]):
        for _ in range([900, 60, 80, 40, 3, 120, 200][k]):
            docs.append((source, 7 if source == "alike" else int(draw.lognormvariate(4, 1.3)) * (draw.random() > 0.05)))
    return [(i, source, size) for i, (source, size) in enumerate(docs)]


def test_every_source_takes_its_share(spark):
    docs = _documents(1)
    weights = {s: 1 + k % 3 for k, s in enumerate(["", "alike", "b", "big", "tiny", "éa", None])}
    df = spark.createDataFrame(docs, "doc_id long, source string, size int")
    shares = spark.createDataFrame(list(weights.items()), "source string, weight int")
    rows = mixing.mix_sources(df, shares).collect()
    assert sorted((r["doc_id"], r["source"], r["size"]) for r in rows) == docs

    words, taken, smallest, by_size = defaultdict(int), defaultdict(int), {}, defaultdict(list)
    for r in rows:
        s = r["source"]
        words[s] += r["size"]
        taken[s] += r["copies"] * r["size"]
        if r["size"]:
            smallest[s] = min(smallest.get(s, r["size"]), r["size"])
            by_size[s, r["size"]].append(r["copies"])
        assert 0 <= r["copies"] <= 3
    target = shares_by_steps(words, weights, 3)
    assert any(math.isclose(target[s], 3 * words[s]) for s in words)
    for r in rows:
        assert r["source_size"] == words[r["source"]] and math.isclose(r["target"], target[r["source"]], rel_tol=1e-9)
    for s in words:
        assert abs(taken[s] - target[s]) <= smallest[s] + 1e-3 * target[s]
    assert all(max(c) - min(c) <= 1 for c in by_size.values())

    again = mixing.mix_sources(df.repartition(5), shares).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)


def test_rates_solve_the_balancing_problem(spark):
    sizes = [("a", size, n) for size, n in [(1, 9), (10, 40), (50, 30), (400, 7), (5000, 1)]]
    counted = spark.createDataFrame([(False, s, size, n) for s, size, n in sizes], "_unnamed boolean, _source string, size long, n long")
    total = sum(size * n for _, size, n in sizes)
    for factor in (0.001, 0.6, 2.9, 3.0):
        sources = spark.createDataFrame([(False, "a", total, factor * total)], "_unnamed boolean, _source string, words long, target double")
        tilt = mixing.balance(counted, sources, 3).first()["tilt"]
        expected = sum(n * size * min(3.0, math.exp(min(tilt * size, 9.0))) for _, size, n in sizes)
        assert math.isclose(expected, factor * total, rel_tol=1e-6)


def test_odd_tables(spark):
    schema = "doc_id long, source string, size long"
    shares = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.mix_sources(spark.createDataFrame([], schema), shares).collect() == []
    empty = mixing.mix_sources(spark.createDataFrame([(1, "a", 0), (None, None, 0)], schema), shares).collect()
    assert [(r["source_size"], r["target"], r["copies"]) for r in empty] == [(0, 0.0, 0)] * 2
    # Repeated rows count each, and a source without a weight is left out.
    rows = mixing.mix_sources(spark.createDataFrame([(1, "a", 5)] * 4 + [(2, "b", 20)], schema), shares).collect()
    assert sorted((r["doc_id"], r["target"], r["copies"]) for r in rows) == [(1, 40.0, 2)] * 4 + [(2, 0.0, 0)]
