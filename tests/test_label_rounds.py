"""Community figures of every voting round against a plain model."""

import math
import random
from collections import Counter, defaultdict

from castnet.operators.labels import label_rounds


def rounds_model(edges, rounds):
    """[(communities, changed, modularity)] of one graph given as (src, dst, cnt)."""
    labels = {v: v for e in edges for v in e[:2]}
    total, out, old = sum(e[2] for e in edges), [], labels
    for _ in range(rounds + 1):
        leaving, arriving, inside = Counter(), Counter(), 0
        for a, b, n in edges:
            leaving[labels[a]] += n
            arriving[labels[b]] += n
            inside += n * (labels[a] == labels[b])
        expected = sum(leaving[c] * arriving[c] for c in set(labels.values()))
        out.append((len(set(labels.values())), sum(labels[v] != old[v] for v in labels), inside / total - expected / total**2))
        votes = defaultdict(Counter)
        for a, b, n in edges:
            votes[a][labels[b]] += n
        old = labels
        labels = {v: min(votes[v], key=lambda c: (-votes[v][c], c)) if votes[v] else labels[v] for v in labels}
    return out


def test_every_round_is_reported(spark, tmp_path):
    draw = random.Random(4)
    # Two nodes that swap labels forever, one graph with self-pairs and one-way edges, and one with groups.
    graphs = {1: [("A", "B", 1), ("B", "A", 1)],
              2: [("A", "A", 3), ("A", "B", 2), ("C", "B", 1), ("C", "D", 1)],
              3: [(f"{g}{draw.randint(0, 6)}", f"{draw.choice([g, g, g, 'x'])}{draw.randint(0, 6)}", draw.randint(1, 5)) for g in "xyz" for _ in range(30)]}
    rows = [(k, *e) for k, edges in graphs.items() for e in edges]
    df = spark.createDataFrame(rows, "run_id long, src string, dst string, cnt long")
    got = defaultdict(list)
    for r in label_rounds(df, 5, str(tmp_path)).orderBy("run_id", "round").collect():
        got[r["run_id"]].append(tuple(r)[2:])
    for k, edges in graphs.items():
        want = rounds_model(edges, 5)
        assert [x[:2] for x in got[k]] == [x[:2] for x in want]
        assert all(math.isclose(x[2], y[2], abs_tol=1e-12) for x, y in zip(got[k], want))
