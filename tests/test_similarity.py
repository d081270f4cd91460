import random
from itertools import combinations

import pytest

from castnet.operators.similarity import jaccard_join


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets_equal_brute_force_and_are_gathered_once(spark, threshold):
    draw = random.Random(7)
    sets = {f"s{k:02}": set(draw.sample("ABCDEFGH", draw.randint(1, 8))) for k in range(40)}
    rows = [(s, i) for s, items in sets.items() for i in items]
    found = jaccard_join(spark.createDataFrame(rows + rows[:9], "s string, i string"), "s", "i", threshold)
    assert "collect_list" not in found._jdf.queryExecution().toString()
    want = {(a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in combinations(sorted(sets), 2)
            if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])}
    assert {tuple(r)[:4] for r in found.collect()} == want
