"""Runs of repeated words against a search by definition."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from castnet.llm import repeats


def runs_by_definition(words, min_words):
    """Every stretch with a smallest period, at least two periods long, that cannot be extended."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            if words[at] != words[at + period]:
                at += 1
                continue
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period - start), period)
    return sorted((s, n, p) for (s, n), p in found.items() if n >= min_words)


def collapse_by_definition(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def _made_up_words(seed):
    """Texts made up to hold nested, touching and overlapping repetitions."""
    draw = random.Random(seed)
    kind = seed % 5
    if kind == 0:
        return draw.choices("ab", k=draw.randint(0, 200))
    if kind == 1:
        unit = draw.choices("abc", k=draw.randint(1, 5))
        part = (unit * 60)[:draw.randint(5, 90)]
        return draw.choices("abc", k=3) + part * draw.randint(1, 4) + part[:draw.randint(0, len(part))] + draw.choices("ab", k=9)
    if kind == 2:
        words = [str(draw.randint(0, 50)) for _ in range(draw.randint(20, 260))]
        at = draw.randint(0, len(words) - 10)
        period = draw.randint(1, 90)
        return words[:at] + (words[at:at + period] * 9)[:draw.randint(0, 300)] + words[:5]
    if kind == 3:
        return list(_fibonacci(draw.randint(1, 400)))[draw.randint(0, 9):]
    parts = []
    for _ in range(draw.randint(1, 5)):
        parts = (parts + draw.choices("ab", k=draw.randint(0, 4))) * draw.randint(1, 3)
    return parts[:600]


def test_runs_equal_those_by_definition():
    for first in range(0, 600, 6):
        texts = [_made_up_words(seed) for seed in range(first, first + 6)]
        got = repeats._block_runs(repeats.pa.array([" ".join(t) for t in texts]), 2).to_pylist()
        for words, found in zip(texts, got):
            want = runs_by_definition(words, 2)
            assert [tuple(r.values()) for r in found["runs"]] == sorted(want, key=lambda r: (r[0], r[2]))
            assert found["collapsed"] == collapse_by_definition(words, want)


def test_long_periods_are_found():
    draw = random.Random(5)
    words = [str(draw.randint(0, 3000)) for _ in range(9000)]
    text = words + words[2000:9000] + words[2000:2100]
    numbers = np.array([-1, *map(int, text), -2])
    assert [(1 + 2000, 14100, 7000)] == [tuple(r) for r in repeats.find_runs(numbers, len(text)).tolist() if r[1] > 12]


@pytest.mark.parametrize("min_words", [12, 4])
def test_rows_of_any_kind_have_a_result(spark, min_words):
    line = "the same line again and again "
    texts = [None, "", " \t\n", "one", line * 3, "\x0b" + line * 3 + "\x0c", "a " * 5000, "长 文 本 " * 4, "no break " * 20, line * 3]
    rows = spark.createDataFrame([(i % 9 or None, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = rows.select("text", "runs", repeats.repeated_runs(F.col("text"), min_words).alias("found")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        want = runs_by_definition(words[:200], min_words)
        if len(words) <= 200:
            assert [tuple(r) for r in row["found"]["runs"]] == sorted(want, key=lambda r: (r[0], r[2]))
            assert row["found"]["collapsed"] == collapse_by_definition(words, want)
        else:
            assert [tuple(r) for r in row["found"]["runs"]] == [(0, 5000, 1)] and row["found"]["collapsed"] == "a"
    assert rows.limit(0).select(repeats.repeated_runs(F.col("text"))).collect() == []
