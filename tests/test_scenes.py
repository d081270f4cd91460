import random

import pytest
from pyspark.sql import functions as F

from castnet.operators.ordering import carry_fill
from castnet.operators.scenes import assign_scenes, name_timeline, segment_scenes
from tests.models import scenes_model

# Small cases: each string is one line, each letter a name, '-' a line without names.
CASES = [
    ("ABC", [(0, 0, "ABC")]),
    ("A B C", [(0, 2, "ABC")]),
    ("A B - - -", [(0, 4, "AB")]),
    ("A B - -", []),
    ("A - - - - - B", [(0, 6, "AB")]),
    ("- - - - - A B", [(0, 6, "AB")]),
    ("A A A A A A", []),
    ("AB CDE", [(0, 1, "ABCDE")]),
    ("ABC A B", [(0, 0, "ABC")]),
    ("A B C D E F", [(0, 2, "ABC"), (3, 5, "DEF")]),
    ("B C D E F", [(0, 2, "BCD")]),
]


def _frame(spark, books):
    rows = []
    for book, lines in books.items():
        for i, line in enumerate(lines):
            rows.append((book, i, sorted(set(line))))
    return spark.createDataFrame(rows, "book string, book_pos long, names array<string>")


def _collect(df):
    return sorted((r["book"], r["first_pos"], r["last_pos"], "".join(r["names"]))
                  for r in df.collect())


@pytest.mark.parametrize("block", [2, 3, 1 << 16])
def test_fixed_cases(spark, block):
    books = {f"b{i}": [[] if w == "-" else list(w) for w in text.split()] for i, (text, _) in enumerate(CASES)}
    got = _collect(segment_scenes(_frame(spark, books), block=block))
    want = sorted((f"b{i}", a, b, n) for i, (_, exp) in enumerate(CASES) for a, b, n in exp)
    assert got == want


def test_state_never_crosses_books(spark):
    books = {"x": [["A"], ["B"]], "y": [["C"]]}
    assert _collect(segment_scenes(_frame(spark, books), block=2)) == []


@pytest.mark.parametrize("block,seed", [(3, 1), (5, 2), (8, 3), (64, 4)])
def test_random_books_match_model(spark, block, seed):
    rnd = random.Random(seed)
    alphabet = "ABCDEFG"
    books = {}
    for b in range(6):
        n = rnd.randint(0, 80)
        density = rnd.choice([0.05, 0.3, 0.8])
        cast = alphabet[: rnd.randint(1, 7)]
        lines = []
        for _ in range(n):
            if rnd.random() < density:
                lines.append(rnd.sample(cast, rnd.randint(1, min(3, len(cast)))))
            else:
                lines.append([])
        books[f"book{b}"] = lines
    got = _collect(segment_scenes(_frame(spark, books), block=block))
    want = sorted((b, f, l, "".join(ns)) for b, lines in books.items()
                  for f, l, ns in scenes_model([set(x) for x in lines]))
    assert got == want


def test_long_books_take_few_jobs(spark):
    """A book over hundreds of blocks takes as many jobs as one over two, and few."""
    lines = spark.range(3_000).select(F.lit("b").alias("book"), F.col("id").alias("book_pos"),
                                      F.array(F.concat(F.lit("n"), F.col("id") % 7)).alias("names"))
    context = spark.sparkContext
    context.setJobGroup("long-book", "scenes of a long book")
    try:
        assert segment_scenes(lines, block=16).count() == 1_000
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("long-book")) <= 12


@pytest.mark.parametrize("inclusive", [False, True])
def test_fills_take_linear_time_in_long_blocks(spark, inclusive):
    """A backward fill over a block of 60,000 lines; reading the rest of the block for every line would take minutes."""
    n = 60_000
    lines = spark.range(n).select(F.lit("b").alias("book"), F.col("id").alias("p"))
    value = F.when(F.col("p") == n - 1, F.col("p"))
    filled = carry_fill(lines, ["book"], "p", value, "next", forward=False, inclusive=inclusive)
    assert "unboundedfollowing" not in filled._jdf.queryExecution().toString().lower()
    assert filled.where(F.col("next") == n - 1).count() == n - 1 + inclusive


def test_scene_numbers_and_tail(spark):
    books = {"k": [["A"], ["B"], ["C"], ["D"], [], ["E"]]}
    scenes = segment_scenes(_frame(spark, books), block=2).orderBy("scene_no").collect()
    assert [r["scene_no"] for r in scenes] == [0]
    assigned = assign_scenes(_frame(spark, books), block=2)
    tail = assigned.where(F.col("scene_end").isNull()).count()
    assert tail == 3


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_timelines_equal_a_walk_through_the_scenes(spark, block):
    draw = random.Random(block)
    books = {"a": 40, "b": 1, "c": 12}
    scenes = [(book, k, ["Z"] + [n for n in "ABCD" if draw.random() < 0.2]) for book, n in books.items() for k in range(n)]
    df = spark.createDataFrame(scenes, "book string, scene_no long, names array<string>")
    seen = {}
    for book, k, names in scenes:
        for name in names:
            seen.setdefault((book, name), []).append(k)
    want = {(book, name, len(at), at[0], at[-1], max([b - a - 1 for a, b in zip(at, at[1:])], default=0)) for (book, name), at in seen.items()}
    assert {tuple(r) for r in name_timeline(df, block).collect()} == want
