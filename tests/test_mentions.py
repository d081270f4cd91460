import random
import re

import pytest
from pyspark.sql import functions as F

from castnet.operators.mentions import extract_mentions, filter_entities, match_names, name_pattern, unlisted_person_names
from castnet.sources.dictionary import load_dictionary
from tests.models import greedy_longest

DICT = ["一灯大师", "一灯", "郭靖", "黄蓉", "O'Neil", "a\\b", "X,Y", "ＬＩ"]
LINES = [
    ("a.txt", 0, "一灯大师见黄蓉，一灯与郭靖"),
    ("a.txt", 1, ""),
    ("a.txt", 2, "　　一灯大师一灯大师O'Neila\\bX,YＬＩLI"),
    ("b.txt.segmented", 0, "郭靖 黄蓉\t一灯大师　一灯 郭靖郭靖 O'Neil"),
    ("b.txt.segmented", 1, "  X,Y  ＬＩ LI a\\b "),
    ("b.txt.segmented", 2, " 郭靖  郭靖"),
]


def _model(file_name, line):
    if ".segmented" in file_name:
        import re
        ws = "[\t\n\x0b\f\r   -  -  　]+"
        return [w for w in re.split(ws, line) if w in DICT]
    return greedy_longest(line, set(DICT))


@pytest.mark.parametrize("most_in_plan", [100, 1])
def test_matches_follow_model(spark, most_in_plan):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
    dictionary = spark.createDataFrame([(n,) for n in DICT], "name string")
    got = {(r["file_name"], r["line_no"]): list(r["matches"])
           for r in match_names(lines, dictionary, most_in_plan=most_in_plan).collect()}
    want = {(f, n): _model(f, t) for f, n, t in LINES}
    assert got == want


def test_unspaced_fixture(spark):
    lines = spark.createDataFrame([("x.txt", 0, "一灯大师见黄蓉，一灯与郭靖")], "file_name string, line_no long, line string")
    dictionary = spark.createDataFrame([(n,) for n in ["一灯大师", "一灯", "郭靖", "黄蓉"]], "name string")
    assert match_names(lines, dictionary).first()["matches"] == ["一灯大师", "黄蓉", "一灯", "郭靖"]


def test_dictionary_splits_on_unicode_spaces_only(spark):
    # Made-up name list lines with mixed separators and a byte-order mark.
    rows = [("l1.txt", 0, "﻿A B\t\tC　D E"), ("l1.txt", 1, "   "), ("l0.txt", 0, "C  F\r")]
    d = load_dictionary(spark.createDataFrame(rows, "list_name string, line_no long, line string"))
    got = {r["name"]: r["first_list"] for r in d.collect()}
    assert got == {"﻿A": "l1.txt", "B": "l1.txt", "C": "l0.txt", "D E": "l1.txt", "F": "l0.txt"}


def test_filter_entities_needs_exact_tag_and_token(spark):
    tokens = spark.createDataFrame(
        [("f", 0, 0, "郭靖", "nr"), ("f", 0, 0, "郭靖", "nr"), ("f", 0, 1, "黄蓉", "n"),
         ("f", 0, 2, "郭靖 ", "nr"), ("f", 0, 3, "杨康", "nr"), ("f", 0, 4, "郭靖", None),
         ("f", 1, 0, "黄蓉", "nrf")],
        "file_name string, line_no long, pos int, token string, tag string")
    dictionary = spark.createDataFrame([("郭靖",), ("黄蓉",)], "name string")
    kept = [(r["line_no"], r["pos"], r["name"]) for r in filter_entities(tokens, dictionary).collect()]
    assert kept == [(0, 0, "郭靖")]
    unlisted = {r["token"]: (r["occurrences"], r["files"]) for r in unlisted_person_names(tokens, dictionary).collect()}
    assert unlisted == {"杨康": (1, 1)}


@pytest.mark.parametrize("most_in_plan", [100, 1])
def test_a_line_delivered_twice_has_its_mentions_once_per_copy(spark, most_in_plan):
    lines = spark.createDataFrame([("a.txt.segmented", 0, "X , Y"), ("a.txt.segmented", 0, "X , Y"), ("b.txt", 0, "XYX大师"), ("b.txt", 1, None)],
                                  "file_name string, line_no long, line string")
    dictionary = spark.createDataFrame([("X",), ("Y",), ("X大师",), ("X大",), ("(a.b)*",)], "name string")
    got = sorted((r["file_name"], r["line_no"], r["matches"]) for r in match_names(lines, dictionary, most_in_plan=most_in_plan).collect())
    assert got == [("a.txt.segmented", 0, ["X", "Y"])] * 2 + [("b.txt", 0, ["X", "Y", "X大师"]), ("b.txt", 1, [])]


def test_very_long_names_are_found(spark):
    long = "长" * 3000 + "名" * 2000
    names = ["长", long, "名长", "A|B", "A", "(x"]
    lines = spark.createDataFrame([("a.txt", "." + long + "长名长A|BA|(x")], "file_name string, line string")
    found = match_names(lines, spark.createDataFrame([(n,) for n in names], "name string")).first()["matches"]
    assert found == [long, "长", "名长", "A|B", "A", "(x"]


def test_a_large_dictionary_moves_no_line_text(spark):
    draw = random.Random(2)
    letters = "甲乙丙丁戊己 "
    names = sorted({"".join(draw.choices(letters[:6], k=draw.randint(1, 4))) for _ in range(60)})
    rows = [(draw.choice(["a.txt", "b.txt.segmented"]), k, k, "b", "".join(draw.choices(letters, k=draw.randint(0, 90)))) for k in range(80)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, book_pos long, book string, line string")
    dictionary = spark.createDataFrame([(n,) for n in names], "name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = extract_mentions(lines, dictionary, most_in_plan=10)
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        moved = re.findall(r"Exchange\nInput \[\d+\]: (.*)", found._jdf.queryExecution().explainString(mode))
        assert moved and not [m for m in moved if re.search(r"\b(line|_text)#", m)]
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, extract_mentions(lines, dictionary).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_many_first_letters_are_halved_and_not_tried_one_by_one():
    names = [chr(0x4E00 + 2 * i) + end for i in range(3000) for end in ("", "甲乙")]
    pattern, depth, choices = name_pattern(names), 0, 0
    for letter in pattern:
        depth += (letter == "(") - (letter == ")")
        choices += letter == "|" and depth == 1
    assert choices < 20
    text = "".join(chr(0x4E00 + i) + "甲乙" * (i % 3 == 0) for i in range(6100))
    assert re.findall(pattern, text) == greedy_longest(text, set(names))
