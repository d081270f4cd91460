"""Finding dictionary names in corpus lines and in segmenter tokens.

Spaced files (segmenter output) are split on white space and every piece
that equals a name is a mention.  Unspaced files are scanned left to right
taking, at each position, the longest name that starts there.

A hand-kept dictionary goes into the plan: as a hash set for spaced files (an ``IN`` list that
Catalyst turns into ``InSet``) and as one pattern for unspaced ones.  Every task then matches
locally with no shuffle, in time linear in the text.  A very large one stays a table.  A small
filter of the names' first letters picks the places where one may begin, and only these are
joined with the names.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castnet.functions.text import NON_WHITESPACE_RUN, WHITESPACE_CLASS, WHITESPACE_RUN, is_spaced, split_words

#: Most names that go into the plan.
NAMES_IN_PLAN = 100_000
#: Size of the filter of name beginnings, 2 MB, and of the parts in which it is built.
FILTER_BITS, PART_BITS = 1 << 24, 1 << 15


def _sql_in_list(names: list[str]) -> str:
    """Names as a SQL literal list, so that a large set is parsed once on the JVM
    side instead of being built literal by literal from Python."""
    def quote(x: str) -> str:
        return "'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(quote(x) for x in names)


def name_pattern(names: list[str]) -> str:
    """A pattern that matches the longest of ``names`` at a position, as a tree of their common beginnings.

    Many next letters are halved by range before they are tried, so that a place where no name
    begins costs a few comparisons and not one for every first letter.
    """
    names = sorted(set(names))

    def either(choices: list[tuple[str, str]]) -> str:
        """Any of ``choices`` (its first letter, its pattern), which are in order of their letters."""
        if len(choices) <= 4:
            return "|".join(pattern for _, pattern in choices)
        half = len(choices) // 2
        within = f"(?=[{re.escape(choices[0][0])}-{re.escape(choices[half - 1][0])}])"
        return f"{within}(?:{either(choices[:half])})|{either(choices[half:])}"

    def written(first: int, end: int, at: int) -> str:
        """The names from ``first`` to before ``end``, which agree in their first ``at`` letters."""
        shared = len(os.path.commonprefix([names[first], names[end - 1]]))
        beginning = re.escape(names[first][at:shared])
        complete = len(names[first]) == shared
        longer, k = [], first + complete
        while k < end:
            letter, start = names[k][shared], k
            while k < end and names[k][shared] == letter:
                k += 1
            longer.append((letter, written(start, k, shared)))
        return beginning + (f"(?:{either(longer)})" + "?" * complete if longer else "")

    return written(0, len(names), 0)


def match_names(lines: DataFrame, dictionary: DataFrame, text_col: str = "line",
                file_col: str = "file_name", most_in_plan: int = NAMES_IN_PLAN) -> DataFrame:
    """Adds ``matches``: the names found in each line, in reading order.

    Up to ``most_in_plan`` names go into the plan.  More are joined with the places where a name
    may begin, which needs lines at rest; a stream always takes the first way.
    """
    distinct = dictionary.select("name").where("name != ''").distinct()
    names = [r["name"] for r in (distinct if lines.isStreaming else distinct.limit(most_in_plan + 1)).collect()]
    if not names:
        return lines.withColumn("matches", F.array().cast("array<string>"))
    if len(names) > most_in_plan and not lines.isStreaming:
        return _match_by_join(lines, distinct.checkpoint(eager=True), text_col, file_col)
    text = F.col(text_col)
    words = lines.withColumn("_words", split_words(text))
    spaced = F.expr(f"filter(_words, w -> w IN ({_sql_in_list(names)}))")
    unspaced = F.coalesce(F.regexp_extract_all(text, F.lit(name_pattern(names)), F.lit(0)),
                          F.array().cast("array<string>"))
    return words.withColumn("matches", F.when(is_spaced(F.col(file_col)), spaced).otherwise(unspaced)).drop("_words")


def _beginning_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Bits of the filter for names that begin with two letters, given as numbers; 0 as the second for a name of one."""
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ second.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)).astype(np.int64) % FILTER_BITS


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _possible_places(names: DataFrame) -> Callable[[Column], Column]:
    """A function that lists the places of a text where one of ``names`` may begin, from a Bloom filter of their beginnings."""

    @F.arrow_udf("bigint")
    def bit(column: pa.Array) -> pa.Array:
        start = np.array([[*_letters(name[:2]), 0][:2] for name in column.to_pylist()], np.uint32).reshape(-1, 2)
        return pa.array(_beginning_bits(start[:, 0], start[:, 1]))

    parts = names.select(bit("name").alias("bit")).groupBy(F.expr(f"bit div {PART_BITS}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit") % PART_BITS).alias("bits")).collect()  # at most 512 parts of 4 KB
    packed = np.zeros((FILTER_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts:
        packed[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    packed = packed.ravel()

    @F.arrow_udf("array<int>")
    def places(column: pa.Array) -> pa.Array:
        found = []
        for text in column.to_pylist():
            letters = _letters(text or "")
            one = _beginning_bits(letters, np.zeros(len(letters), np.uint32))
            two = _beginning_bits(letters, np.append(letters[1:], 0)) if len(letters) else one
            found.append(np.flatnonzero((packed[one >> 3] >> (one & 7) | packed[two >> 3] >> (two & 7)) & 1).astype(np.int32))
        return pa.array(found, pa.list_(pa.int32()))

    return places


def _match_by_join(all_lines: DataFrame, names: DataFrame, text_col: str, file_col: str) -> DataFrame:
    """Joins the pieces of text at possible places with the names.

    Lines are known by a digest of their text, so shuffles carry digests and pieces of the
    length of a name, and copies of a line match alike.
    """
    lengths = [r["n"] for r in names.select(F.length("name").alias("n")).distinct().collect()]
    text, keys = F.coalesce(F.col(text_col), F.lit("")), ["_digest", "_spaced"]
    all_lines = all_lines.withColumn("_digest", F.unhex(F.md5(text))).withColumn("_spaced", is_spaced(F.col(file_col)))

    starts = all_lines.select(*keys, text.alias("_text"), _possible_places(names)(text).alias("_places")).select(
        *keys, "_text", F.explode("_places").alias("at"))
    word = F.regexp_extract(F.substr("_text", F.col("at") + 1), "^" + NON_WHITESPACE_RUN, 0)
    begins = (F.col("at") == 0) | F.substr("_text", F.col("at"), F.lit(1)).rlike(WHITESPACE_CLASS)
    pieces = F.when(~F.col("_spaced"), F.transform(
        F.array(*[F.lit(n) for n in lengths]), lambda n: F.substr("_text", F.col("at") + 1, n))).when(begins, F.array(word))
    found = starts.select(*keys, "at", F.explode(F.array_distinct(pieces)).alias("name")).join(names, "name", "left_semi")

    longest = found.groupBy(*keys, "at").agg(F.max_by("name", F.length("name")).alias("name"))
    listed = longest.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("found"))
    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("names"))
    taken = F.aggregate("found", start, lambda done, x: F.when(x["at"] >= done["next"], F.struct(
        (x["at"] + F.length(x["name"])).alias("next"), F.array_append(done["names"], x["name"]).alias("names"))).otherwise(done),
        lambda done: done["names"])
    return all_lines.join(listed.select(*keys, taken.alias("matches")), keys, "left").withColumn(
        "matches", F.coalesce("matches", F.array().cast("array<string>"))).drop(*keys)


def extract_mentions(lines: DataFrame, dictionary: DataFrame, **kw) -> DataFrame:
    """One row per mention: book, file_name, line_no, pos (0-based among the
    line's mentions), name; plus book_pos when the lines carry it."""
    m = match_names(lines, dictionary, **kw)
    extra = ["book_pos"] if "book_pos" in lines.columns else []
    if "arrived_at" in lines.columns:
        extra.append("arrived_at")
    return m.select("book", "file_name", "line_no", *extra,
                    F.posexplode("matches").alias("pos", "name"))


def line_entities(lines: DataFrame, dictionary: DataFrame, **kw) -> DataFrame:
    """Every line with the sorted set of names it mentions (empty when none)."""
    m = match_names(lines, dictionary, **kw)
    return m.select("book", "file_name", "line_no", "book_pos",
                    F.array_sort(F.array_distinct("matches")).alias("names"))


def dedupe_tokens(tagged_tokens: DataFrame) -> DataFrame:
    """Segmenter tokens with repeated rows (same file, line and position) counted once."""
    return tagged_tokens.dropDuplicates(["file_name", "line_no", "pos"])


def filter_entities(tagged_tokens: DataFrame, dictionary: DataFrame, tag: str | None = "nr") -> DataFrame:
    """Tokens tagged as person names (exactly ``tag``) that equal a dictionary name.

    The dictionary side of the semi-join is small and fixed in size; the join
    strategy is left to the planner, which broadcasts it when its measured
    size is under the broadcast threshold.
    """
    tokens = tagged_tokens if tag is None else tagged_tokens.where(F.col("tag") == F.lit(tag))
    tokens = dedupe_tokens(tokens)
    names = dictionary.select(F.col("name").alias("token")).distinct()
    return tokens.join(names, "token", "left_semi").select(
        "file_name", "line_no", "pos", F.col("token").alias("name"))


def unlisted_person_names(tagged_tokens: DataFrame, dictionary: DataFrame, tag: str = "nr") -> DataFrame:
    """Tokens tagged as person names whose trimmed text is not in the dictionary,
    with their number of token rows and of distinct files."""
    tokens = dedupe_tokens(tagged_tokens.where(F.col("tag") == F.lit(tag)))
    trimmed = tokens.select(
        "file_name",
        F.regexp_replace("token", f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}\\z", "").alias("token"),
    ).where(F.length("token") > 0)
    names = dictionary.select(F.col("name").alias("token")).distinct()
    return trimmed.join(names, "token", "left_anti").groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_name").alias("files"))


def mention_counts_by_book(mentions: DataFrame) -> DataFrame:
    """Per (book, name): mention rows, distinct lines and first book position."""
    lines = mentions.groupBy("book", "name", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("book_pos").alias("_pos"))
    return lines.groupBy("book", "name").agg(
        F.sum("_n").alias("mentions"), F.count(F.lit(1)).alias("lines"), F.min("_pos").alias("first_pos"))


__all__ = ["match_names", "extract_mentions", "line_entities", "filter_entities",
           "unlisted_person_names", "mention_counts_by_book", "dedupe_tokens"]
