"""Scene segmentation: the adaptive, self-resetting window over a book's lines.

Rule.  Walk a book's lines in order with a line counter n and a name set S.
Each line adds 1 to n and its names to S; then, if |S| >= min_names, or
n >= min_lines and |S| >= 2, S is emitted as a scene and both reset.  The
open remainder at the end of the book is dropped.

Each boundary depends on the one before it, and one book may hold a large
share of the corpus, so its lines are walked in blocks, all at the same time:

* A block after a book's first does not know the scene that is open where it
  begins.  That scene closes no later than one that starts with the block,
  and only at one of the block's first min_lines lines or at a line with a new name.
  So few lines can begin the next scene.  The block is walked from each of them,
  up to a line where an earlier walk began a scene; from there on they agree.
* A small table with these walks, a row for each block, tells how scenes go on
  from block to block: which walks hold, how their scenes are numbered, and
  the scenes that cross from one block into another.

No task ever holds more than one block of a book.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castnet.operators.ordering import DEFAULT_BLOCK, carry_fill

#: Scenes of a block, each known by its walk and its number in that walk, and how the block's walks go on.
_WALKED = pa.schema([
    ("grp", pa.string()), ("blk", pa.int64()), ("walk", pa.int32()), ("number", pa.int64()),
    ("first_pos", pa.int64()), ("last_pos", pa.int64()), ("names", pa.list_(pa.string())),
    ("block", pa.struct([
        ("first", pa.int64()), ("last", pa.int64()),
        ("lines", pa.list_(pa.struct([("pos", pa.int64()), ("names", pa.list_(pa.string()))]))),
        ("walks", pa.list_(pa.struct([
            ("start", pa.int64()), ("scenes", pa.int64()), ("joins", pa.int32()), ("joins_at", pa.int64()),
            ("open_from", pa.int64()), ("open_names", pa.list_(pa.string()))]))),
    ])),
])
_WALKED_DDL = (
    "grp string, blk long, walk int, number long, first_pos long, last_pos long, names array<string>, "
    "block struct<first: long, last: long, lines: array<struct<pos: long, names: array<string>>>, "
    "walks: array<struct<start: long, scenes: long, joins: int, joins_at: long, open_from: long, open_names: array<string>>>>")
#: Walks that hold from their scene ``since`` on, which has the number since + ``shift`` in the book, and scenes over several blocks.
_JOINED_DDL = "grp string, blk long, walk int, since long, shift long, scene_no long, first_pos long, last_pos long, names array<string>"


def _closing(min_names: int, min_lines: int) -> Callable[..., tuple[int | None, int]]:
    """The rule by which an open scene closes."""
    def close(at: Sequence[int], names: Sequence[Sequence[str]], i: int, start: int, found: set[str], last: int) -> tuple[int | None, int]:
        """Where the scene from ``start`` closes (None: not up to line ``last``), and the first named line after that.

        ``at`` and ``names`` are the named lines, read from the ``i``-th on; their names are added to ``found``.
        """
        full = start + min_lines - 1
        while i < len(at):
            pos = at[i]
            if full < pos and len(found) >= 2:
                return full, i
            found.update(names[i])
            i += 1
            if len(found) >= min_names or (pos >= full and len(found) >= 2):
                return pos, i
        return (full if full <= last and len(found) >= 2 else None), i
    return close


def _walk_block(min_names: int, min_lines: int, block: int):
    """Walks the lines of one block from every line that may begin a scene after the one open at its beginning."""
    close = _closing(min_names, min_lines)

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        grp, blk = (k.as_py() for k in key)
        first, last = blk * block, blk * block + len(rows) - 1
        named = rows.filter(pc.greater(pc.list_value_length(rows["names"]), 0)).sort_by("p")
        at, names = named["p"].to_pylist(), named["names"].to_pylist()

        starts, lines = [first], []
        if blk > 0:
            found: set[str] = set()
            end, stop = close(at, names, 0, first, found, last)
            known: set[str] = set()
            for pos, new in zip(at[:stop], names):
                if not known.issuperset(new):
                    lines.append({"pos": pos, "names": sorted(set(new) - known)})
                    known.update(new)
            after = {*range(first + 1, first + min_lines + 1), *(line["pos"] + 1 for line in lines)}
            starts += sorted(s for s in after if s <= (last if end is None else end) + 1)

        walked: dict[int, tuple[int, int]] = {}
        scenes: list[tuple[int, int, int, int, list[str]]] = []
        walks = []
        for walk, start in enumerate(starts):
            number, pos, i, end = 0, start, bisect_left(at, start), start
            while end is not None and pos not in walked:
                walked[pos] = walk, number
                found = set()
                end, i = close(at, names, i, pos, found, last)
                if end is not None:
                    scenes.append((walk, number, pos, end, sorted(found)))
                    number, pos = number + 1, end + 1
            joins, joins_at = walked[pos] if end is not None else (None, None)
            walks.append({"start": start, "scenes": number, "joins": joins, "joins_at": joins_at,
                          "open_from": pos, "open_names": sorted(found) if end is None else None})
        columns = [list(c) for c in zip(*scenes)] or [[]] * 5
        # A book that ends within its first block has no scene to hand on.
        block_rows = [{"first": first, "last": last, "lines": lines, "walks": walks}] if blk > 0 or len(rows) == block else []
        n, more = len(scenes), len(block_rows)
        values = [[grp] * (n + more), [blk] * (n + more), *(c + [None] * more for c in columns), [None] * n + block_rows]
        return pa.Table.from_arrays([pa.array(v, f.type) for v, f in zip(values, _WALKED)], schema=_WALKED)
    return run


def _join_blocks(min_names: int, min_lines: int):
    """Follows the scenes of one book from block to block; ``rows`` has one row for each block."""
    close = _closing(min_names, min_lines)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out, number, start, found = [], 0, 0, set()
        for grp, blk, block in rows.sort_values("blk")[["grp", "blk", "block"]].itertuples(index=False):
            if start < block["first"]:
                lines = block["lines"]
                end, _ = close([x["pos"] for x in lines], [x["names"] for x in lines], 0, start, found, block["last"])
                if end is None:
                    continue
                out.append((grp, None, None, None, None, number, start, end, sorted(found)))
                number, start = number + 1, end + 1
            walks = block["walks"]
            walk, since = next(k for k, w in enumerate(walks) if w["start"] == start), 0
            while walk is not None:
                w = walks[walk]
                out.append((grp, blk, walk, since, number - since, None, None, None, None))
                number += w["scenes"] - since
                walk, since = (None, 0) if pd.isna(w["joins"]) else (int(w["joins"]), int(w["joins_at"]))
            start, found = w["open_from"], set(w["open_names"])
        return pd.DataFrame(out, columns=[c.split()[0] for c in _JOINED_DDL.split(", ")]).astype(
            {c: "Int64" for c in ("blk", "walk", "since", "shift", "scene_no", "first_pos", "last_pos")})
    return run


def segment_scenes(line_entities: DataFrame, group: str = "book", pos: str = "book_pos",
                   names: str = "names", min_names: int = 3, min_lines: int = 5,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """Scenes of every book: (book, scene_no, first_pos, last_pos, n_names, names).

    ``pos`` must number each group's lines 0, 1, 2, ...
    """
    if min_names < 2 or min_lines < 1:
        raise ValueError("min_names must be at least 2 and min_lines at least 1")
    lines = line_entities.select(
        F.col(group).alias("grp"), F.expr(f"`{pos}` div {block}").alias("blk"), F.col(pos).alias("p"),
        F.coalesce(F.col(names), F.array().cast("array<string>")).alias("names"))
    walked = lines.groupBy("grp", "blk").applyInArrow(
        _walk_block(min_names, min_lines, block), _WALKED_DDL).checkpoint(eager=True)
    joined = walked.where("block IS NOT NULL").select("grp", "blk", "block").groupBy("grp").applyInPandas(
        _join_blocks(min_names, min_lines), _JOINED_DDL).checkpoint(eager=True)

    columns = ["grp", "scene_no", "first_pos", "last_pos", "names"]
    scenes = walked.where("block IS NULL")
    first = scenes.where("blk = 0").withColumn("scene_no", F.col("number")).select(columns)
    # A few rows for each block of a long book.
    held = joined.where("walk IS NOT NULL AND blk > 0").select("grp", "blk", "walk", "since", "shift")
    later = scenes.where("blk > 0").join(F.broadcast(held), ["grp", "blk", "walk"]).where("number >= since").withColumn(
        "scene_no", F.col("number") + F.col("shift")).select(columns)
    return first.unionByName(later).unionByName(joined.where("walk IS NULL").select(columns)).select(
        F.col("grp").alias(group), "scene_no", "first_pos", "last_pos", F.size("names").alias("n_names"), "names")


def assign_scenes(line_entities: DataFrame, group: str = "book", pos: str = "book_pos",
                  names: str = "names", min_names: int = 3, min_lines: int = 5,
                  block: int = DEFAULT_BLOCK, scenes: DataFrame | None = None) -> DataFrame:
    """Every line with the last position of the scene it belongs to.

    Returns (group, pos, names, scene_end); scene_end is null for the lines of
    the dropped open tail.  ``pos`` must number each group's lines 0, 1, 2, ...
    ``scenes`` are those that ``segment_scenes`` finds in the lines, where they are known.
    """
    if scenes is None:
        scenes = segment_scenes(line_entities, group, pos, names, min_names, min_lines, block)
    lines = line_entities.select(group, pos, F.coalesce(F.col(names), F.array().cast("array<string>")).alias("names"))
    ends = scenes.select(group, F.col("last_pos").alias(pos), F.col("last_pos").alias("_end"))
    return carry_fill(lines.join(ends, [group, pos], "left"), [group], pos, F.col("_end"), "scene_end",
                      forward=False, inclusive=True, block=block).drop("_end")


SCENE_SCHEMA = T.StructType([
    T.StructField("book", T.StringType()),
    T.StructField("scene_no", T.LongType()),
    T.StructField("first_pos", T.LongType()),
    T.StructField("last_pos", T.LongType()),
    T.StructField("n_names", T.IntegerType()),
    T.StructField("names", T.ArrayType(T.StringType())),
])


def name_timeline(scenes: DataFrame, block: int = 1 << 16) -> DataFrame:
    """When each name enters and leaves each book: (book, name, scenes, first_scene, last_scene, longest_absence).

    ``scenes`` hold (book, scene_no, names).  ``longest_absence`` is the largest number of
    consecutive scenes without the name between two with it.  A name's scenes are compared
    within blocks of ``block`` scenes and then from block to block, so a name in every scene of
    a huge book is no task's burden.
    """
    seen = scenes.select("book", "scene_no", F.explode(F.array_distinct("names")).alias("name"))
    within = Window.partitionBy("book", "name", "_block").orderBy("scene_no")
    gaps = seen.withColumn("_block", F.expr(f"scene_no div {block}")).withColumn(
        "_gap", F.col("scene_no") - F.lag("scene_no").over(within) - 1)
    blocks = gaps.groupBy("book", "name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("scene_no").alias("_first"), F.max("scene_no").alias("_last"), F.max("_gap").alias("_gap"))
    across = Window.partitionBy("book", "name").orderBy("_block")
    return blocks.withColumn("_between", F.col("_first") - F.lag("_last").over(across) - 1).groupBy("book", "name").agg(
        F.sum("_n").alias("scenes"), F.min("_first").alias("first_scene"), F.max("_last").alias("last_scene"),
        F.coalesce(F.greatest(F.max("_gap"), F.max("_between")), F.lit(0)).cast("long").alias("longest_absence"))
