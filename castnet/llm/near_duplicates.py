"""Near-duplicate documents: SimHash fingerprints linked by a binary trie self-join.

A text's fingerprint has 64 bits.  Its words are the runs of characters other than
space and control white space after lower-casing A-Z, its shingles every run of ``words``
words joined by single spaces.  A bit is set if it is set in over half of the shingles'
XXH64 values (seed 42).  A text with fewer words is one shingle; one without words has
fingerprint zero and is linked like any other.

Fingerprints link when at most ``max_bits`` bits differ.  The join walks pairs of trie
nodes down together, adds up the bits in which their prefixes differ and drops a pair
once it has more than ``max_bits``.  To spread the walk over tasks, the fingerprints are
cut into ``max_bits + 1`` bands: two linked fingerprints agree in at least one whole band,
so for every band the walk starts at the nodes of equal band value.  A start node that
holds many fingerprints, such as those of a large family of near copies, is first split
into the node pairs further down, again by shuffling, until every cell is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.llm.common import for_python, join_small, stored
from castnet.llm.components import component_labels

SHINGLE_WORDS = 3
MAX_BITS = 3

#: Fingerprints in a cell beyond which it is split by the next eight bits.
CELL_ROWS = 4096
#: Rows of whole cells that a task walks at once.
WALK_ROWS = 50_000
#: Node pairs that are walked down together; more are cut in two.
WALK_PAIRS = 250_000
#: Node pairs with at most this many fingerprint pairs are compared directly.
DIRECT_PAIRS = 64


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    first, last = starts[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):  # a long text's numbers become Python objects a few at a time
        some = slice(at, at + (1 << 14))
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first[some].tolist(), last[some].tolist())], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``fingerprint`` as a signed 64-bit number) for every row of ``docs``."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return for_python(docs).select(id_col, fingerprint(F.col(text_col)).alias("fingerprint"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (each row's group, named by its first row) after joining the groups of a[i] and b[i]."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root[np.maximum(ra, rb)[apart]] = np.minimum(ra, rb)[apart]
        while not np.array_equal(root, up := root[root]):
            root = up


def walk_trie(keys: np.ndarray, left: np.ndarray, right: np.ndarray, depth: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Groups the rows of ``keys`` that are linked below the given node pairs.

    ``left`` and ``right`` hold the row ranges [from, to) of each pair's nodes, in which the
    unsigned ``keys`` are sorted and distinct; equal ranges are a node paired with itself.
    ``depth`` is the number of leading bits already compared and ``spare`` the number of
    bits that may still differ.  Returns for each row the first row of its group.
    """
    root = np.arange(len(keys))
    level = int(depth.min()) if len(depth) else 64
    stack = [(level, left, right, depth, spare)]
    while stack:
        level, left, right, depth, spare = stack.pop()
        if len(left) > WALK_PAIRS:
            half = len(left) // 2
            stack += [(level, *(x[part] for x in (left, right, depth, spare))) for part in (slice(half), slice(half, None))]
            continue
        pairs = (left[:, 1] - left[:, 0]) * (right[:, 1] - right[:, 0])
        same = left[:, 0] == right[:, 0]
        live = (pairs > 0) & ~(same & (pairs == 1))
        direct = live & (pairs <= DIRECT_PAIRS)
        if direct.any():
            wide = (right[:, 1] - right[:, 0])[direct]
            n = pairs[direct]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            a = np.repeat(left[direct, 0], n) + at // np.repeat(wide, n)
            b = np.repeat(right[direct, 0], n) + at % np.repeat(wide, n)
            # Bits above the compared depth differ by what the pair has used up; the rest must fit what is spare.
            shift = np.repeat(depth[direct], n).astype(np.uint64)
            rest = np.where(shift < 64, (np.uint64(0xFFFFFFFFFFFFFFFF) >> np.minimum(shift, np.uint64(63))), np.uint64(0))
            near = np.bitwise_count((keys[a] ^ keys[b]) & rest) <= np.repeat(spare[direct], n)
            root = _merge(root, a[near], b[near])
        live &= ~direct
        if not live.any() or level >= 64:
            continue
        left, right, depth, spare, same = left[live], right[live], depth[live], spare[live], same[live]
        now = depth == level
        ones = np.concatenate(([0], np.cumsum((keys >> np.uint64(63 - level)) & np.uint64(1)).astype(np.int64)))
        cut = lambda r: r[:, 1] - (ones[r[:, 1]] - ones[r[:, 0]])  # first row of the range whose bit is set
        lc, rc = cut(left), cut(right)
        sides = [(np.stack((left[:, 0], lc), 1), np.stack((lc, left[:, 1]), 1)),
                 (np.stack((right[:, 0], rc), 1), np.stack((rc, right[:, 1]), 1))]
        found = [(left[~now], right[~now], depth[~now], spare[~now])]
        for x, y in ((0, 0), (1, 1), (0, 1), (1, 0)):
            keep = now & (spare >= (x != y)) & ~(same & (x > y))
            found.append((sides[0][x][keep], sides[1][y][keep], depth[keep] + 1, spare[keep] - (x != y)))
        stack.append((level + 1, *(np.concatenate(x) for x in zip(*found))))
    return root


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about WALK_ROWS rows that end where a cell ends."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < WALK_ROWS:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        cell = table["cell"].to_numpy()
        end = int(np.searchsorted(cell, cell[-1], "left"))
        if end:
            yield table.slice(0, end)
        held = table.slice(end).to_batches()
        rows = len(table) - end
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _linked_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_cells(batches):
        cell, side, depth, spare = (table[c].to_numpy() for c in ("cell", "side", "depth", "spare"))
        keys = table["ordered"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        ends = np.append(starts[1:], len(cell))
        rights = np.concatenate(([0], np.cumsum(side == 1)))
        middle = ends - (rights[ends] - rights[starts])
        alone = middle == ends
        crossed = table["crossed"].to_numpy()[starts]
        left = np.stack((starts, middle), 1)
        right = np.where((alone & ~crossed)[:, None], left, np.stack((middle, ends), 1))
        root = walk_trie(keys, left, right, depth[starts].astype(np.int64), spare[starts].astype(np.int64))
        a = np.flatnonzero(root != np.arange(len(root)))
        print_of = table["fingerprint"].to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(print_of[a]), pa.array(print_of[root[a]])], ["a", "b"])


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints which a chain of distances up to ``max_bits`` connects.

    ``distinct`` has one row for each ``fingerprint``.  Within a cell only a spanning tree of
    each group is returned, so a dense family gives as many links as members, not all pairs.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be 0 to 7")
    width = 64 // (max_bits + 1)
    fp = F.col("fingerprint")
    turned = F.array(*[
        F.shiftleft(fp, width * i).bitwiseOR(F.shiftrightunsigned(fp, 64 - width * i)) if i else fp
        for i in range(max_bits + 1)])
    # cell: the node pair that a row belongs to; side: 1 for the rows of the pair's second node.
    cells = distinct.select("fingerprint", F.posexplode(turned).alias("band", "key")).select(
        "fingerprint", "key", F.xxhash64("band", F.shiftrightunsigned("key", 64 - width) if width < 64 else F.col("key")).alias("cell"),
        F.lit(0).alias("side"), F.lit(False).alias("crossed"), F.lit(width).alias("depth"), F.lit(max_bits).alias("spare"))
    small: list[DataFrame] = []
    while True:
        sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("crossed").alias("c"),
                                          (F.max("side") - F.min("side")).alias("both"))
        large = stored(sizes.where(f"n > {CELL_ROWS} and (both = 1 or not c)").select("cell"))
        if large.isEmpty():
            small.append(cells)
            break
        small.append(join_small(cells, large, ["cell"], "left_anti"))
        cells = stored(_next_byte(join_small(cells, large, ["cell"], "left_semi")))
        if cells.isEmpty():
            break
    rows = small[0]
    for more in small[1:]:
        rows = rows.unionByName(more)
    ordered = F.col("key").bitwiseXOR(F.lit(-(1 << 63)).cast("long"))
    return (
        rows.select("cell", "side", ordered.alias("ordered"), "fingerprint", "depth", "spare", "crossed")
        .repartition("cell").sortWithinPartitions("cell", "side", "ordered")
        .mapInArrow(_linked_in_cells, "a long, b long"))


def _next_byte(cells: DataFrame) -> DataFrame:
    """Splits each cell into the node pairs eight bits (or what is left) further down.

    A row goes to one pair for every value of the next bits from which its own differ by
    at most what is spare.  Rows of a node paired with itself take the side of the lower value.
    """
    masks = {k: [m for m in range(256) if m.bit_count() <= k] for k in range(8)}
    choices = F.lit(None)
    for k, m in masks.items():
        choices = F.when(F.col("spare") == k, F.array(*map(F.lit, m))).otherwise(choices)
    own = F.shiftrightunsigned(F.expr("shiftleft(key, depth)"), 56).cast("int")
    split = cells.where("depth < 64").withColumn("_own", own).withColumn("_mask", F.explode(choices))
    other = F.col("_own").bitwiseXOR(F.col("_mask"))
    first = F.when(F.col("crossed"), F.col("side") == 0).otherwise(F.col("_own") <= other)
    # Past the last bit the key reads as zeros, so the masks there name pairs without rows on the other side.
    return split.select(
        "fingerprint", "key",
        F.xxhash64("cell", F.when(first, F.col("_own")).otherwise(other), F.when(first, other).otherwise(F.col("_own"))).alias("cell"),
        F.when(first, 0).otherwise(1).alias("side"), (F.col("crossed") | (F.col("_mask") != 0)).alias("crossed"),
        F.least(F.col("depth") + 8, F.lit(64)).alias("depth"), (F.col("spare") - F.bit_count("_mask")).cast("int").alias("spare"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``fingerprint`` as 16 hex digits, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest id that a chain of links reaches, the row's own
    included; null ids count only where a group has no other.  A null text is empty.
    Copies share one fingerprint and are joined once, however many there are.
    """
    rows = stored(fingerprints(docs, words, id_col, text_col).select(F.col(id_col).alias("_id"), "fingerprint"))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("_id").alias("_first")))
    labels = component_labels(link_fingerprints(distinct, max_bits))
    labelled = stored(join_small(distinct, labels.withColumnRenamed("node", "fingerprint"), ["fingerprint"], "left").select(
        "fingerprint", "_first", F.coalesce("label", "fingerprint").alias("label")))
    smallest = stored(labelled.groupBy("label").agg(F.min("_first").alias("component_id")))
    members = stored(join_small(labelled, smallest, ["label"], "inner").select("fingerprint", "component_id"))
    return join_small(rows, members, ["fingerprint"], "left").select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the row of the smallest id of each group, all columns as they were.

    Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, words, max_bits, id_col, text_col)
    dropped = stored(groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct())
    return join_small(docs, dropped, [id_col], "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
