"""Finds the runs of a text: stretches of words that repeat with a fixed period.

A run is a stretch whose words equal those one period later, at least two periods long, that
no neighbouring word extends.  Comparing every pair of positions is out of reach for long
texts, so positions are chosen by a string synchronising set: at each scale, a position is
chosen when the hash of its block is the least in its neighbourhood.  The choice depends only
on the words around it, so two equal passages choose the same places, and a run with a period
near the scale has two chosen places with equal words around them, one period apart.  Each such
pair proposes a period, which is then extended as far as it holds.

Blocks that themselves repeat with a much smaller period are never chosen.  Their runs are
known from the smaller scales, and where two of them meet they propose the periods that no
chosen place can show.  Periods below 12 are read off directly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from castnet.llm.common import text_blocks

#: Shortest run that is reported, in words.
MIN_WORDS = 12
#: Periods below this are found by comparing all words; the first scale has blocks of a third of it.
DIRECT = 12

UNCHOSEN = np.uint64(2**64 - 1)


def _scatter(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of the numbers ``x``, which is overwritten."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0x9E3779B97F4A7C15)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(32)
    return x


def block_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the blocks of 1, 2, 4 ... words at each position, up to ``longest`` words.

    A block that would pass the end has a hash of its own, so nothing equals it.
    """
    n = len(words)
    levels = [_scatter(words.astype(np.uint64))]
    while 2 << len(levels) - 1 <= longest:
        half, below = 1 << len(levels) - 1, levels[-1]
        level = np.arange(n, dtype=np.uint64) + (np.uint64(len(levels)) << np.uint64(48))
        level[:n - half] = below[:n - half] * np.uint64(0xC2B2AE3D27D4EB4F) + below[half:]
        levels.append(_scatter(level))
    return levels


def _extend(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """(start, length, period) of the longest stretches with ``period`` around the positions ``at``."""
    after, before = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for k in reversed(range(len(levels))):
        place = at + after
        after += (levels[k][place] == levels[k][place + period]).astype(np.int64) << k
        # Below 0, numpy counts from the end, where no block equals another.
        place = at - before - (1 << k)
        before += (levels[k][place] == levels[k][place + period]).astype(np.int64) << k
    return np.stack((at - before, before + after + period, period), 1)


def _distinct(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch, with its smallest period, by start and length."""
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def _short_periods(words: np.ndarray) -> np.ndarray:
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(DIRECT, len(words))):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            ends = np.append(np.flatnonzero(np.diff(same) > 1), len(same) - 1)
            last = same[ends]
            first = same[np.append(0, ends[:-1] + 1)]
            long = last - first + 1 >= period
            found.append(np.stack((first, last - first + 1 + period, np.full(len(first), period)), 1)[long])
    return np.concatenate(found)


def _chosen_places(level: np.ndarray, scale: int, covered: np.ndarray) -> np.ndarray:
    """Positions whose block of ``scale`` words, or the one after it, has the least hash of all blocks between.

    ``covered`` are runs of much smaller periods; blocks inside them take no part.
    """
    blocks = level[:len(level) - scale + 1]
    if len(covered):
        change = np.zeros(len(level) + 1, np.int32)
        np.add.at(change, covered[:, 0], 1)
        np.add.at(change, covered[:, 0] + covered[:, 1] - scale + 1, -1)
        blocks = np.where(np.cumsum(change)[:len(blocks)] > 0, UNCHOSEN, blocks)
    least = blocks
    width = 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    here, ahead = blocks[:-scale], blocks[scale:]
    least = np.minimum(least[:len(ahead)], ahead)
    return np.flatnonzero((np.minimum(here, ahead) == least) & (least != UNCHOSEN))


def _equal_contexts(context: np.ndarray, places: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) of all chosen places with equal words around them, 3 to 6 scales apart.

    A context cannot repeat within a third of the scale, so each has at most 18 partners.
    """
    order = np.argsort(context, kind="stable")
    context, places = context[order], places[order]
    first, found, lag = np.arange(len(places)), [(np.zeros(0, np.int64),) * 2], 1
    while len(first):
        first = first[first + lag < len(places)]
        distance = places[first + lag] - places[first]
        near = (context[first + lag] == context[first]) & (distance < 6 * scale)
        first, distance = first[near], distance[near]
        far = distance >= 3 * scale
        found.append((places[first][far], distance[far]))
        lag += 1
    return tuple(np.concatenate(x) for x in zip(*found))


def _meeting_runs(level: np.ndarray, scale: int, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) proposed where two long runs of the same small period meet."""
    long = covered[covered[:, 1] >= 3 * scale]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    a, b = long[:-1], long[1:]
    meet = (a[:, 2] == b[:, 2]) & (b[:, 0] <= a[:, 0] + a[:, 1])
    a, b = a[meet], b[meet]
    count = np.clip(np.minimum(a[:, 1], b[:, 1]) + a[:, 2] - 3 * scale, 0, 3 * scale)
    which = np.repeat(np.arange(len(a)), count)
    period = 3 * scale + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    at = np.maximum(a[which, 0], b[which, 0] - period)
    inside = at + period < len(level)
    at, period = at[inside], period[inside]
    same = level[at] == level[at + period]
    return at[same], period[same]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of the word numbers ``words`` as rows (start, length, period), by start and length.

    ``words`` may hold several texts of at most ``longest`` words; a number that occurs nowhere
    else must stand before, between and after them.
    """
    runs = _distinct(_short_periods(words))
    levels = block_hashes(words, longest)
    k = 2
    while 6 << k <= longest:
        scale = 1 << k
        covered = runs[(runs[:, 2] <= scale // 3) & (runs[:, 1] >= scale)]
        places = _chosen_places(levels[k], scale, covered)
        proposed = zip(_equal_contexts(levels[k + 1][places], places, scale), _meeting_runs(levels[k], scale, covered))
        at, period = (np.concatenate(x) for x in proposed)
        if len(at):
            more = _extend(levels, at, period)
            runs = _distinct(np.concatenate((runs, more[more[:, 1] >= 2 * more[:, 2]])))
        k += 1
    return runs


RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _block_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    ends = np.searchsorted(owner, np.arange(len(texts)), "right")
    counts = np.diff(ends, prepend=0)

    coded = words.dictionary_encode()
    numbers = np.arange(len(words) + len(texts) + 1) + len(coded.dictionary)
    numbers[np.arange(len(words)) + owner + 1] = coded.indices.to_numpy()
    runs = find_runs(numbers, int(counts.max()))
    runs = runs[runs[:, 1] >= min_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    text = np.searchsorted(ends + np.arange(1, len(texts) + 1), runs[:, 0], "right")
    change = np.zeros(len(words) + 1, np.int32)
    start = runs[:, 0] - text - 1  # among the words of all texts
    np.add.at(change, start + runs[:, 2], 1)
    np.add.at(change, start + runs[:, 1], -1)
    keep = np.cumsum(change)[:-1] == 0
    kept_ends = np.append(0, np.cumsum(keep))[ends]
    kept = pa.ListArray.from_arrays(np.append(0, kept_ends).astype(np.int32), words.filter(pa.array(keep)))
    fields = [start - (ends - counts)[text], runs[:, 1], runs[:, 2]]
    found = pa.ListArray.from_arrays(
        np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], ["start", "length", "period"]))
    return pa.StructArray.from_arrays([found, pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())], ["runs", "collapsed"])


def repeated_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """The runs of each text of at least ``min_words`` words, and the text without its repetitions.

    ``runs`` is sorted by start, then period; positions count words from 0, and words are
    separated by ASCII white space.  ``collapsed`` keeps of every run its first period and
    joins the words that remain by single spaces.  A null or empty text has no runs and an
    empty ``collapsed``.  A text is searched as a whole; that takes about 300 bytes a word.
    """

    @F.arrow_udf(RUNS)
    def search(texts: pa.Array) -> pa.Array:
        parts = [_block_runs(some, min_words) for some in text_blocks(texts)]
        return pa.chunked_array(parts).combine_chunks() if parts else pa.array([], pa.struct([
            ("runs", pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))), ("collapsed", pa.string())]))

    return search(text)
