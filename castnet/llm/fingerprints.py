"""Document fingerprints that survive edits: digests of content-defined chunks.

A gear hash of the last 32 bytes decides where a chunk ends, so an insertion or deletion
changes only the chunks it touches and the cuts after it fall into place again.  Chunk
sizes are normalised: up to the usual size a cut needs more zero bits than after it, which
keeps most chunks near that size.  The fingerprint lists each chunk's digest and length,
and two fingerprints are as alike as the share of text in chunks that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from castnet.llm.common import padded_buffer, text_blocks

WINDOW = 32
#: No cut before this many bytes; a hard one (more zero bits) up to the usual size, an easy one after it.
LEAST, USUAL = 16, 48
HARD_BITS, EASY_BITS = 6, 4

_random = np.random.default_rng(11)
GEAR = _random.integers(0, 1 << 32, 256, np.uint32)
GEAR[0] = 0  # the padding between texts
SYMBOLS = _random.integers(0, 1 << 64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)

#: Hex digits of a chunk's digest, and of its length in bytes.
DIGEST_WIDTH, LENGTH_WIDTH = 10, 6
WIDTH = DIGEST_WIDTH + LENGTH_WIDTH


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _next_cuts(places: np.ndarray, hard: np.ndarray) -> np.ndarray:
    """For each place, the index of the place where a chunk that begins there ends (len(places): none)."""
    hard_at = np.flatnonzero(hard)
    hard_places = np.append(places[hard_at], np.iinfo(np.int64).max)
    k = np.searchsorted(hard_places, places + LEAST)
    easy = np.searchsorted(places, places + USUAL)
    return np.where(hard_places[k] < places + USUAL, np.append(hard_at, len(places))[k], easy)


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, digest, length in bytes) of every chunk of ``texts``, in order; a null text has none."""
    data, offsets = padded_buffer(texts, b"\0" * WINDOW)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift].copy() << np.uint32(shift)
    easy = np.flatnonzero(hashes >> np.uint32(32 - EASY_BITS) == 0) + 1
    begins, stops = offsets[:-1] + WINDOW, offsets[1:]
    owner = np.searchsorted(offsets, easy, "right") - 1
    owner = np.minimum(owner, len(texts) - 1)
    easy = easy[(easy > begins[owner]) & (easy < stops[owner])]
    # Every text's begin and end are places too; an end is reached by whatever chunk runs into it.
    places = np.concatenate((easy, begins, stops))
    order = np.argsort(places, kind="stable")
    places = places[order]
    edge = (order >= len(easy))
    hard = np.zeros(len(places), bool)
    hard[~edge] = hashes[places[~edge] - 1] >> np.uint32(32 - HARD_BITS) == 0
    follow = _next_cuts(places, hard)
    first = np.searchsorted(places, begins, "left")
    last = np.searchsorted(places, stops, "left")
    follow_list = follow.tolist()
    cuts: list[int] = []
    counts = []
    for a, b in zip(first.tolist(), last.tolist()):
        n = len(cuts)
        while a < b:
            cuts.append(a)
            a = follow_list[a]
        counts.append(len(cuts) - n)
    counts = np.array(counts)
    number = np.repeat(np.arange(len(texts)), counts)
    starts = places[cuts]
    ends = np.append(starts[1:], 0)
    final = np.cumsum(counts)[counts > 0] - 1
    ends[final] = stops[counts > 0]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(SYMBOLS[data] * _powers(BASE, len(data)), dtype=np.uint64)))
    digests = (sums[ends] - sums[starts]) * _powers(BASE_INVERSE, len(data) + 1)[starts]
    digests ^= digests >> np.uint64(31)
    digests *= np.uint64(0xD6E8FEB86659FD93)
    return number, digests >> np.uint64(64 - 4 * DIGEST_WIDTH), ends - starts


def fingerprint_strings(texts: pa.Array) -> list[str]:
    """The fingerprint of each text: WIDTH hex digits per chunk, its digest and its length."""
    number, digests, lengths = chunks(texts)
    packed = np.empty((len(number), WIDTH), np.uint8)
    for k in range(DIGEST_WIDTH):
        packed[:, k] = HEX[(digests >> np.uint64(4 * (DIGEST_WIDTH - 1 - k))) & np.uint64(15)]
    for k in range(LENGTH_WIDTH):
        packed[:, DIGEST_WIDTH + k] = HEX[(lengths >> 4 * (LENGTH_WIDTH - 1 - k)) & 15]
    whole = packed.tobytes().decode()
    ends = (np.cumsum(np.bincount(number, minlength=len(texts))) * WIDTH).tolist()
    return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends)] if ends else []


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text; a null or empty text has an empty one."""

    @F.arrow_udf("string")
    def of_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([x for some in text_blocks(texts) for x in fingerprint_strings(some)], pa.string())

    return of_texts(text)


def likeness_of(a: str | None, b: str | None) -> float:
    """See ``likeness``."""
    a, b = a or "", b or ""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, other = ({x[k:k + WIDTH] for k in range(0, len(x), WIDTH)} for x in (a, b))
    weight = lambda chunks: sum(int(c[DIGEST_WIDTH:], 16) for c in chunks)
    return weight(one & other) / min(weight(one), weight(other))


def likeness(a: Column, b: Column) -> Column:
    """How much of the shorter text the other contains, from 0 to 1, judged by their fingerprints.

    Each distinct chunk counts with its length.  Two empty fingerprints are alike, an empty
    and another one are not.
    """

    @F.arrow_udf("double")
    def contained(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([likeness_of(x, y) for x, y in zip(one.to_pylist(), other.to_pylist())], pa.float64())

    return contained(a, b)
