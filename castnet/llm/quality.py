"""Quality classifier: perplexity under a model of trusted text.

The model counts all words and pairs of neighbouring words of all trusted documents.  A word
or pair has half its share of the trusted text as its probability, and half the probability
of its spelling, so new words have one too.  A text's cost is the mean of what its words
cost alone and in pairs.  A trusted document's own words are taken off the counts before it
is scored, so its perplexity is that of a text which the model has not seen.

The counts are cut into shards by the hash of the words; their number grows with the trusted
text.  A document's frequent words and pairs, and those that trusted text never has, are scored
where the document is read.  All others go to the shard that holds their counts.

Spelling is an interpolated modified Kneser-Ney model of order four over 64 classes of bytes,
small enough for every task to hold.

A document is rejected if its perplexity is above that of nearly all trusted documents of
its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.llm.common import for_python, join_small, padded_buffer, release_memory, stored, text_blocks, utf8_buffer

ORDER = 4
CLASSES = 64

#: Share of a language's trusted documents that the threshold must admit, and how far above it is.
ADMITTED, MARGIN = 0.99, 1.15
#: Bits by which the cost of a single byte usually varies.  A short text may exceed the threshold by
#: two standard errors of its mean cost.
SPREAD = 2.0
#: How many trusted documents of its own weigh as much in a language's spread of costs as all languages together.
COMMON_WEIGHT = 100

#: Spelling costs are in steps of 1/12 bit, one byte each.
STEPS = 12

#: Words in the longest n-gram that is counted, and about how many trusted n-grams a shard holds.
WORDS, SHARD_ROWS = 2, 4_000_000
#: How many of the most frequent n-grams every task may hold (16 bytes each), and two to this power is the
#: largest size in bits of the filter of all others.
FREQUENT, FILTER_BITS = 2_000_000, 28
#: What n-grams save is summed in whole steps of 1/1024 bit, so that it never depends on the order.
FINE = 1024


def _classes() -> np.ndarray:
    """Byte classes: 0 white space, 1-26 small letters, 27 capitals, 28 digits, 29-36 common
    punctuation, 37 other ASCII, 38 control characters, 39-54 later bytes of a character by
    their low four bits, 55-63 first bytes of a character."""
    table = np.full(256, 37, np.uint32)
    table[:32] = 38
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[97:123] = np.arange(1, 27)
    table[65:91] = 27
    table[48:58] = 28
    for k, c in enumerate(b".,'\"-!?:"):
        table[c] = 29 + k
    table[128:192] = 39 + np.arange(64) % 16
    table[192:] = 55 + np.arange(64) % 9
    return table


CLASS = _classes()
#: Steps that it costs to tell a byte from the others of its class; white space is all alike.
WITHIN = np.rint(np.log2(np.maximum(np.bincount(CLASS, minlength=CLASSES), 1)) * STEPS).astype(np.int64)
WITHIN[0] = 0

#: 0 white space and control characters, 1 parts of words, 2 characters that stand alone (punctuation, and all
#: of three or more bytes, as many of their scripts have no spaces), 3 later bytes of a character.
KIND = np.array([0 if b <= 32 or b == 127 else 3 if 128 <= b < 192 else 1 if chr(b).isalnum() and b < 128 or 192 <= b < 224 else 2
                 for b in range(256)], np.uint8)
BYTE_HASH = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the n-grams that end at each byte of ``texts``, and the n + 1 offsets between texts.

    Every text is read as if white space stood before it.
    """
    data, offsets = padded_buffer(texts, b" " * (ORDER - 1))
    seen = CLASS[data]
    codes = seen.copy()
    for back in range(1, ORDER):
        codes[back:] += seen[:-back] << np.uint32(6 * back)
    keep = np.ones(len(data), bool)
    for k in range(ORDER - 1):
        keep[offsets[:-1] + k] = False
    return codes[keep], offsets - (ORDER - 1) * np.arange(len(offsets))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(code, n) of every n-gram in the one column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** ORDER, np.int64)
        for batch in batches:
            for some in text_blocks(batch.column(0)):
                codes, n = np.unique(ngrams(some)[0], return_counts=True)
                total[codes] += n
        codes = np.flatnonzero(total)
        for at in range(0, len(codes), 100_000):
            some = codes[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["code", "n"])

    return texts.mapInArrow(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def discounts(sizes: dict[int, int]) -> np.ndarray:
    """What is taken from n-grams seen 0, 1, 2 and 3 or more times, given how many were seen 1 to 4 times."""
    n1, n2, n3, n4 = (sizes.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def interpolate(counts: np.ndarray, taken: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of the last class after each context (one row of ``counts`` each), given the lower order's."""
    total = counts.sum(1, keepdims=True)
    off = taken[np.minimum(counts, 3).astype(np.int64)]
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (counts - off) / total + off.sum(1, keepdims=True) / total * lower
    return np.where(total > 0, found, lower)


def learn(trusted: DataFrame) -> list[bytes]:
    """The model's shards, from the one text column of ``trusted``; every cost is equal if it is empty."""
    counts = stored(count_ngrams(trusted))
    sizes = {r["n"]: r["c"] for r in counts.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("c")).collect()}

    # Lower orders count in how many contexts an n-gram was seen, not how often.
    lower = np.full((1, CLASSES), 1 / CLASSES)
    for order in range(1, ORDER):
        longer = counts.select((F.col("code") % CLASSES ** (order + 1)).alias("code")).distinct()
        seen = longer.groupBy((F.col("code") % CLASSES ** order).alias("code")).agg(F.count(F.lit(1)).alias("n")).toPandas()
        kinds = np.zeros(CLASSES ** order)
        kinds[seen["code"].to_numpy(np.int64)] = seen["n"]
        rows = kinds.reshape(-1, CLASSES)
        below = np.tile(lower, (len(rows) // len(lower), 1))
        how_often = dict(zip(*(x.tolist() for x in np.unique(kinds, return_counts=True))))
        lower = interpolate(rows, discounts(how_often), below)

    taken = discounts(sizes)

    def shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(CLASSES ** (ORDER - 1))
        own[rows["code"].to_numpy(np.int64) % len(own)] = rows["n"]
        return pd.DataFrame({"shard": [key[0]], "costs": [_costs(interpolate(own.reshape(-1, CLASSES), taken, lower))]})

    built = counts.groupBy(F.expr(f"code div {CLASSES ** (ORDER - 1)}").alias("shard")).applyInPandas(
        shard, "shard long, costs binary").collect()
    shards = [_costs(lower)] * CLASSES
    for row in built:
        shards[row["shard"]] = bytes(row["costs"])
    return shards


def _costs(probabilities: np.ndarray) -> bytes:
    return np.clip(np.rint(-np.log2(probabilities) * STEPS), 0, 255).astype(np.uint8).tobytes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, end, number of its text) of each word in ``texts``."""
    data, offsets = utf8_buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets[:-1]] = True
    at = np.flatnonzero(KIND[data] != 3)
    kind = KIND[data[at]]
    begins = (kind == 2) | (kind == 1) & ((np.concatenate(([0], kind[:-1])) != 1) | opens[at])
    border = begins | (kind == 0)
    starts, word = at[border], begins[border]
    ends = np.append(starts[1:], len(data))
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    powers = np.cumprod(np.full(place.max() + 1, FACTOR))
    hashes = _mixed(np.add.reduceat(BYTE_HASH[data] * powers[place], starts)[word])
    return hashes, starts[word], ends[word], np.searchsorted(offsets, starts[word], "right") - 1


def word_ngrams(texts: pa.Array, costs: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram, number of its text, how often it is there, steps that its spelling costs), sorted by n-gram and text.

    An n-gram is 46 bits of a hash and two for its number of words, with 16 zeros behind them.
    A text is read as a ring, so that each of its words begins as many n-grams as it ends.
    Without ``costs`` spelling costs nothing.
    """
    hashes, starts, ends, owner = words(texts)
    steps = np.zeros(len(hashes), np.int64)
    if costs is not None:
        codes = ngrams(texts)[0]
        spelled = np.concatenate(([0], np.cumsum(costs[codes] + WITHIN[codes % CLASSES])))
        steps = spelled[ends] - spelled[starts]
    before = np.arange(len(hashes)) - 1
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    before[first] = np.append(first[1:], len(hashes))[:len(first)] - 1
    gram, cost, grams, all_costs = hashes, steps, [], []
    for n in range(1, WORDS + 1):
        if n > 1:
            gram, cost = _mixed(gram[before] * FACTOR + hashes), cost[before] + steps
        grams.append(gram & ~np.uint64((4 << 16) - 1) | np.uint64(n << 16))
        all_costs.append(cost)
    grams, owner = np.concatenate(grams), np.tile(owner, WORDS)
    order = np.argsort(grams, kind="stable")
    grams, owner, cost = grams[order], owner[order], np.concatenate(all_costs)[order]
    new = np.flatnonzero(np.concatenate(([True], (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])))[:len(grams)])
    return grams[new], owner[new], np.diff(np.append(new, len(grams))), cost[new]


def _length(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(16) & np.uint64(3)).astype(np.int64)


def _saved(n: np.ndarray, seen: np.ndarray, grams: np.ndarray, cost: np.ndarray, total: int) -> np.ndarray:
    """Bits that ``n`` n-grams each save against their spelling, if trusted text has them ``seen`` times."""
    with np.errstate(divide="ignore"):
        share = np.log2(seen / total)
    return n * (np.logaddexp2(0, share + cost / STEPS) - 1) / _length(grams) / WORDS


def _packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all ``numbers``, then all second bytes and so on, compressed."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def _packed_sorted(grams: np.ndarray) -> bytes:
    """Sorted n-grams as the steps between them, whose first bytes are mostly zeros."""
    return _packed(np.diff(grams, prepend=np.uint64(0)))


def _unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _level(n: np.ndarray) -> np.ndarray:
    """``n`` on a scale with eight steps to a doubling, so that there are few levels however large numbers get."""
    return np.floor(8 * np.log2(n)).astype(np.int64)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of all ``parts`` (n-grams, numbers) in order, and the sums of their numbers."""
    grams, n = (np.concatenate(columns) for columns in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams, n = grams[order], n[order]
    new = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))[:len(grams)])
    return grams[new], np.add.reduceat(n, new) if len(new) else n


def _found(grams: np.ndarray, known: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``grams`` are in the sorted ``known``, and their counts, or else 0."""
    if not len(known):
        return np.zeros(len(grams), bool), np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    there = known[at] == grams
    return there, np.where(there, counts[at], 0).astype(np.int64)


def _by_shard(grams: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Where the n-grams of each shard, which share their first ``bits`` bits, lie in the sorted ``grams``."""
    shards, starts = np.unique(grams >> np.uint64(64 - bits), return_index=True)
    for shard, start, end in zip(shards.tolist(), starts.tolist(), [*starts[1:].tolist(), len(grams)]):
        yield shard, slice(start, end)


def _filter_bits(rare: int, bits: int) -> int:
    """The size of a filter of ``rare`` n-grams in 2^``bits`` shards, as a power of two: 16 to 32 bits for each if they fit."""
    return min(max((16 * rare).bit_length(), bits + 4), FILTER_BITS)


def _filter_places(grams: np.ndarray, bits: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each n-gram in a Bloom filter of 2^``size`` bits in which every shard has its own part."""
    own = np.uint64(size - bits)
    return grams >> np.uint64(64 - size), (grams >> np.uint64(64 - bits) << own) + (_mixed(grams) >> (np.uint64(64) - own))


def count_words(trusted: DataFrame, bits: int) -> DataFrame:
    """(shard, grams, n): all n-grams of words in the one column of ``trusted`` and their numbers, one row a shard."""
    schema = "shard int, grams binary, n binary"

    def rows(grams: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for shard, own in _by_shard(grams, bits):
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([_packed_sorted(grams[own])], pa.binary()),
                                              pa.array([_packed(n[own])], pa.binary())], ["shard", "grams", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for some in text_blocks(batch.column(0)):
                grams, _, n, _ = word_ngrams(some)
                parts.append(_summed([(grams, n)]))
            if sum(len(p[0]) for p in parts) > SHARD_ROWS:
                parts = [_summed(parts)]
                if len(parts[0][0]) > SHARD_ROWS // 2:
                    yield from rows(*parts.pop())
        if parts:
            yield from rows(*_summed(parts))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard and parts:
                    yield from rows(*_summed(parts))
                    parts = []
                shard = row["shard"]
                parts.append((_unpacked_sorted(row["grams"]), _unpacked(row["n"], np.int64)))
                if len(parts) > 1 and sum(len(p[0]) for p in parts[1:]) > SHARD_ROWS:
                    parts = [_summed(parts)]
        if parts:
            yield from rows(*_summed(parts))

    return trusted.mapInArrow(count, schema).repartition("shard").sortWithinPartitions("shard").mapInArrow(add, schema)


def savings(texts: DataFrame, costs: Callable[[], np.ndarray], frequent: int = FREQUENT) -> DataFrame:
    """(_key, saved) of ``texts`` (_key, _text, _trusted): steps of 1/FINE bit that the words of each text save.

    Copies with one key give one row.  Every task holds the ``frequent`` most frequent n-grams
    of trusted text at most, and a filter of all others.  N-grams that neither has are new.  Only
    those that the filter lets through are sent to the shards of the counts.
    """
    spark = texts.sparkSession
    trusted = texts.where("_trusted").select("_text")
    size = trusted.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    bits = min(max(6, (size // 8 // SHARD_ROWS).bit_length()), FILTER_BITS - 4)
    counts = stored(count_words(trusted, bits))

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = _unpacked(row["n"], np.int64)
                level, types = np.unique(_level(n), return_counts=True)
                single = np.bincount(np.searchsorted(level, _level(n)), n * (_length(_unpacked_sorted(row["grams"])) == 1), len(level))
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (level, types, single)], ["level", "types", "words"])

    per_level = counts.mapInArrow(levels, "level long, types long, words long").groupBy("level").agg(
        F.sum("types").alias("types"), F.sum("words").alias("words")).orderBy(F.desc("level")).collect()
    total = sum(r["words"] for r in per_level) or 1
    least, room = (per_level[0]["level"] + 1 if per_level else 0), frequent
    for r in per_level:
        room -= r["types"]
        if room < 0:
            break
        least = r["level"]
    filter_bits = _filter_bits(sum(r["types"] for r in per_level if r["level"] < least), bits)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, n = _unpacked_sorted(row["grams"]), _unpacked(row["n"], np.int64)
                often = _level(n) >= least
                part = np.zeros(1 << filter_bits - bits, bool)
                for places in _filter_places(grams[~often], bits, filter_bits):
                    part[places & np.uint64(len(part) - 1)] = True
                yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "grams": _packed_sorted(grams[often]), "n": _packed(n[often]),
                                                   "part": np.packbits(part, bitorder="little").tobytes()}])

    known, times, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(1 << filter_bits - 3, np.uint8)
    for row in sorted(counts.mapInArrow(split, "shard long, grams binary, n binary, part binary").collect()):
        known.append(_unpacked_sorted(row["grams"]))
        times.append(_unpacked(row["n"], np.int64))
        places[row["shard"] * len(row["part"]):][:len(row["part"])] = np.frombuffer(row["part"], np.uint8)
    sent = [spark.sparkContext.broadcast(x.tobytes()) for x in (np.concatenate(known), np.concatenate(times), places)]

    kinds = {"shard": pa.int32(), "asked": pa.bool_(), "trusted": pa.bool_()} | dict.fromkeys(
        ["keys", "grams", "who", "n", "cost", "saved"], pa.binary())
    schema = "shard int, asked boolean, trusted boolean, keys binary, grams binary, who binary, n binary, cost binary, saved binary"

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams, n = _unpacked_sorted(row["grams"]), _unpacked(row["n"], np.int64)
                own = _level(n) < least
                yield batch_of([{"shard": row["shard"], "asked": False, "grams": _packed_sorted(grams[own]), "n": _packed(n[own])}])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = costs()
        often, times, places = (np.frombuffer(s.value, kind) for s, kind in zip(sent, (np.uint64, np.int64, np.uint8)))
        for batch in batches:
            for own in (False, True):
                part = batch.filter(pc.equal(batch.column("_trusted"), own))
                done = 0
                for some in text_blocks(part.column("_text")):
                    keys = part.column("_key").slice(done, len(some)).to_numpy()
                    done += len(some)
                    grams, owner, n, cost = word_ngrams(some, table)
                    here, seen = _found(grams, often, times)
                    away = ~here
                    for place in _filter_places(grams, bits, filter_bits):
                        away &= (places[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    seen = seen - n * (own & here)
                    saved = np.bincount(owner, np.where(away, 0, _saved(n, seen, grams, cost, total)), len(keys))
                    rows = [{"shard": int(keys[0]) & (1 << bits) - 1, "asked": True, "keys": _packed(keys),
                             "saved": _packed(np.rint(saved * FINE).astype(np.int64))}]
                    grams, owner, n, cost = (x[away] for x in (grams, owner, n, cost))
                    for shard, at in _by_shard(grams, bits):
                        there, who = np.unique(owner[at], return_inverse=True)
                        rows.append({"shard": shard, "asked": True, "trusted": own, "keys": _packed(keys[there]), "grams": _packed_sorted(grams[at]),
                                     "who": _packed(who.astype(np.uint32)), "n": _packed(n[at]), "cost": _packed(cost[at])})
                    yield batch_of(rows)
        release_memory()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                if not row["asked"]:
                    known, times = _unpacked_sorted(row["grams"]), _unpacked(row["n"], np.int64)
                    continue
                keys = _unpacked(row["keys"], np.int64)
                if row["saved"] is not None:
                    saved = _unpacked(row["saved"], np.int64)
                else:
                    grams = _unpacked_sorted(row["grams"])
                    n, cost = (_unpacked(row[c], np.int64) for c in ("n", "cost"))
                    seen = _found(grams, known, times)[1] - n * row["trusted"]
                    saved = np.bincount(_unpacked(row["who"], np.uint32), _saved(n, seen, grams, cost, total), len(keys))
                    saved = np.rint(saved * FINE).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(saved)], ["_key", "saved"])

    both = counts.mapInArrow(rare, schema).union(texts.mapInArrow(ask, schema))
    shards = both.repartition("shard").sortWithinPartitions("shard", "asked")
    saved = shards.mapInArrow(answer, "_key long, saved long").groupBy("_key").agg(F.sum("saved").alias("saved"))
    copies = texts.groupBy("_key").agg(F.count(F.lit(1)).alias("copies"))
    return saved.join(copies, "_key").select("_key", (F.col("saved") / F.col("copies")).alias("saved"))


def perplexities(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``_trusted`` (its id is in ``ids``) and ``_p``, the perplexity of the text per byte.

    A null or empty text has none.
    """
    spark = docs.sparkSession
    marked = join_small(for_python(docs).withColumn("_id", F.col(id_col)), ids.withColumn("_trusted", F.lit(True)), ["_id"], "left").drop("_id")
    marked = marked.withColumn("_trusted", F.coalesce("_trusted", F.lit(False)))
    marked = marked.withColumn("_key", F.xxhash64(text_col, "_trusted"))
    trusted = marked.where("_trusted").select(F.col(text_col).alias("_text"))
    sent = [spark.sparkContext.broadcast(s) for s in learn(trusted)]
    costs = lambda: np.concatenate([np.frombuffer(s.value, np.uint8) for s in sent])

    @F.arrow_udf("long")
    def spelling(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = costs()
        for texts in columns:
            parts = [np.zeros(0, np.int64)]
            for some in text_blocks(texts):
                codes, offsets = ngrams(some)
                parts.append(np.diff(np.concatenate(([0], np.cumsum(table[codes] + WITHIN[codes % CLASSES])))[offsets]))
            yield pa.array(np.concatenate(parts))
        release_memory()

    saved = stored(savings(marked.select("_key", F.col(text_col).alias("_text"), "_trusted"), costs))
    size = F.octet_length(text_col)
    spelled = marked.withColumn("_steps", spelling(F.col(text_col)))
    bits = F.col("_steps") / STEPS - F.coalesce("saved", F.lit(0.0)) / FINE
    return join_small(spelled, saved, ["_key"], "left").withColumn(
        "_p", F.when(size > 0, F.pow(F.lit(2.0), bits / size))).drop("_key", "_steps", "saved")


def score_documents(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """``docs`` with a struct ``_quality`` of ``perplexity``, its ``threshold`` and ``accepted``.

    ``trusted_ids`` (one column, the ids of trusted documents) picks the text that the model
    learns from.  Texts without a perplexity, and all texts if nothing is trusted, are accepted.
    A language's threshold is its median cost and a quantile of how far costs lie above the
    median; the fewer trusted documents it has, the more that quantile is drawn to the one of
    all languages.  Rows without a language count as one more language, and rows of a language
    without trusted text have no threshold and are accepted.
    """
    ids = stored(trusted_ids.select(F.col(trusted_ids.columns[0]).alias("_id")).dropna().distinct())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    narrow = docs.select(row.alias("_row"), F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    scored = perplexities(narrow, ids, "_doc", "_text")
    scored = scored.withColumn("_group", F.coalesce(F.concat(F.lit("="), "_lang"), F.lit("")))
    # Rounded logarithms take few distinct values, so exact quantiles need little memory and never vary.
    usual = stored(scored.where("_trusted and _p is not null").select("_group", F.round(F.log2("_p"), 3).alias("_cost")))
    middle = stored(usual.groupBy("_group").agg(F.percentile("_cost", 0.5).alias("_middle")))
    above = stored(join_small(usual, middle, ["_group"], "inner").select("_group", "_middle", F.round(F.col("_cost") - F.col("_middle"), 3).alias("_above")))
    common = above.agg(F.percentile("_above", ADMITTED)).first()[0]
    own, n = F.percentile("_above", ADMITTED), F.count(F.lit(1))
    drawn = (own * n + F.lit(common).cast("double") * COMMON_WEIGHT) / (n + COMMON_WEIGHT)
    levels = stored(above.groupBy("_group", "_middle").agg(drawn.alias("_drawn")).select(
        "_group", (F.pow(F.lit(2.0), F.col("_middle") + F.col("_drawn")) * MARGIN).alias("_t")))
    leeway = F.pow(F.lit(2.0), 2 * SPREAD / F.sqrt(F.greatest(F.octet_length(f"_row.{text_col}"), F.lit(1))))
    threshold = F.col("_t") * leeway
    return join_small(scored, levels, ["_group"], "left").select("_row.*", F.struct(
        F.col("_p").alias("perplexity"), threshold.alias("threshold"),
        F.coalesce(F.col("_p") <= threshold, F.lit(True)).alias("accepted")).alias("_quality"))


def keep_accepted(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """The accepted rows of ``docs``, all columns as they were."""
    scored = score_documents(docs, trusted_ids, id_col, text_col, lang_col)
    return scored.where("_quality.accepted").drop("_quality")
