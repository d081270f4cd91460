"""Aligns the tokens that two tokenizers give the same text, and counts which tokens go together.

Both tokenizers cover the text byte by byte, so their tokens can be compared by where they end.
A cut lies wherever a token of each ends at the same byte; the two tokens before a cut are
linked, and the tokens between two cuts form a group.  All documents of a batch are merged in
lockstep: one vector holds every document's place in both token lists, and each step moves the
side that is behind, or notes a link and moves both.

Words repeat far more often than texts.  No token of either tokenizer reaches across a lone
space, so a task encodes every word once and looks it up afterwards.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castnet.llm.bpe import SPLIT_PATTERN
from castnet.llm.common import text_blocks
from castnet.llm.packing import WordNumbers
from castnet.session import new_output_dir

#: A lone space before a character that is not white space in any script.
BOUNDARY = re.compile(rb"(?<=[^ ]) (?=[!-~\xc3-\xe0\xe4-\xf4])")
#: Words that a task keeps encoded; the memory is about 300 bytes a word.
KEPT_WORDS = 500_000
#: Words after which a long document goes on as a further entry of the state vector.
ENTRY_WORDS = 64
#: Text that is aligned at once; the working arrays of so much stay in the processor's cache.
BLOCK_BYTES = 300_000
#: Most pairs of tokens, of 20 bytes each, that are sent to every executor.
BROADCAST_PAIRS = 1_000_000


def read_ranks(path: str) -> tuple[object, list[bytes]]:
    """An encoder for a file of byte-level BPE ranks, and the bytes of each of its tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return (lambda words: [encoding.encode_ordinary(" " + w) for w in words]), tokens


def read_pieces(path: str) -> tuple[object, list[bytes]]:
    """The same for a sentencepiece model, which puts a space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError(f"{path} has pieces that reach across words")
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return (lambda words: model.encode(words, num_threads=1)), tokens


class KnownWords:
    """The tokens of words under one tokenizer, in the order of the words' numbers."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.ids, self.ends, self.whole = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    def learn(self, words: list[str], known: int) -> None:
        """Encodes ``words``, which are numbered from ``known``; what was learned beyond that is forgotten."""
        found = self.encode(words)
        counts = np.array([len(x) for x in found], np.int64)
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        sizes = np.diff(np.append(0, np.cumsum(self.sizes[ids]))[np.append(0, np.cumsum(counts))])
        texts = [b" " + w.encode() for w in words]
        whole = sizes == np.array([len(t) for t in texts], np.int64)
        if not whole.all() or b"".join(map(self.tokens.__getitem__, ids.tolist())) != b"".join(texts):
            whole = [b"".join([self.tokens[i] for i in x]) == t for t, x in zip(texts, found)]
        last = self.ends[known]
        self.ids = np.concatenate((self.ids[:last], ids))
        self.ends = np.concatenate((self.ends[:known + 1], last + np.cumsum(counts)))
        self.whole = np.concatenate((self.whole[:known], np.array(whole, bool)))

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``words`` one after another, and how many each has."""
        counts = self.ends[words + 1] - self.ends[words]
        total = np.cumsum(counts)
        return self.ids[np.arange(total[-1] if len(total) else 0) + np.repeat(self.ends[words] - (total - counts), counts)], counts


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of tokens (of A, of B) that end together, in order.

    ``ends_a`` and ``ends_b`` say where tokens end.  Entry i of the state starts at the tokens
    ``a[i]`` and ``b[i]`` and is finished at ``stop_a[i]``, where a token of each has ended.
    """
    links: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        links.append((a[together], b[together]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop_a
        if not going.all():
            a, b, stop_a = a[going], b[going], stop_a[going]
    linked_a, linked_b = (np.concatenate(x) for x in zip(*links))
    return np.sort(linked_a), np.sort(linked_b)


def _entries(tokens: int, between: str) -> list[str]:
    """Each token number as text with a comma, with ``between``, and alone."""
    return [f"{i}{end}" for i in range(tokens) for end in (",", between, "")]


class Aligner:
    def __init__(self, ranks_path: str, pieces_path: str, kept_words: int = KEPT_WORDS):
        self.numbers, self.kept_words = WordNumbers(), kept_words
        self.sides = KnownWords(*read_ranks(ranks_path)), KnownWords(*read_pieces(pieces_path))
        n_a, n_b = (len(side.tokens) for side in self.sides)
        self.entries, self.first_b = pa.array(_entries(n_a, "|") + _entries(n_b, ";")), 3 * n_a

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words, and how many each text has; texts that a tokenizer does not keep whole have none."""
        known, number = len(self.numbers), self.numbers.__getitem__
        found = [np.array(list(map(number, BOUNDARY.split(t.encode()))) if t else [], np.int64) for t in texts.to_pylist()]
        new, self.numbers.new = self.numbers.new, []
        for side in self.sides:
            side.learn([w.decode() for w in new], known)
        for word in new[max(0, self.kept_words - known):]:
            del self.numbers[word]
        whole = self.sides[0].whole & self.sides[1].whole
        found = [words if whole[words].all() else words[:0] for words in found]
        return np.concatenate(found), np.array([len(x) for x in found], np.int64)

    def align(self, texts: pa.Array) -> pa.StructArray:
        words, n_words = self._words(texts)
        text_ends = np.cumsum(n_words)
        # Entries of the state begin at the words where texts begin, and every so many words after that.
        place = np.arange(len(words)) - np.repeat(text_ends - n_words, n_words)
        begins = np.flatnonzero(place % ENTRY_WORDS == 0)
        ids, ends, totals, starts = [], [], [], []
        for side in self.sides:
            tokens, counts = side.look_up(words)
            before = np.append(0, np.cumsum(counts))
            ids.append(tokens)
            ends.append(np.cumsum(side.sizes[tokens]))
            totals.append(before[text_ends])
            starts.append(before[np.append(begins, len(words))])
        link_a, link_b = merge_ends(*ends, starts[0][:-1], starts[1][:-1], starts[0][1:])

        owner = np.searchsorted(totals[0], link_a, "right")
        # A group's tokens of A come first, so every token moves back by those of the other side before it.
        codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        size_a, size_b = np.diff(link_a, prepend=-1), np.diff(link_b, prepend=-1)
        kind_a, kind_b = np.zeros(len(ids[0]), np.int64), np.zeros(len(ids[1]), np.int64)
        kind_a[link_a] = kind_b[link_b] = 1
        kind_b[totals[1][n_words > 0] - 1] = 2
        codes[np.arange(len(kind_a)) + np.repeat(link_b + 1 - size_b, size_a)] = 3 * ids[0] + kind_a
        codes[np.arange(len(kind_b)) + np.repeat(link_a + 1, size_b)] = self.first_b + 3 * ids[1] + kind_b
        groups = pc.binary_join(pa.ListArray.from_arrays(
            np.append(0, totals[0] + totals[1]).astype(np.int32), self.entries.take(pa.array(codes))), "")

        pairs, times = np.unique(owner << 40 | ids[0][link_a].astype(np.int64) << 20 | ids[1][link_b], return_counts=True)
        links = pa.ListArray.from_arrays(
            np.searchsorted(pairs >> 40, np.arange(len(texts) + 1)).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 20 & 0xFFFFF, pairs & 0xFFFFF, times)],
                                       ["a", "b", "times"]))
        numbers = [np.diff(totals[0], prepend=0), np.diff(totals[1], prepend=0), np.bincount(owner, minlength=len(texts))]
        return pa.StructArray.from_arrays([*(pa.array(x, pa.int64()) for x in numbers), groups, links], FIELDS)


FIELDS = ["n_a", "n_b", "n_groups", "groups", "links"]
ALIGNED = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups:string,links:array<struct<a:int,b:int,times:int>>>"


@lru_cache(1)
def _aligner(ranks_path: str, pieces_path: str) -> Aligner:
    """One for all tasks of a process, so that they share the words it knows."""
    return Aligner(ranks_path, pieces_path)


def align(text: Column, ranks_path: str, pieces_path: str) -> Column:
    """The tokens of each text under byte-level BPE ranks (A) and a sentencepiece model (B), aligned.

    Both encode a space and the text, without special tokens.  ``groups`` lists their numbers
    as ``a1,a2|b1;a3|b2,b3``, and ``links`` how often tokens of A and B end together.  Texts
    that are null or empty, or that one of the tokenizers does not keep byte by byte, have no
    tokens.
    """

    @F.arrow_udf(ALIGNED)
    def aligned(texts: pa.Array) -> pa.Array:
        aligner = _aligner(ranks_path, pieces_path)
        parts = [aligner.align(some) for some in text_blocks(texts, BLOCK_BYTES)] or [aligner.align(texts)]
        return pa.chunked_array(parts).combine_chunks()

    return aligned(text)


def count_links(links: DataFrame) -> DataFrame:
    """(a, b, count, best) for every pair of tokens: its links in all rows of (a, b, times), and whether b has no better partner."""
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    best = counts.groupBy("b").agg(F.max("count").alias("_most"))  # at most one row a token
    return counts.join(F.broadcast(best), "b").select("a", "b", "count", (F.col("count") == F.col("_most")).alias("best"))


def add_link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with, instead of its column ``links``, how well all rows together support them.

    ``n_links`` counts a row's links, ``n_best`` those to the token of A that the token of B is
    linked with most often (ties count), and ``count_sum`` adds up how often each link's pair is
    linked in all rows.  Without links all are 0.  Rows may repeat.

    The most frequent pairs are joined where the rows lie.  Only links beyond them are shuffled,
    so no frequent pair gathers in one task.
    """
    spark = aligned.sparkSession
    folder = new_output_dir(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    links = rows.select("_row", F.inline("links"))
    count_links(links).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    common = pairs
    many = pairs.count() > BROADCAST_PAIRS
    if many:
        common = pairs.orderBy(F.desc("count"), "a", "b").limit(BROADCAST_PAIRS)
    found = links.join(F.broadcast(common), ["a", "b"], "left")
    scored = [found.where("count is not null")]
    if many:
        rare = found.where("count is null").select("_row", "a", "b", "times")
        scored.append(rare.join(pairs.hint("shuffle_hash"), ["a", "b"]).select(scored[0].columns))
    sums = [part.groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.expr("if(best, times, 0)")).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum")) for part in scored]
    names = ["n_links", "n_best", "count_sum"]
    total = sums[0] if not many else sums[0].unionAll(sums[1]).groupBy("_row").agg(*(F.sum(n).alias(n) for n in names))
    return rows.drop("links").join(total, "_row", "left").drop("_row").fillna(0, names)
