"""Packs tokenized documents into training sequences of bounded length.

Documents are tokenized word by word, cut into pieces of at most ``max_tokens`` tokens and
packed where they are read, by online best fit in bounded space: every task keeps a fixed
number of open sequences, puts a piece into the fullest one that still has room, and closes
the fullest when it needs to open one more.  No text or token moves between tasks.  What the
tasks leave open at their ends is then packed once more, as whole sequences.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.llm.common import for_python, join_small, release_memory, stored, text_blocks

MAX_TOKENS = 4096
END_OF_DOCUMENT = 1

#: Open sequences of a task.
OPEN_SEQUENCES = 512
#: Words whose ids a process keeps; the memory is about 250 bytes a word.
KEPT_WORDS = 200_000
#: Sequences that one task packs in the second round.
SEQUENCES_PER_TASK = 100_000


#: Lower-case words that every Unicode normalisation leaves as they are, with punctuation after them.
PLAIN_WORD = re.compile("([a-zà-öø-ÿ]+)([.,;:!?]*)")


def plain_word_encoding(path: str):
    """A faster encoder for plain words with the merges of the tokenizer file ``path``, or None.

    It takes words that each end with a space, which stands for the vocabulary's end-of-word
    mark.  Merging by token number equals merging by the list of merges only if the tokens are
    numbered in that order, which is checked.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocab, mark = model["vocab"], model.get("end_of_word_suffix")
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    made = [vocab.get(a.removesuffix(mark or "") + b) for a, b in merges]
    if not mark or None in made or made != sorted(set(made)) or made[0] < 512:
        return None
    # Byte-level vocabularies write visible Latin-1 characters as they are and the other bytes as U+0100 onwards.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {}
    for token, number in vocab.items():
        word = token.removesuffix(mark)
        if word and all(c in byte_of for c in word) and not token.startswith("<|"):
            ranks[bytes(byte_of[c] for c in word) + b" " * (word != token)] = number
    return tiktoken.Encoding("plain words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """Token ids of texts for a tokenizer that drops white space and never joins words across it.

    Words repeat far more often than texts, so each is encoded once and then looked up.
    Frequent words come early; once ``kept_words`` are known, further ones are encoded where
    they occur and not kept.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain = plain_word_encoding(path)
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>")
                                   for i in range(self.tokenizer.get_vocab_size())])
        self.kept_words = kept_words
        self.numbers = WordNumbers()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)

    def _encode_plain(self, words: list[re.Match]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` one after another, and how many each has."""
        ids = self.plain.encode_to_numpy("".join(f"{m[1]} {m[2]} " if m[2] else f"{m[1]} " for m in words))
        parts = np.cumsum([1 + bool(m[2]) for m in words])
        return ids, np.diff(np.flatnonzero(self.ends_word[ids])[parts - 1] + 1, prepend=0)

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words: a token belongs to the word in which it starts."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = np.array([x[0] for x in found.offsets], np.int64)
        return np.array(found.ids, np.uint32), np.diff(np.searchsorted(begins, np.cumsum([len(w) + 1 for w in words])), prepend=0)

    def _learn(self, words: list[bytes], known: int) -> None:
        """Encodes ``words``, which are numbered from ``known``, many at a time."""
        for at in range(0, len(words), 1024):
            texts = [w.decode() for w in words[at:at + 1024]]
            plain = [PLAIN_WORD.fullmatch(t.lower()) if self.plain else None for t in texts]
            other = np.array([m is None for m in plain])
            counts, parts = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint32)] * 2
            if not other.all():
                parts[0], counts[~other] = self._encode_plain([m for m in plain if m])
            if other.any():
                parts[1], counts[other] = self._encode_any([t for t, m in zip(texts, plain) if m is None])
            ids = np.empty(counts.sum(), np.uint32)
            from_other = np.repeat(other, counts)
            ids[~from_other], ids[from_other] = parts
            first = int(self.ends[known - 1]) if known else 0
            if first + len(ids) > len(self.ids):
                self.ids = np.concatenate((self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)))
            if known + len(texts) > len(self.ends):
                self.ends = np.concatenate((self.ends, np.zeros(len(self.ends), np.int64)))
            self.ids[first:first + len(ids)] = ids
            self.ends[known:known + len(texts)] = first + np.cumsum(counts)
            known += len(texts)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text, as ``add_special_tokens=False`` gives them; null is empty."""
        known, number = len(self.numbers), self.numbers.__getitem__
        places = [np.array(list(map(number, (t or "").encode().split())), np.int64) for t in texts]
        new, self.numbers.new = self.numbers.new, []
        self._learn(new, known)
        found = [self._gather(p) for p in places]
        for word in new[max(0, self.kept_words - known):]:
            del self.numbers[word]
        return found

    def _gather(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words with the numbers ``at``, one after another."""
        ends = self.ends[at]
        starts = np.where(at > 0, self.ends[at - 1], 0)
        n = ends - starts
        total = np.cumsum(n)
        return self.ids[np.arange(total[-1] if len(n) else 0) + np.repeat(starts - (total - n), n)]


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a process, so that they share the words it knows."""
    tokenizer = WordTokenizer(path)
    release_memory()
    return tokenizer


class BestFit:
    """Online best fit with a fixed number of open sequences.

    Bit ``f`` of ``free`` is set while a sequence with ``f`` free tokens is open, so the
    fullest sequence with room for ``n`` tokens is the lowest set bit from ``n`` on.
    """

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.free, self.n_open = 0, 0
        self.at: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        held = self.at[free]
        sequence = held.pop()
        if not held:
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, n: int) -> tuple[int, int]:
        """(sequence, offset in it) for a piece of ``n`` tokens."""
        room = self.free >> n
        if room:
            free = n + (room & -room).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
        left = free - n
        if left:
            if self.n_open == self.most_open:
                fullest = (self.free & -self.free).bit_length() - 1
                if left <= fullest:
                    return sequence, self.size - free
                self._take(fullest)
            if not self.at.setdefault(left, []):
                self.free |= 1 << left
            self.at[left].append(sequence)
            self.n_open += 1
        return sequence, self.size - free


PIECES = "piece int, start long, length long, ids binary, sequence_id long, offset long"


def _first_round(docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        fit = BestFit(max_tokens, OPEN_SEQUENCES, TaskContext.get().partitionId() << 40)
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column("_text")):
                out: dict[str, list] = {k: [] for k in ("row", "piece", "start", "length", "ids", "sequence_id", "offset")}
                for row, ids in enumerate(encoder.encode(texts.to_pylist()), done):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), max_tokens)):
                        part = ids[start:start + max_tokens]
                        sequence, offset = fit.place(len(part))
                        for k, v in zip(out, (row, piece, start, len(part), part.tobytes(), sequence, offset)):
                            out[k].append(v)
                done += len(texts)
                rows = pa.array(out.pop("row"), pa.int64())
                kinds = {"piece": pa.int32(), "ids": pa.binary()}
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").take(rows)] + [pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()],
                    names=["_id", *out])

    kind = docs.schema[id_col].dataType.simpleString()
    return for_python(docs).select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).mapInArrow(
        pack, f"_id {kind}, {PIECES}")


def _second_round(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """(sequence_id, target, shift): where the sequences that the first round left with room go."""
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used")).where(F.col("used") < max_tokens)
    used = stored(used)
    tasks = used.count() // SEQUENCES_PER_TASK + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(max_tokens, 1 << 30, 0)
        held: dict[int, int] = {}
        for batch in filter(len, batches):
            moved = []
            for sequence, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                place, offset = fit.place(n)
                moved.append((sequence, held.setdefault(place, sequence), offset))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*moved)], ["sequence_id", "target", "shift"])

    return stored(
        used.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("used"), "sequence_id")
        .mapInArrow(pack, "sequence_id long, target long, shift long").where("target != sequence_id"))


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, end_id: int = END_OF_DOCUMENT,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """One row per piece: the document's id, ``piece``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its first place in that sequence).

    Every document ends with ``end_id``, so a null or empty text still gives one piece.  Only
    documents of more than ``max_tokens`` tokens are cut.  Sequences are filled from 0 without
    gaps.  Rows with the same id are packed as separate documents.  ``keep_ids=False``
    leaves out ``ids`` and stores only the small columns.
    """
    first = _first_round(docs, tokenizer, max_tokens, end_id, id_col, text_col).withColumn("ids_crc32", F.crc32("ids"))
    pieces = stored(first if keep_ids else first.drop("ids"))
    packed = join_small(pieces, _second_round(pieces, max_tokens), ["sequence_id"], "left")
    names = ["piece", "start", "length", *["ids"] * keep_ids, "ids_crc32"]
    return packed.select(
        F.col("_id").alias(id_col), *names, F.coalesce("target", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
