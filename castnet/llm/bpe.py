"""Byte-level BPE encoding and decoding of whole texts, reusing chunks that documents share.

A rolling hash over the last bytes decides where a text is cut, so passages that occur in
several documents fall into the same chunks wherever they stand.  A task encodes each
distinct chunk once.  Tokens next to a cut can differ from those of the whole text; each
join is therefore encoded again from the last certain token boundary before the cut to the
first one after it.  At such a boundary, a lone space between two other characters, the
tokenizer always starts a new token, so outside that window the chunk's tokens are those of
the whole text.  A window that finds no boundary in a chunk grows into the next chunks.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from castnet.llm.common import text_blocks, utf8_buffer

#: How the vocabulary's tokenizer splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

#: A cut follows a byte where the rolling hash has this many zero bits: chunks of about 1 KB.
CUT_BITS = 10
#: Bytes of encoded chunks that a task keeps for reuse.
KEPT_BYTES = 32_000_000

#: A lone space between two visible characters of ASCII or the Latin letters that start with byte C3.
BOUNDARY = re.compile(rb"(?:(?<=[!-~])|(?<=\xc3[\x80-\xbf])) (?=[!-~\xc3])")


def rolling_hash(data: np.ndarray, seed: int = 7) -> np.ndarray:
    """A 32-bit gear hash of the 32 bytes up to each position."""
    hashes = np.random.default_rng(seed).integers(0, 1 << 32, 256, np.uint32)[data]
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift].copy() << np.uint32(shift)
    return hashes


class ChunkEncoder:
    """Encodes texts through their shared chunks."""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.lengths = np.zeros(max(SPECIAL.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        for token, rank in SPECIAL.items():
            self.lengths[rank] = len(token)
        self.kept: dict[bytes, np.ndarray] = {}
        self.kept_bytes = 0

    def _encode(self, chunk: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(chunk.decode(), allowed_special="all").astype("<u4")

    def _chunk(self, chunk: bytes) -> np.ndarray:
        ids = self.kept.get(chunk)
        if ids is None:
            if self.kept_bytes > KEPT_BYTES:
                self.kept, self.kept_bytes = {}, 0
            ids = self.kept[chunk] = self._encode(chunk)
            self.kept_bytes += 3 * len(chunk) + 200
        return ids

    def encode(self, text: bytes, cuts: list[int]) -> bytes:
        """The ids of ``text``, which may be cut at the byte positions ``cuts``."""
        if not cuts:
            return self._chunk(text).tobytes()
        parts: list[np.ndarray] = []
        done = 0  # the bytes whose tokens are in parts
        for start, stop in zip([0, *cuts], [*cuts, len(text)]):
            if stop <= done:
                continue  # a window has grown past this chunk
            ids = self._chunk(text[start:stop])
            ends = np.cumsum(self.lengths[ids])
            first = int(np.searchsorted(ends, done - start, "right")) if done > start else 0
            if stop == len(text):
                parts.append(ids[first:])
                break
            low = max(done, start)
            before = text.rfind(b" ", low, stop)
            while before > low and not BOUNDARY.match(text, before):
                before = text.rfind(b" ", low, before)
            before = max(before, low)
            found = BOUNDARY.search(text, stop)
            after = found.start() if found else len(text)
            last = int(np.searchsorted(ends, before - start, "right"))
            parts += [ids[first:last], self._encode(text[before:after])]
            done = after
            if after == len(text):
                break
        return np.concatenate(parts).tobytes()


def _cuts(data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """Where each text may be cut: before a character whose preceding 32 bytes, all of that text, say so."""
    if not len(data):
        return [[] for _ in offsets[1:]]
    at = np.flatnonzero(rolling_hash(data) >> np.uint32(32 - CUT_BITS) == 0) + 1
    at = at[at < len(data)]
    at = at[data[at] & 0xC0 != 0x80]
    owner = np.searchsorted(offsets, at, "right") - 1
    inside = at - offsets[owner] >= 32
    at, owner = at[inside], owner[inside]
    ends = np.searchsorted(owner, np.arange(len(offsets)))
    local = (at - offsets[owner]).tolist()
    return [local[a:b] for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(1)
def _encoder(ranks_path: str) -> ChunkEncoder:
    return ChunkEncoder(ranks_path)


def encode(text: Column, ranks_path: str) -> Column:
    """The token ids of ``text`` as little-endian unsigned 32-bit numbers; a null text has none."""

    @F.arrow_udf("binary")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_path)
        for texts in columns:
            out: list[bytes] = []
            for some in text_blocks(texts):
                data, offsets = utf8_buffer(some)
                raw = data.tobytes()
                out += [encoder.encode(raw[a:b], cuts) for a, b, cuts in zip(offsets[:-1], offsets[1:], _cuts(data, offsets))]
            yield pa.array(out, pa.binary())

    return ids(text)


@lru_cache(1)
def _token_bytes(ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes one after another, and where each begins."""
    tokens = {i: t.encode() for t, i in SPECIAL.items()}
    with open(ranks_path, "rb") as lines:
        tokens |= {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    texts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts])))


def decode(ids: Column, ranks_path: str) -> Column:
    """The text of token ids as ``encode`` returns them, special tokens included.

    Bytes that are not valid UTF-8 become U+FFFD; null ids give an empty text.
    """

    @F.arrow_udf("string")
    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        data, starts = _token_bytes(ranks_path)
        for column in columns:
            out = []
            for raw in column.to_pylist():
                at = np.frombuffer(raw or b"", "<u4")
                n = starts[at + 1] - starts[at]
                total = np.cumsum(n)
                places = np.arange(total[-1] if len(n) else 0) + np.repeat(starts[at] - (total - n), n)
                out.append(data[places].tobytes().decode(errors="replace"))
            yield pa.array(out, pa.string())

    return text(ids)
