"""Packing and byte-level BPE against the tokenizers library and hand-made rows."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from castnet.llm import bpe, packing

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")

#: Texts made up to strain a tokenizer: control strings, odd spaces, no spaces, other scripts.
ODD = [None, "", " ", "a", "It's we'll  two   spaces\n\n\tend ", "<|endoftext|> and<|startoftext|>", "x" * 3000, "中文字符没有空格" * 200,
       "é à ñ ü " * 300, "é combining", "nbsp here 　wide", "\x1c\x1d control \x85", "123 4567,89!! ...", " lead and trail "]


def _long_texts(n=12, seed=1):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghijéü'.,9", k=draw.randint(1, 9))) for _ in range(400)]
    shared = " ".join(draw.choices(words, k=900))
    return [" ".join(draw.choices(words, k=draw.randint(5, 900))) + shared + draw.choice(["", " ", "\n\n"]) for _ in range(n)]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    texts = ODD + _long_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    rows = packing.pack_documents(docs, WORDS, max_tokens=512).collect()
    exact, pieces, places = Tokenizer.from_file(WORDS), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = exact.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == want
        assert [(r["piece"], r["start"]) for r in own] == [(k, 512 * k) for k in range(len(own))]
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"] for r in own)
        assert all(r["length"] == 512 for r in own[:-1])
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 512
    assert len(places) <= 1.1 * sum(r["length"] for r in rows) / 512 + 1


def test_words_are_encoded_alike_when_few_are_kept():
    texts = [t for t in ODD if t] + _long_texts(4, seed=2)
    few, exact = packing.WordTokenizer(WORDS, kept_words=50), Tokenizer.from_file(WORDS)
    for _ in range(2):
        for text in texts:
            assert few.encode([text])[0].tolist() == exact.encode(text, add_special_tokens=False).ids
    assert len(few.numbers) == 50


def test_a_process_keeps_a_bounded_number_of_words():
    encoder = packing.WordTokenizer(WORDS)
    # Made-up words, all different, as typing errors and codes are in real text.
    for start in range(0, 300_000, 50_000):
        encoder.encode([" ".join(f"w{i}" for i in range(start, start + 50_000))])
    assert len(encoder.numbers) == packing.KEPT_WORDS <= 250_000


def test_best_fit_takes_the_fullest_sequence_with_room_and_closes_the_fullest():
    fit = packing.BestFit(10, 2, 100)
    assert fit.place(6) == (100, 0)
    assert fit.place(7) == (101, 0)
    assert fit.place(3) == (101, 7)   # fits both; 101 is fuller and now complete
    assert fit.place(5) == (102, 0)
    assert fit.place(8) == (103, 0)   # two are open already: 103 itself is the fullest and closes
    assert fit.place(2) == (100, 6)
    assert fit.place(10) == (104, 0)


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS).count() == 0


def test_chunked_encoding_equals_whole_texts_and_decodes_back(spark):
    texts = ODD + _long_texts(20)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    ids = docs.select("doc_id", bpe.encode(F.col("text"), BYTES + ".tiktoken").alias("ids"))
    rows = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), BYTES + ".tiktoken").alias("back")).collect()
    exact = Tokenizer.from_file(BYTES + ".json")
    for r in rows:
        want = exact.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["back"] == exact.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("every", [1, 3, 7, 40])
def test_any_cuts_give_the_same_ids(every):
    encoder = bpe.ChunkEncoder(BYTES + ".tiktoken")
    for text in [t for t in ODD if t and len(t) < 700] + ["plain words, then more words. " * 5]:
        raw = text.encode()
        cuts = [k for k in range(every, len(raw), every) if raw[k] & 0xC0 != 0x80]
        assert encoder.encode(raw, cuts) == encoder.encode(raw, [])
