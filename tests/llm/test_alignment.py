"""Aligned tokens against both tokenizers' own output, compared token by token."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from castnet.llm import alignment

RANKS, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))

#: Texts made up to strain the tokenizers: control strings, odd spaces, other scripts, marks that stand for spaces.
ODD = [None, "", " ", "a", " a", "  a   b", "It's we'll  two   spaces\n\n\tend ", "<|endoftext|> and<s> </s>", "x" * 3000,
       "中文字符 没有空格" * 50, "привет мир " * 9, "a▁b fine", "▁", "nbsp here 　wide  em", "a \n b \x00 c\x85 d",
       "é é ﬁ 😀 👍🏽 ok", "<0x41> 123 4567,89!! ...", "a a a a"]


@pytest.fixture(scope="module")
def tokenizers():
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    return exact, SentencePieceProcessor(model_file=PIECES)


def _plain(text, tokenizers, tokens):
    """(ids of A, ids of B, groups, links), found by comparing sets of ends."""
    if not text:
        return [], [], "", []
    ids = [tokenizers[0].encode(" " + text, add_special_tokens=False).ids, tokenizers[1].encode(text)]
    if any(b"".join(known[i] for i in own) != b" " + text.encode() for own, known in zip(ids, tokens)):
        return [], [], "", []
    ends = []
    for own, known in zip(ids, tokens):
        at, places = 0, {}
        for k, i in enumerate(own):
            at += len(known[i])
            places[at] = k
        ends.append(places)
    groups, links, last = [], [], (-1, -1)
    for cut in sorted(set(ends[0]) & set(ends[1])):
        here = ends[0][cut], ends[1][cut]
        groups.append("|".join(",".join(map(str, own[a + 1:b + 1])) for own, a, b in zip(ids, last, here)))
        links.append((ids[0][here[0]], ids[1][here[1]]))
        last = here
    return *ids, ";".join(groups), links


def _texts():
    draw = random.Random(3)
    parts = [t for t in ODD if t] + ["the", "walking", "naïve", ",", "\n", " ", "  "]
    return ODD + ["".join(draw.choice(parts)[:draw.randint(1, 30)] + draw.choice(["", " "]) for _ in range(draw.randint(1, 90))) for _ in range(60)]


@pytest.mark.parametrize("most_pairs", [1_000_000, 20])
def test_alignment_equals_a_comparison_of_ends(spark, tokenizers, monkeypatch, most_pairs):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", most_pairs)
    tokens = alignment.read_ranks(RANKS)[1], alignment.read_pieces(PIECES)[1]
    texts = _texts() + ["a a a a"]
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    found = rows.select("doc_id", alignment.align(F.col("text"), RANKS, PIECES).alias("x")).select("doc_id", "x.*")
    got = {r["doc_id"]: r for r in alignment.add_link_support(found).collect()}
    want = [_plain(t, tokenizers, tokens) for t in texts]
    counts = Counter(link for x in want for link in x[3])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(got) == len(texts)
    for i, (a, b, groups, links) in enumerate(want):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["groups"]) == (len(a), len(b), groups), texts[i]
        assert (r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]) == (
            len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))


def test_words_are_aligned_alike_when_few_are_kept():
    texts = alignment.pa.array(_texts())
    few, many = alignment.Aligner(RANKS, PIECES, kept_words=5), alignment.Aligner(RANKS, PIECES)
    for _ in range(2):
        assert few.align(texts).equals(many.align(texts))
    assert len(few.numbers) == 5


def test_no_rows(spark):
    none = spark.createDataFrame([], "text string").select(alignment.align(F.col("text"), RANKS, PIECES).alias("x")).select("x.*")
    assert alignment.add_link_support(none).collect() == []
