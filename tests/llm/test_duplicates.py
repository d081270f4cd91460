"""Exact and near duplicates against brute-force models, on small rows with odd ones among them."""

import hashlib
import random

import pytest
import xxhash

from castnet.llm import exact_duplicates, near_duplicates
from castnet.llm.components import component_labels

SCHEMA = "doc_id long, text string, lang string, kept string, component_id int"
ROWS = [
    (1, "One text", "en", "a", 1), (7, "ONE TEXT", None, None, None), (5, "one text", "en", "b", 2),
    (2, None, "en", None, None), (3, "", None, None, None), (4, " ", "fr", None, None),
    (6, "Été", "fr", None, None), (8, "été", "fr", None, None), (9, "long " * 50_000, "en", None, None),
    (None, "no id", "en", None, None), (None, "no id", "en", None, None), (10, "twice", "en", "x", 0), (10, "twice", "en", "x", 0),
]


def _normal(text):
    return (text or "").encode().lower()


def test_copies_are_marked_with_the_largest_id(spark):
    got = {tuple(r) for r in exact_duplicates.mark_duplicates(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    groups = {}
    for row in ROWS:
        groups.setdefault(_normal(row[1]), []).append(row[0])
    want = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want |= {(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids}
    assert got == want


def test_one_row_of_each_text_stays_with_all_its_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = exact_duplicates.drop_duplicates(docs)
    assert left.schema.names == docs.schema.names
    rows = [tuple(r) for r in left.collect()]
    assert len(rows) == len({_normal(r[1]) for r in ROWS}) and set(rows) <= set(ROWS)
    assert {r[0] for r in rows} == {7, 3, 4, 6, 8, 9, None, 10}


def test_a_crowded_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "MOST_BITS", 64)
    docs = spark.range(500).selectExpr("id as doc_id", "cast(id % 400 as string) as text")
    assert exact_duplicates.drop_duplicates(docs).count() == 400
    assert exact_duplicates.mark_duplicates(docs).where("group_size = 2").count() == 200


@pytest.mark.parametrize("operator", [exact_duplicates.mark_duplicates, exact_duplicates.drop_duplicates,
                                      near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def _plain_simhash(text):
    words = _normal(text).split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _groups(prints, max_bits=3):
    """The smallest member of each item's group, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprints_and_groups_equal_brute_force(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(300)]
    texts = [None, "", "one", "two Words", "\x0b\x0c", "é à b c"]
    for _ in range(12):
        base = draw.choices(words, k=150)
        for edits in range(6):
            changed = list(base)
            for _ in range(edits):
                changed[draw.randrange(150)] = "edited"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"] - 10: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    prints = [_plain_simhash(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] - 10 for i in range(len(texts))] == _groups(prints)


@pytest.mark.parametrize("cell_rows, direct_pairs", [(4096, 64), (4, 64), (4, 1), (4096, 1)])
def test_trie_join_finds_every_link(spark, monkeypatch, cell_rows, direct_pairs):
    """Dense families of fingerprints, with and without splitting cells and comparing small nodes directly."""
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(near_duplicates, "DIRECT_PAIRS", direct_pairs)
    draw = random.Random(5)
    prints = {0, 1, (1 << 64) - 1, (1 << 63)}
    for _ in range(6):
        centre = draw.getrandbits(64)
        for _ in range(25):
            value = centre
            for bit in draw.sample(range(64), draw.randrange(5)):
                value ^= 1 << bit
            prints.add(value)
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_duplicates.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    label = {r["node"]: r["label"] for r in component_labels(links).collect()}
    got = [label.get(s[0], s[0]) for s in signed]
    want = _groups(prints)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 200), (200, 200)]
    got = {r["node"]: r["label"] for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({got[k] for k in range(41)}) == len({got[k] for k in range(100, 130)}) == 1
    assert len(set(got.values())) == 3 and len(got) == 41 + 30 + 2


def test_the_smallest_id_of_a_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(400))
    rows = [(3, text, "en", "x", 1), (2, text + " more", "en", None, None), (9, "something else entirely here", None, None, None),
            (None, text, None, None, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in left.collect()} == {rows[1], rows[2], rows[3]}
