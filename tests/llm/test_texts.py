"""Pseudonyms, languages, fingerprints and quality on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from castnet.llm import fingerprints, language, pseudonyms, quality


def _replace(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = docs.select("i", pseudonyms.pseudonymise(F.col("text"), key)).collect()
    return [text for _, text in sorted(tuple(r) for r in rows)]


def _luhn(number):
    digits = [int(c) for c in reversed(re.sub("[^0-9]", "", number))]
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


#: Made-up personal data: none of it belongs to anyone.
PERSONAL = {
    "ann.b42@mail.example.com": r"[a-z]{3}\.[a-z][0-9]{2}@mail\.example\.com",
    "192.168.7.14": r"[0-9]+(\.[0-9]+){3}",
    "2024-05-31": r"(19[2-9]|20)[0-9]+-[01][0-9]-[0-3][0-9]",
    "31.05.2024": r"[0-3][0-9]\.[01][0-9]\.[0-9]{4}",
    "05/31/2024": r"[01][0-9]/[0-3][0-9]/[0-9]{4}",
    "123-45-6789": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "+1 (212) 555-0123": r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}",
    "4111 1111 1111 1111": r"[0-9]{4}( [0-9]{4}){3}",
}


def test_values_keep_their_format_and_stay_linked(spark):
    values = list(PERSONAL)
    got = _replace(spark, [f"See {v}, again {v}." for v in values])
    for value, text in zip(values, got):
        first, second = re.fullmatch("See (.*), again (.*)[.]", text).groups()
        assert first == second != value and re.fullmatch(PERSONAL[value], first), (value, text)
    assert _luhn(re.search("[0-9]{4}( [0-9]{4}){3}", got[-1])[0])
    assert _replace(spark, [values[0]], "other key") != _replace(spark, [values[0]])


def test_invalid_values_and_other_texts_stay(spark):
    texts = [None, "", "no numbers", "4111 1111 1111 1112", "300.1.1.1", "2024-13-45", "000-12-3456", "version 4.0 of 2024",
             "9" * 5000 + "a" * 3000, "a@b"]
    assert _replace(spark, texts) == texts


def test_different_values_get_different_pseudonyms(spark):
    days = [f"{y}-{m:02}-{d:02}" for y in (1999, 2000) for m in range(1, 13) for d in range(1, 29)]
    assert len(set(_replace(spark, days))) == len(days)
    assert len(set(_replace(spark, [f"10.0.{a}.{b}" for a in range(8) for b in range(50)]))) == 400


def test_numbers_end_where_the_next_value_begins(spark):
    # Made-up values.
    phone, card, address = "+1 (826) 555-4081", "4111 1111 1111 1111", "190.137.223.204"
    other_phone, year = "+44 20 7946 0958", "2024"
    new = dict(zip((phone, card, address, other_phone), _replace(spark, [phone, card, address, other_phone])))
    assert all(value != got for value, got in new.items())
    new |= {x: x for x in ("12/27", "123", year)}
    together = [(phone, address), (card, "12/27"), (card, "123"), (year, card), (card, address), (card, year, card),
                (other_phone, address), (other_phone, card)]
    assert _replace(spark, [" ".join(x) for x in together]) == [" ".join(new[v] for v in x) for x in together]


def test_all_valid_dates_and_social_security_numbers_are_replaced(spark):
    # Made-up values.
    days = ["0001-01-01", "0125-09-06", "0125-09-07", "1899-12-31", "1912-02-29", "1919-12-31", "2099-06-07", "2150-01-01", "9994-06-01", "9999-12-31"]
    numbers = [f"{first:03}-12-3456" for first in range(1, 900) if first != 666]
    got = _replace(spark, days + numbers)
    assert len(set(got)) == len(got) and sum(a == b for a, b in zip(days + numbers, got)) == 0
    assert all(re.fullmatch("[0-9]{4}-[01][0-9]-[0-3][0-9]", d) for d in got[:len(days)])
    parts = [tuple(map(int, n.split("-"))) for n in got[len(days):]]
    assert all(0 < a < 900 and a != 666 and 0 < b < 100 and 0 < c < 10000 for a, b, c in parts) and max(parts)[0] > 666
    assert _replace(spark, ["666-12-3456", "900-12-3456"]) == ["666-12-3456", "900-12-3456"]


def test_secrets_of_letters_are_replaced_in_texts_without_digits(spark):
    # A made-up password.
    alone, beside = _replace(spark, ["Password: CorrectHorseBatteryStaple", "Password: CorrectHorseBatteryStaple 7"])
    assert "CorrectHorse" not in alone and beside == alone + " 7"


SYLLABLES = {"aa": ["tor", "mek", "lan", "dus", "pri"], "bb": ["éli", "oua", "çen", "ièr", "eux"], "cc": ["sch", "ung", "keit", "ßen", "zü"]}


def _sentence(draw, lang, n=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(4)
    rows = [(i, _sentence(draw, lang), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 60)]
    schema = "doc_id long, text string, lang string, score string"
    model = language.learn(spark.createDataFrame(rows + [(999, None, "aa", None), (998, "tor", None, None)], schema))
    odd = [(None, None), ("", None), ("12 !?", None)]
    new = [(_sentence(draw, lang), lang) for lang in list(SYLLABLES) * 20] + odd
    docs = spark.createDataFrame([(i, t, w) for i, (t, w) in enumerate(new)], "i int, text string, want string")
    for r in docs.select("want", language.identify(F.col("text"), model).alias("got")).collect():
        assert r["got"]["lang"] == (r["want"] or language.UNKNOWN) and 0 <= r["got"]["score"] <= 1
        assert r["got"]["accepted"] or not r["want"] or r["got"]["score"] > 0.5
    far = spark.createDataFrame([("Ωμέγα και άλφα βήτα γάμμα δέλτα",)], "text string")
    assert not far.select(language.identify(F.col("text"), model).alias("got")).first()["got"]["accepted"]


def test_weights_and_distances_come_from_all_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE", 10)
    draw = random.Random(5)
    rows = [(i, _sentence(draw, lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = pa.array([r[1] for r in rows])
    found = (language.trigram_counts(texts) > 0).sum(0)
    assert np.allclose(model.weights, np.log((1 + len(rows)) / (1 + found)) + 0.1, atol=1e-5)
    langs, _, accepted = model.predict(texts)
    assert langs == [r[2] for r in rows] and accepted.sum() >= len(rows) - 4


def test_without_labels_every_language_is_unknown(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.learn(empty) is None
    assert spark.range(1).select(language.identify(F.lit("text"), None).alias("g")).first()["g"]["lang"] == language.UNKNOWN


def test_fingerprints_survive_edits_and_do_not_depend_on_neighbours():
    draw = random.Random(8)
    text = _sentence(draw, "aa", 600)
    cut = len(text) // 2
    edited = text[:cut] + " inserted words " + text[cut:]
    other = _sentence(draw, "bb", 600)
    together = fingerprints.fingerprint_strings(pa.array([other, text, None, "", edited, "é", text]))
    alone = [fingerprints.fingerprint_strings(pa.array([t], pa.string()))[0] for t in (other, text, None, "", edited, "é", text)]
    assert together == alone and together[1] == together[6] and together[2] == together[3] == ""
    like = fingerprints.likeness_of
    assert like(together[1], together[4]) > 0.95 and like(together[0], together[1]) < 0.05
    assert like("", "") == like(None, "") == 1.0 and like("", together[5]) == 0.0
    lengths = [int(together[1][k + fingerprints.DIGEST_WIDTH:k + fingerprints.WIDTH], 16) for k in range(0, len(together[1]), fingerprints.WIDTH)]
    assert sum(lengths) == len(text.encode()) and 30 < sum(lengths) / len(lengths) < 100


def test_likeness_of_columns(spark):
    texts = spark.createDataFrame([("some words " * 20, "some words " * 20), (None, "x")], "a string, b string")
    prints = texts.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in ("a", "b")))
    assert [r[0] for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0]


def test_interpolated_probabilities_sum_to_one():
    draw = np.random.default_rng(2)
    lower = np.full((5, 64), 1 / 64)
    counts = draw.integers(0, 5, (5, 64)) * (np.arange(5) > 0)[:, None]
    found = quality.interpolate(counts, quality.discounts({1: 40, 2: 20, 3: 10, 4: 5}), lower)
    assert np.allclose(found.sum(1), 1) and (found > 0).all() and np.allclose(found[0], 1 / 64)


def test_junk_is_rejected_and_clean_text_stays(spark):
    draw = random.Random(6)
    clean = [(i, _sentence(draw, lang), lang, "a") for i, lang in enumerate(["aa", "bb"] * 120)]
    junk = [(1000 + i, "$$%% XX!! ##&& QQ ZZ^^ " * 10, "aa", "b") for i in range(5)]
    odd = [(2000, None, "aa", None), (2001, "", None, None), (2002, _sentence(draw, "aa"), None, None)]
    docs = spark.createDataFrame(clean + junk + odd, "doc_id long, text string, lang string, _quality string").drop("_quality")
    trusted = spark.createDataFrame([(i,) for i in range(200)] + [(None,)], "doc_id long")
    kept = quality.keep_accepted(docs, trusted)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and not ids & set(range(1000, 1005)) and {2000, 2001, 2002} <= ids
    assert len(ids & set(range(240))) >= 236


def test_real_words_in_random_order_are_rejected(spark):
    # Made-up texts: every word has few followers, also where a word is one Chinese character.
    draw = random.Random(3)
    follow = {"aa": [_sentence(draw, "aa", 1) + c for c in "abcdefghijklmnopqrstuvwxyz" * 4], "zh": [chr(0x4E00 + 7 * k) for k in range(300)]}

    def text(lang, mix=False):
        known, at, out = follow[lang], draw.randrange(100), []
        for _ in range(400):
            at = (at * 3 + draw.randrange(3)) % len(known)
            out.append(known[at])
        if mix:
            draw.shuffle(out)
        return ("" if lang == "zh" else " ").join(out)

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "zh"] * 150)]
    mixed = [(1000 + i, text(lang, True), lang) for i, lang in enumerate(["aa", "zh"] * 10)]
    docs = spark.createDataFrame(rows + mixed, "doc_id long, text string, lang string")
    ids = {r["doc_id"] for r in quality.keep_accepted(docs, docs.select("doc_id").where("doc_id < 240")).collect()}
    assert not ids & set(range(1000, 1020)) and len(ids & set(range(300))) >= 294


@pytest.mark.parametrize("frequent", [0, 12, 1000])
def test_words_save_what_their_counts_say_wherever_they_are_held(spark, frequent):
    # Small letters cost nothing here, so that only the counts matter.
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abcdefghij", [2 ** -k for k in range(10)], k=draw.randrange(1, 30))) for _ in range(60)]
    rows = [(i, text, i % 3 == 0) for i, text in enumerate(texts + texts[:1] + ["", "neu neu neu"])]

    def grams(text):
        words = text.split()
        return Counter([(w,) for w in words] + [(words[k - 1], w) for k, w in enumerate(words)])

    known = sum((grams(text) for _, text, trusted in rows if trusted), Counter())
    total = sum(n for gram, n in known.items() if len(gram) == 1)
    want = {i: sum(n * (math.log2(1 + (known[gram] - n * trusted) / total) - 1) / len(gram) / 2 for gram, n in grams(text).items())
            for i, text, trusted in rows}
    found = quality.savings(spark.createDataFrame(rows, "_key long, _text string, _trusted boolean"),
                            lambda: np.zeros(quality.CLASSES ** quality.ORDER, np.uint8), frequent)
    assert {r["_key"]: r["saved"] / quality.FINE for r in found.collect()} == pytest.approx(want, abs=0.01)


def test_rare_languages_are_held_against_their_own_texts(spark):
    # Made-up texts; the rare language has many more different words than the common one.
    draw = random.Random(9)
    rare = lambda: " ".join("".join(draw.choices("àéîõüçñøßþ", k=6)) for _ in range(40))
    rows = [(i, _sentence(draw, "aa"), "aa") for i in range(400)] + [(1000 + i, rare(), "rare") for i in range(20)]
    rows += [(2000, rare(), "new"), (2001, "$$%% XX!! ##&& QQ ZZ^^ " * 10, "rare"), (2002, "$$%% XX!! ##&& QQ ZZ^^ " * 10, "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.select("doc_id").where("doc_id < 400 or doc_id between 1000 and 1002")
    ids = {r["doc_id"] for r in quality.keep_accepted(docs, trusted).collect()}
    assert set(range(1000, 1020)) | {2000} <= ids and not ids & {2001, 2002}


@pytest.mark.parametrize("rows", [[], [(1, "text", "en")]])
def test_everything_is_accepted_without_trusted_text(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert quality.keep_accepted(docs, docs.select("doc_id").limit(0)).count() == len(rows)


def test_little_trusted_text_sends_little_to_every_task(spark, monkeypatch):
    """The filter of rare n-grams passes through the driver, so it must not be larger than they need."""
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(50)) for _ in range(20)]
    docs = spark.createDataFrame([(k, t, k < 15) for k, t in enumerate(texts)], "_key long, _text string, _trusted boolean")
    sent, real = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(len(value)) or real(self, value))
    costs = lambda: np.full(quality.CLASSES ** quality.ORDER, 30, np.uint8)
    small = {r["_key"]: r["saved"] for r in quality.savings(docs, costs, frequent=0).collect()}
    assert sum(sent) < 100_000
    monkeypatch.setattr(quality, "_filter_bits", lambda rare, bits: quality.FILTER_BITS)
    assert {r["_key"]: r["saved"] for r in quality.savings(docs, costs, frequent=0).collect()} == small
