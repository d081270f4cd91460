"""Replaces personal numbers, dates and addresses in texts with keyed pseudonyms of the same format.

A value is split into fields (digits, letters, octets, the day number of a date) and a keyed
Feistel network permutes the values that its format allows.  Equal values get equal
pseudonyms in every document, different values of a format different ones, and without the
key a pseudonym does not lead back.  Only validated values change: payment cards must pass
their check digit (and so does the pseudonym), octets, dates and social security numbers
must lie in range.  Everything is one column expression inside the JVM, without a shuffle.

======================  ====================================================
value                   what is kept
======================  ====================================================
e-mail address          the domain; punctuation, and where digits and letters are
IPv4 address            the four dotted octets
date                    the notation: 2024-05-31, 31.05.2024 or 05/31/2024
social security number  the notation, and that its parts are in use
telephone number        the country code after "+", and the punctuation
payment card number     the punctuation and a valid check digit
access token            where digits and letters are; named as token, key, secret or password
======================  ====================================================
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

#: Dates are permuted within spans of 256 * 256 days that are counted from this day.  Years have four
#: digits, so the first and the last span are shorter: (first day, size of both fields) of each.
FIRST_DAY, SPAN = "1920-01-01", 256 * 256
EARLIEST, LATEST = (-700_899, 403, 113), (45 * SPAN, 60, 34)

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = (r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
        r"(?![0-9]|[./-][0-9])")
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])"
LOCAL = r"[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9])"
#: A space after which another value begins, so that a number in groups ends before it.
NEXT = f" (?:{ADDRESS}|{DATE}|{SOCIAL}|{LOCAL})"
#: Digits after the country code, for countries where all or nearly all numbers have as many.
NATIONAL = {
    8: "45|47|65|852",
    9: "27|31|33|34|41|48|51|56|61|66|84|351|353|380|420",
    10: "1|7|20|30|44|52|57|81|90|91|92",
    11: "86",
}
FIXED = "|".join(rf"(?:{codes})(?:[ .-]?\(0\))?(?:[ .-]?\(?[0-9]\)?){{{n}}}(?![0-9])" for n, codes in NATIONAL.items())
PHONE = (rf"(?<![0-9A-Za-z+])(?:\+(?:{FIXED})"
         rf"|\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:(?!{NEXT})[ .-]?[0-9]{{2,4}}){{1,4}}"
         rf"|\([0-9]{{3}}\) ?[0-9]{{3}}-[0-9]{{4}}|{LOCAL})(?![0-9])")
#: Groups of digits in which card numbers are looked for.
CARD = rf"(?<![0-9A-Za-z])[0-9](?:(?!{NEXT})[ -]?[0-9]){{12,254}}(?![0-9A-Za-z])"
#: The usual ways to write a card number, by which it is found among other digits.
USUAL_CARD = (r"^((?=[3-6]|2[2-7])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}))"
              r"(?![0-9])")
NAMED = "(?i:token|key|secret|password)"
TOKEN = rf"(?<={NAMED}[ =:\"']{{1,5}})(?=[0-9_+/-]*[A-Za-z])[0-9A-Za-z_+/-]{{16,}}"
ANY = "|".join((EMAIL, TOKEN, ADDRESS, DATE, SOCIAL, PHONE, CARD))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _feistel(values: Column, sizes: Column, key: str) -> Column:
    """``values`` (each from 0 to below its entry in ``sizes``) after a keyed permutation.

    In turn the fields at even and at odd places are shifted by a keyed hash of the others,
    which can be undone field by field, so different values stay different.
    """

    def turn(now: Column, t: Column) -> Column:
        others = F.array_join(F.transform(now["v"], lambda v, i: F.when(i % 2 == t % 2, F.lit(-1)).otherwise(v)), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), t, F.array_join(now["s"], ","), others), 256)
        shift = lambda d, i: F.pmod(F.xxhash64(d, i), F.lit(1 << 30))
        moved = _bound(digest, lambda d: F.transform(F.arrays_zip(now["v"], now["s"]), lambda x, i: F.when(
            i % 2 == t % 2, F.pmod(x["v"] + shift(d, i), x["s"])).otherwise(x["v"])))
        return F.struct(moved.alias("v"), now["s"].alias("s"))

    longs = F.struct(values.cast("array<bigint>").alias("v"), sizes.cast("array<bigint>").alias("s"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), longs, turn, lambda end: end["v"])


def _characters(value: Column, first: Column, last: Column, key: str) -> Column:
    """``value`` with its digits and letters from place ``first`` to before ``last`` permuted."""
    code = lambda c: F.ascii(c)
    inside = lambda i: (i >= first) & (i < last)
    letters = F.when(value.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)
    places = F.transform(F.split(value, ""), lambda c, i: F.when(inside(i) & code(c).between(48, 57), F.struct(F.lit(48).alias("base"), F.lit(10).alias("size")))
                         .when(inside(i) & code(c).between(65, 90), F.struct(F.lit(65).alias("base"), letters.alias("size")))
                         .when(inside(i) & code(c).between(97, 122), F.struct(F.lit(97).alias("base"), letters.alias("size")))
                         .otherwise(F.struct(code(c).alias("base"), F.lit(1).alias("size"))))

    def render(p: Column) -> Column:
        values = F.transform(F.split(value, ""), lambda c, i: code(c) - F.get(p, i)["base"])
        new = _feistel(values, F.transform(p, lambda x: x["size"]), key)
        return F.array_join(F.zip_with(p, new, lambda x, v: F.char(x["base"] + v)), "")

    return _bound(places, render)


def _check_sum(number: Column) -> Column:
    """The Luhn sum of a card number, punctuation left out."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    doubled = F.transform(digits, lambda c, i: (F.ascii(c) - 48) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0))


def _card(value: Column, key: str) -> Column:
    size = F.length(value)
    digits = _bound(_characters(value, F.lit(0), size - 1, key), lambda c: F.substring(c, F.lit(1), F.length(c) - 1))
    whole = _bound(digits, lambda d: F.concat(d, F.pmod(-_check_sum(F.concat(d, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(_check_sum(value) % 10 == 0, whole).otherwise(value)


def _cards(value: Column, key: str) -> Column:
    """``value`` (groups of digits) with the valid card numbers in it replaced.

    An expiry date, a security code or another number may stand before or after a card number
    in one of the usual notations.  In any other notation the groups must be one card number.
    """
    groups = F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0))

    def read(groups: Column) -> Column:
        def step(now: Column, i: Column) -> Column:
            ahead = F.regexp_extract(F.array_join(F.slice(groups, i + 1, 4), ""), USUAL_CARD, 1)

            def add(card: Column) -> Column:
                after = i + F.size(F.split(card, "[ -]"))
                space = F.regexp_extract(F.get(groups, after - 1), "[ -]$", 0)
                return (F.when(i < now["after"], now)
                        .when((card != "") & (_check_sum(card) % 10 == 0),
                              F.struct(F.concat(now["text"], _card(card, key), space).alias("text"), after.alias("after")))
                        .otherwise(F.struct(F.concat(now["text"], F.get(groups, i)).alias("text"), now["after"].alias("after"))))

            return _bound(ahead, add)

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("after"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step)

    whole = F.when(F.length(F.regexp_replace(value, "[^0-9]", "")) <= 19, _card(value, key)).otherwise(value)
    return _bound(_bound(groups, read), lambda found: F.when(found["after"] > 0, found["text"]).otherwise(whole))


def _numbers(value: Column, separator: str, lows: list[int], sizes: list[int], key: str,
             unused: int | None = None) -> Column:
    """Dotted or dashed numbers, permuted if each lies in its range and is written as the pseudonyms are.

    The first number is never ``unused``; its range has as many values as ``sizes`` says without it.
    """
    widths = F.transform(F.split(value, separator), F.length)
    numbers = F.transform(F.split(value, separator), lambda x: F.coalesce(x.try_cast("int"), F.lit(-1)))
    low, size = F.array(*map(F.lit, lows)), F.array(*map(F.lit, sizes))
    if unused is not None:
        numbers = F.transform(numbers, lambda n, i: F.when((i > 0) | (n < unused), n).when(n > unused, n - 1).otherwise(-1))
    fields = F.zip_with(numbers, low, lambda n, x: n - x)
    valid = F.forall(F.zip_with(fields, size, lambda v, n: (v >= 0) & (v < n)), lambda ok: ok)
    plain = separator == "[.]"
    if plain:
        valid &= ~value.rlike("(^|[.])0[0-9]")
    new = F.zip_with(_feistel(fields, size, key), low, lambda v, x: v + x)
    if unused is not None:
        new = F.transform(new, lambda n, i: F.when((i == 0) & (n >= unused), n + 1).otherwise(n))
    new = F.transform(new, lambda n: n.cast("string"))
    if not plain:
        new = F.zip_with(new, widths, lambda n, w: F.lpad(n, w, F.lit("0")))
    return F.when(valid, F.array_join(new, "." if plain else "-")).otherwise(value)


def _day(day: Column, key: str) -> Column:
    """The date that replaces the one ``day`` days after FIRST_DAY."""
    early, late = day < EARLIEST[0] + EARLIEST[1] * EARLIEST[2], day >= LATEST[0]
    first = F.when(early, EARLIEST[0]).otherwise(F.floor(day / SPAN) * SPAN)
    high, low = (F.when(early, EARLIEST[k]).when(late, LATEST[k]).otherwise(256) for k in (1, 2))
    new = _feistel(F.array(F.floor((day - first) / low), (day - first) % low), F.array(high, low), key)
    return _bound(new, lambda v: F.date_add(F.lit(FIRST_DAY).cast("date"), (first + v[0] * low + v[1]).cast("int")))


def _date(value: Column, key: str) -> Column:
    notations = ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]
    result = value
    for notation in reversed(notations):
        day = F.datediff(F.try_to_timestamp(value, F.lit(notation)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        result = F.when(day.isNotNull(), F.date_format(_bound(day, lambda d: _day(d, key)), notation)).otherwise(result)
    return result


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; the value itself if it is not valid."""
    start, size = F.lit(0), F.length(value)
    country = F.length(F.regexp_extract(value, r"^\+(?:[0-9]{1,3}(?=[ .(-])|[0-9])", 0))
    return (
        F.when(value.contains("@"), _characters(value, start, F.instr(value, "@") - 1, key))
        .when(value.rlike("^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$"), _numbers(value, "[.]", [0] * 4, [256] * 4, key))
        .when(value.rlike("^(?:" + DATE + ")$"), _date(value, key))
        .when(value.rlike("^(?:" + SOCIAL + ")$"), _numbers(value, "-", [1, 1, 1], [898, 99, 9999], key, unused=666))
        .when(value.rlike("^(?:" + PHONE + ")$"), _characters(value, country, size, key))
        .when(value.rlike("^[0-9 -]+$"), _cards(value, key))
        .otherwise(_characters(value, start, size, key)))


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with all personal values replaced; null stays null.

    Texts without a digit, "@" or the name of a token cannot hold one and are passed on after that one look.
    """
    new = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike(f"[0-9@]|{NAMED}"), joined).otherwise(text)
