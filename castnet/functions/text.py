"""Column expressions for the text conventions of the corpus and its file formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates names and tokens: tab, line feed, vertical tab,
# form feed, carriage return, and the Unicode space separators except the
# no-break spaces U+00A0, U+2007 and U+202F.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{000B}\\f\\r\\x{0020}\\x{1680}\\x{2000}-\\x{2006}"
    "\\x{2008}-\\x{200A}\\x{205F}\\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
NON_WHITESPACE_RUN = "[^" + WHITESPACE_CLASS[1:] + "+"
# Characters that the text formats use as delimiters.
DELIMITER_OR_SPACE = "[,\\t]|" + WHITESPACE_CLASS

# File name suffixes that end the book part of a corpus file name (exact case).
BOOK_SUFFIX_PATTERN = "\\.txt\\.segmented|\\.TXT\\.segmented"


def book_of(file_name: Column) -> Column:
    """The book of a corpus file: its name cut before the first '.txt.segmented'
    or '.TXT.segmented'; any other name is its own book."""
    return F.split(file_name, BOOK_SUFFIX_PATTERN, 2).getItem(0)


def is_spaced(file_name: Column) -> Column:
    """Files produced by the segmenter are spaced: words are separated by blanks."""
    return file_name.contains(".segmented")


def clean_line(line: Column) -> Column:
    """Line text with one trailing carriage return removed; null becomes ''."""
    return F.coalesce(F.regexp_replace(line, "\\r\\z", ""), F.lit(""))


def split_words(text: Column) -> Column:
    """Non-empty white-space separated pieces of a text, in order."""
    return F.array_remove(F.split(text, WHITESPACE_RUN), "")


def has_delimiter(text: Column) -> Column:
    """True when a name cannot be written to the text formats safely."""
    return text.rlike(DELIMITER_OR_SPACE)


def float32_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same 32-bit float ('5.0E-4')."""
    return value.cast("float").cast("string")


def double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double ('1.8')."""
    return value.cast("double").cast("string")


def six_decimals(value: Column) -> Column:
    """A number rounded half up and printed with exactly six decimals."""
    return F.round(value.cast("decimal(38,12)"), 6).cast("decimal(38,6)").cast("string")
