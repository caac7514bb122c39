"""Scalar parsers for crawled text, all built from JVM-side Spark functions.

Every parser is lenient: text that does not parse gives NULL instead of failing
the job, whatever the session's ANSI setting, because each cast is a
``try_cast`` guarded by a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# A decimal number: optional sign, digits with an optional point, or a point
# followed by digits, then an optional exponent.  'NaN' is accepted separately.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_PATTERN = r"(?i)^nan\z"

# A release year: '19' or '20' followed by two ASCII digits, leftmost match.
YEAR_PATTERN = r"(19|20)[0-9]{2}"

# Characters removed from a genre list before it is split: the six ASCII
# white-space characters space, tab, newline, carriage return, form feed and
# vertical tab.
ASCII_WHITESPACE = r"[ \t\n\r\f\x0B]"

# Genre separators: a maximal run of / | , ， 、 ; ；
TAG_DELIMITERS = r"[/|,，、;；]+"

# White space that separates words: U+0009-U+000D, U+001C-U+001F, U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and
# U+3000 (the characters Python's str.split() treats as white space).
WORD_SEPARATORS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str, source_type: DataType | None = None) -> Column:
    """Read a score as a double.

    Numeric input is cast directly.  Text has its surrounding U+0020 spaces
    removed and must then be a plain or exponent decimal number, or 'NaN'
    (which gives NaN); anything else ('N/A', '7.9分', '') gives NULL.
    """
    c = _as_column(c)
    if isinstance(source_type, NumericType):
        return c.try_cast("double")
    text = F.trim(c.cast("string"), F.lit(" "))
    return F.when(text.rlike(NUMBER_PATTERN) | text.rlike(NAN_PATTERN), text.try_cast("double"))


def year_from_text(c: Column | str) -> Column:
    """Leftmost '19xx' or '20xx' in the text form of a value, as an int."""
    found = F.regexp_extract(_as_column(c).cast("string"), YEAR_PATTERN, 0)
    return F.when(found != "", found.try_cast("int"))


def digits_to_long(c: Column | str, source_type: DataType | None = None) -> Column:
    """A count from decorated text: all ASCII digits in order, as a bigint.

    '12,345人评价' gives 12345 and '1.2万' gives 12; text without digits, or
    with more digits than a bigint holds, gives NULL.  Numeric input is cast
    directly, so the double 1234.0 gives 1234 rather than 12340.
    """
    c = _as_column(c)
    if isinstance(source_type, NumericType):
        return c.try_cast("long")
    digits = F.regexp_replace(c.cast("string"), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def is_blank(c: Column | str, source_type: DataType | None = None) -> Column:
    """True for NULL, or for text that is empty after trimming U+0020 spaces.

    Tabs, newlines and other characters count as content.  Values whose text
    form can never be blank (numbers, timestamps) are only tested for NULL.
    """
    c = _as_column(c)
    if source_type is not None and not isinstance(source_type, StringType):
        if isinstance(source_type, NumericType):
            return c.isNull()
        return c.isNull() | (F.trim(c.cast("string"), F.lit(" ")) == "")
    return c.isNull() | (F.trim(c.cast("string"), F.lit(" ")) == "")


def tag_pieces(c: Column | str) -> Column:
    """The pieces of a delimited tag list; see :func:`split_tags` for what an empty one means.

    Exploding this plain split keeps the step inside generated code, which a
    function over the array's elements would prevent.
    """
    return F.split(F.regexp_replace(_as_column(c), ASCII_WHITESPACE, ""), TAG_DELIMITERS, -1)


def named_tag(piece: Column, placeholder: str) -> Column:
    return F.when(piece == "", F.lit(placeholder)).otherwise(piece)


def split_tags(c: Column | str, placeholder: str = "Unknown") -> Column:
    """Split a delimited tag list into an array of tags.

    ASCII white space is deleted first ('Science Fiction' becomes
    'ScienceFiction'), then the text is split at each run of delimiters.
    Every piece is kept, also empty ones at either end, and an empty piece
    becomes ``placeholder``; repeated tags are not merged.
    """
    return F.transform(tag_pieces(c), lambda piece: named_tag(piece, placeholder))


def word_pieces(c: Column | str) -> Column:
    """The text between separators, empty at either end of a line that begins or ends with one."""
    return F.split(_as_column(c), WORD_SEPARATORS, -1)


def split_words(c: Column | str) -> Column:
    """The words of a line: maximal runs of non-white-space characters.

    Case and punctuation are kept; a blank line gives an empty array and NULL
    gives NULL, so neither yields a word when exploded.
    """
    return F.filter(word_pieces(c), lambda w: w != "")
