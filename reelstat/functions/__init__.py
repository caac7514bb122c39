"""Column expressions used to parse and test messy catalog values."""

from reelstat.functions.scalars import (
    ASCII_WHITESPACE,
    TAG_DELIMITERS,
    WORD_SEPARATORS,
    YEAR_PATTERN,
    digits_to_long,
    is_blank,
    lenient_double,
    split_tags,
    split_words,
    year_from_text,
)

__all__ = [
    "ASCII_WHITESPACE",
    "TAG_DELIMITERS",
    "WORD_SEPARATORS",
    "YEAR_PATTERN",
    "digits_to_long",
    "is_blank",
    "lenient_double",
    "split_tags",
    "split_words",
    "year_from_text",
]
