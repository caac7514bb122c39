"""Line-first quality rules: drop bad lines, then documents that lose too much text.

Everything here is a Spark expression, so texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; words are the runs of characters between it.
BLANKS = " \n\t\r\x0b\f"


@dataclass(frozen=True)
class LineRules:
    """A line fails if it looks like navigation or boilerplate, is full of symbols, or breaks off.

    A line breaks off if it lacks end punctuation and has fewer than ``least_open_words`` words.
    """

    end_punctuation: str = ".!?…:;\"'”’»)。！？"
    least_open_words: int = 6
    #: Separators that make a menu of a line.
    menu_separator: str = "|"
    most_separators: int = 1
    navigation: tuple[str, ...] = (
        "home", "menu", "next", "previous", "log in", "login", "sign in", "sign up", "search", "share", "read more", "back to top",
    )
    boilerplate: tuple[str, ...] = (
        "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service", "enable javascript", "lorem ipsum",
    )
    most_symbol_share: float = 0.1
    #: Share of a document's characters that may go with its failed lines.
    most_lost: float = 0.5


def _symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with counts over each whole text (null: empty).

    ``n_words``, runs of characters other than ASCII white space;
    ``word_chars``, the characters in them; ``n_symbols``; ``n_dup_lines``,
    lines with a word that equal an earlier one; and ``n_repeat_words``, words
    in a three-word window that the text has twice or more.  Existing columns
    of these names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    spaced = value
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    words = F.col("__words")
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)),
    )
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = (
        documents.withColumn("__words", F.array_remove(F.split(spaced, " "), ""))
        .withColumn("__lines", lines)
        .withColumn("__windows", windows)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", _symbols(value).cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
    )
    return _count_repeats(counted, "__windows").drop("__words", "__lines", "__windows")


def _count_repeats(documents: DataFrame, windows: str) -> DataFrame:
    """Add ``n_repeat_words``: how many words the windows cover whose hash the array ``windows`` holds twice or more.

    Whole hashes are sorted together with their places, so repeated windows
    become neighbours.  Most texts repeat no window, which a count of distinct
    hashes settles, and go on with nothing to sort.
    """
    ordered = F.col("__ordered")
    placed = F.sort_array(F.transform(windows, lambda hash_, at: F.struct(hash_.alias("hash"), at.cast("long").alias("at"))))
    repeated = F.filter(
        ordered,
        lambda own, at: (own["hash"] == F.get(ordered, at + 1)["hash"]) | (own["hash"] == F.get(ordered, at - 1)["hash"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda one: one["at"])),
        F.struct(F.lit(0).cast("long").alias("count"), F.lit(-3).cast("long").alias("last")),
        lambda done, at: F.struct((done["count"] + F.least(F.lit(3), at - done["last"])).alias("count"), at.alias("last")),
        lambda done: done["count"],
    )
    return (
        documents.withColumn("__ordered", F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed).otherwise(F.array().cast("array<struct<hash:bigint,at:bigint>>")))
        .withColumn("n_repeat_words", covered)
        .drop("__ordered")
    )


def failed(line: Column, rules: LineRules) -> Column:
    """Whether a line with words breaks a rule."""
    end = F.substring(F.rtrim(line), -1, 1)
    small = F.lower(line)
    boilerplate = F.lit(False)
    for phrase in rules.boilerplate:
        boilerplate = boilerplate | small.contains(phrase)
    separators = F.length(line) - F.length(F.replace(line, F.lit(rules.menu_separator), F.lit("")))
    return (
        (separators > rules.most_separators)
        | F.trim(small).isin(*rules.navigation)
        | boilerplate
        | (_symbols(line) > rules.most_symbol_share * F.length(line))
        | (~end.isin(*rules.end_punctuation) & (F.size(F.split(F.trim(line), r"\s+")) < rules.least_open_words))
    )


def clean_lines(documents: DataFrame, text: str = "text", rules: LineRules | None = None) -> DataFrame:
    """``documents`` with ``cleaned`` text, the share of characters ``lost`` with failed lines, and ``kept_by_lines``.

    Lines without words stay as they are.  A null or empty text loses nothing
    and is kept; callers judge its length.  Existing columns of these names are replaced.
    """
    rules = rules or LineRules()
    value = F.coalesce(F.col(text), F.lit(""))
    cleaned = F.array_join(F.filter(F.split(value, "\n"), lambda line: (F.btrim(line, F.lit(BLANKS)) == "") | ~failed(line, rules)), "\n")
    lost = 1 - F.coalesce(F.try_divide(F.length("cleaned"), F.length(value)), F.lit(1.0))
    return documents.withColumn("cleaned", cleaned).withColumn("lost", lost).withColumn("kept_by_lines", F.col("lost") <= rules.most_lost)
