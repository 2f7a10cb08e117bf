"""Text statistics as Spark expressions, computed in one pass without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t-\r"
_LONG = "long"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def words(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than blanks and line breaks."""
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def _repeated_words(own: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)),
                           lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
        return bind(F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs)))), covered)

    placed = F.transform(own, lambda w, i: F.struct(
        F.xxhash64(w, F.get(own, i + 1), F.get(own, i + 2)).alias("h"), i.alias("i")))
    return F.when(F.size(own) < 4, 0).otherwise(
        bind(F.sort_array(F.slice(placed, 1, F.size(own) - 2)), repeats))


def text_statistics(text: Column, flagged: list[str], repeats: bool = True) -> Column:
    """A struct of counts for a text; null counts as empty.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``), n_dup_lines (lines with a word,
    equal to an earlier one), n_repeat_words (words in three-word windows that occur twice or more),
    n_upper (A-Z), n_marks (``!?``) and n_flagged (different words of ``flagged``, as given or capitalised).
    Without ``repeats``, n_repeat_words, which costs most, is 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))

    def left(kept: Column, characters: str) -> Column:
        return F.length(F.regexp_replace(kept, f"[^{characters}]+", "")).cast(_LONG)

    forms = sorted({form for word in flagged for form in (word, word.capitalize())})
    listed = F.array(*map(F.lit, forms)) if forms else F.array().cast("array<string>")
    marks = F.regexp_replace(text, "[^#*$%&|<>A-Z!?]+", "")
    return bind(words(text), lambda own: bind(marks, lambda few: F.struct(
        F.size(own).cast(_LONG).alias("n_words"), F.length(F.array_join(own, "")).cast(_LONG).alias("word_chars"),
        left(few, "#*$%&|<>").alias("n_symbols"),
        bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast(_LONG).alias("n_dup_lines"),
        (_repeated_words(own) if repeats else F.lit(0)).cast(_LONG).alias("n_repeat_words"),
        left(few, "A-Z").alias("n_upper"), left(few, "!?").alias("n_marks"),
        F.size(F.array_intersect(own, listed)).cast(_LONG).alias("n_flagged"))))


#: Size-free measures made of the counts; each is a number that rules can compare with a threshold.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "words": lambda s: s.n_words.cast("double"),
    "word_length": lambda s: s.word_chars / F.greatest(s.n_words, F.lit(1)),
    "symbol_share": lambda s: s.n_symbols / F.greatest(s.word_chars, F.lit(1)),
    "upper_share": lambda s: s.n_upper / F.greatest(s.word_chars, F.lit(1)),
    "marks_per_word": lambda s: s.n_marks / F.greatest(s.n_words, F.lit(1)),
    "repeat_share": lambda s: s.n_repeat_words / F.greatest(s.n_words, F.lit(1)),
    "repeated_lines": lambda s: s.n_dup_lines.cast("double"),
    "flagged_words": lambda s: s.n_flagged.cast("double"),
}
