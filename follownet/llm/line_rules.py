"""Line-first cleaning: drop bad lines, then documents that lose too much.

Every line is judged by itself: by its punctuation, by signs of navigation and
markup, and by phrases of web-page boilerplate. Lines that fail are removed.
A document whose remaining lines hold too little of its text is rejected, and
so is one that is too short or repeats itself too much.

All of it is built-in column functions. Arrays that a later step reads more
than once are bound as lambda variables, so each is computed once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from follownet.llm.tables import unused_name

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 8

#: A line with this many words or more needs a mark that ends or divides sentences.
SENTENCE_WORDS = 12
SENTENCE_MARK = r"[.!?;:…。！？।؟۔]"
#: Marks of menus, tables and markup, and runs of exclamation marks; each may come once in so many words.
NAVIGATION_MARK = r"[#*$%&|<>{}»•]+|[!?]{2,}"
WORDS_PER_MARK = 5
#: Phrases of page furniture rather than text.
BOILERPLATE = (r"(?i)\b(all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)"
               r"|accept (all )?cookies|enable javascript|skip to (main )?content|sign up for our newsletter"
               r"|back to top)\b")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of non-blank characters; none for a null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANK_RUN)).otherwise(F.array().cast("array<string>"))


def _windows(own: Column) -> Column:
    """Hashes of all windows of ``WINDOW`` words."""
    return F.when(F.size(own) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(own) - WINDOW + 1), lambda i: F.xxhash64(
        F.slice(own, i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))


def _covered(hashes: Column) -> Column:
    """Number of words in windows whose hash occurs twice or more.

    Sorting puts equal hashes side by side; the starts of those windows, in
    text order again, then add their own words up to the next start.
    """
    def repeated(ordered: Column) -> Column:
        return F.transform(F.filter(ordered, lambda x, i: F.coalesce(
            (i > 0) & (F.get(ordered, i - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(
            F.get(ordered, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])

    def total(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _bind(F.sort_array(_bind(ordered, repeated)), total)


def repeated_words(own: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    return _bind(_windows(own), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_covered(hashes)))


def good_line(line: Column) -> Column:
    """Whether a line passes all rules; blank lines do."""
    number = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    return (((number < SENTENCE_WORDS) | line.rlike(SENTENCE_MARK))
            & (F.regexp_count(line, F.lit(NAVIGATION_MARK)) * WORDS_PER_MARK <= number)
            & ~line.rlike(BOILERPLATE))


def clean_lines(docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30, min_left: float = 0.5,
                text_col: str = "text") -> DataFrame:
    """``docs`` with the text's measures, ``cleaned_text``, ``base_failed`` and ``kept``.

    Measures: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words``. ``base_failed`` marks texts under ``min_words`` words or
    with more than ``max_repeated_percent`` of them in repeated windows. Others
    are kept if the good lines hold at least ``min_left`` of the characters.
    Null texts have no words and fail. Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")

    def repeats(own: Column) -> Column:
        return F.size(own) - F.size(F.array_distinct(own))

    def measures(own: Column) -> Column:
        return F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
            repeated_words(own).cast("long").alias("n_repeat_words"))

    full_lines = F.filter(lines, lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    several = unused_name(docs, "measures")
    measured = docs.withColumns({
        several: _bind(words(text), measures),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": _bind(F.transform(full_lines, lambda line: F.xxhash64(line)), repeats).cast("long"),
        "cleaned_text": F.array_join(F.filter(lines, good_line), "\n"),
    })
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    left = F.length("cleaned_text") >= min_left * F.length(text)
    return (measured.withColumns({name: F.col(f"{several}.{name}") for name in ("n_words", "word_chars", "n_repeat_words")})
            .drop(several).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left))
