"""Text column expressions: export cleaners, request-name normalisation, tokens.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trim_ws: ASCII white space, every Unicode space
# separator (category Z: no-break space, ideographic space, line and paragraph
# separators) and the information separators U+001C..U+001F and U+0085, the
# same set Python's str.strip() removes. Zero-width space (U+200B) is not
# white space and is kept.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_TRIM_PATTERN = rf"^{_WS}+|{_WS}+$"

# A word token is a maximal run of Unicode letters, Unicode numbers and
# underscore; hashtags and mentions therefore yield the word without # or @.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def normalize_handle(col: Column) -> Column:
    """A requested screen name as matched: trimmed, one leading @ removed, case kept."""
    return F.regexp_replace(trim_ws(col), "^@", "")


def handle_key(col: Column) -> Column:
    """Case-insensitive match key for screen names (Unicode lower case)."""
    return F.lower(col)


def escape_text(col: Column) -> Column:
    """Cleaner for quoted exports: line feed -> \\n, tab -> \\t, " -> '.

    Carriage returns and backslashes are left alone; null stays null.
    """
    out = F.replace(col, F.lit("\n"), F.lit("\\n"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    return F.replace(out, F.lit('"'), F.lit("'"))


def flatten_text(col: Column) -> Column:
    """Cleaner for line exports: deletes line feeds and ", turns tabs into spaces.

    Carriage returns and backslashes are left alone; null stays null. The
    result is a fixed point: cleaning twice equals cleaning once.
    """
    return F.translate(col, "\t\n\"", " ")


def word_tokens(col: Column) -> Column:
    """Distinct lower-cased word tokens of a text, as an array."""
    return F.array_distinct(F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0))


def null_as_text(col: Column) -> Column:
    """Render a value for a text line, printing null as the word null."""
    return F.coalesce(col.cast("string"), F.lit("null"))
