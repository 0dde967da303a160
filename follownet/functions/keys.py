"""Comma-separated key lists: splitting and id validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from follownet.functions.text import trim_ws

# An account id token: an optional sign, then ASCII digits. Whether it fits a
# BIGINT is checked by the cast.
_ID_TOKEN = r"^[+-]?[0-9]+$"


def key_tokens(col: Column) -> Column:
    """Split on commas, trim each token, drop empty ones (array, repeats kept)."""
    tokens = F.transform(F.split(col, ","), lambda t: trim_ws(t))
    return F.filter(tokens, lambda t: t != F.lit(""))


def id_from_token(token: Column) -> Column:
    """The token as a BIGINT, or null when it is not a well-formed id."""
    return F.when(token.rlike(_ID_TOKEN), token.try_cast("bigint"))
