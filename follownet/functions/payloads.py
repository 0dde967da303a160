"""Record payloads and labels, as column expressions.

Two payload styles exist. The text style prints the short object form the
crawl's files carry, ``User{id=..., screenName=...}`` and
``Status{id=..., text=...}``; the JSON style serialises the record's fields.
Null values print as ``null`` in the text style and as JSON null in the JSON
style.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from follownet.functions.text import null_as_text

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def user_payload(user_id: Column, screen_name: Column) -> Column:
    """``User{id=ID, screenName=NAME}``."""
    return F.format_string("User{id=%s, screenName=%s}", null_as_text(user_id),
                           null_as_text(screen_name))


def status_payload(status_id: Column, text: Column) -> Column:
    """``Status{id=ID, text=TEXT}``; the text is printed as is."""
    return F.format_string("Status{id=%s, text=%s}", null_as_text(status_id),
                           null_as_text(text))


def json_payload(*cols: Column) -> Column:
    """A JSON object of the given named columns, nulls kept as JSON null."""
    return F.to_json(F.struct(*cols), _JSON_OPTIONS)


def search_label(screen_name: Column, status_text: Column, has_status: Column) -> Column:
    """``@NAME - TEXT`` when the profile shows a status, else ``@NAME``."""
    return F.when(has_status, F.format_string("@%s - %s", null_as_text(screen_name),
                                              null_as_text(status_text))) \
        .otherwise(F.format_string("@%s", null_as_text(screen_name)))


def lookup_label(user_id: Column, screen_name: Column, is_protected: Column) -> Column:
    """``Protected User: @NAME`` for protected accounts, else the user payload."""
    return F.when(is_protected, F.format_string("Protected User: @%s", null_as_text(screen_name))) \
        .otherwise(user_payload(user_id, screen_name))


def post_label(screen_name: Column, text: Column) -> Column:
    """``@NAME - TEXT`` with the text uncleaned."""
    return F.format_string("@%s - %s", null_as_text(screen_name), null_as_text(text))
