"""Column expressions used by the operators.  All are built from Spark built-ins, so
they stay inside whole-stage code generation; none is a Python UDF."""

from formlake.functions.ids import stable_id
from formlake.functions.json import (
    answered,
    compact_json,
    is_blank_json,
    json_kind,
    lax_integer,
    member,
    with_end_mark,
    with_json,
)
from formlake.functions.text import decode_utf8, has_text, is_valid_utf8, trimmed
from formlake.functions.time import iso_local_text, parse_event_time, utc_date, utc_month

__all__ = [
    "answered",
    "compact_json",
    "decode_utf8",
    "has_text",
    "is_blank_json",
    "is_valid_utf8",
    "iso_local_text",
    "json_kind",
    "lax_integer",
    "member",
    "parse_event_time",
    "with_end_mark",
    "with_json",
    "stable_id",
    "trimmed",
    "utc_date",
    "utc_month",
]
