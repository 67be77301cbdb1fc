"""Text expressions: UTF-8 decoding of topic bytes and blank checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(col: Column | str) -> Column:
    """Binary to text; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def is_valid_utf8(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def has_text(col: Column | str) -> Column:
    """True when the string holds a character that is not Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def trimmed(col: Column | str) -> Column:
    """The string without Unicode white space at its ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
