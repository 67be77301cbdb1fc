"""Deterministic, time-sortable identifiers.

Spark may recompute a task, so an id must be a function of its input, never of a
random source or a clock.  ``stable_id`` gives a 26-character ULID-shaped id: ten
Crockford base-32 characters of the epoch milliseconds followed by sixteen of a
SHA-256 digest of the seed, so ids sort by time and repeat exactly on a rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits that ``conv(x, 16, 32)`` emits, and the Crockford base-32 alphabet of
# ULIDs that replaces them position by position.
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
CROCKFORD_DIGITS = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"


def _base32(hex_digits: Column, width: int) -> Column:
    return F.translate(F.lpad(F.conv(hex_digits, 16, 32), width, "0"), BASE32_DIGITS, CROCKFORD_DIGITS)


def stable_id(ts: Column, *seed: Column) -> Column:
    """A ULID-shaped id from a timestamp and seed columns (joined with U+001F)."""
    digest = F.sha2(F.concat_ws("\u001f", *seed), 256)
    millis_hex = F.hex(F.unix_millis(ts))
    return F.concat(
        _base32(millis_hex, 10),
        _base32(F.substring(digest, 1, 10), 8),
        _base32(F.substring(digest, 11, 10), 8),
    )
