"""Pseudonymisation of submission events.

Respondent identifiers become HMAC-SHA-256 tokens under a secret: equal ids give
equal tokens, the id cannot be recovered without the secret, and a new secret
gives new tokens.  Contact data leaves the analytic copy and goes, with the
original id, to a separate vault table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAFE_COLUMNS = ["partition", "offset", "event_ts", "submission_id", "template_id", "respondent_token",
                "channel", "answer_count", "metadata"]


def respondent_token(respondent_id: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the id under ``secret``, as hex (null for null)."""
    block = 64  # SHA-256 block size in bytes
    key = secret.encode("utf-8")
    if len(key) > block:
        import hashlib

        key = hashlib.sha256(key).digest()
    key = key.ljust(block, b"\x00")
    inner_pad = bytes(b ^ 0x36 for b in key)
    outer_pad = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(respondent_id, "UTF-8")), 256))
    return F.when(respondent_id.isNotNull(), F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def tokenize_pii(valid_subs: DataFrame, secret: str) -> DataFrame:
    """The analytic copy: respondent ids replaced by tokens and the ``contact``
    member dropped from metadata."""
    metadata = F.from_json(F.col("metadata"), "map<string,variant>")
    kept = F.map_filter(metadata, lambda k, v: k != "contact")
    return valid_subs.select(
        "partition", "offset", "event_ts", "submission_id", "template_id",
        respondent_token(F.col("respondent_id"), secret).alias("respondent_token"),
        "channel", "answer_count",
        F.when(F.col("metadata").isNotNull(), F.to_json(kept)).alias("metadata"),
    )


def pii_vault(valid_subs: DataFrame, secret: str) -> DataFrame:
    """Per respondent id: its token and the contact name and e-mail from the
    latest event that carries them."""
    v = F.try_parse_json(F.col("metadata"))
    name = F.try_variant_get(v, "$.contact.name", "string")
    email = F.try_variant_get(v, "$.contact.email", "string")

    def is_str(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING"

    contacts = valid_subs.select(
        "respondent_id",
        F.when(is_str("$.contact.name") | is_str("$.contact.email"),
               F.struct(F.when(is_str("$.contact.name"), name).alias("contact_name"),
                        F.when(is_str("$.contact.email"), email).alias("contact_email"))).alias("contact"),
        F.struct("event_ts", "partition", "offset").alias("_order"),
    )
    latest = contacts.groupBy("respondent_id").agg(
        F.max_by("contact", F.when(F.col("contact").isNotNull(), F.col("_order"))).alias("contact")
    )
    return latest.select(
        respondent_token(F.col("respondent_id"), secret).alias("respondent_token"),
        "respondent_id",
        F.col("contact.contact_name").alias("contact_name"),
        F.col("contact.contact_email").alias("contact_email"),
    )
