"""Pseudonymization of customer emails in the cleaned order layer.

* ``hash_customer_emails``: keyed HMAC-SHA-256, built from Spark's ``sha2`` on binary
  input (inner and outer hash with the padded key), so it runs as a Column expression.
* ``tokenize_customer_emails``: a token table giving each distinct email a random UUID,
  extended incrementally (existing tokens never change).
* ``encrypt_customer_emails``: AES-256-GCM authenticated encryption with ``aes_encrypt``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HMAC_BLOCK_SIZE = 64  # SHA-256 block size in bytes


def _hmac_pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > HMAC_BLOCK_SIZE:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HMAC_BLOCK_SIZE, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256_hex(c: Column | str, secret: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of a string's UTF-8 bytes; NULL for NULL input."""
    text = F.col(c) if isinstance(c, str) else c
    inner_pad, outer_pad = _hmac_pads(secret)
    message = F.encode(text, "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner_pad)), message), 256))
    return F.sha2(F.concat(F.lit(bytearray(outer_pad)), inner), 256)


def hash_customer_emails(cleaned: DataFrame, secret: str = "test-secret") -> DataFrame:
    """Cleaned rows with ``email`` replaced by ``email_hash`` (keyed, equal for equal emails)."""
    cols = [c for c in cleaned.columns if c != "email"]
    return cleaned.select(*cols, hmac_sha256_hex("email", secret).alias("email_hash"))


def tokenize_customer_emails(
    cleaned: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Tokens for the distinct non-NULL cleaned emails not yet in ``existing``.

    Each new email gets a random UUID, which cannot be derived from the email; with an
    ``existing`` token table (email, token) only emails missing from it are returned, so
    appending the result never changes a token already issued.
    """
    emails = cleaned.filter(F.col("email").isNotNull()).select("email").distinct()
    if existing is not None:
        emails = emails.join(existing.select("email"), "email", "left_anti")
    return emails.select("email", F.expr("uuid()").alias("token"))


def encrypt_customer_emails(cleaned: DataFrame, key: bytes) -> DataFrame:
    """order_id, order_date and the AES-256-GCM cipher of each cleaned row's email."""
    if len(key) != 32:
        raise ValueError("key must be 256 bits (32 bytes)")
    return cleaned.select(
        "order_id",
        "order_date",
        F.aes_encrypt(
            F.encode("email", "UTF-8"), F.lit(bytearray(key)), F.lit("GCM")
        ).alias("email_cipher"),
    )


def decrypt_emails(cipher: Column | str, key: bytes) -> Column:
    """Inverse of ``encrypt_customer_emails`` for key holders."""
    c = F.col(cipher) if isinstance(cipher, str) else cipher
    return F.aes_decrypt(c, F.lit(bytearray(key)), F.lit("GCM")).cast("string")
