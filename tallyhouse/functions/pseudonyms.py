"""Deterministic keyed pseudonymization. Tokens cannot be computed or verified without the secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, unhex

from tallyhouse.functions.columns import ColumnOrName, as_column

# SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
BLOCK_BYTES, INNER_PAD, OUTER_PAD = 64, 0x36, 0x5C


def hmac_sha256(text: ColumnOrName, secret: str) -> Column:
    """Return the HMAC-SHA-256 of a string's UTF-8 bytes as lowercase hex, or null for null input.

    The padded secret is embedded in the query plan, so treat plans and event logs as being as sensitive as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(
        BLOCK_BYTES, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (INNER_PAD, OUTER_PAD)
    )
    return sha2(
        concat(
            outer_key,
            unhex(sha2(concat(inner_key, as_column(text).cast("binary")), 256)),
        ),
        256,
    )
