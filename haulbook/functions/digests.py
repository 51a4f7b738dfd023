"""Fixed-width hashes of long keys and of groups of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

_NUM_HASHES = 3


def row_digest(*columns: Column | str) -> Column:
    """Return the SHA-256 hash of a row's values, for use as a compact key."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def group_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group into an order-independent fingerprint. Its rows must be distinct.

    The fingerprint holds the row count and 192 bits of XORed row hashes. Both are partially
    aggregated before the shuffle, so groups of any size can be compared without collecting them.
    """
    xor_hashes = [
        bit_xor(xxhash64(lit(seed), *columns)).alias(f"lane_{seed}")
        for seed in range(_NUM_HASHES)
    ]
    return struct(count("*").alias("n_rows"), *xor_hashes)
