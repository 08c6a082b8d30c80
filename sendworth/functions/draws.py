"""Deterministic, hash-based pseudorandom sampling.

Each value depends only on its salted key, so it needs no RNG state and is stable across executors,
row orderings and runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column

SEED = 42
NUM_BUCKETS = 10_000


def draw(salt: str, key: ColumnOrName) -> Column:
    """Hash a key to a bucket from 0 to 9,999: the MD5 digest of `seed:salt:key` as an integer, modulo 10,000."""
    digest = F.md5(F.concat(F.lit(f"{SEED}:{salt}:"), column(key)))
    high, low = (
        (
            F.conv(F.substring(digest, start, 16), 16, 10).cast("decimal(20,0)")
            % NUM_BUCKETS
        ).cast("bigint")
        for start in (1, 17)
    )
    return (high * (2**64 % NUM_BUCKETS) + low) % NUM_BUCKETS
