"""Partition-independent pseudo-random numbers.

Spark's ``rand(seed)`` depends on how rows are partitioned, so samples and
splits drawn with it change when the input layout changes. Here a row's draw is
a hash of (purpose, seed, key): the same key always gets the same number, on
any cluster and in any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hash32(key: Column | str, purpose: str, seed: int) -> Column:
    """First 32 bits of md5('purpose:seed:key') as a non-negative bigint."""
    digest = F.md5(F.concat_ws(":", F.lit(purpose), F.lit(str(seed)), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform(key: Column | str, purpose: str, seed: int) -> Column:
    """A number in [0, 1) fixed by (purpose, seed, key).

    Use a different ``purpose`` for independent draws (split, sample, fold),
    otherwise a sample would be correlated with the split.
    """
    return hash32(key, purpose, seed) / F.lit(TWO_POW_32)


def content_hash(*cols: Column | str) -> Column:
    """64-bit hash of whole rows; equal rows hash equally."""
    return F.xxhash64(*[_c(c) for c in cols])


def selection_key(key: Column | str, purpose: str, seed: int, *content: Column | str) -> Column:
    """A non-negative 63-bit ordering key: 32 bits of the keyed draw, then 31
    bits of the row content hash. Rows sharing ``key`` stay adjacent, distinct
    rows almost never tie, and identical rows tie exactly."""
    low = F.shiftrightunsigned(content_hash(*content), 33)
    return F.shiftleft(hash32(key, purpose, seed), 31).bitwiseOR(low)
