"""Reproducible pseudo-random numbers from keys.

``u(s)`` is the first eight hexadecimal digits of the MD5 digest of the text
``s``, read as an unsigned integer and divided by 2^32.  It depends only on the
key, never on partitioning or row order, so splits and folds are reproducible
on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def hash_text(seed, key) -> Column:
    """The text ``'<seed>:<key>'`` that is hashed."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(f"{seed}:"), key_col.cast("string"))


def unit_hash_int(seed, key) -> Column:
    """The unsigned 32-bit integer behind :func:`unit_hash`."""
    return F.conv(F.substring(F.md5(hash_text(seed, key)), 1, 8), 16, 10).cast("long")


def unit_hash(seed, key) -> Column:
    """A number in [0, 1) derived from ``'<seed>:<key>'``."""
    return unit_hash_int(seed, key) / F.lit(TWO_32)


def unit_hash_bucket(seed, key, buckets: int) -> Column:
    """Bucket 0..buckets-1 of :func:`unit_hash`; monotone in the hash value."""
    return F.floor(unit_hash_int(seed, key) * F.lit(buckets) / F.lit(TWO_32)).cast("int")
