"""Column functions: calendar checks on yyyyMMdd integers, hashing, tail probabilities."""

from churnlens.functions.dates import days_to_anchor, is_valid_yyyymmdd, yyyymmdd_to_date
from churnlens.functions.hashing import unit_hash, unit_hash_bucket

__all__ = ["days_to_anchor", "is_valid_yyyymmdd", "yyyymmdd_to_date", "unit_hash",
           "unit_hash_bucket"]
