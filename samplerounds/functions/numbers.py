"""Arithmetic column expressions for counts and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_FRACTION_BITS = 52


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))


def get_shard_id(key: Column | str, n_shards: int) -> Column:
    """Return the key modulo the number of shards. The result is never negative."""
    return pmod(key, lit(n_shards)).cast("int")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom value in the open interval (0, 1)."""
    fraction = shiftrightunsigned(xxhash64(*keys), 64 - _FRACTION_BITS)
    return (fraction + 0.5) / float(1 << _FRACTION_BITS)
