"""Column expressions for validating, counting and searching array elements."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, forall, from_json, get, lit, when


def all_match(values: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Check that all elements satisfy the predicate, treating a null result as false."""
    return forall(values, predicate).eqNullSafe(True)


def all_finite(values: Column | str) -> Column:
    """Check that no element is null, NaN or infinite."""
    # Spark orders NaN above infinity.
    return all_match(values, lambda value: F.abs(value) < lit(math.inf).cast("float"))


def n_values(shape: Column | str) -> Column:
    """Return the number of elements in a tensor of the given shape."""
    return aggregate(shape, lit(1), lambda acc, dim: acc * dim)


def array_literal(values: list, dtype: str) -> Column:
    """Build an array from a single literal; ``lit`` would create one column per element."""
    return from_json(lit(json.dumps(values)), dtype)


def count_at_most(sorted_values: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= ``value`` in an ascending array using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return count + when(
            get(sorted_values, count + stride - 1) <= value, stride
        ).otherwise(0)

    strides = [1 << bit for bit in reversed(range(max_length.bit_length()))]
    return aggregate(array_literal(strides, "array<int>"), lit(0), advance)
