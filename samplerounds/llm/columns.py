"""Column expressions and DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key(docs: DataFrame) -> Column:
    """Return a non-null numeric key that identifies each document.

    Use ``doc_id`` if it is unique and non-null, since IDs compress well in a shuffle. Otherwise
    hash the ID and text, so that only duplicate rows share a key.
    """
    invalid_ids = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    return (
        col("doc_id").cast("long")
        if invalid_ids.isEmpty()
        else xxhash64("doc_id", "text")
    )


def deterministic_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to ``limit`` rows for model fitting, independent of the input partitioning."""
    return df.orderBy(xxhash64(*keys), *keys).limit(limit)
