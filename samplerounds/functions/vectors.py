"""Element-wise operations and aggregations over numeric arrays.

Aggregations use MLlib's ``Summarizer``, which combines map-side. Each task shuffles one vector per
group regardless of row count, and arrays are never exploded into one row per element.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, zip_with


def vector_sum(values: Column) -> Column:
    """Aggregate equal-length arrays into their element-wise sum, in double precision."""
    return vector_to_array(Summarizer.sum(array_to_vector(values)))


def vector_mean(values: Column, weight: Column | None = None) -> Column:
    """Aggregate equal-length arrays into their element-wise mean, optionally weighted."""
    return vector_to_array(Summarizer.mean(array_to_vector(values), weight))


def added(left: Column | str, right: Column | str) -> Column:
    """Add two arrays element-wise."""
    return zip_with(left, right, lambda a, b: a + b)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance between two arrays, in double precision."""
    differences = zip_with(left, right, lambda a, b: a.cast("double") - b)
    return aggregate(differences, lit(0.0), lambda acc, d: acc + d * d)
