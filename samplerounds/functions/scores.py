"""Per-sample predictions and scores from logits, and aggregate evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
    try_divide,
)

from samplerounds.functions.numbers import null_to_zero


def _shifted_exp_sum(logits: Column) -> Column:
    """Compute sum(exp(z - max(z))). Subtracting the maximum prevents overflow."""
    max_logit = array_max(logits)
    return aggregate(logits, lit(0.0), lambda acc, z: acc + exp(z - max_logit))


def predicted_class(logits: Column) -> Column:
    """Return the argmax of the logits, breaking ties by lowest index."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def confidence(logits: Column) -> Column:
    """Return the softmax probability of the predicted class."""
    return 1.0 / _shifted_exp_sum(logits)


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute the per-sample cross-entropy loss: ln(sum(exp(z))) - z[label]."""
    return log(_shifted_exp_sum(logits)) + (array_max(logits) - get(logits, label))


def accuracy(
    n_correct: Column | str = "correct", n_samples: Column | str = "n_samples"
) -> Column:
    """Return the fraction of correct predictions, or 0 if there are no samples."""
    return null_to_zero(try_divide(n_correct, n_samples))
