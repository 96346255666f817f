"""Resample a corpus to match target token proportions per domain, entirely in Spark SQL.

Domain membership is soft: a document sampled at rate r contributes r * tokens * posterior to each
domain. Sampling rates are fitted by projected gradient descent on the squared distance between
these expected totals and the targets.

A document's gradient is the dot product of its posteriors with one small vector shared by all
documents. Rates are therefore never stored: a column expression recomputes them from the list of
these vectors, and each step is a single aggregation over a narrow table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
    zip_with,
)

from samplerounds.functions.arrays import array_literal
from samplerounds.functions.numbers import uniform
from samplerounds.llm.columns import document_key
from samplerounds.llm.domain_classifier import (
    compute_domain_posteriors,
    fit_domain_classifier,
)
from samplerounds.runtime import materialise

# Limits the step size along differences between domains that the classifier cannot distinguish.
_DAMPING = 0.01
# Line search step sizes, all evaluated in each pass. Clipped rates cannot change, so the others
# need larger steps to compensate.
_STEP_LENGTHS = (1, 2, 4, 16, 64)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixSettings:
    """Target domain mix and optimiser settings.

    ``targets`` holds relative weights by domain. The mix has ``size`` times the corpus's token
    count, and ``max_rate`` caps the expected number of copies of a document. Fitting stops when no
    domain total changes by more than ``tolerance`` times the mix's token count in one step, or
    with a warning after ``max_steps``.
    """

    targets: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 8.0
    tolerance: float = 1e-5
    max_steps: int = 200
    seed: int = 0

    def __post_init__(self):
        weights = self.targets.values()
        if not all(0 <= weight < math.inf for weight in weights) or not sum(weights):
            raise ValueError("target weights must not be negative, nor all zero")


class Mix(NamedTuple):
    """A fitted mix. Compare target and expected tokens per domain to check feasibility.

    ``rates`` has one row per document ``key``: ``n_rows``, ``n_tokens``, ``posteriors``, ``rate``
    and ``n_copies``, which is the rate after stochastic rounding seeded by the key.
    """

    domains: list[str]
    target_tokens: list[float]
    expected_tokens: list[float]
    key: Column
    rates: DataFrame


def fit_mix(docs: DataFrame, labelled: DataFrame, settings: MixSettings) -> Mix:
    """Fit a sampling rate per document, using a classifier trained on ``text`` and ``domain``.

    Labelled rows whose domain is not in the targets are ignored; give a domain weight 0 to exclude
    it from the mix. The weight of a domain without examples is redistributed among the others.
    Documents without words contribute no tokens and keep rate 1, as do all documents if no
    positively weighted domain has examples. Duplicate rows are each counted, and get the same rate
    and number of copies.
    """
    classifier = fit_domain_classifier(labelled, list(settings.targets))
    key = document_key(docs)
    doc_posteriors = materialise(
        compute_domain_posteriors(docs, key, classifier), "domain-members"
    )
    overlaps = _compute_domain_overlaps(doc_posteriors, len(classifier.domains))

    weights = np.array([settings.targets[domain] for domain in classifier.domains])
    steps, targets = [], overlaps.sum(axis=1)
    totals = targets
    if weights.sum() and overlaps.sum():
        targets = weights / weights.sum() * settings.size * overlaps.sum()
        steps, totals = _run_projected_descent(
            doc_posteriors, overlaps, targets, settings
        )

    rate = when(
        F.col("n_tokens") > 0, _sampling_rate(steps, settings.max_rate)
    ).otherwise(1.0)
    rates = doc_posteriors.withColumn("rate", rate).withColumn(
        "n_copies",
        floor(F.col("rate") + uniform("key", lit(settings.seed))).cast("int"),
    )
    return Mix(classifier.domains, targets.tolist(), totals.tolist(), key, rates)


def with_sampling_rates(docs: DataFrame, mix: Mix) -> DataFrame:
    """Add or replace ``n_tokens``, ``posteriors`` (keyed by domain), ``rate`` and ``n_copies``."""
    domains = lit(mix.domains).cast("array<string>")
    fitted_cols = {
        "n_tokens": F.col("n_tokens"),
        "posteriors": map_from_arrays(domains, "posteriors"),
        "rate": F.col("rate"),
        "n_copies": F.col("n_copies"),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop(*fitted_cols).columns
    ]
    return _join_rates(docs, mix).select(
        *passthrough_cols, *(col.alias(name) for name, col in fitted_cols.items())
    )


def resample(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return ``n_copies`` unchanged copies of each row that the mix was fitted on."""
    copies = explode(array_repeat(lit(0), F.col("n_copies")))
    return _join_rates(docs, mix).select("row", copies).select("row.*")


def _join_rates(docs: DataFrame, mix: Mix) -> DataFrame:
    keyed_docs = docs.select(mix.key.alias("key"), struct("*").alias("row"))
    return keyed_docs.join(mix.rates.hint("shuffle_hash"), "key")


def _run_projected_descent(
    doc_posteriors: DataFrame,
    overlaps: np.ndarray,
    targets: np.ndarray,
    settings: MixSettings,
) -> tuple[list[list[float]], np.ndarray]:
    """Optimise the rates starting from 1, and return the step vectors and final expected totals.

    Residuals are preconditioned with the inverse overlap matrix. This makes a unit step safe, and
    nearly exact while no rate is clipped, however soft the memberships are. A larger step is taken
    if it gives a smaller residual without overshooting, which would move rates off their bounds.
    """
    totals = overlaps.sum(axis=1)
    preconditioner = overlaps + _DAMPING * np.diag(totals + 1)
    steps = []
    for _ in range(settings.max_steps):
        direction = np.linalg.solve(preconditioner, targets - totals)
        trial_totals = _compute_line_search_totals(
            doc_posteriors, steps, direction.tolist(), settings.max_rate
        )
        residuals = targets - trial_totals
        allowed = [
            i
            for i, residual in enumerate(residuals)
            if i == 0 or residual @ direction >= 0
        ]
        best = min(
            allowed,
            key=lambda i: residuals[i] @ np.linalg.solve(preconditioner, residuals[i]),
        )
        steps.append((_STEP_LENGTHS[best] * direction).tolist())
        prev_totals, totals = totals, trial_totals[best]
        if np.abs(totals - prev_totals).max() <= settings.tolerance * targets.sum():
            break
    else:
        _log.warning("the mix still moved after %d steps", settings.max_steps)
    return steps, totals


def _sampling_rate(steps: list[list[float]], max_rate: float) -> Column:
    """Compute a document's sampling rate by replaying the steps, clipping after each one."""
    steps_col = array_literal(steps, "array<array<double>>")
    return aggregate(
        steps_col,
        lit(1.0),
        lambda rate, step: _clip_rate(rate + _rate_delta(step), max_rate),
    )


def _rate_delta(step: Column) -> Column:
    products = zip_with("posteriors", step, lambda posterior, delta: posterior * delta)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return least(greatest(rate, lit(0.0)), lit(float(max_rate)))


def _compute_line_search_totals(
    doc_posteriors: DataFrame,
    steps: list[list[float]],
    direction: list[float],
    max_rate: float,
) -> np.ndarray:
    """Compute expected tokens per domain after one more step, with one row per step size."""
    rate_updates = doc_posteriors.select(
        _total_tokens().alias("tokens"),
        "posteriors",
        _sampling_rate(steps, max_rate).alias("rate"),
        _rate_delta(array_literal(direction, "array<double>")).alias("move"),
    )
    rates = (
        _clip_rate(F.col("rate") + step_size * F.col("move"), max_rate)
        for step_size in _STEP_LENGTHS
    )
    domain_tokens = [
        F.col("tokens") * F.col("posteriors")[i] for i in range(len(direction))
    ]
    sums = rate_updates.agg(
        *(F.sum(rate * tokens) for rate in rates for tokens in domain_tokens)
    ).first()
    return np.array(sums).reshape(len(_STEP_LENGTHS), len(direction))


def _compute_domain_overlaps(doc_posteriors: DataFrame, n_domains: int) -> np.ndarray:
    """Compute the token count weighted by both posteriors for each pair of domains."""
    exploded = doc_posteriors.select(
        _total_tokens().alias("tokens"), "posteriors", posexplode("posteriors")
    )
    weight = F.col("tokens") * F.col("col")
    sums = array(*(F.sum(weight * F.col("posteriors")[i]) for i in range(n_domains)))
    overlaps = np.zeros((n_domains, n_domains))
    for i, row in exploded.groupBy("pos").agg(sums).collect():
        overlaps[i] = row
    return overlaps


def _total_tokens() -> Column:
    return F.col("n_rows") * F.col("n_tokens")
