"""Soft domain classification of documents using naive Bayes on hashed words, in pure Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    pmod,
    posexplode,
    replace,
    split,
    transform,
    when,
)

from samplerounds.functions.numbers import null_to_zero, integer_divide
from samplerounds.llm.columns import let
from samplerounds.runtime import BROADCAST_BUDGET, materialise

N_BUCKETS = 1 << 16
# Words in a document are correlated, so treating them as independent would push every posterior to
# 0 or 1. The mean log-likelihood is therefore scaled by a word count capped at this value.
EVIDENCE_WORDS = 8

_SMOOTHING = 0.1


class DomainClassifier(NamedTuple):
    """Fitted model: the domains seen in training and per-domain ``evidence`` for each ``bucket``.

    ``evidence`` is the hash bucket's log-likelihood, up to a constant. Domain priors are uniform.
    """

    domains: list[str]
    evidence: DataFrame


def fit_domain_classifier(
    labelled_docs: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Fit the classifier on word counts from ``text``, using rows with ``domain`` in ``domains``."""
    words = labelled_docs.filter(col("domain").isin(*domains)).select(
        "domain", _words()
    )
    counts = materialise(
        words.groupBy(_word_hash_bucket(), "domain").count().dropna(), "domain-words"
    )
    totals = dict(counts.groupBy("domain").sum("count").collect())
    seen_domains = [domain for domain in domains if domain in totals]

    def get_frequency(domain: str) -> Column:
        return (
            null_to_zero(F.sum(when(col("domain") == domain, col("count"))))
            / totals[domain]
        )

    # Smooth towards the cross-domain mean to avoid favouring domains with few examples.
    mean_frequency = sum(map(get_frequency, seen_domains), lit(0.0)) / max(
        1, len(seen_domains)
    )
    log_likelihoods = (
        log(get_frequency(domain) + _SMOOTHING * mean_frequency)
        for domain in seen_domains
    )
    log_likelihoods = array(*log_likelihoods).cast("array<double>").alias("evidence")
    return DomainClassifier(seen_domains, counts.groupBy("bucket").agg(log_likelihoods))


def compute_domain_posteriors(
    docs: DataFrame, key: Column, classifier: DomainClassifier
) -> DataFrame:
    """Return ``n_rows``, per-row ``n_tokens`` and ``posteriors`` (in domain order) for each ``key``.

    Text is tokenised on whitespace. Documents with no known words get a uniform posterior.
    Words are aggregated map-side, so only one row per document is shuffled.
    """
    n_domains = len(classifier.domains)
    can_broadcast = 8 * N_BUCKETS * (n_domains + 4) <= BROADCAST_BUDGET
    log_likelihoods = (
        broadcast(classifier.evidence) if can_broadcast else classifier.evidence
    )
    means = (null_to_zero(avg(col("evidence")[i])) for i in range(n_domains))
    doc_stats = (
        docs.select(key.alias("key"), "text")
        .select("key", _words())
        .select("key", "place", _word_hash_bucket())
        .join(log_likelihoods, "bucket", "left")
        .groupBy("key")
        .agg(
            count_if(col("place") == 0).alias("n_rows"),
            count("bucket").alias("n_words"),
            array(*means).cast("array<double>").alias("means"),
        )
    )
    n_tokens = integer_divide(col("n_words"), col("n_rows"))
    effective_length = least(n_tokens, lit(EVIDENCE_WORDS))
    odds = transform(
        "means", lambda mean: exp(effective_length * (mean - array_max("means")))
    )
    return doc_stats.select(
        "key",
        "n_rows",
        n_tokens.alias("n_tokens"),
        let(odds, _normalise_odds).alias("posteriors"),
    )


def _words() -> Column:
    """Explode text into words and their positions (``place``). Even empty text emits position 0."""
    text = coalesce("text", lit(""))
    for whitespace in "\n\t\r\v\f":
        text = replace(text, lit(whitespace), lit(" "))
    # Splitting on a single literal character bypasses the regex engine and is several times faster.
    return posexplode(split(text, " ")).alias("place", "word")


def _word_hash_bucket() -> Column:
    return when(col("word") != "", pmod(F.hash("word"), lit(N_BUCKETS))).alias("bucket")


def _normalise_odds(odds: Column) -> Column:
    total = aggregate(odds, lit(0.0), lambda acc, x: acc + x)
    return let(total, lambda denominator: transform(odds, lambda x: x / denominator))
