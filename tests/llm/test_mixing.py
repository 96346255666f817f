"""Test domain posteriors, fitted sampling rates and corpus resampling."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from samplerounds.llm import mixing
from samplerounds.llm.domain_classifier import (
    compute_domain_posteriors,
    fit_domain_classifier,
)
from samplerounds.llm.mixing import MixSettings, with_sampling_rates, fit_mix
from samplerounds.llm.queries import LANGUAGE_MIX, mixing_rates
from samplerounds.runtime import create_small_frame
from tests.llm.corpus import documents, preserves_extra_columns, is_jvm_only_plan
from tests.support.frames import get_physical_plan

DOMAINS = ("law", "code", "chat")


def generate_domain_text(seed, n_words, *domains):
    rng = Random(seed)
    word_domains = domains * (n_words // len(domains))
    return " ".join(f"{domain}{rng.randrange(30)}" for domain in word_domains)


DOMAIN_MIXTURES = [("law",), ("law",), ("code",), ("chat",), ("law", "code")]
TEXTS = {
    n: generate_domain_text(n, 10 + n % 50, *DOMAIN_MIXTURES[n % 5]) for n in range(500)
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        {"text": generate_domain_text(-1, 20_000, domain), "domain": domain}
        for domain in DOMAINS
    ]
    edge_cases = [
        {"text": None, "domain": "law"},
        {"text": "law1"},
        {"text": "law1", "domain": "other"},
    ]
    return create_small_frame(spark, rows + edge_cases, "text string, domain string")


def sum_weighted_tokens_by_domain(rows, weight_col):
    domains = rows[0].posteriors
    return {
        d: sum(r[weight_col] * r.n_tokens * r.posteriors[d] for r in rows)
        for d in domains
    }


def test_mixed_text_splits_posterior_between_domains(spark, labelled, capsys):
    docs = documents(
        spark,
        {
            1: generate_domain_text(1, 50, "code"),
            2: generate_domain_text(2, 200, "law", "chat"),
            3: "?",
        },
    )
    posteriors_df = compute_domain_posteriors(
        docs, docs.doc_id, fit_domain_classifier(labelled, DOMAINS)
    )
    assert is_jvm_only_plan(get_physical_plan(posteriors_df, capsys))
    posteriors = [row.posteriors for row in sorted(posteriors_df.collect())]
    np.testing.assert_allclose(
        posteriors, [[0, 1, 0], [0.5, 0, 0.5], [1 / 3] * 3], atol=0.03
    )


@pytest.mark.parametrize(
    "weights", [(1, 1, 2), (1, 30, 9)], ids=["inside", "at the bound of 0"]
)
def test_expected_token_totals_match_targets(spark, labelled, weights):
    docs = documents(spark, TEXTS)
    settings = MixSettings(dict(zip(DOMAINS, weights)), size=0.5)
    rows = with_sampling_rates(docs, fit_mix(docs, labelled, settings)).collect()
    token_budget = 0.5 * sum(len(text.split()) for text in TEXTS.values())
    targets = {
        domain: token_budget * weight / sum(weights)
        for domain, weight in zip(DOMAINS, weights)
    }
    assert sum_weighted_tokens_by_domain(rows, "rate") == pytest.approx(
        targets, abs=token_budget / 2000
    )
    assert sum_weighted_tokens_by_domain(rows, "n_copies") == pytest.approx(
        targets, abs=token_budget / 10
    )
    assert all(row.rate >= 0 and abs(row.n_copies - row.rate) < 1 for row in rows)
    assert any(row.rate == 0 for row in rows) == (weights[1] == 30)


def test_converges_quickly_when_most_rates_are_zero(spark, labelled):
    """Four in five texts are mixed-domain and must be dropped, so the rest are upsampled."""
    mixtures = [("law", "code")] * 4 + [("code",)]
    docs = documents(
        spark, {n: generate_domain_text(n, 60, *mixtures[n % 5]) for n in range(500)}
    )
    mix = fit_mix(docs, labelled, MixSettings({"law": 0, "code": 1}, max_steps=8))
    assert mix.expected_tokens == pytest.approx(mix.target_tokens, abs=3)


def test_token_totals_report_shortfall_for_infeasible_target(spark, labelled):
    settings = MixSettings({"law": 0, "code": 0, "chat": 1, "unseen": 5}, max_rate=2)
    mix = fit_mix(documents(spark, TEXTS), labelled, settings)
    chat_tokens = sum(
        len(text.split()) for text in TEXTS.values() if text.startswith("chat")
    )
    assert mix.domains == list(DOMAINS) and mix.target_tokens[2] > 4 * chat_tokens
    assert mix.expected_tokens == pytest.approx([0, 0, 2 * chat_tokens], abs=1)


def test_resample_repeats_edge_case_rows_n_copies_times(spark, labelled):
    chat_text = generate_domain_text(0, 30_000, "chat")
    law_text = generate_domain_text(1, 270_000, "law")
    docs = documents(
        spark,
        [
            (1, None),
            (2, " \n"),
            (None, chat_text),
            (3, chat_text),
            (3, chat_text),
            (3, law_text),
        ],
    )
    mix = fit_mix(docs, labelled, MixSettings({"law": 1, "chat": 3}))
    rates = with_sampling_rates(docs.withColumn("rate", docs.doc_id), mix).collect()
    assert sorted(round(row.rate, 2) for row in rates) == [0.33, 1, 1, 3, 3, 3]

    resampled = mixing.resample(docs, mix).collect()
    assert Counter(row[:2] for row in resampled) == Counter(
        row[:2] for row in rates for _ in range(row.n_copies)
    )
    assert (
        preserves_extra_columns(rates + resampled)
        and list(resampled[0].asDict()) == docs.columns
    )


def test_corpus_is_unchanged_without_labelled_examples(spark, labelled):
    docs = documents(spark, {1: "a b", 2: None})
    mix = fit_mix(docs, labelled.limit(0), MixSettings({"law": 1}))
    assert sorted(mixing.resample(docs, mix).collect()) == sorted(docs.collect())
    with pytest.raises(ValueError, match="weights"):
        MixSettings({"law": 0})


def test_query_detects_languages_and_matches_target_shares(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = (
        mixing_rates(spark, data_dir)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    labelled_ids = {
        row.doc_id for row in spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    }
    assert (
        np.mean(
            [row.posteriors[row.lang] for row in rows if row.doc_id not in labelled_ids]
        )
        > 0.95
    )
    total_tokens = sum(row.n_tokens for row in rows)
    shares = {
        language: tokens / total_tokens
        for language, tokens in sum_weighted_tokens_by_domain(rows, "rate").items()
    }
    assert shares == pytest.approx(LANGUAGE_MIX.targets, abs=1e-4)
