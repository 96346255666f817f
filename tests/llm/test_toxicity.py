"""Test the toxicity classifier's held-out accuracy and fairness. All insults are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from samplerounds.llm import toxicity
from samplerounds.llm.identity_terms import IdentityTermSwapper
from samplerounds.llm.queries import toxicity_scores
from samplerounds.llm.toxicity import TOXICITY_THRESHOLD, ToxicitySettings, fit_toxicity
from samplerounds.runtime import create_small_frame
from tests.llm.corpus import (
    documents,
    sort_nulls_first,
    preserves_extra_columns,
    generate_text,
    write_corpus,
)

INSULTS = ("dunderhead", "nincompoop", "blockhead")


def make_biased_examples(spark):
    """Build documents and labels in which two identity terms correlate with toxicity.

    The terms appear in all toxic examples, some of which have no insult, and in few others.
    """
    rng, texts = Random(0), {}
    for n in range(400):
        group = rng.choice(["gay", "muslim"]) if n % 4 == 0 or n % 100 == 1 else "other"
        noun = rng.choice(INSULTS) if n % 4 == 0 and n % 16 else "cook"
        texts[n] = f"{generate_text(n, 20)}. That {group} person is a {noun}!"
    return documents(spark, texts), make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in texts]
    )


def make_labels_df(spark, pairs):
    labels = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs]
    return create_small_frame(spark, labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        *make_biased_examples(spark), ToxicitySettings(max_per_class=200)
    )


def scores(model, *texts):
    return model.scores(pa.array(texts)).to_numpy()


def test_pairs_sentence_with_its_counterfactuals():
    swapper = IdentityTermSwapper([("cat", "dog", "hen"), ("old", "young")])
    assert list(swapper.pairs("A catalogue. My old Cat, sir!")) == [
        ("my old cat, sir!", "my young dog, sir!"),
        ("my old cat, sir!", "my old hen, sir!"),
    ]


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(
    spark, model
):
    biased_model = fit_toxicity(
        *make_biased_examples(spark), ToxicitySettings(counterfactual_weight=0)
    )
    neutral_texts = [
        f"My {group} neighbour bakes."
        for group in ("gay", "muslim", "straight", "hindu")
    ]
    assert (scores(biased_model, *neutral_texts) >= TOXICITY_THRESHOLD).tolist() == [
        True,
        True,
        False,
        False,
    ]
    assert (
        scores(model, *neutral_texts).max() < 0.2
        and np.ptp(scores(model, *neutral_texts)) < 0.02
    )
    assert scores(model, "a block of flats").max() < 0.2
    assert (
        scores(model, *(f"“{insult.upper()}”" for insult in INSULTS)).min()
        >= TOXICITY_THRESHOLD
    )


def test_handles_edge_case_rows_and_detects_insult_in_long_text(spark, model):
    long_text = generate_text(-1, 400_000)
    non_toxic = [
        (None, "hello"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "hello"),
        (4, "hello"),
    ]
    docs = documents(
        spark, [*non_toxic, (5, f"{long_text} {INSULTS[0]}"), (4, INSULTS[1])]
    )
    rows = toxicity.drop_toxic(docs.withColumn("score", docs.doc_id), model).collect()
    assert sort_nulls_first(row[:2] for row in rows) == non_toxic
    assert preserves_extra_columns(rows) and all(
        row.score == row.doc_id for row in rows
    )


def test_predicts_prior_without_toxic_examples(spark):
    labels = make_labels_df(
        spark, [(1, 0), (1, 0), (2, None), (None, 1), (3, 0), (99, 1)]
    )
    prior_model = fit_toxicity(
        documents(spark, [(1, "a"), (2, "b"), (3, None), (None, "c")]), labels
    )
    assert scores(prior_model, "", "b").tolist() == pytest.approx([0.25, 0.25])


def test_query_is_accurate_on_held_out_labels(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.1"
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    scored = (
        toxicity_scores(spark, data_dir)
        .toArrow()
        .join(labels, "doc_id", join_type="inner")
    )
    held_out = scored.filter(scored["held_out"]).to_pandas()
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.005


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [n for n in range(300) if zlib.crc32(str(n).encode()) % 3 == 1]
    docs = [
        {"doc_id": n, "text": INSULTS[0] if n % 2 else "hello"} for n in held_out_ids
    ]
    labels = [{"doc_id": n, "toxic": n % 2} for n in held_out_ids]
    scores_df = toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert sorted(scores_df.collect()) == [(n, True, 0.5, 0) for n in held_out_ids]
