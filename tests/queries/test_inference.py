"""Test inference queries on saved models against the brute-force reference network."""

import math
from collections import Counter
from functools import cache
from operator import itemgetter

import numpy as np
import pytest

from samplerounds.queries import evaluation, features, streams
from tests.support import brute_force as brute
from tests.support.compare import assert_rows


@cache
def scored_valid(tables, table, model="full_saved"):
    return brute.score_samples(tables.models[model], tables.valid(table))


@cache
def scored_images(tables, table):
    return brute.score_samples(tables.models["full_saved"], tables.good(table))


@pytest.mark.parametrize(
    ("query", "model", "output"),
    [
        (features.conv_feature_maps, "slim_saved", "conv1"),
        (features.pooled_feature_maps, "full_saved", "pool1"),
    ],
)
def test_feature_maps(spark, tables, query, model, output):
    results = brute.outputs(
        tables.models[model], tables.good("holdout_samples"), output
    )
    expected = [
        (sample["sample_id"], channel, feature_map.ravel())
        for sample, feature_maps in results
        for channel, feature_map in enumerate(feature_maps)
    ]
    schema = "sample_id long, channel int, vals array<double>"
    assert_rows(query(spark, tables.folder), expected, schema)


@pytest.mark.parametrize(
    ("query", "table", "output"),
    [
        (features.flat_features, "holdout_samples", "flat"),
        (features.hidden_features, "train_samples", "hidden"),
    ],
)
def test_feature_tables(spark, tables, query, table, output):
    results = brute.outputs(tables.models["full_saved"], tables.good(table), output)
    expected = [
        (sample["sample_id"], sample["label"], vector) for sample, vector in results
    ]
    schema = "sample_id long, label int, features array<double>"
    assert_rows(query(spark, tables.folder), expected, schema)


def test_predict_logits(spark, tables):
    result_df = features.predict_logits(spark, tables.folder)
    rows = scored_images(tables, "sample_arrivals")
    expected = [(row["arrival_id"], row["logits"].astype("f4")) for row in rows]
    assert_rows(
        result_df.drop("prediction"),
        expected,
        "arrival_id long, logits array<float>",
        1e-4,
    )
    assert all(row.prediction == np.argmax(row.logits) for row in result_df.collect())


def test_predict_labels(spark, tables):
    get_outcome = itemgetter("prediction", "confidence", "right")
    outcomes = {
        row["sample_id"]: get_outcome(row)
        for row in scored_images(tables, "train_samples")
    }
    ids = [row["sample_id"] for row in tables.rows("train_samples")]
    expected = [(sample_id, *outcomes.get(sample_id, ())) for sample_id in ids]
    schema = "sample_id long, prediction int, confidence double, is_correct boolean"
    assert_rows(features.predict_labels(spark, tables.folder), expected, schema)


def test_unit_activity(spark, tables):
    expected = []
    for layer in ("conv1", "conv2", "fc1"):
        results = brute.outputs(
            tables.models["full_saved"], tables.good("train_samples"), layer
        )
        activations = (
            np.maximum(output, 0).reshape(len(output), -1) for _, output in results
        )
        image_stats = np.array(
            [[(a > 0).mean(1), a.mean(1), a.max(1)] for a in activations]
        )
        for unit, (active_fractions, means, maxima) in enumerate(image_stats.T):
            expected.append(
                (layer, unit, active_fractions.mean(), means.mean(), maxima.max())
            )
    schema = "layer string, unit int, active_share double, mean_output double, max_output double"
    assert_rows(features.unit_activity(spark, tables.folder), expected, schema)


def test_holdout_accuracy(spark, tables):
    expected = [
        (name, *brute.summarise_scores(scored_valid(tables, "holdout_samples", name)))
        for name in tables.models
    ]
    schema = "model_name string, n_samples long, correct long, accuracy double, mean_loss double"
    assert_rows(evaluation.holdout_accuracy(spark, tables.folder), expected, schema)


def test_shard_losses(spark, tables):
    shards = brute.split_into_shards(
        scored_valid(tables, "train_samples"), "sample_id", 12
    )
    expected = [
        (shard, len(rows), brute.summarise_scores(rows)[3])
        for shard, rows in enumerate(shards)
    ]
    schema = "shard int, n_samples long, mean_loss double"
    assert_rows(evaluation.shard_losses(spark, tables.folder), expected, schema)


def test_confusion_matrix(spark, tables):
    counts = np.zeros((10, 10), int)
    for row in scored_valid(tables, "train_samples"):
        counts[row["label"], row["prediction"]] += 1
    expected = []
    for (label, prediction), n in np.ndenumerate(counts):
        totals = (counts[label].sum(), counts[:, prediction].sum())
        expected.append(
            (label, prediction, n, *(n / total if total else None for total in totals))
        )
    schema = "label int, prediction int, n_samples long, label_share double, prediction_share double"
    assert_rows(evaluation.confusion_matrix(spark, tables.folder), expected, schema)


def test_accuracy_by_sender(spark, tables):
    received_counts = Counter(
        row["sender_id"] for row in tables.rows("sample_arrivals")
    )
    valid_by_sender = brute.group_by(
        scored_valid(tables, "sample_arrivals"), itemgetter("sender_id")
    )
    expected = [
        (sender, n, *brute.summarise_scores(valid_by_sender[sender]))
        for sender, n in received_counts.items()
    ]
    schema = (
        "sender_id long, n_received long, n_samples long, correct long, accuracy double, "
        "mean_loss double"
    )
    assert_rows(evaluation.accuracy_by_sender(spark, tables.folder), expected, schema)


def test_compare_model_predictions(spark, tables):
    full, slim = (
        scored_valid(tables, "holdout_samples", f"{s}_saved") for s in ("full", "slim")
    )
    expected = []
    for label, pairs in brute.group_by(
        zip(full, slim), lambda pair: pair[0]["label"]
    ).items():
        counts = Counter((a["right"], b["right"]) for a, b in pairs)
        n_matching = sum(a["prediction"] == b["prediction"] for a, b in pairs)
        expected.append(
            (
                label,
                len(pairs),
                counts[1, 1],
                counts[1, 0],
                counts[0, 1],
                counts[0, 0],
                n_matching,
            )
        )
    schema = (
        "label int, n_samples long, both_right long, only_full_right long, only_slim_right long, "
        "both_wrong long, same_prediction long"
    )
    assert_rows(
        evaluation.compare_model_predictions(spark, tables.folder), expected, schema
    )


def test_worst_predictions(spark, tables):
    rows = scored_valid(tables, "holdout_samples")
    by_loss_desc = sorted(
        rows, key=lambda row: (-round(row["loss"], 6), row["sample_id"])
    )
    expected = [
        (label, rank, row["sample_id"], row["prediction"], row["loss"])
        for label, label_rows in brute.group_by(
            by_loss_desc, itemgetter("label")
        ).items()
        for rank, row in enumerate(label_rows[:10], start=1)
    ]
    schema = "label int, place int, sample_id long, prediction int, loss double"
    assert_rows(evaluation.worst_predictions(spark, tables.folder), expected, schema)


def test_sampled_accuracy(spark, tables):
    (estimate,) = evaluation.sampled_accuracy(spark, tables.folder).collect()
    n_valid, _, accuracy, _ = brute.summarise_scores(
        scored_valid(tables, "sample_arrivals")
    )
    if n_valid <= 5000:
        assert estimate == (n_valid, n_valid, pytest.approx(accuracy, abs=1e-3))
    else:
        assert estimate[:2] == (n_valid, pytest.approx(5000, abs=500))
        assert estimate.accuracy == pytest.approx(accuracy, abs=0.03)


def test_loss_quantiles(spark, tables):
    result = evaluation.loss_quantiles(spark, tables.folder).collect()
    by_label = brute.group_by(
        scored_valid(tables, "sample_arrivals"), itemgetter("label")
    )
    assert sorted(row[:2] for row in result) == sorted(
        (k, len(v)) for k, v in by_label.items()
    )
    for row in result:
        losses = sorted(sample["loss"] for sample in by_label[row.label])
        n = row.n_samples
        for q, actual in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low, high = np.clip(
                [math.floor((q - 0.005) * n), math.ceil((q + 0.005) * n) + 1], 1, n
            )
            assert losses[low - 1] - 1e-4 <= actual <= losses[high - 1] + 1e-4


def test_stream_predict_arrivals(spark, tables):
    select_columns = itemgetter("arrival_id", "sender_id", "prediction", "confidence")
    expected = map(select_columns, scored_images(tables, "sample_arrivals"))
    schema = "arrival_id long, sender_id long, prediction int, confidence double"
    assert_rows(streams.stream_predict_arrivals(spark, tables.folder), expected, schema)


def test_stream_hourly_accuracy(spark, tables):
    def get_event_hour(row):
        return (row["sent_at"] or row["received_at"]).replace(
            minute=0, second=0, microsecond=0
        )

    by_hour = brute.group_by(scored_valid(tables, "sample_arrivals"), get_event_hour)
    expected = [
        (hour, *brute.summarise_scores(rows)[:3]) for hour, rows in by_hour.items()
    ]
    schema = "hour_start timestamp, n_samples long, correct long, accuracy double"
    assert_rows(streams.stream_hourly_accuracy(spark, tables.folder), expected, schema)
