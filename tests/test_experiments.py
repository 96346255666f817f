"""Tests that trials share computation without changing their results, using synthetic samples."""

from samplerounds.operators.training import train_round
from samplerounds.plans import experiments
from samplerounds.runtime import create_small_frame
from samplerounds.settings import TrainingSettings
from tests.support.frames import (
    SAMPLES,
    assert_model_close,
    make_samples_with_ids,
    make_small_model,
    get_tensors,
)


def test_trials_differing_only_in_learning_rate_share_first_pass(spark, monkeypatch):
    def spy_train_round(shards, model, settings):
        if model is initial_model:
            first_passes.append(
                (settings.shards, settings.local_epochs, settings.learning_rate)
            )
        return train_round(shards, model, settings)

    samples_df = create_small_frame(spark, make_samples_with_ids(30), SAMPLES)
    initial_model = make_small_model()
    first_passes = []
    trials = [
        TrainingSettings(rounds=2, learning_rate=0.0001, shards=4),
        TrainingSettings(rounds=1, learning_rate=0.002, shards=4),
        TrainingSettings(rounds=1, learning_rate=0.0005, shards=2),
        TrainingSettings(rounds=1, learning_rate=0.01, shards=4, local_epochs=2),
    ]
    (standalone_models,) = experiments.run_trials(
        samples_df, "sample_id", initial_model, trials[:1]
    )
    monkeypatch.setattr(experiments, "train_round", spy_train_round)
    models_per_trial = experiments.run_trials(
        samples_df, "sample_id", initial_model, trials
    )
    assert sorted(first_passes) == [(2, 1, 0.0005), (4, 1, 0.002), (4, 2, 0.01)]
    assert [len(models) for models in models_per_trial] == [2, 1, 1, 1]
    for model, expected in zip(models_per_trial[0], standalone_models, strict=True):
        assert_model_close(model, get_tensors(expected))
