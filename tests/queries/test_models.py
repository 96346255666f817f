"""Test the queries that initialise or rebuild models."""

import math

import numpy as np
import pytest

from samplerounds.networks.architectures import build_digit_network
from samplerounds.operators import returned_models as operators
from samplerounds.queries import models, returned_models
from samplerounds.sources.model_store import generate_random_tensors
from tests.support import brute_force as brute
from tests.support.compare import assert_rows


def test_init_model(spark, tables):
    template = tables.models["full_start"]
    params_pdf = models.init_model(spark, tables.folder).toArrow().to_pandas()
    assert set(params_pdf.tensor) == set(template)
    for name, tensor_pdf in params_pdf.groupby("tensor"):
        assert sorted(tensor_pdf.idx) == list(range(template[name].size))
        bound = 1 / math.sqrt(template[name.replace("bias", "weight")][0].size)
        assert tensor_pdf.param.abs().max() <= bound
        if len(tensor_pdf) >= 1000:
            bin_fractions = np.histogram(tensor_pdf.param, 4, (-bound, bound))[0] / len(
                tensor_pdf
            )
            np.testing.assert_allclose(bin_fractions, 0.25, atol=0.06)


def test_random_tensors_are_deterministic_per_seed(spark):
    first, same_seed, other_seed = (
        generate_random_tensors(spark, build_digit_network(2, 2, 4), seed)
        .orderBy("tensor")
        .toArrow()["vals"]
        for seed in (1, 1, 2)
    )
    values = np.concatenate([*first.to_numpy(), *other_seed.to_numpy()])
    assert first == same_seed and len(set(values)) == 2 * 504


@pytest.mark.parametrize("rounds_per_block", [2, operators.ROUNDS_PER_BLOCK])
def test_replay_global_models(spark, tables, monkeypatch, rounds_per_block):
    monkeypatch.setattr(operators, "ROUNDS_PER_BLOCK", rounds_per_block)
    status_rows = tables.sql(returned_models.SHARD_MODEL_STATUS_SQL).to_pylist()
    statuses = {
        (row["run_id"], row["round_no"], row["shard"]): row["status"]
        for row in status_rows
    }
    shard_models = {
        (r["run_id"], r["round_no"], r["shard"]): r for r in tables.rows("shard_models")
    }

    def get_shard_model(key):
        return {
            tensor["tensor"]: np.array(tensor["vals"])
            for tensor in shard_models[key]["tensors"]
        }

    expected = []
    for run in tables.rows("training_runs"):
        model = {
            name: tensor.ravel()
            for name, tensor in tables.models[run["start_model"]].items()
        }
        rounds_applied = 0
        for round_no in range(1, run["n_rounds"] + 1):
            keys = [
                (run["run_id"], round_no, shard)
                for shard in range(run["n_shards"] or 12)
            ]
            if all(statuses.get(key) in ("sound", "empty") for key in keys):
                local_models = [
                    get_shard_model(key) if statuses[key] == "sound" else model
                    for key in keys
                ]
                model, rounds_applied = (
                    brute.average_models(local_models),
                    rounds_applied + 1,
                )
        expected += [
            (run["run_id"], name, rounds_applied, vals) for name, vals in model.items()
        ]
    schema = "run_id long, tensor string, rounds_applied int, vals array<double>"
    assert_rows(
        returned_models.replay_global_models(spark, tables.folder),
        expected,
        schema,
        1e-13,
    )
