"""Small inputs and helpers for unit tests of operators and jobs."""

from datetime import timedelta

import numpy as np

from samplerounds.networks.architectures import build_digit_network
from samplerounds.networks.model import Model
from tests.support.odd_tables import START_TIME, make_valid_samples

SAMPLES = "sample_id long, label int, pixels array<smallint>"


def make_small_model(seed=0):
    return Model.random(build_digit_network(2, 3, 8), seed)


def get_tensors(model):
    return model.network.tensors(model.params)


def assert_model_close(model, expected):
    for name, tensor in get_tensors(model).items():
        np.testing.assert_allclose(
            tensor, expected[name], rtol=0, atol=1e-10, err_msg=name
        )


def make_samples_with_ids(n, seed=0):
    rows = make_valid_samples(np.random.default_rng(seed), n)
    return [dict(row, sample_id=idx) for idx, row in enumerate(rows)]


def make_arrivals(n):
    """Generate valid messages at ten-second intervals, with IDs from 0 to n - 1."""
    return [
        dict(
            row,
            arrival_id=idx,
            sender_id=idx % 3,
            connection_id=idx // 4,
            received_at=START_TIME + timedelta(seconds=10 * idx),
            label=str(row["label"]),
        )
        for idx, row in enumerate(make_samples_with_ids(n))
    ]


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out
