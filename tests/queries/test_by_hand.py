"""Test queries on small synthetic datasets against manually computed results."""

import math
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from samplerounds.queries import batches, returned_models, samples
from samplerounds.runtime import arrow_schema
from samplerounds.sources.tables import SCHEMAS
from tests.support.odd_tables import START_TIME


def write(folder, **tables):
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def image(label, *pixel_values):
    return {
        "height": 28,
        "width": 28,
        "pixels": list(pixel_values) * (784 // len(pixel_values)),
        "label": label,
    }


@pytest.fixture
def one_run(tmp_path):
    """Write a run with two shards, four rounds and a two-parameter model initialised to (0, 0)."""
    tensor = {"tensor": "w", "shape": [2]}
    shard_results = [
        (1, 0, 10, [3.0, 4.0]),
        (1, 0, 10, [3.0, 4.0]),
        (1, 1, 30, [9.0, 12.0]),
        (2, 0, 7, [0.0, 1.0]),
        (2, 1, 0, [5.0, 5.0]),
        (3, 0, 8, [1.0, math.inf]),
        (3, 2, 9, [1.0, 1.0]),
    ]
    return write(
        tmp_path,
        model_tensors=[dict(tensor, model_name="m", vals=[0.0, 0.0])],
        training_runs=[{"run_id": 1, "start_model": "m", "n_shards": 2, "n_rounds": 4}],
        shard_models=[
            dict(
                run_id=1,
                round_no=r,
                shard=shard,
                n_samples=n,
                tensors=[dict(tensor, vals=vals)],
            )
            for r, shard, n, vals in shard_results
        ],
    )


def test_round_outcomes(spark, one_run):
    assert sorted(returned_models.round_outcomes(spark, one_run).collect()) == [
        (1, 1, 2, 0, 0, 0, 40, "updated"),
        (1, 2, 1, 1, 0, 0, 7, "updated"),
        (1, 3, 0, 0, 1, 1, 0, "failed"),
        (1, 4, 0, 0, 0, 2, 0, "no_data"),
    ]


def test_shard_model_drift(spark, one_run):
    assert sorted(returned_models.shard_model_drift(spark, one_run).collect()) == [
        (1, 1, 0, 5.0, 5.0),
        (1, 1, 1, 5.0, 15.0),
        (1, 2, 0, 0.0, 1.0),
    ]


def test_unmatched_and_invalid_models_are_quarantined(spark, one_run, monkeypatch):
    monkeypatch.setattr(
        returned_models, "new_work_dir", lambda *_: f"{one_run}/findings"
    )
    returned_models.check_shard_models(spark, one_run)
    quarantined_df = spark.read.parquet(f"{one_run}/findings/quarantined=1")
    findings_df = quarantined_df.select(
        "shard", "status", "problem", "raw.tensors.vals"
    )
    assert sorted(findings_df.collect()) == [
        (0, "broken", "value", [[1.0, math.inf]]),
        (2, "stray", None, [[1.0, 1.0]]),
    ]


def test_connection_chunk_spans(spark, tmp_path):
    connections = [7] * 600 + [8] * 600 + [7] * 5
    arrivals = [
        {
            "arrival_id": -n,
            "connection_id": connection,
            "received_at": START_TIME + timedelta(seconds=n),
        }
        for n, connection in enumerate(connections)
    ]
    spans_df = batches.connection_chunk_spans(
        spark, write(tmp_path, sample_arrivals=arrivals)
    )
    assert sorted(spans_df.collect()) == [
        (7, 0, 600, 0, 599),
        (7, 1, 5, 200, 204),
        (8, 0, 400, 600, 999),
        (8, 1, 200, 0, 199),
    ]


def test_shard_stats(spark, tmp_path):
    messages = [(0, "3"), (12, "3"), (-1, "5"), (2, "eleven")]
    arrivals = [
        dict(image(label, 0), arrival_id=n, sender_id=14) for n, label in messages
    ]
    stats = batches.shard_stats(
        spark, write(tmp_path, sample_arrivals=arrivals)
    ).collect()
    assert len(stats) == 24
    assert sorted(row for row in stats if row.n_samples) == [
        ("arrival", 0, 2, [0, 0, 0, 2, 0, 0, 0, 0, 0, 0], 8.0),
        ("arrival", 11, 1, [0, 0, 0, 0, 0, 1, 0, 0, 0, 0], 4.0),
        ("sender", 2, 3, [0, 0, 0, 2, 0, 1, 0, 0, 0, 0], 12.0),
    ]


def test_pixel_statistics(spark, tmp_path):
    rows = [image(1, 0, 255), image(2, 51), image(2, 256), image(10, 255)]
    actual = samples.pixel_statistics(
        spark, write(tmp_path, train_samples=rows)
    ).collect()
    assert [tuple(row) for row in sorted(actual)] == [
        pytest.approx(row, abs=1e-4)
        for row in (
            (-1, 2, 0.35, 0.3841, 0.7118, 1.2465, -0.4242, 2.8215),
            (1, 1, 0.5, 0.5, 1.1986, 1.6228, -0.4242, 2.8215),
            (2, 1, 0.2, 0.0, 0.2249, 0.0, 0.2249, 0.2249),
        )
    ]
