"""Commit tables, the model store and the shared folder."""

from types import SimpleNamespace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from samplerounds import runtime
from samplerounds.networks.architectures import build_linear_network, with_batch_norm
from samplerounds.networks.model import Model, ModelError, Network
from samplerounds.sources import files
from samplerounds.sources.commits import CommitTable, KeyedTable, CompactingLog
from samplerounds.sources.model_store import (
    ModelStore,
    load_models,
    model_from_rows,
    model_to_tensor_rows,
)
from samplerounds.sources.tables import write_table_if_absent
from tests.support.frames import make_small_model


def test_append_is_idempotent_per_commit(spark, tmp_path):
    table = CommitTable(spark, tmp_path, "id long")
    table.append(spark.range(2), commit=4)
    table.append(spark.range(9), commit=4)
    table.append(pa.table({"id": [7]}))
    assert sorted(table.read().collect()) == [(0, 4), (1, 4), (7, 5)]
    assert table.latest().collect() == [(7,)]


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = CommitTable(spark, tmp_path, "id long")
    failing_df = spark.range(0, 8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(failing_df, commit=0)
    assert table.commits() == []
    table.append(spark.range(3), commit=0)
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_compacting_log_reads_each_row_once_from_compacted_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(CompactingLog, "FAN_IN", 2)
    log = CompactingLog(spark, tmp_path, "id long")
    steps = [0, 1, 2, 4, 5, 6, 7, 8]
    for step in steps:
        log.add(spark.range(step, step + 1), step)
    for end in (0, 3, 6, 9):
        assert sorted(log.before(end).collect()) == [(n,) for n in steps if n < end]
    assert len({path.split("/")[-2] for path in log.before(9).inputFiles()}) == 2


def test_scratch_scope_removes_temp_tables_on_failure(spark):
    with pytest.raises(OSError), runtime.ScratchScope(spark):
        temp_df = runtime.checkpoint_frame(spark.range(3))
        materialised_df = runtime.materialise(temp_df, "result")
        raise OSError("the cluster is gone")
    assert not any(files.exists(unquote(path)) for path in temp_df.inputFiles())
    assert materialised_df.count() == 3


def test_upserts_keep_the_highest_version_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "SNAPSHOT_EVERY", 3)
    table = KeyedTable(
        spark, tmp_path, "key string, version long, part long", ["key"], "version"
    )
    for key, version, n_parts in [
        ("a", 1, 3),
        ("b", 5, 1),
        ("a", 2, 2),
        ("b", 4, 2),
        ("a", 0, 1),
    ]:
        rows = [
            {"key": key, "version": version, "part": part} for part in range(n_parts)
        ]
        table.upsert(pa.Table.from_pylist(rows))
    current_df = table.current()
    assert sorted(current_df.collect()) == [("a", 2, 0), ("a", 2, 1), ("b", 5, 0)]
    assert all(
        "commit=3" in path or "commit=4" in path for path in current_df.inputFiles()
    )


def test_save_is_lossless_and_fully_overwrites_only_the_named_model(spark, tmp_path):
    store = ModelStore(spark, tmp_path)
    linear_model = Model.random(build_linear_network("x", 3), 0)
    store.save("kept", make_small_model(1))
    store.save("../replaced", make_small_model(2))
    store.save("../replaced", linear_model)
    assert np.array_equal(store.load("kept").params, make_small_model(1).params)
    assert np.array_equal(
        store.load("../replaced", linear_model.network).params, linear_model.params
    )
    with pytest.raises(ModelError, match="no model"):
        store.load("unknown")
    store.save_all(store.tensors("../replaced"))
    with pytest.raises(PySparkException, match="missing tensors"):
        store.checked_tensors().collect()


def test_load_restores_saved_architecture(spark, tmp_path):
    model = make_small_model().extended_to(
        with_batch_norm(make_small_model().network), seed=0
    )
    ModelStore(spark, tmp_path).save("own", model)
    store = ModelStore(spark, tmp_path)
    assert (
        store.load("own").network == model.network
        and store.load("own").distance_to(model) == 0
    )

    store.save_all(
        store.tensors("own").filter("tensor != 'conv2_norm.running_var'"), model.network
    )
    with pytest.raises(ModelError, match="running_var"):
        store.load("own")
    with pytest.raises(ModelError, match="unknown layer"):
        Network.from_json(model.network.to_json().replace("BatchNorm", "Dropout"))


def test_models_exceeding_broadcast_budget_are_loaded_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        runtime, "BROADCAST_BUDGET", make_small_model().params.nbytes + 1
    )
    store = ModelStore(spark, tmp_path)
    for seed in range(3):
        store.save(str(seed), make_small_model(seed))
    loaded = dict(load_models(store.tensors()))
    assert [
        loaded[str(seed)].distance_to(make_small_model(seed)) for seed in range(3)
    ] == [0, 0, 0]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda rows: rows[1:],
        lambda rows: rows[:-1],
        lambda rows: [*rows, rows[-1]],
        lambda rows: [*rows, dict(rows[-1], tensor="fc3.bias")],
        lambda rows: [*rows[:-1], dict(rows[-1], shape=[5, 2])],
        lambda rows: [*rows[:-1], dict(rows[-1], shape=None)],
        lambda rows: [*rows[:-1], dict(rows[-1], vals=[0.0] * 9)],
        lambda rows: [*rows[:-1], dict(rows[-1], vals=[0.0] * 9 + [None])],
    ],
)
def test_corrupt_model_is_rejected(spoil):
    rows = model_to_tensor_rows(make_small_model())
    with pytest.raises(ModelError):
        model_from_rows(pa.Table.from_pylist(spoil(rows.to_pylist()), rows.schema))


def test_work_dir_is_under_shared_dir(spark):
    shared_dir = files.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    assert runtime.new_work_dir(spark, "job").startswith(f"{shared_dir}/")


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_table_writes_and_uploads_do_not_require_arrow_filesystem(
    spark, tmp_path, remote_folder
):
    assert [
        write_table_if_absent(spark.range(n), f"{remote_folder}/ids").count()
        for n in (3, 5)
    ] == [3, 3]
    files.upload(spark, f"{remote_folder}/new/note", b"\x00\xff")
    assert (tmp_path / "new/note").read_bytes() == b"\x00\xff"
