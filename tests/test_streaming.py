"""Tests for streaming jobs under failures, restarts, duplicate deliveries and late data."""

import os
import time
from pathlib import Path
from threading import Event

import numpy as np
import pytest
from pyspark import Broadcast
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    nullif,
    spark_partition_id,
    timestamp_micros,
)

from samplerounds import runtime
from samplerounds.operators.returned_models import RunCatalog
from samplerounds.plans.current_models import CurrentModels
from samplerounds.runtime import create_small_frame
from samplerounds.sources import tables
from samplerounds.sources.chunk_folders import list_chunks
from samplerounds.streaming.arrivals import (
    AccuracyMonitor,
    Predictor,
    SamplePreprocessor,
    RateMonitor,
)
from samplerounds.streaming.averager import RoundAverager
from samplerounds.streaming.chunk_feed import ChunkFeed, ChunkLoader
from samplerounds.streaming.deliveries import ReplaySource, assign_time_bucket
from samplerounds.streaming.micro_batches import StreamingJob
from samplerounds.streaming.receiver import FileReceiver, TableReceiver
from tests.support import brute_force as brute
from tests.support.frames import (
    make_arrivals,
    make_samples_with_ids,
    write_file,
    make_small_model,
    get_tensors,
)
from tests.support.odd_tables import START_TIME, make_valid_chunk

ARRIVALS = make_arrivals(24)
CHUNK = make_valid_chunk(np.random.default_rng(0), 3)


def make_arrival_source(spark, tmp_path, batch_expr, rows=ARRIVALS):
    source = ReplaySource(spark, tmp_path / "feed", tables.ARRIVALS_SCHEMA)
    source.post(
        create_small_frame(spark, rows, tables.ARRIVALS_SCHEMA), expr(batch_expr)
    )
    return source


def run_with_replay(source, job_factory):
    """Fail after writing the second batch but before Spark commits it, then restart with a new job."""
    job = job_factory()
    run = source.work_off if isinstance(source, ChunkFeed) else source.run
    original_handle = job.handle

    def handle_and_fail(batch_df, batch_id):
        original_handle(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("power cut")

    job.handle = handle_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        run(job)
    restarted = job_factory()
    run(restarted)
    return restarted


def read_chunk_labels(chunk_dir):
    return [
        np.load(path)["labels"].tolist() for path in sorted(chunk_dir.glob("*.npz"))
    ]


def test_boundary_timestamp_is_assigned_to_earlier_bucket(spark):
    df = spark.range(5).select(timestamp_micros("id").alias("time"))
    buckets = df.orderBy("time").select(assign_time_bucket(df, "time", 2)).collect()
    assert [bucket for (bucket,) in buckets] == [0, 0, 0, 1, 1]


class RecordingJob(StreamingJob):
    def __init__(self, spark, job_dir):
        super().__init__(spark, job_dir)
        self.seen, self.times = [], []

    def handle(self, batch_df, batch_id):
        self.times.append(time.monotonic())
        self.seen.append(sorted(row[0] for row in batch_df.collect()))


def test_micro_batches_are_processed_separately_and_in_order(spark, tmp_path):
    recorder = RecordingJob(spark, tmp_path / "job")
    make_arrival_source(spark, tmp_path, "(arrival_id div 8) * 8 - 6").run(recorder)
    assert recorder.seen == brute.pieces(list(range(24)), 8)


def write_chunk_backlog(root, chunk_ids):
    """Write chunk files, leaving every third one empty and giving higher IDs older mtimes."""
    for chunk_id in chunk_ids:
        write_file(root / f"a/{chunk_id:02}.npz", CHUNK if chunk_id % 3 else b"")
        os.utime(root / f"a/{chunk_id:02}.npz", (100 - chunk_id, 100 - chunk_id))
    return [f"a/{chunk_id:02}.npz" for chunk_id in reversed(chunk_ids)]


def test_micro_batches_respect_trigger_interval(spark, tmp_path):
    write_chunk_backlog(tmp_path / "root", range(4))
    source = ChunkFeed(spark, tmp_path / "feed", 1)
    recorder = RecordingJob(spark, tmp_path / "job")
    source.announce(list_chunks(spark, tmp_path / "root"))
    start_time = time.monotonic()
    source.work_off(recorder, interval=1.5)
    assert len(recorder.seen) == 4 and recorder.times[-1] - start_time >= 3.0


def test_backlog_preserves_order_and_file_limit_across_restart(spark, tmp_path):
    root, expected_batches = tmp_path / "root", []
    for chunk_ids in (range(13), range(13, 15)):
        expected_batches += brute.pieces(write_chunk_backlog(root, chunk_ids), 3)
        source = ChunkFeed(spark, tmp_path / "feed", files_per_delivery=3)
        source.announce(list_chunks(spark, root))
    loader = run_with_replay(source, lambda: ChunkLoader(spark, tmp_path / "job", root))
    loaded = loader.reports.read().select("commit", "file_path").collect()
    assert sorted(loaded) == sorted(
        (n, path) for n, paths in enumerate(expected_batches) for path in paths
    )


def test_new_receiver_archives_existing_chunks_and_keeps_other_files(spark, tmp_path):
    chunk_dir = tmp_path / "chunks"
    for name in ("chunk_0007_1.npz", "notes.txt", "old/x.npz"):
        write_file(chunk_dir / name, CHUNK)
    source = make_arrival_source(spark, tmp_path, "arrival_id div 7")
    receiver = run_with_replay(
        source, lambda: FileReceiver(spark, tmp_path / "job", chunk_dir, 12)
    )
    receiver.shut_down()
    assert read_chunk_labels(chunk_dir) == brute.pieces(
        [int(row["label"]) for row in ARRIVALS], 12
    )
    assert not list(chunk_dir.glob("*final*"))
    assert (chunk_dir / "notes.txt").exists() and (chunk_dir / "old/x.npz").exists()
    assert [
        path.read_bytes() for path in chunk_dir.glob("retired-*/chunk_0007_1.npz")
    ] == [CHUNK]


def test_retrying_uncommitted_step_does_not_duplicate_chunks(
    spark, tmp_path, monkeypatch
):
    def write_files_and_fail(manifest_df, _):
        manifest_df.collect()
        raise OSError("power cut")

    chunk_dir = tmp_path / "chunks"
    source = make_arrival_source(spark, tmp_path, "arrival_id div 12")
    receiver = FileReceiver(spark, tmp_path / "job", chunk_dir, 5)
    monkeypatch.setattr(receiver.written, "append", write_files_and_fail)
    with pytest.raises(StreamingQueryException, match="power cut"):
        source.run(receiver)
    time.sleep(1)

    restarted = FileReceiver(spark, tmp_path / "job", chunk_dir, 5)
    source.run(restarted)
    restarted.shut_down()
    restarted.shut_down()
    assert read_chunk_labels(chunk_dir) == brute.pieces(
        [int(row["label"]) for row in ARRIVALS], 5
    )
    with pytest.raises(ValueError, match="chunk size"):
        source.run(FileReceiver(spark, tmp_path / "job", chunk_dir, 6))


def power_cut(*_):
    raise OSError("power cut")


def test_interrupted_shutdown_completes_before_processing_new_rows(
    spark, tmp_path, monkeypatch
):
    chunk_dir = tmp_path / "chunks"
    source = make_arrival_source(spark, tmp_path, "0", ARRIVALS[:7])
    receiver = FileReceiver(spark, tmp_path / "job", chunk_dir, 5)
    source.run(receiver)
    monkeypatch.setattr(receiver, "_commit", power_cut)
    with pytest.raises(OSError):
        receiver.shut_down()

    restarted = FileReceiver(spark, tmp_path / "job", chunk_dir, 5)
    make_arrival_source(spark, tmp_path, "0", ARRIVALS[7:]).run(restarted)
    restarted.shut_down()
    labels = [int(row["label"]) for row in ARRIVALS]
    assert read_chunk_labels(chunk_dir) == brute.pieces(labels[:7], 5) + brute.pieces(
        labels[7:], 5
    )


def test_restart_after_shutdown_leaves_existing_files_unchanged(spark, tmp_path):
    chunk_dir, snapshots = tmp_path / "chunks", []
    for rows in (ARRIVALS[:7], ARRIVALS[7:14]):
        receiver = FileReceiver(spark, tmp_path / "job", chunk_dir, 5)
        make_arrival_source(spark, tmp_path, "0", rows).run(receiver)
        receiver.shut_down()
        snapshots.append({path.name: path.read_bytes() for path in chunk_dir.iterdir()})
    assert snapshots[0].items() < snapshots[1].items()
    names = [name.rpartition("_")[0] for name in sorted(snapshots[1])]
    assert names == ["chunk_0000", "chunk_0001_final", "chunk_0002", "chunk_0003_final"]


def test_receiver_shutdown_raises_on_uncommitted_batch(spark, tmp_path, monkeypatch):
    receiver = TableReceiver(spark, tmp_path / "job", chunk_size=5)
    make_arrival_source(spark, tmp_path, "0", ARRIVALS[:7]).run(receiver)
    monkeypatch.setattr(receiver, "_commit", power_cut)
    with pytest.raises(StreamingQueryException, match="power cut"):
        make_arrival_source(spark, tmp_path, "0", ARRIVALS[7:]).run(receiver)
    with pytest.raises(RuntimeError, match="unfinished"):
        TableReceiver(spark, tmp_path / "job", chunk_size=5).shut_down()


def make_batched_arrivals(spark):
    """Return arrivals assigned to three batches of eight rows each."""
    df = create_small_frame(spark, ARRIVALS, tables.ARRIVALS_SCHEMA)
    return df.selectExpr("*", "arrival_id div 8 AS sent", "arrival_id % 8 AS place")


def run_receiver_with_restarts(spark, tmp_path, df, sessions):
    """Run and yield a new receiver for each (row filter, micro-batch number expression) pair."""
    for condition, batch_expr in sessions:
        source = ReplaySource(spark, tmp_path / "feed", df.schema)
        receiver = TableReceiver(
            spark, tmp_path / "job", chunk_size=10, identity=["sent", "place"]
        )
        source.post(df.filter(condition), expr(batch_expr))
        source.run(receiver)
        yield receiver


def test_restarted_receiver_matches_uninterrupted_run(spark, tmp_path):
    sessions = [("sent <= 1", "sent"), ("sent >= 1", "sent")]
    receivers = run_receiver_with_restarts(
        spark, tmp_path, make_batched_arrivals(spark), sessions
    )
    before_restart_df = next(receivers).chunks.read().select("arrival_id", "is_final")
    assert sorted(before_restart_df.collect()) == [(n, False) for n in range(10)]

    receiver = next(receivers)
    receiver.shut_down()
    stored_df = receiver.chunks.read().select(
        "arrival_id", "chunk_no", "pos", "is_final"
    )
    assert sorted(stored_df.collect()) == [
        (n, n // 10, n % 10, n >= 20) for n in range(24)
    ]
    assert set(before_restart_df.inputFiles()) < set(stored_df.inputFiles())


@pytest.mark.parametrize(
    "sessions",
    [
        [("true", "place div 4")],
        [("sent > 0", "0"), ("sent = 0", "0")],
        [("place < 5", "0"), ("true", "0")],
    ],
    ids=[
        "deliveries that span batches",
        "a late lower number",
        "a repeat with a new part",
    ],
)
def test_every_row_is_stored_exactly_once(spark, tmp_path, sessions):
    *_, receiver = run_receiver_with_restarts(
        spark, tmp_path, make_batched_arrivals(spark), sessions
    )
    receiver.shut_down()
    assert sorted(row.arrival_id for row in receiver.chunks.read().collect()) == list(
        range(24)
    )


def test_deduplicates_within_batch_unless_key_contains_null(spark, tmp_path):
    df = make_batched_arrivals(spark).withColumn("place", nullif("place", lit(0)))
    (receiver,) = run_receiver_with_restarts(
        spark, tmp_path, df.union(df), [("true", "0")]
    )
    receiver.shut_down()
    stored_ids = sorted(row.arrival_id for row in receiver.chunks.read().collect())
    assert stored_ids == sorted([*range(24), 0, 8, 16])


def test_micro_batches_do_not_leak_checkpoints_or_broadcasts(
    spark, tmp_path, monkeypatch
):
    class ResourceAllocatingJob(StreamingJob):
        def handle(self, batch_df, batch_id):
            created.append(runtime.broadcast(spark, batch_id))
            assert runtime.checkpoint_frame(batch_df).inputFiles()

    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    created = []
    destroyed = []
    files_before = list_checkpoint_files()
    monkeypatch.setattr(
        Broadcast, "destroy", lambda broadcast: destroyed.append(broadcast)
    )
    source = ReplaySource(spark, tmp_path / "feed", "id long")
    source.post(spark.range(20), col("id"))
    source.run(ResourceAllocatingJob(spark, tmp_path / "job"))
    assert (
        len(created) == 20
        and destroyed == created
        and list_checkpoint_files() <= files_before
    )


def test_preprocessor_and_predictor_store_each_row_once(spark, tmp_path):
    rows = [*ARRIVALS, dict(ARRIVALS[1], pixels=None), dict(ARRIVALS[1], label="x")]
    source = make_arrival_source(spark, tmp_path / "a", "arrival_id % 3", rows)
    preprocessor = run_with_replay(
        source, lambda: SamplePreprocessor(spark, tmp_path / "a")
    )
    assert preprocessor.prepared.read().count() == 24
    reasons = sorted(row.reason for row in preprocessor.quarantine.read().collect())
    assert reasons == ["bad_label", "no_image"]
    assert preprocessor.sender_totals().filter("sender_id = 1").first() == (
        1,
        10,
        8,
        1,
        1,
        0.2,
    )

    source = make_arrival_source(spark, tmp_path / "b", "arrival_id % 3", rows)
    predictor = run_with_replay(
        source, lambda: Predictor(spark, tmp_path / "b", make_small_model())
    )
    assert (
        predictor.predictions.read().count(),
        predictor.quarantine.read().count(),
    ) == (25, 1)


def test_accuracy_monitor_preserves_state_across_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("the shared session was changed")
    )
    source = make_arrival_source(spark, tmp_path, "arrival_id % 3")
    monitor = run_with_replay(
        source, lambda: AccuracyMonitor(spark, tmp_path / "job", make_small_model())
    )
    expected = brute.summarise_scores(
        brute.score_samples(get_tensors(make_small_model()), make_samples_with_ids(24))
    )
    assert monitor.hours.current().drop("hour_start").collect() == [expected[:3]]


def test_rate_monitor_counts_distinct_connections_across_batches(spark, tmp_path):
    source = make_arrival_source(spark, tmp_path, "arrival_id % 3")
    monitor = run_with_replay(source, lambda: RateMonitor(spark, tmp_path / "job"))
    assert monitor.minutes.current().drop("minute_start").collect() == [(6, 2, 0.1)] * 4


def test_skips_processed_file_and_loads_new_file_with_old_mtime(spark, tmp_path):
    root, stop_event = tmp_path / "root", Event()

    class StoppingLoader(ChunkLoader):
        def handle(self, batch_df, batch_id):
            super().handle(batch_df, batch_id)
            stop_event.set()

    for name in ("first", "ancient"):
        write_file(root / f"a/{name}.npz", CHUNK)
        if name == "ancient":
            os.utime(root / "a/ancient.npz", (1, 1))
            write_file(root / "a/first.npz", b"")
        stop_event.clear()
        loader = StoppingLoader(spark, tmp_path / "job", root)
        ChunkFeed(spark, tmp_path / "feed").follow(
            root, loader, stop_event, interval=0.01
        )
    reports_df = loader.reports.read().select("commit", "file_path", "n_valid")
    assert sorted(reports_df.collect()) == [
        (0, "a/first.npz", 3),
        (1, "a/ancient.npz", 3),
    ]


@pytest.fixture
def one_run(spark):
    """Build a 2-shard, 3-round run of a single-parameter model; round 3 lacks its second shard."""
    tensor = {"tensor": "w", "shape": [1]}
    run = {"run_id": 1, "start_model": "m", "n_shards": 2, "n_rounds": 3}
    shard_models = [
        {
            "run_id": 1,
            "round_no": round_no,
            "shard": shard,
            "returned_at": START_TIME,
            "tensors": [dict(tensor, vals=[10.0 * round_no + shard])],
        }
        for round_no, shard in [(1, 0), (1, 1), (2, 0), (2, 1), (3, 0)]
    ]
    models_df = create_small_frame(
        spark, [dict(tensor, model_name="m", vals=[0.0])], tables.MODEL_TENSORS_SCHEMA
    )
    catalog = RunCatalog(
        create_small_frame(spark, [run], tables.TRAINING_RUNS_SCHEMA), models_df
    )
    return create_small_frame(spark, shard_models, tables.SHARD_MODELS_SCHEMA), catalog


def test_round_is_published_once_despite_replays_and_duplicates(
    spark, tmp_path, one_run
):
    shard_models_df, catalog = one_run
    source = ReplaySource(spark, tmp_path / "feed", shard_models_df.schema)
    source.post(shard_models_df, expr("round_no * shard"))
    source.post(shard_models_df, lit(0))
    averager = run_with_replay(
        source, lambda: RoundAverager(spark, tmp_path / "job", catalog)
    )
    published_df = averager.averages.read().select("round_no", "vals", "commit")
    assert sorted(published_df.collect()) == [(1, [10.5], 1), (2, [20.5], 2)]


def test_late_arriving_round_does_not_overwrite_newer_round(tmp_path, one_run):
    shard_models_df, catalog = one_run
    loads = [
        ("shard = 0", (0, [0.0])),
        ("round_no = 2", (2, [20.5])),
        ("true", (2, [20.5])),
    ]
    for condition, expected_row in loads:
        table = CurrentModels(tmp_path, catalog)
        table.load(shard_models_df.filter(condition))
        assert table.read().select("round_no", "vals").collect() == [expected_row]


def test_large_batch_is_balanced_across_read_tasks(spark, tmp_path):
    sizes = []

    class PartitionSizeRecorder(StreamingJob):
        def handle(self, batch_df, batch_id):
            sizes.append(
                [n for _, n in batch_df.groupBy(spark_partition_id()).count().collect()]
            )

    source = ReplaySource(spark, tmp_path / "feed", "id long")
    source.post(spark.range(40_000, numPartitions=1), lit(0))
    source.run(PartitionSizeRecorder(spark, tmp_path / "job"))
    (rows_per_task,) = sizes
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) <= 15_000


def test_cloned_session_inherits_session_level_config(spark):
    parent = spark.newSession()
    parent.conf.set("fs.example.endpoint", "nearby")
    # Mimic how SparkSession.builder applies its options to an already running session.
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.task.maxFailures", "9"
    )
    clone = runtime.clone_session(parent, {"spark.sql.shuffle.partitions": 3})
    assert clone.conf.get("fs.example.endpoint") == "nearby"
    assert [runtime.shuffle_partitions(session) for session in (parent, clone)] == [
        8,
        3,
    ]


def test_larger_batch_increases_task_count_not_task_size(spark, tmp_path):
    sizes, original_conf = [], spark.conf.getAll

    class PartitionSizeRecorder(StreamingJob):
        def handle(self, batch_df, batch_id):
            sizes.append(
                [n for _, n in batch_df.groupBy(spark_partition_id()).count().collect()]
            )

    source = ReplaySource(spark, tmp_path / "feed", "id long")
    assert source.stream().sparkSession is spark and spark.conf.getAll == original_conf
    source.post(spark.range(500_000), (col("id") >= 100_000).cast("int"))
    source.run(PartitionSizeRecorder(spark, tmp_path / "job"))
    assert [sum(rows_per_task) for rows_per_task in sizes] == [100_000, 400_000]
    assert [max(rows_per_task) for rows_per_task in sizes] == [15_000, 15_000]


def count_quarantined_per_task(spark, base_dir, job):
    """Run one batch of 120,000 synthetic arrivals with no image; count quarantined rows per task."""
    empty_df = create_small_frame(spark, [], tables.ARRIVALS_SCHEMA)
    ids_df = spark.range(120_000).toDF("arrival_id")
    source = ReplaySource(spark, base_dir / "feed", tables.ARRIVALS_SCHEMA)
    source.post(ids_df.unionByName(empty_df, allowMissingColumns=True), lit(0))
    source.run(job)
    return [
        n for _, n in job.quarantine.read().groupBy(input_file_name()).count().collect()
    ]


def test_receiver_validates_large_batch_with_bounded_task_size(spark, tmp_path):
    receiver = FileReceiver(
        spark, tmp_path / "job", tmp_path / "chunks", chunk_size=500
    )
    assert count_quarantined_per_task(spark, tmp_path, receiver) == [15_000] * 8


def test_predictor_validates_large_batch_with_bounded_task_size(spark, tmp_path):
    predictor = Predictor(spark, tmp_path / "job", make_small_model())
    assert count_quarantined_per_task(spark, tmp_path, predictor) == [15_000] * 8
