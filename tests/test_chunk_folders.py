"""Tests for chunk files on disk. All corrupt and malicious files are synthetic."""

import pathlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from samplerounds import runtime
from samplerounds.arrow_batches import build_record_batch
from samplerounds.operators.chunks import chunk_reports
from samplerounds.plans.chunking import rechunk
from samplerounds.runtime import create_small_frame
from samplerounds.sources import chunk_folders, chunk_format, files
from samplerounds.sources.tables import ARCHIVED_FILES_SCHEMA, ARRIVALS_SCHEMA
from tests.support.frames import write_file
from tests.support.odd_tables import serialise_chunk, make_valid_chunk

CHUNK = make_valid_chunk(np.random.default_rng(0), 5)


class MaliciousPicklePayload:
    def __init__(self, path):
        self.path = path

    def __reduce__(self):
        return pathlib.Path.touch, (self.path,)


def test_pickle_payload_is_never_executed(tmp_path):
    payload = np.array([MaliciousPicklePayload(tmp_path / "touched")])
    with pytest.raises(chunk_format.UnreadableChunk, match="pickled"):
        chunk_format.decode(
            serialise_chunk(images=np.zeros((1, 28, 28), np.uint8), labels=payload)
        )
    assert not (tmp_path / "touched").exists()


def test_single_byte_corruption_is_detected_or_harmless():
    images, labels = chunk_format.decode(CHUNK)
    for offset in range(len(CHUNK)):
        corrupted = CHUNK[:offset] + bytes([CHUNK[offset] ^ 0x55]) + CHUNK[offset + 1 :]
        try:
            decoded = chunk_format.decode(corrupted)
        except chunk_format.UnreadableChunk:
            continue
        assert np.array_equal(decoded[0], images) and np.array_equal(decoded[1], labels)


def test_large_chunk_is_decoded_into_multiple_batches(monkeypatch):
    monkeypatch.setattr(chunk_format, "_VALUES_PER_BATCH", 1000)
    _, *batches = (
        columns
        for _, columns in chunk_format.decode_chunk_columns(CHUNK, with_pixels=True)
    )
    assert [batch["pos"].tolist() for batch in batches] == [[0, 1], [2, 3], [4]]
    assert (
        batches[2]["pixels"][0].as_py()
        == chunk_format.decode(CHUNK)[0][4].ravel().tolist()
    )


@pytest.mark.parametrize("at_once", [2, 100])
def test_lists_only_chunk_files(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(chunk_folders, "_LISTED_AT_ONCE", at_once)
    chunk_paths = ["a/x.npz", "a/_y.npz", "b c/z z.npz"]
    ignored_paths = [
        "top.npz",
        "a/.x.npz",
        "a/x.NPZ",
        "a/x.npz.tmp",
        "a/old/x.npz",
        "a/d.npz/x.npz",
    ]
    for path in chunk_paths + ignored_paths:
        write_file(tmp_path / path, b"")
    listing_df = chunk_folders.list_chunks(spark, tmp_path)
    assert sorted(row.file_path for row in listing_df.collect()) == sorted(chunk_paths)
    assert chunk_folders.list_chunks(spark, tmp_path, ["b c", "missing"]).count() == 1


def test_large_folder_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(
        files, "list_folder", lambda _: pytest.fail("it was listed whole")
    )
    for i in range(25):
        write_file(tmp_path / f"{i}.npz", b"")
    batches = list(files.list_in_batches(str(tmp_path), 10))
    assert [len(batch) for batch in batches] == [10, 10, 5]
    assert len({entry.base_name for batch in batches for entry in batch}) == 25


def test_empty_or_missing_root_returns_no_rows(spark, tmp_path):
    assert chunk_folders.read_chunks(spark, tmp_path).count() == 0
    assert chunk_folders.read_chunks(spark, tmp_path / "missing").count() == 0


def test_file_deleted_after_listing_is_reported_unreadable(spark, tmp_path):
    listing_df = create_small_frame(
        spark, [{"file_path": "a/gone.npz"}], chunk_folders.LISTING_SCHEMA
    )
    (report,) = chunk_reports(chunk_folders.open_chunks(listing_df, tmp_path)).collect()
    assert "vanished" in report.problem


def test_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = create_small_frame(
        spark, [{"file_path": "../x.npz", "content": CHUNK}], ARCHIVED_FILES_SCHEMA
    )
    with pytest.raises(PySparkException, match="not a plain path"):
        chunk_folders.restore_chunks(archive_df, tmp_path / "root")
    assert not (tmp_path / "x.npz").exists()


def test_rechunk_writes_numpy_readable_files_and_preserves_sources(spark, tmp_path):
    source_paths = [tmp_path / "in/a/1.npz", tmp_path / "in/a/2.npz"]
    for source_path in source_paths:
        write_file(source_path, CHUNK)
    rechunk(spark, tmp_path / "in", tmp_path / "out", chunk_size=4)
    output_paths = sorted((tmp_path / "out/chunks/a").iterdir())
    names = [path.name.rpartition("_")[0] for path in output_paths]
    assert names == ["chunk_0000", "chunk_0001", "chunk_0002_final"]
    for array_name in ("images", "labels"):
        expected = np.concatenate([np.load(path)[array_name] for path in source_paths])
        actual = np.concatenate([np.load(path)[array_name] for path in output_paths])
        assert np.array_equal(expected, actual)
    assert all(source_path.read_bytes() == CHUNK for source_path in source_paths)


def test_fetch_pixels_raises_on_missing_file(spark, tmp_path):
    keys_df = create_small_frame(
        spark, [{"file_path": "a/1.npz", "pos": 0}], "file_path string, pos int"
    )
    with pytest.raises(PySparkException, match="a/1.npz has changed"):
        chunk_folders.fetch_pixels(keys_df, tmp_path).collect()


@pytest.mark.parametrize(
    ("limit", "value", "sizes"),
    [("_BATCH_ROWS", 60, [61, 60, 60]), ("_BATCH_BYTES", 79_000, [121, 60])],
)
def test_small_chunks_are_coalesced_into_bounded_batches(
    spark, monkeypatch, limit, value, sizes
):
    def spy_map_batches(rows, task, schema, map_batches=runtime.map_batches):
        tasks.append(task)
        return map_batches(rows, task, schema)

    contents, tasks = [b""] + [CHUNK] * 30, []
    archive = [
        {"file_path": f"a/{i}.npz", "content": content}
        for i, content in enumerate(contents)
    ]
    monkeypatch.setattr(runtime, "map_batches", spy_map_batches)
    monkeypatch.setattr(chunk_folders, limit, value)
    chunk_folders.decode_chunks(
        create_small_frame(spark, archive, ARCHIVED_FILES_SCHEMA)
    )
    batches = list(tasks[0]([pa.RecordBatch.from_pylist(archive)]))
    assert [batch.num_rows for batch in batches] == sizes
    per_file_batches = (
        build_record_batch(batches[0].schema, n_rows, {**file, **columns})
        for file in archive
        for n_rows, columns in chunk_format.decode_chunk_columns(
            file["content"], with_pixels=True
        )
    )
    assert pa.Table.from_batches(batches).equals(
        pa.Table.from_batches(per_file_batches)
    )
