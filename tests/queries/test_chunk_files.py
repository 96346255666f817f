"""Test the chunk file queries against a reference that reads each file with NumPy."""

import math
import re
from collections import Counter
from operator import itemgetter

from samplerounds.queries import chunk_files, streams
from tests.support import brute_force as brute
from tests.support.compare import assert_rows
from tests.support.tables import is_chunk_path, get_valid_samples


def by_folder(chunks):
    return brute.group_by(chunks, itemgetter("folder")).items()


def test_read_chunk_samples(spark, tables):
    expected = [
        tuple(sample.values()) for chunk in tables.chunks for sample in chunk["samples"]
    ]
    schema = "file_path string, pos int, image_shape array<int>, pixels array<smallint>, label int"
    assert_rows(chunk_files.read_chunk_samples(spark, tables.folder), expected, schema)


def test_load_prepared_samples(spark, tables):
    expected = [
        (s["file_path"], s["pos"], s["label"], brute.prepared(s["pixels"]).astype("f4"))
        for s in get_valid_samples(tables.chunks)
    ]
    schema = "file_path string, pos int, label int, features array<float>"
    assert_rows(
        chunk_files.load_prepared_samples(spark, tables.folder), expected, schema
    )


def test_chunk_file_audit(spark, tables):
    paths = [file["file_path"] for file in tables.rows("chunk_files")]
    expected = [(path, "ignored") for path in paths if not is_chunk_path(path)]
    for chunk in tables.chunks:
        if chunk["arrays"]:
            (n_images, n_labels), n_valid = map(len, chunk["arrays"]), len(
                chunk["valid"]
            )
            counts = (
                abs(n_images - n_labels),
                n_valid,
                len(chunk["samples"]) - n_valid,
            )
            expected.append(
                (chunk["file_path"], "readable", n_images, n_labels, *counts)
            )
        else:
            expected.append((chunk["file_path"], "unreadable"))
    schema = (
        "file_path string, status string, n_images long, n_labels long, n_unpaired long, "
        "n_valid long, n_invalid long"
    )
    assert_rows(chunk_files.chunk_file_audit(spark, tables.folder), expected, schema)


def test_chunk_folder_summary(spark, tables):
    match_path = re.compile(r".*/chunk_(\d{4,18})(_final)?_(\d{1,10})\.npz").fullmatch
    expected = []
    for folder, chunks in by_folder(
        c for c in tables.chunks if match_path(c["file_path"])
    ):
        counters, final_flags, timestamps = zip(
            *(match_path(chunk["file_path"]).groups() for chunk in chunks)
        )
        counters = set(map(int, counters))
        timestamps = set(map(int, timestamps))
        n_samples = sum(len(c["samples"]) for c in chunks)
        span = max(timestamps) - min(timestamps)
        counter_stats = (max(counters) + 1 - len(counters), len(chunks) - len(counters))
        rate = n_samples / span if span else None
        expected.append(
            (
                folder,
                len(chunks),
                *counter_stats,
                any(final_flags),
                n_samples,
                span,
                rate,
            )
        )
    schema = (
        "folder string, n_files long, missing_counters long, repeated_counters long, "
        "closed boolean, n_samples long, span_seconds long, samples_per_second double"
    )
    assert_rows(
        chunk_files.chunk_folder_summary(spark, tables.folder), expected, schema
    )


def test_rechunk_folders(spark, tables):
    expected = []
    for folder, chunks in by_folder(tables.chunks):
        for chunk_no, samples in enumerate(
            brute.pieces(get_valid_samples(chunks), 1000)
        ):
            labels = [sample["label"] for sample in samples]
            pixel_sum = sum(sum(sample["pixels"]) for sample in samples)
            expected.append(
                (folder, chunk_no, len(labels), len(labels) < 1000, labels, pixel_sum)
            )
    schema = (
        "folder string, chunk_no long, n_samples long, is_final boolean, labels array<int>, "
        "pixel_sum long"
    )
    assert_rows(chunk_files.rechunk_folders(spark, tables.folder), expected, schema)


def test_score_chunk_folders(spark, tables):
    expected = []
    for folder, chunks in by_folder(tables.chunks):
        metrics = brute.summarise_scores(
            brute.score_samples(tables.models["full_saved"], get_valid_samples(chunks))
        )
        expected.append(
            (folder, sum(not chunk["arrays"] for chunk in chunks), *metrics[:3])
        )
    schema = "folder string, n_unreadable long, n_samples long, correct long, accuracy double"
    assert_rows(chunk_files.score_chunk_folders(spark, tables.folder), expected, schema)


def test_stream_new_chunks(spark, tables):
    expected = []
    for chunk in tables.chunks:
        labels = [sample["label"] for sample in chunk["valid"]]
        counts = (len(labels), len(chunk["samples"]) - len(labels), sum(labels))
        expected.append((chunk["file_path"], bool(chunk["arrays"]), *counts))
    schema = "file_path string, readable boolean, n_loaded long, n_rejected long, label_sum long"
    assert_rows(streams.stream_new_chunks(spark, tables.folder), expected, schema)


def test_stream_rate_limited_backfill(spark, tables):
    rows = streams.stream_rate_limited_backfill(spark, tables.folder).collect()
    expected_counts = sorted(
        (chunk["file_path"], len(chunk["samples"])) for chunk in tables.chunks
    )
    assert sorted((row.file_path, row.n_samples) for row in rows) == expected_counts

    files_per_batch = Counter(row.delivery_no for row in rows)
    assert sorted(files_per_batch) == list(range(len(files_per_batch)))
    assert all(
        n_files <= math.ceil(len(rows) / 5) for n_files in files_per_batch.values()
    )

    mtimes = {chunk["file_path"]: chunk["modified_at"] for chunk in tables.chunks}
    batches_by_mtime = [
        batch_no
        for _, batch_no in sorted((mtimes[r.file_path], r.delivery_no) for r in rows)
    ]
    assert batches_by_mtime == sorted(batches_by_mtime)
