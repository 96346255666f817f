"""Substring deduplication across a corpus, using hashes of content-defined chunks.

Each chunk is hashed together with enough following chunks to form a segment of at least
``min_bytes``. A common phrase is therefore never a duplicate on its own, however large the corpus.
Hashes are 128 bits.

Texts are hashed once, and one narrow row per chunk is shuffled. Each task flags duplicates locally
to limit skew: even for a passage in a third of all documents, only one document per input slice is
sent to the shared window partition for that hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    last,
    make_valid_utf8,
    rank,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from samplerounds.arrow_batches import Batches, build_record_batch
from samplerounds.llm.columns import document_key, text_or_empty
from samplerounds.llm.gear_chunks import find_chunk_boundaries
from samplerounds.llm.text_batches import (
    is_utf8_continuation,
    ensure_min_partitions,
    is_run_start,
    slice_by_size,
    utf8_bytes,
)
from samplerounds.runtime import arrow_schema, map_batches

MIN_BYTES = 100

_SEGMENTS_SCHEMA = (
    "high long, low long, doc_id long, key long, start int, end int, seen byte"
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_CLEANED_SCHEMA = f"doc_id long, text string, removed_spans {_SPANS_TYPE}, n_removed_chars long, n_repeated_chars long"
# A segment's status within its input slice: unique, repeated later, or already seen earlier.
_ONCE, _AGAIN_LATER, _EARLIER = 0, 1, 2


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, within_documents: bool = False
) -> DataFrame:
    """Deduplicate passages, keeping each only in the first document by ``doc_id`` that contains it.

    With ``within_documents``, repeats inside a single document are removed too.

    Returns one row per input row: ``doc_id``; the remaining ``text``; ``removed_spans`` in code
    points of the original, end exclusive; ``n_removed_chars``; and ``n_repeated_chars``, which also
    counts first occurrences. Other columns are ignored.

    Removed text is always part of an exact duplicate of at least ``min_bytes``. Duplicate prose
    that is ``EDGE_BYTES`` longer, about 45 words in total, is always detected, and at most
    ``EDGE_BYTES`` of it remain. Null and empty texts are unchanged. Null ids sort last. Duplicate
    rows are treated as one document, and each gets the same result.
    """
    key = document_key(docs).alias("key")
    texts = docs.select(
        col("doc_id").cast("long"), key, make_valid_utf8("text").alias("text")
    )
    place = ["key", "start"] if within_documents else ["key"]
    segments = map_batches(
        ensure_min_partitions(texts.withColumn("text", text_or_empty())),
        partial(_hash_segments, arrow_schema(_SEGMENTS_SCHEMA), min_bytes, place),
        _SEGMENTS_SCHEMA,
    )
    flagged = texts.join(
        _find_duplicate_segments(segments, place).hint("shuffle_hash"), "key", "left"
    )
    return map_batches(
        flagged,
        partial(_remove_duplicate_segments, arrow_schema(_CLEANED_SCHEMA)),
        _CLEANED_SCHEMA,
    )


def _find_duplicate_segments(segments: DataFrame, place: list[str]) -> DataFrame:
    """Collect each document's duplicated segments, flagging those with an earlier occurrence.

    ``place`` lists the columns that distinguish one occurrence from another.
    """
    is_local_duplicate = col("seen") == _EARLIER
    salt = when(is_local_duplicate, F.hash("key", "start"))
    hash_window = Window.partitionBy("high", "low", salt).orderBy(
        asc_nulls_last("doc_id"), *place
    )
    full_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_earlier = is_local_duplicate | (rank().over(hash_window) > 1)
    location_hash = xxhash64(*place)
    has_later = (col("seen") == _AGAIN_LATER) | (
        last(location_hash).over(full_window) != location_hash
    )
    return (
        segments.select(
            "key",
            "start",
            "end",
            has_earlier.alias("is_late"),
            has_later.alias("recurs"),
        )
        .filter("is_late OR recurs")
        .groupBy("key")
        .agg(collect_set(struct("start", "end", "is_late")).alias("repeats"))
    )


def _hash_segments(
    schema: pa.Schema, min_bytes: int, place: list[str], batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"]):
            docs = batch[row_slice].sort_by(
                [("doc_id", "ascending"), ("key", "ascending")]
            )
            columns = _stretches(docs, min_bytes)
            seen = _flag_duplicates_in_slice(
                columns["high"], columns["low"], [columns[n] for n in place]
            )
            yield build_record_batch(schema, len(seen), {**columns, "seen": seen})


def _stretches(docs: pa.RecordBatch, min_bytes: int) -> dict:
    """Hash one segment per chunk boundary: the fewest whole chunks that reach ``min_bytes``."""
    data, offsets = utf8_bytes(docs["text"])
    boundaries = find_chunk_boundaries(data, offsets)
    starts = boundaries[:-1]
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + min_bytes <= offsets[row_idx + 1]
    starts, row_idx = starts[in_bounds], row_idx[in_bounds]
    ends = boundaries[np.searchsorted(boundaries, starts + min_bytes)]

    content = data.tobytes()
    digests = [
        xxh3_128_digest(content[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T

    continuations = np.flatnonzero(is_utf8_continuation(data))
    text_start, start, end = (
        byte_pos - np.searchsorted(continuations, byte_pos)
        for byte_pos in (offsets[row_idx], starts, ends)
    )
    return {
        "high": high,
        "low": low,
        "doc_id": docs["doc_id"].take(row_idx),
        "key": docs["key"].to_numpy()[row_idx],
        "start": start - text_start,
        "end": end - text_start,
    }


def _flag_duplicates_in_slice(
    high: np.ndarray, low: np.ndarray, place: list[np.ndarray]
) -> np.ndarray:
    """Return each segment's duplicate status in the slice. Segments must be in corpus order."""
    order = np.argsort(high, kind="stable")
    is_group_start = is_run_start(high[order], low[order])
    first_idx = np.empty_like(order)
    first_idx[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    has_earlier = np.any([column != column[first_idx] for column in place], axis=0)
    has_duplicates = np.bincount(first_idx, has_earlier)[first_idx] > 0
    return np.select([has_earlier, has_duplicates], [_EARLIER, _AGAIN_LATER], _ONCE)


def _remove_duplicate_segments(
    schema: pa.Schema, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        without_repeats = batch.filter(batch["repeats"].is_null())
        if without_repeats.num_rows:
            defaults = {
                "removed_spans": [],
                "n_removed_chars": 0,
                "n_repeated_chars": 0,
            }
            columns = {
                "doc_id": without_repeats["doc_id"],
                "text": without_repeats["text"],
                **defaults,
            }
            yield build_record_batch(schema, without_repeats.num_rows, columns)

        with_repeats = batch.filter(batch["repeats"].is_valid())
        for row_slice in slice_by_size(with_repeats["text"]):
            docs = with_repeats[row_slice]
            rows = zip(
                docs["doc_id"].to_pylist(), docs["text"].to_pylist(), docs["repeats"]
            )
            yield pa.RecordBatch.from_pylist(
                [_clean_document(*row) for row in rows], schema
            )


def _clean_document(doc_id: int | None, text: str, repeats: pa.ListScalar) -> dict:
    segments = repeats.values
    removed_spans = _merge_spans(segments.filter(pc.struct_field(segments, "is_late")))
    boundaries = [0, *removed_spans.ravel().tolist(), len(text)]
    return {
        "doc_id": doc_id,
        "text": "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        "removed_spans": list(map(tuple, removed_spans.tolist())),
        "n_removed_chars": np.diff(removed_spans).sum(),
        "n_repeated_chars": np.diff(_merge_spans(segments)).sum(),
    }


def _merge_spans(segments: pa.StructArray) -> np.ndarray:
    """Merge overlapping and adjacent segments into disjoint spans, one (start, end) row each."""
    starts, ends = (
        np.sort(segments.field(name).to_numpy()) for name in ("start", "end")
    )
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    span_starts = np.append(starts[:1], starts[gaps + 1])
    span_ends = np.append(ends[gaps], ends[-1:])
    return np.column_stack([span_starts, span_ends])
