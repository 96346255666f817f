"""Test queries that have a SQL equivalent against their reference SQL in DuckDB."""

import pytest

from samplerounds.queries import (
    batches,
    chunk_files,
    models,
    returned_models,
    samples,
    streams,
)
from tests.support.compare import assert_rows

SQL_BY_QUERY = {
    samples.prepare_arrivals: samples.PREPARED_ARRIVALS_SQL,
    samples.reject_arrivals: samples.REJECTED_ARRIVALS_SQL,
    samples.scale_pixels: samples.SCALED_PIXELS_SQL,
    samples.pixel_statistics: samples.PIXEL_STATISTICS_SQL,
    batches.send_dataset_batches: batches.SENT_BATCHES_SQL,
    batches.take_first_samples: batches.FIRST_SAMPLES_SQL,
    batches.sender_batches: batches.SENDER_BATCHES_SQL,
    batches.write_chunk_table: batches.CHUNK_TABLE_SQL,
    batches.connection_chunk_spans: batches.CONNECTION_SPANS_SQL,
    batches.stack_batches: batches.STACKED_BATCHES_SQL,
    batches.deal_shards: batches.ROUND_ROBIN_SHARDS_SQL,
    batches.shard_stats: batches.SHARD_STATS_SQL,
    chunk_files.chunk_manifest: chunk_files.CHUNK_MANIFEST_SQL,
    models.save_and_load_models: models.MODEL_CHECKSUMS_SQL,
    returned_models.check_shard_models: returned_models.SHARD_MODEL_STATUS_SQL,
    returned_models.average_shard_models: returned_models.ROUND_MEANS_SQL,
    returned_models.average_weighted_by_samples: returned_models.WEIGHTED_ROUND_MEANS_SQL,
    returned_models.round_outcomes: returned_models.ROUND_OUTCOMES_SQL,
    returned_models.upsert_latest_models: returned_models.LATEST_MODELS_SQL,
    returned_models.shard_model_drift: returned_models.SHARD_MODEL_DRIFT_SQL,
    returned_models.stream_average_rounds: returned_models.CLOSED_ROUNDS_SQL,
    streams.receive_into_chunks: streams.RECEIVED_CHUNKS_SQL,
    streams.receive_after_shutdown: streams.SESSION_CHUNKS_SQL,
    streams.stream_prepare_arrivals: streams.SENDER_OUTCOMES_SQL,
    streams.stream_ingest_rate: streams.INGEST_RATE_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_rows(query(spark, tables.folder), tables.sql(SQL_BY_QUERY[query]))
