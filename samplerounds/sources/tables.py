"""Input table schemas and helpers for reading and writing plain Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from samplerounds.sources import files

SAMPLES = "sample_id long, height int, width int, pixels array<smallint>, label int"
SENT_SAMPLES_SCHEMA = f"{SAMPLES}, batch_no long, pos int"
ARRIVALS_SCHEMA = (
    "arrival_id long, sender_id long, connection_id long, sent_at timestamp, "
    "received_at timestamp, height int, width int, pixels array<smallint>, label string"
)
ARCHIVED_FILES_SCHEMA = "file_path string, modified_at timestamp, content binary"
MODEL_TENSORS_SCHEMA = (
    "model_name string, tensor string, shape array<int>, vals array<float>"
)
TRAINING_RUNS_SCHEMA = (
    "run_id long, start_model string, n_shards int, n_rounds int, local_epochs int, "
    "learning_rate double, started_at timestamp"
)
TENSOR_LIST_TYPE = (
    "array<struct<tensor: string, shape: array<int>, vals: array<float>>>"
)
SHARD_MODELS_SCHEMA = (
    "run_id long, round_no int, shard int, n_samples long, returned_at timestamp, "
    f"tensors {TENSOR_LIST_TYPE}"
)
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

SCHEMAS = {
    "train_samples": SAMPLES,
    "holdout_samples": SAMPLES,
    "sample_arrivals": ARRIVALS_SCHEMA,
    "chunk_files": ARCHIVED_FILES_SCHEMA,
    "model_tensors": MODEL_TENSORS_SCHEMA,
    "training_runs": TRAINING_RUNS_SCHEMA,
    "shard_models": SHARD_MODELS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

DATASET_ORDER = ("sample_id",)
SEND_ORDER = ("batch_no", "pos", "sample_id")
ARRIVAL_ORDER = ("received_at", "arrival_id")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table unless it already exists, and read it back.

    Unlike ``write_table``, this is atomic and idempotent, so the job can be restarted safely.
    """
    spark = df.sparkSession
    path = files.qualify_path(spark, path)
    if not files.hadoop_exists(spark, path):
        with files.staged_folder(spark, path) as staging_dir:
            df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(path)


def iter_record_batches(path: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Yield Arrow record batches from a Parquet table, file by file, for use inside a task."""
    names = sorted(entry.base_name for entry in files.list_folder(path))
    for name in (name for name in names if name.endswith(".parquet")):
        with files.open_file(f"{path}/{name}") as file:
            yield from pq.ParquetFile(file).iter_batches(batch_size, use_threads=False)
