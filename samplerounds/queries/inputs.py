"""Input readers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samplerounds.networks.model import Model
from samplerounds.operators.preparation import filter_valid_images, valid_samples
from samplerounds.operators.sharding import ShardedSamples, shard_by_key
from samplerounds.runtime import new_work_dir, spread
from samplerounds.settings import TrainingSettings
from samplerounds.sources.chunk_folders import restore_chunks
from samplerounds.sources.model_store import load_model
from samplerounds.sources.tables import read_table

# Random seed used by all queries.
SEED = 7


def read_valid_samples(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of raw samples and return the valid rows."""
    return valid_samples(read_table(spark, data_dir, table))


def read_labelled_images(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read the label, pixels and given columns of valid samples, partitioned across all cores."""
    return spread(
        read_valid_samples(spark, data_dir, table).select(*columns, "label", "pixels")
    )


def images(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read the pixels and given columns of valid images, partitioned across all cores."""
    return spread(
        filter_valid_images(read_table(spark, data_dir, table)).select(
            *columns, "pixels"
        )
    )


def load_training_shards(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> ShardedSamples:
    """Load the valid training samples, sharded by ``sample_id``."""
    raw_samples = read_table(spark, data_dir, "train_samples")
    return shard_by_key(
        valid_samples(raw_samples), "sample_id", settings, census=raw_samples
    )


def stored_model(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Load and validate a model from the ``model_tensors`` table."""
    return load_model(read_table(spark, data_dir, "model_tensors"), name)


def restore_chunk_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``chunk_files`` archive to a directory tree and return its root path."""
    root = new_work_dir(spark, "chunk-folders")
    restore_chunks(read_table(spark, data_dir, "chunk_files"), root)
    return root
