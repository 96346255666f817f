"""End-to-end pipeline from a labelled dataset to a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from samplerounds.functions.chunk_names import extract_chunk_counter
from samplerounds.networks.model import Model
from samplerounds.plans.chunking import send_batches
from samplerounds.plans.folder_training import train_on_folders
from samplerounds.plans.training_run import TrainingRun
from samplerounds.settings import TrainingSettings
from samplerounds.sources.tables import SEND_ORDER
from samplerounds.streaming.receiver import FileReceiver


def ingest_and_train(
    samples: DataFrame,
    start: Model,
    chunk_dir: str,
    run_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    batch_size: int = 500,
    chunk_size: int = 1000,
    limit: int | None = None,
    holdout: DataFrame | None = None,
) -> TrainingRun:
    """Send the samples in batches, write the valid ones to chunk files, and train on those files.

    A new ``run_dir`` starts from scratch and first deletes existing chunks from ``chunk_dir``.
    Reusing the ``run_dir`` of an interrupted call resumes each of the three stages. The trainer
    gets its file listing from the receiver, so the folder can be arbitrarily large.
    """
    spark = samples.sparkSession
    landing = send_batches(
        samples, f"{run_dir}/landing", batch_size, limit, delivery_no=0
    )

    receiver = FileReceiver(
        spark, f"{run_dir}/receiver", chunk_dir, chunk_size, landing.schema, SEND_ORDER
    )
    receiver.start(landing.stream(), availableNow=True).awaitTermination()
    receiver.shut_down()

    rank = extract_chunk_counter() * chunk_size + col("pos")
    source_options = {
        "shard_key": rank,
        "holdout": holdout,
        "listing": receiver.written,
    }
    return train_on_folders(
        spark, receiver.root, run_dir, start, settings, **source_options
    )
