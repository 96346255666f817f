"""Publish each round's averaged model as workers return their shard models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from samplerounds.operators.returned_models import (
    BUCKET_KEYS,
    ROUND_KEYS,
    RunCatalog,
    average_rounds,
    valid_shard_models,
)
from samplerounds.runtime import checkpoint_frame
from samplerounds.sources.commits import COMMIT_COLUMN, CommitTable, CompactingLog
from samplerounds.sources.tables import TENSOR_LIST_TYPE
from samplerounds.streaming.micro_batches import StreamingJob

AVERAGED_MODELS_SCHEMA = (
    "run_id long, round_no int, tensor string, closed_at timestamp, vals array<double>"
)
_INDEX_SCHEMA = (
    "run_id long, round_no int, lane long, shard int, n_shards int, load_no long"
)
_PENDING_SHARDS_SCHEMA = (
    "run_id long, round_no int, lane long, shard int, n_shards int, returned_at timestamp, "
    f"tensors {TENSOR_LIST_TYPE}"
)


class RoundCollector:
    """Stores valid, deduplicated shard models and averages a round once all its shards arrive.

    Shards can be arbitrarily late, so they are buffered in a table instead of executor memory.
    Each load looks up only its own rounds in a compacted index, and reads tensors only from loads
    that contributed to the rounds it completes.
    """

    def __init__(self, path: str, catalog: RunCatalog):
        self._catalog = catalog
        self._models = CommitTable(
            catalog.runs.sparkSession, f"{path}/models", _PENDING_SHARDS_SCHEMA
        )
        self._index = CompactingLog(
            catalog.runs.sparkSession, f"{path}/index", _INDEX_SCHEMA
        )

    def add(self, shard_models: DataFrame, load_no: int) -> None:
        """Store a load's new valid models. ``load_no`` must increase; repeating one is a no-op."""
        self._complete_index()
        # Join on the bucket keys to avoid reshuffling the tensors after validation.
        by_bucket = self._known(shard_models, before=load_no).groupBy(*BUCKET_KEYS)
        seen_shards = by_bucket.agg(collect_set("shard").alias("seen"))
        valid_models = valid_shard_models(shard_models, self._catalog).join(
            seen_shards, list(BUCKET_KEYS), "left"
        )
        self._models.append(
            valid_models.filter("seen IS NULL OR NOT array_contains(seen, shard)"),
            load_no,
        )
        self._complete_index()

    def next_load(self) -> int:
        """Return the load number following the last committed load."""
        return self._models.next_commit()

    def closed_by(self, load_no: int) -> DataFrame:
        """Return averages of the rounds this load completed, as ``AVERAGED_MODELS_SCHEMA`` rows."""
        round_window = Window.partitionBy(*ROUND_KEYS)
        completed_rounds = checkpoint_frame(
            self._known(self._models.read([load_no]), before=load_no + 1)
            .groupBy(*BUCKET_KEYS, "load_no", "n_shards")
            .count()
            .withColumn("closes", F.sum("count").over(round_window) == col("n_shards"))
            .filter("closes")
        )
        required_loads = completed_rounds.agg(collect_set("load_no")).first()[0]
        models = self._models.read(required_loads).join(
            completed_rounds, list(BUCKET_KEYS), "left_semi"
        )
        averages = average_rounds(models, F.max("returned_at").alias("closed_at"))
        return averages.select(*ROUND_KEYS, "tensor", "closed_at", "vals")

    def _known(self, load_df: DataFrame, before: int) -> DataFrame:
        """Return index entries for the rounds in ``load_df`` from loads earlier than ``before``."""
        return self._index.before(before).join(
            load_df.select(*ROUND_KEYS).distinct(), list(ROUND_KEYS), "semi"
        )

    def _complete_index(self) -> None:
        for load_no in filter(
            self._models.has, range(self._index.next_commit(), self.next_load())
        ):
            keys = self._models.read([load_no]).withColumnRenamed(
                COMMIT_COLUMN, "load_no"
            )
            self._index.add(keys, load_no)


class RoundAverager(StreamingJob):
    """Appends each round to ``averages`` exactly once, when all its shards have a valid model."""

    def __init__(self, spark: SparkSession, job_dir: str, catalog: RunCatalog):
        super().__init__(spark, job_dir)
        self._collector = RoundCollector(f"{job_dir}/shards", catalog)
        self.averages = CommitTable(
            spark, f"{job_dir}/averages", AVERAGED_MODELS_SCHEMA
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self._collector.add(batch, batch_id)
        self.averages.append(self._collector.closed_by(batch_id), batch_id)
