"""Incrementally update each run's global model as shard models are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from samplerounds.functions.times import epoch_day
from samplerounds.operators.returned_models import RunCatalog
from samplerounds.runtime import ScratchScope
from samplerounds.sources import files
from samplerounds.sources.commits import KeyedTable
from samplerounds.sources.tables import write_table
from samplerounds.streaming.averager import RoundCollector

CURRENT_MODELS_SCHEMA = "run_id long, tensor string, round_no int, vals array<double>"


class CurrentModels:
    """A table of each run's global model, seeded with the initial models at round 0.

    All tensors of a run are replaced atomically by the average of a later round once every shard
    has returned a valid model for that round. Loads are idempotent and may arrive out of order.
    """

    def __init__(self, path: str, catalog: RunCatalog):
        spark = catalog.runs.sparkSession
        self._collector = RoundCollector(f"{path}/shards", catalog)
        self._table = KeyedTable(
            spark, f"{path}/current", CURRENT_MODELS_SCHEMA, ["run_id"], "round_no"
        )
        self._table.upsert(catalog.start_models(), commit=0)

    def load(self, shard_models: DataFrame) -> None:
        """Ingest a batch of shard models and complete any load interrupted before its upsert."""
        self._collector.add(shard_models, max(1, self._collector.next_load()))
        for load_no in range(self._table.next_commit(), self._collector.next_load()):
            with ScratchScope(shard_models.sparkSession):
                self._table.upsert(self._collector.closed_by(load_no), load_no)

    def load_by_day(self, shard_models: DataFrame) -> None:
        """Backfill shard models with one load per UTC day of ``returned_at``.

        The input is first staged in a table partitioned by day to avoid a full scan for each day.
        """
        with ScratchScope(shard_models.sparkSession) as scratch:
            path = scratch.new_path()
            staged = write_table(
                shard_models.withColumn("day", epoch_day("returned_at")), path, "day"
            )
            for day in files.list_partition_values(path, "day"):
                self.load(staged.filter(col("day") == day))

    def read(self) -> DataFrame:
        """Return the current models as rows matching ``CURRENT_MODELS_SCHEMA``."""
        return self._table.current()
