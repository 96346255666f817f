"""Per-partition training on sharded samples. Each task keeps only a few vectors in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from samplerounds.arrow_batches import (
    Batches,
    build_record_batch,
    rebatch,
    runs,
    list_array_to_matrix,
)
from samplerounds.networks import adam
from samplerounds.networks.model import Model, Network, Tally
from samplerounds.operators.parameters import ModelsWithSamples, vector_to_slices

METRIC_TOTALS_SCHEMA = "n_samples long, correct long, loss_sum double, n_steps long"
METRIC_TOTALS_COLUMNS = tuple(asdict(Tally()))


class PartialResult(NamedTuple):
    """A task's partial aggregate for one key. The last element of the key is the shard."""

    key: tuple
    tally: Tally
    vector: np.ndarray


def as_slice_rows(
    partials: Iterable[PartialResult],
    network: Network,
    keys: Sequence[str],
    schema: pa.Schema,
) -> Batches:
    """Convert partial results to one row per vector slice, repeating the key and metrics."""
    for key, metrics, vector in partials:
        slices = vector_to_slices(network, vector)
        columns = {**dict(zip(keys, key)), **asdict(metrics), **slices}
        yield build_record_batch(schema, len(slices["vals"]), columns)


def get_inputs_and_labels(
    model: Model, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Extract the model's input matrix and labels from a batch of samples."""
    return (
        list_array_to_matrix(batch[model.network.input_column]),
        batch["label"].to_numpy(),
    )


def sum_gradients(
    pairs: ModelsWithSamples, keys: Sequence[str]
) -> Iterator[PartialResult]:
    """Sum the gradients of this task's samples per shard."""
    for model, samples in pairs:
        for key, batches in runs(samples, keys):
            metrics = Tally()
            gradient = np.zeros_like(model.params)
            for batch in batches:
                metrics += model.add_gradient(
                    *get_inputs_and_labels(model, batch), gradient
                )
            yield PartialResult(key, metrics, gradient)


def settle_inner_shards(
    gradient_sums: Iterator[PartialResult], learning_rate: float
) -> Iterator[PartialResult]:
    """Compute the round's single Adam step locally for shards fully contained in this task.

    Only the first and last shards of a partition can span other partitions, so only their gradient
    sums are emitted. Updates for all other shards are summed under the shard key None. A task
    therefore shuffles at most three vectors per model, regardless of how many shards it holds.
    """
    yield from islice(gradient_sums, 1)
    pending = next(gradient_sums, None)

    def iter_all_but_last() -> Iterator[PartialResult]:
        nonlocal pending
        for next_partial in gradient_sums:
            yield pending
            pending = next_partial

    for group_key, inner_shards in groupby(
        iter_all_but_last(), key=lambda partial: partial.key[:-1]
    ):
        total_metrics, delta = Tally(), 0.0
        for _, metrics, gradient in inner_shards:
            total_metrics += metrics + Tally(n_steps=1)
            delta += adam.compute_first_step(
                gradient, np.abs(gradient), metrics.n_samples, learning_rate
            )
        yield PartialResult((*group_key, None), total_metrics, delta)
    if pending:
        yield pending


def walked_shifts(
    pairs: ModelsWithSamples, keys: Sequence[str], batch_size: int, learning_rate: float
) -> Iterator[PartialResult]:
    """Yield each complete, sorted shard's parameter delta after one Adam step per mini-batch.

    Input rows are repeated for each value of the ``epoch`` column; a batch never spans two epochs.
    """
    for start_model, samples in pairs:
        for key, shard_batches in runs(samples, keys):
            model = start_model.shifted(0.0)
            optimiser = adam.AdamOptimiser(model.params, learning_rate)
            for _, epoch_batches in runs(shard_batches, ["epoch"]):
                for batch in rebatch(epoch_batches, batch_size):
                    model.add_gradient(
                        *get_inputs_and_labels(model, batch), optimiser.gradient_sum
                    )
                    optimiser.step(batch.num_rows)
            yield PartialResult(
                key, Tally(n_steps=optimiser.n_steps), model.params - start_model.params
            )
