"""Settings for a training run."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

DEFAULT_SHARDS = 12


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for federated averaging. In each round, every shard trains a copy of the
    global model with Adam, starting from fresh optimiser state, and the copies are averaged.

    Without a ``batch_size``, a local epoch is one full-batch step on the shard's mean loss.
    Otherwise it is one pass over the shard with a step per mini-batch. The shard count is a
    hyperparameter and affects the result; the cluster size does not.

    Each shard is processed by one task. ``samples_per_shard`` limits the work per task by adding
    shards as the data grows, in which case ``shards`` is the minimum shard count.
    """

    rounds: int = 5
    local_epochs: int = 1
    learning_rate: float = 0.0005
    shards: int = DEFAULT_SHARDS
    batch_size: int | None = None
    samples_per_shard: int | None = None

    def __post_init__(self):
        for name, value in asdict(self).items():
            if value is not None and not value > 0:
                raise ValueError(f"{name} must be positive, not {value}")

    def shards_for(self, n_samples: int) -> int:
        """Return the number of shards to use for ``n_samples`` samples."""
        return max(
            self.shards, math.ceil(n_samples / (self.samples_per_shard or math.inf))
        )
