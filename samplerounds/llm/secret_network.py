"""A character-level CNN that distinguishes secrets from false positives.

Each finding is encoded as three byte regions: left context, candidate and right context. The bytes
are embedded, convolved and max-pooled per region. Two dense layers then map the pooled features
and the candidate's length to a logit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from samplerounds.llm.logistic import Adam, sigmoid
from samplerounds.llm.text_batches import lengths_to_offsets

EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 48, 32

_N_REGIONS = 3
_PADDING = 256
_MARGIN = KERNEL // 2
# Size of the overlapping chunks that long regions are split into, and positions convolved per batch.
_PIECE, _POSITIONS = 2048, 1 << 16


class SecretCandidate(NamedTuple):
    """A candidate secret, its surrounding text, and the ``kind`` of pattern that matched it."""

    kind: str
    before: str
    candidate: str
    after: str


class SecretNetwork(NamedTuple):
    """The parameters of the network."""

    embedding: np.ndarray
    kernel: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, findings: Sequence[SecretCandidate]) -> np.ndarray:
        """Score findings of any length, in bounded memory."""
        regions = _encode_regions(findings)
        pooled = np.full((len(regions), FILTERS), -np.inf, self.kernel.dtype)
        for region_ids, chunks in _batch_regions(regions):
            windows, starts = _sliding_windows(chunks)
            np.maximum.at(
                pooled, region_ids, np.maximum.reduceat(self._convolve(windows), starts)
            )
        return self._dense(_build_features(pooled, findings))[1]

    def gradients(
        self, findings: Sequence[SecretCandidate], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each parameter."""
        windows, starts = _sliding_windows(_encode_regions(findings))
        conv_out = self._convolve(windows)
        pooled = np.maximum.reduceat(conv_out, starts)
        features = _build_features(pooled, findings)
        hidden, logits = self._dense(features)

        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_pooled = (d_hidden @ self.hidden[:-1].T).reshape(pooled.shape)
        lengths = np.diff(starts, append=len(windows))
        max_mask = (conv_out == np.repeat(pooled, lengths, axis=0)).astype(
            conv_out.dtype
        )
        d_conv_out = max_mask * np.repeat(
            d_pooled / np.add.reduceat(max_mask, starts), lengths, axis=0
        )
        d_embedded = (d_conv_out @ self.kernel.T).reshape(-1, EMBEDDING)
        byte_ids = windows.ravel()
        return [
            np.stack(
                [np.bincount(byte_ids, grad, _PADDING + 1) for grad in d_embedded.T],
                axis=1,
            ),
            self.embedding[windows].reshape(len(windows), -1).T @ d_conv_out,
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        ]

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        return self.embedding[windows].reshape(len(windows), -1) @ self.kernel

    def _dense(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def init_network(rng: np.random.Generator) -> SecretNetwork:
    """Return a network with random weights and zero biases."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / np.float32(shape[0] ** 0.5)

    return SecretNetwork(
        rng.standard_normal((_PADDING + 1, EMBEDDING), np.float32) / 4,
        init_weights(KERNEL * EMBEDDING, FILTERS),
        init_weights(_N_REGIONS * FILTERS + 1, HIDDEN),
        np.zeros(HIDDEN, np.float32),
        init_weights(HIDDEN),
        np.zeros(1, np.float32),
    )


def train_network(
    findings: Sequence[SecretCandidate],
    labels: np.ndarray,
    steps: int = 500,
    batch_size: int = 48,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> SecretNetwork:
    """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    optimiser = Adam(network)
    for step in range(steps):
        batch_indices = rng.integers(len(findings), size=batch_size)
        gradients = network.gradients(
            [findings[i] for i in batch_indices], labels[batch_indices]
        )
        optimiser.step(gradients, learning_rate * (1 - step / steps))
    return network


def _encode_regions(findings: Sequence[SecretCandidate]) -> list[np.ndarray]:
    """Encode each region as UTF-8 bytes, padded so that even an empty region fills one window."""
    regions = []
    for finding in findings:
        for text in (finding.before, finding.candidate, finding.after):
            text_bytes = np.frombuffer(text.encode(), np.uint8)
            region = np.full(max(1, len(text_bytes)) + 2 * _MARGIN, _PADDING, np.int16)
            region[_MARGIN : _MARGIN + len(text_bytes)] = text_bytes
            regions.append(region)
    return regions


def _batch_regions(
    regions: Sequence[np.ndarray],
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield batches of (region indices, chunks), with each window in exactly one chunk."""
    region_ids, chunks, size = [], [], 0
    for region_id, region in enumerate(regions):
        for start in range(0, len(region) - 2 * _MARGIN, _PIECE):
            region_ids.append(region_id)
            chunks.append(region[start : start + _PIECE + 2 * _MARGIN])
            size += len(chunks[-1])
            if size >= _POSITIONS:
                yield region_ids, chunks
                region_ids, chunks, size = [], [], 0
    if chunks:
        yield region_ids, chunks


def _sliding_windows(chunks: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of bytes per kernel position, and the starting row of each chunk."""
    n_windows = np.array([len(chunk) for chunk in chunks]) - 2 * _MARGIN
    margin_offsets = np.repeat(np.arange(len(chunks)) * 2 * _MARGIN, n_windows)
    window_starts = np.arange(len(margin_offsets)) + margin_offsets
    return (
        np.concatenate(chunks)[window_starts[:, None] + np.arange(KERNEL)],
        lengths_to_offsets(n_windows)[:-1],
    )


def _build_features(
    pooled: np.ndarray, findings: Sequence[SecretCandidate]
) -> np.ndarray:
    lengths = np.array([len(finding.candidate) for finding in findings], pooled.dtype)
    return np.column_stack(
        [pooled.reshape(-1, _N_REGIONS * FILTERS), np.tanh(lengths / 48)]
    )
