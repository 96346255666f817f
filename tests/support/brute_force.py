"""Naive implementation of the standard network and its training, independent of samplerounds.

A model is a dict of tensors. A sample is a dict with 784 ``pixels`` and an integer ``label``.
"""

from collections import defaultdict
from itertools import product

import numpy as np

KERNEL_OFFSETS = list(product(range(3), range(3)))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def split_into_shards(samples, column, n_shards):
    groups = group_by(samples, lambda sample: sample[column] % n_shards)
    return [groups[shard] for shard in range(n_shards)]


def pieces(rows, size):
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def prepared(pixels):
    return (np.asarray(pixels, dtype=float) / 255 - 0.1307) / 0.3081


def _zero_pad(feature_maps):
    return np.pad(feature_maps, ((0, 0), (0, 0), (1, 1), (1, 1)))


def _window(padded, dy, dx):
    size = padded.shape[-1] - 2
    return padded[:, :, dy : dy + size, dx : dx + size]


def _conv(model, name, feature_maps):
    """Convolve without BLAS, whose position-dependent rounding would break ties in max pooling."""
    kernels = model[f"{name}.weight"]
    padded = _zero_pad(feature_maps)
    terms = (
        np.einsum("oi,nirc->norc", kernels[:, :, dy, dx], _window(padded, dy, dx))
        for dy, dx in KERNEL_OFFSETS
    )
    return sum(terms) + model[f"{name}.bias"][:, None, None]


def _slice_pool_windows(feature_maps):
    return [
        feature_maps[:, :, row::2, column::2] for row in (0, 1) for column in (0, 1)
    ]


def forward(model, samples):
    """Return the output of every layer. Feature maps have axes (sample, channel, row, column)."""
    out = {
        "pool0": prepared([sample["pixels"] for sample in samples]).reshape(
            -1, 1, 28, 28
        )
    }
    for block in (1, 2):
        out[f"conv{block}"] = _conv(model, f"conv{block}", out[f"pool{block - 1}"])
        out[f"pool{block}"] = np.max(
            _slice_pool_windows(np.maximum(out[f"conv{block}"], 0)), axis=0
        )
    out["flat"] = out["pool2"].reshape(len(samples), -1)
    out["fc1"] = out["flat"] @ model["fc1.weight"].T + model["fc1.bias"]
    out["hidden"] = np.maximum(out["fc1"], 0)
    out["logits"] = out["hidden"] @ model["fc2.weight"].T + model["fc2.bias"]
    return out


def outputs(model, samples, layer):
    """Yield each sample paired with its output from the given layer."""
    for batch in pieces(samples, 200):
        yield from zip(batch, forward(model, batch)[layer])


def score_samples(model, samples):
    """Return copies of the samples with logits, prediction, confidence, correctness and loss."""
    rows = []
    for sample, logits in outputs(model, samples, "logits"):
        log_sum_exp = np.logaddexp.reduce(logits)
        label = sample["label"]
        row = dict(
            sample,
            logits=logits,
            prediction=int(logits.argmax()),
            right=None,
            loss=None,
        )
        row["confidence"] = np.exp(logits.max() - log_sum_exp)
        if label in range(10):
            row.update(
                right=row["prediction"] == label, loss=log_sum_exp - logits[label]
            )
        rows.append(row)
    return rows


def summarise_scores(rows):
    """Return the total count, correct count, accuracy and mean loss of scored samples."""
    if not rows:
        return 0, 0, 0.0, None
    n_correct = sum(row["right"] for row in rows)
    return (
        len(rows),
        n_correct,
        n_correct / len(rows),
        np.mean([row["loss"] for row in rows]),
    )


def evaluate_model(model, samples):
    """Return the model's accuracy and mean loss on the samples."""
    return summarise_scores(score_samples(model, samples))[2:]


def gradient(model, samples):
    """Compute the gradient of the mean loss with respect to each model tensor."""
    param_grads = {name: np.zeros_like(tensor) for name, tensor in model.items()}
    for batch in pieces(samples, 200):
        out = forward(model, batch)
        probs = np.exp(
            out["logits"] - np.logaddexp.reduce(out["logits"], axis=1, keepdims=True)
        )
        grad = (probs - np.eye(10)[[sample["label"] for sample in batch]]) / len(
            samples
        )
        for name, inputs in (("fc2", out["hidden"]), ("fc1", out["flat"])):
            param_grads[f"{name}.weight"] += grad.T @ inputs
            param_grads[f"{name}.bias"] += grad.sum(axis=0)
            grad = (grad @ model[f"{name}.weight"]) * (inputs > 0)
        grad = grad.reshape(out["pool2"].shape)
        for block in (2, 1):
            grad = _backprop_block(model, out, block, grad, param_grads)
    return param_grads


def _backprop_block(model, out, block, pooled_grad, param_grads):
    name = f"conv{block}"
    padded = _zero_pad(out[f"pool{block - 1}"])
    max_indices = np.argmax(_slice_pool_windows(np.maximum(out[name], 0)), axis=0)
    grad = np.zeros_like(out[name])
    input_grad = np.zeros_like(padded)
    for offset, grad_view in enumerate(_slice_pool_windows(grad)):
        grad_view += np.where(max_indices == offset, pooled_grad, 0)
    grad *= out[name] > 0
    param_grads[f"{name}.bias"] += grad.sum(axis=(0, 2, 3))
    for dy, dx in KERNEL_OFFSETS:
        kernel = model[f"{name}.weight"][:, :, dy, dx]
        inputs = _window(padded, dy, dx)
        param_grads[f"{name}.weight"][:, :, dy, dx] += np.tensordot(
            grad, inputs, [(0, 2, 3), (0, 2, 3)]
        )
        _window(input_grad, dy, dx)[...] += np.einsum(
            "oi,norc->nirc", kernel, grad, optimize=True
        )
    return _window(input_grad, 1, 1)


def run_adam(model, batches, rate=0.0005, gradient_of=gradient):
    """Run one Adam step per non-empty batch from fresh state; return the model and both moments."""
    model = dict(model)
    m = {name: np.zeros_like(tensor) for name, tensor in model.items()}
    v = dict(m)
    for t, batch in enumerate(filter(None, batches), start=1):
        for name, g in gradient_of(model, batch).items():
            m[name] = 0.9 * m[name] + 0.1 * g
            v[name] = 0.999 * v[name] + 0.001 * g**2
            update = m[name] / (1 - 0.9**t) / (np.sqrt(v[name] / (1 - 0.999**t)) + 1e-8)
            model[name] = model[name] - rate * update
    return model, m, v


def average_models(models):
    return {
        name: sum(model[name] for model in models) / len(models) for name in models[0]
    }


def train(model, shards, n_rounds, make_batches=lambda shard: [shard], **options):
    """Return the initial model followed by the global model after each round."""
    models = [model]
    for _ in range(n_rounds):
        local_models = [
            run_adam(models[-1], make_batches(shard), **options)[0] for shard in shards
        ]
        models.append(average_models(local_models))
    return models


def distance(left, right):
    return np.sqrt(sum(((left[name] - right[name]) ** 2).sum() for name in left))


def explode_parameters(*models):
    """Return one tuple per parameter: tensor name, flat index and its value in each model."""
    return [
        (name, idx, *values)
        for name in models[0]
        for idx, values in enumerate(
            zip(*(model[name].ravel().tolist() for model in models))
        )
    ]
