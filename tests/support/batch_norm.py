"""Textbook implementation of the standard network with batch norm, independent of samplerounds."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tests.support import brute_force as brute

BLOCKS = (1, 2)
REDUCTION_AXES = (0, 2, 3)
EPSILON = 1e-5


def add_batch_norm_tensors(model):
    model = dict(model)
    for block in BLOCKS:
        ones = np.ones((1, len(model[f"conv{block}.bias"]), 1, 1))
        for name, value in (("scale", 1), ("shift", 0), ("mean", 0), ("variance", 1)):
            model[f"{name}{block}"] = value * ones
    return model


def _extract_patches(feature_maps):
    return sliding_window_view(
        np.pad(feature_maps, ((0, 0), (0, 0), (1, 1), (1, 1))), (3, 3), (2, 3)
    )


def _stack_pool_windows(feature_maps):
    return np.stack(
        [feature_maps[:, :, row::2, column::2] for row in (0, 1) for column in (0, 1)]
    )


def forward(model, samples, training=False):
    feature_maps = brute.prepared([sample["pixels"] for sample in samples]).reshape(
        -1, 1, 28, 28
    )
    out = {}
    for block in BLOCKS:
        patches = _extract_patches(feature_maps)
        conv_out = np.einsum(
            "nircab,oiab->norc", patches, model[f"conv{block}.weight"], optimize=True
        )
        conv_out = conv_out + model[f"conv{block}.bias"][:, None, None]
        mean = (
            conv_out.mean(REDUCTION_AXES, keepdims=True)
            if training
            else model[f"mean{block}"]
        )
        variance = (
            conv_out.var(REDUCTION_AXES, keepdims=True)
            if training
            else model[f"variance{block}"]
        )
        normalised = (conv_out - mean) / np.sqrt(variance + EPSILON)
        activations = np.maximum(
            normalised * model[f"scale{block}"] + model[f"shift{block}"], 0
        )
        out[block], feature_maps = (
            patches,
            conv_out,
            normalised,
            activations,
        ), _stack_pool_windows(activations).max(axis=0)
    out["flat"] = feature_maps.reshape(len(samples), -1)
    out["hidden"] = np.maximum(
        out["flat"] @ model["fc1.weight"].T + model["fc1.bias"], 0
    )
    logits = out["hidden"] @ model["fc2.weight"].T + model["fc2.bias"]
    out["chances"] = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    return out


def _compute_gradient(model, samples, out):
    param_grads = {}
    grad = (out["chances"] - np.eye(10)[[sample["label"] for sample in samples]]) / len(
        samples
    )
    for name, inputs in (("fc2", out["hidden"]), ("fc1", out["flat"])):
        param_grads[f"{name}.weight"], param_grads[f"{name}.bias"] = (
            grad.T @ inputs,
            grad.sum(axis=0),
        )
        grad = (grad @ model[f"{name}.weight"]) * (inputs > 0)
    for block in reversed(BLOCKS):
        patches, conv_out, normalised, activations = out[block]
        max_indices = _stack_pool_windows(activations).argmax(axis=0)
        pooled_grad = grad
        grad = np.zeros_like(activations)
        for offset in range(4):
            masked_grad = np.where(
                max_indices == offset, pooled_grad.reshape(max_indices.shape), 0
            )
            grad[:, :, offset // 2 :: 2, offset % 2 :: 2] = masked_grad
        grad *= activations > 0
        param_grads[f"scale{block}"] = (grad * normalised).sum(
            REDUCTION_AXES, keepdims=True
        )
        param_grads[f"shift{block}"] = grad.sum(REDUCTION_AXES, keepdims=True)

        n = conv_out[:, 0].size
        centred = conv_out - conv_out.mean(REDUCTION_AXES, keepdims=True)
        var_eps = conv_out.var(REDUCTION_AXES, keepdims=True) + EPSILON
        normalised_grad = grad * model[f"scale{block}"]
        variance_grad = (normalised_grad * centred * -0.5 * var_eps**-1.5).sum(
            REDUCTION_AXES, keepdims=True
        )
        mean_grad = (-normalised_grad / np.sqrt(var_eps)).sum(
            REDUCTION_AXES, keepdims=True
        )
        grad = (
            normalised_grad / np.sqrt(var_eps)
            + variance_grad * 2 * centred / n
            + mean_grad / n
        )

        param_grads[f"conv{block}.bias"] = grad.sum(REDUCTION_AXES)
        param_grads[f"conv{block}.weight"] = np.einsum(
            "norc,nircab->oiab", grad, patches, optimize=True
        )
        flipped_kernels = model[f"conv{block}.weight"][:, :, ::-1, ::-1]
        grad = np.einsum(
            "norcab,oiab->nirc", _extract_patches(grad), flipped_kernels, optimize=True
        )
    return param_grads


def train_on_batches(model, batches):
    """Run one Adam step per batch and return the model with updated running statistics."""
    running_stats = {
        name: model[name] for name in model if name.startswith(("mean", "variance"))
    }

    def update_stats_and_compute_gradient(current_model, batch):
        out = forward(current_model, batch, training=True)
        for block in BLOCKS:
            conv_out = out[block][1]
            batch_stats = {
                "mean": conv_out.mean(REDUCTION_AXES),
                "variance": conv_out.var(REDUCTION_AXES, ddof=1),
            }
            for name, value in batch_stats.items():
                key = f"{name}{block}"
                running_stats[key] = (
                    0.9 * running_stats[key] + 0.1 * value[:, None, None]
                )
        return _compute_gradient(current_model, batch, out)

    return (
        brute.run_adam(model, batches, gradient_of=update_stats_and_compute_gradient)[0]
        | running_stats
    )
