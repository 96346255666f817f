"""Batch and streaming inference with a broadcast model, without shuffling the input."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from samplerounds.arrow_batches import (
    Batches,
    build_record_batch,
    to_list_array,
    list_array_to_matrix,
)
from samplerounds.functions import scores
from samplerounds.networks.model import Model
from samplerounds.operators.parameters import BroadcastModels
from samplerounds.runtime import arrow_schema, map_batches

# Outputs can be a hundred times as large as inputs, so tasks emit them in small batches.
_ROWS_PER_BATCH = 256
_UNIT_TOTALS_SCHEMA = (
    "layer string, unit int, n_cells long, n_active long, total double, largest double"
)


def with_layer_output(
    samples: DataFrame,
    model: Model,
    layer_name: str,
    output_column: str,
    by_channel: bool = False,
) -> DataFrame:
    """Replace the network's input column with the named layer's output, preserving nulls.

    Feature maps are flattened in (channel, row, column) order into a single array, or into one
    array per channel if ``by_channel`` is set.
    """
    network = model.network
    if layer_name not in (layer.name for layer in network.layers):
        raise ValueError(f"the network has no layer named {layer_name!r}")
    broadcast_models = BroadcastModels(samples.sparkSession, [model])
    array_type = ArrayType(
        FloatType() if model.params.dtype == np.float32 else DoubleType()
    )
    output_field = StructField(
        output_column, ArrayType(array_type) if by_channel else array_type
    )
    output_type = arrow_schema(StructType([output_field])).field(0).type
    passthrough_fields = [
        field for field in samples.schema if field.name != network.input_column
    ]

    def apply_model(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                rows = batch[start : start + _ROWS_PER_BATCH]
                result = _outputs(
                    broadcast_models[0],
                    rows[network.input_column],
                    layer_name,
                    by_channel,
                )
                passthrough = rows.drop_columns(network.input_column)
                yield passthrough.append_column(output_column, result.cast(output_type))

    return map_batches(
        samples, apply_model, StructType([*passthrough_fields, output_field])
    )


def _outputs(
    model: Model, inputs: pa.ListArray, layer_name: str, by_channel: bool
) -> pa.Array:
    if inputs.null_count == len(inputs):
        return pa.nulls(len(inputs))
    if inputs.null_count:
        is_not_null = inputs.is_valid()
        indices = pc.subtract(pc.cumulative_sum(is_not_null.cast(pa.int32())), 1)
        outputs = _outputs(model, inputs.drop_null(), layer_name, by_channel)
        return outputs.take(pc.if_else(is_not_null, indices, None))
    outputs = _reshape_by_sample(
        model.outputs(list_array_to_matrix(inputs), layer_name)
    )
    return to_list_array(outputs if by_channel else outputs.reshape(len(outputs), -1))


def _reshape_by_sample(activation: np.ndarray) -> np.ndarray:
    """Reshape an activation to axes (sample, unit, cell); a dense unit has one cell."""
    if activation.ndim == 2:
        return activation.T[:, :, None]
    maps = activation.swapaxes(0, 3)
    return maps.reshape(*maps.shape[:2], -1)


def extract_feature_maps(
    samples: DataFrame, model: Model, layer_name: str
) -> DataFrame:
    """Return one row per sample and ``channel``, with the layer's feature map in ``vals``."""
    maps = with_layer_output(samples, model, layer_name, "_maps", by_channel=True)
    return maps.select("*", posexplode("_maps").alias("channel", "vals")).drop("_maps")


def predict(samples: DataFrame, model: Model) -> DataFrame:
    """Replace the network's input column with ``logits``, ``prediction`` and ``confidence``."""
    logits = col("logits")
    return with_layer_output(
        samples, model, model.network.layers[-1].name, "logits"
    ).withColumns(
        {
            "prediction": scores.predicted_class(logits),
            "confidence": scores.confidence(logits),
        }
    )


def predict_labelled(samples: DataFrame, model: Model) -> DataFrame:
    """Run ``predict`` and add ``is_correct`` and ``loss``; both are null if ``label`` is null."""
    label = col("label")
    return predict(samples, model).withColumns(
        {
            "is_correct": col("prediction") == label,
            "loss": scores.cross_entropy(col("logits"), label),
        }
    )


def unit_activity(samples: DataFrame, model: Model, layers: Sequence[str]) -> DataFrame:
    """Compute the activation rate, mean and maximum for each channel or unit of the named layers.

    Statistics cover the post-ReLU outputs over all samples and cells. Tasks pre-aggregate to one
    row per unit, so raw activations are never shuffled.
    """
    broadcast_models = BroadcastModels(samples.sparkSession, [model])
    input_column = model.network.input_column
    batch_schema = arrow_schema(_UNIT_TOTALS_SCHEMA)

    def aggregate_activations(batches: Batches) -> Batches:
        for batch in batches:
            for layer, totals in _compute_unit_totals(
                broadcast_models[0], list_array_to_matrix(batch[input_column]), layers
            ):
                units = np.arange(len(totals["total"]))
                yield build_record_batch(
                    batch_schema, len(units), {"layer": layer, "unit": units, **totals}
                )

    return (
        map_batches(
            samples.select(input_column), aggregate_activations, _UNIT_TOTALS_SCHEMA
        )
        .groupBy("layer", "unit")
        .agg(
            (F.sum("n_active") / F.sum("n_cells")).alias("active_share"),
            (F.sum("total") / F.sum("n_cells")).alias("mean_output"),
            F.max("largest").alias("max_output"),
        )
    )


def _compute_unit_totals(
    model: Model, inputs: np.ndarray, layers: Sequence[str]
) -> Iterator[tuple[str, dict]]:
    totals = {
        name: dict(n_cells=0, n_active=0, total=0.0, largest=0.0) for name in layers
    }
    for name, output in model.activations(inputs):
        if layer_totals := totals.get(name):
            rectified = np.maximum(output, 0)
            reduce_axes = (1,) if rectified.ndim == 2 else (0, 2, 3)
            layer_totals["n_active"] += np.count_nonzero(rectified, reduce_axes)
            layer_totals["total"] += rectified.sum(reduce_axes, dtype=float)
            layer_totals["largest"] = np.maximum(
                layer_totals["largest"], rectified.max(reduce_axes)
            )
            layer_totals["n_cells"] += rectified.size // len(layer_totals["total"])
    return iter(totals.items())
