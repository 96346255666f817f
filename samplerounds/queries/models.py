"""Queries that initialise, save and load models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from samplerounds.queries.inputs import SEED
from samplerounds.runtime import new_work_dir
from samplerounds.sources.model_store import (
    ModelStore,
    explode_parameters,
    generate_random_tensors,
    load_network,
    compute_tensor_checksums,
)
from samplerounds.sources.tables import read_table


def init_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise and save a seeded random model with the layer widths of ``full_start``.

    Returns one row per parameter. Values are drawn uniformly from +/- 1/sqrt(fan_in) to keep the
    initial activations at a moderate scale.
    """
    network = load_network(read_table(spark, data_dir, "model_tensors"), "full_start")
    tensors = generate_random_tensors(spark, network, SEED)
    store = ModelStore(spark, new_work_dir(spark, "models"))
    store.save_all(tensors.withColumn("model_name", lit("initial")), network)
    return explode_parameters(store.tensors("initial"))


def save_and_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all models to a new store, overwrite ``full_saved``, and checksum the reloaded tensors.

    Matching checksums before and after confirm that the round trip preserves values and their order.
    """
    store = ModelStore(spark, new_work_dir(spark, "models"))
    store.save_all(read_table(spark, data_dir, "model_tensors"))
    store.save("full_saved", store.load("full_saved"))
    return compute_tensor_checksums(store.checked_tensors())


MODEL_CHECKSUMS_SQL = """
    SELECT model_name, tensor, shape, len(vals) AS n_values,
        list_sum(list_transform(vals, lambda v: abs(v::DOUBLE))) AS abs_sum,
        list_sum(list_transform(vals, lambda v, place: place * abs(v::DOUBLE))) AS weighted_sum
    FROM model_tensors
"""
