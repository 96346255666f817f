"""Tests that regrouping Arrow batches is independent of Spark's batch boundaries."""

from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from samplerounds.arrow_batches import (
    rebatch,
    runs,
    to_list_array,
    list_array_to_matrix,
)
from tests.support.brute_force import pieces

batched_values = st.lists(
    st.lists(st.sampled_from(["a", "b", None]), max_size=6), max_size=6
)
no_deadline = settings(deadline=None, database=None)


def batches_of(key_lists):
    return [
        pa.record_batch({"key": pa.array(values, pa.string())}) for values in key_lists
    ]


@no_deadline
@given(batched_values)
def test_key_runs_span_batch_boundaries(key_lists):
    actual = [
        (key, sum(map(len, run)))
        for (key,), run in runs(batches_of(key_lists), ["key"])
    ]
    assert actual == [(key, len(list(run))) for key, run in groupby(chain(*key_lists))]


@no_deadline
@given(batched_values, st.integers(1, 7))
def test_rebatch_yields_requested_batch_size(key_lists, batch_size):
    actual = [
        batch["key"].to_pylist() for batch in rebatch(batches_of(key_lists), batch_size)
    ]
    assert actual == pieces(list(chain(*key_lists)), batch_size)


def test_converts_between_numpy_and_list_arrays():
    tensor = np.arange(24).reshape(2, 3, 4)
    assert to_list_array(tensor).to_pylist() == tensor.tolist()
    assert (
        list_array_to_matrix(to_list_array(tensor[0])[1:]).tolist()
        == tensor[0, 1:].tolist()
    )
