"""Compare a DataFrame with expected rows, ignoring row order and floating-point rounding."""

import numpy as np
import pyarrow as pa

from samplerounds.runtime import arrow_schema


def assert_rows(actual, expected, schema=None, tolerance=1e-9):
    """Assert that column names, types and values match.

    ``expected`` is an Arrow table, or an iterable of tuples if ``schema`` is given.
    """
    actual = actual.toArrow()
    if schema is not None:
        schema = arrow_schema(schema)
        expected = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in expected], schema
        )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending") for field in actual.schema if _is_sortable(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        _assert_column(name, left, right, tolerance)


def _is_sortable(data_type):
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _assert_column(name, actual, expected, tolerance):
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_column(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, name
    left, right = (
        c.drop_null().to_numpy(zero_copy_only=False) for c in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            left, right, rtol=tolerance, atol=tolerance / 10, err_msg=name
        )
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)
