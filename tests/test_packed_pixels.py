"""Tests for packing frequently read images into bytes for caching. All images are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from samplerounds.arrow_batches import to_binary_array, list_array_to_matrix
from samplerounds.runtime import arrow_schema
from tests.support.frames import SAMPLES

PIXELS_TYPE = pa.list_(pa.int16())


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_packing_is_lossless_for_sliced_batches(kind):
    images = [[0, 255, 7], [128, 1, 0], [3, 4, 5], [0, 0, 200]]
    packed = to_binary_array(pa.array(images, PIXELS_TYPE)[1:]).cast(kind)
    assert list_array_to_matrix(packed).tolist() == images[1:]
    assert list_array_to_matrix(packed[1:]).tolist() == images[2:]
    assert list_array_to_matrix(packed[1:2]).tolist() == images[2:3]


@pytest.mark.parametrize("image", [[0, 256], [-1, 0], [0, None], None])
def test_rejects_invalid_greyscale_images(image):
    with pytest.raises(pa.ArrowInvalid):
        to_binary_array(pa.array([[1, 2], image], PIXELS_TYPE))
