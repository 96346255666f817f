"""Validate, scale and standardise images stored in the height, width and pixels columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    lit,
    size,
    transform,
    when,
)

from samplerounds.constants import (
    GREY_MEAN,
    GREY_STD,
    MAX_GREY,
    PIXELS_PER_IMAGE,
    IMAGE_SIZE,
)
from samplerounds.functions.numbers import null_to_zero

IMAGE_ERRORS = NO_IMAGE, BAD_SIZE, BAD_PIXEL = ("no_image", "bad_size", "bad_pixel")


def _has_valid_pixel_values() -> Column:
    """Validate pixels with codegen-enabled functions; a lambda would be interpreted per pixel."""
    in_range = (array_min("pixels") >= 0) & (array_max("pixels") <= MAX_GREY)
    # For an absent value, array_contains returns null if and only if a pixel is null.
    has_no_nulls = array_contains("pixels", lit(-1).cast("short")).isNotNull()
    return has_no_nulls & coalesce(in_range, lit(True))


def _has_expected_size() -> Column:
    dimensions_match = col("height").eqNullSafe(IMAGE_SIZE) & col("width").eqNullSafe(
        IMAGE_SIZE
    )
    return dimensions_match & size("pixels").eqNullSafe(PIXELS_PER_IMAGE)


def is_grey_image() -> Column:
    """Check for an 8-bit greyscale image of any size that matches its declared dimensions."""
    height, width = col("height"), col("width")
    size_matches = (
        (height > 0) & (width > 0) & (size("pixels") == height.cast("long") * width)
    )
    return size_matches.eqNullSafe(True) & _has_valid_pixel_values()


def is_valid_image() -> Column:
    """Check for the 28 x 28, 8-bit greyscale image the network expects. Never returns null."""
    return _has_expected_size() & _has_valid_pixel_values()


def get_image_error() -> Column:
    """Return the first matching error code in ``IMAGE_ERRORS``, or null if the image is valid."""
    return (
        when(col("pixels").isNull(), NO_IMAGE)
        .when(~_has_expected_size(), BAD_SIZE)
        .when(~_has_valid_pixel_values(), BAD_PIXEL)
    )


def scale(pixel: Column) -> Column:
    """Scale a pixel value to [0, 1]."""
    return pixel / float(MAX_GREY)


def standardize(
    scaled: Column, mean: float = GREY_MEAN, std: float = GREY_STD
) -> Column:
    """Convert a scaled pixel value to a z-score."""
    return (scaled - mean) / std


def scale_pixels(pixels: Column | str = "pixels") -> Column:
    """Scale all pixels to [0, 1] as single-precision floats."""
    return transform(pixels, lambda pixel: scale(pixel).cast("float"))


def preprocess_pixels(
    pixels: Column | str = "pixels", mean: float = GREY_MEAN, std: float = GREY_STD
) -> Column:
    """Scale and standardise all pixels in one pass, returning single-precision floats."""
    return transform(
        pixels, lambda pixel: standardize(scale(pixel), mean, std).cast("float")
    )


def pixel_sum(pixels: Column | str = "pixels") -> Column:
    """Sum the non-null pixels as a checksum for stored images. Return 0 if there are none."""
    # Remove zeros first: that is much cheaper than running the interpreted lambda on them.
    nonzero_pixels = array_remove(pixels, lit(0).cast("short"))
    return null_to_zero(
        aggregate(
            nonzero_pixels,
            lit(0).cast("long"),
            lambda acc, pixel: acc + null_to_zero(pixel),
        )
    )
