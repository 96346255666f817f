"""Shared SQL fragments for validating raw samples and selecting valid rows."""

PIXELS_IN_RANGE = (
    "len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = len(pixels)"
)
IS_VALID_IMAGE = f"coalesce(height = 28 AND width = 28 AND len(pixels) = 784 AND {PIXELS_IN_RANGE}, false)"
LABEL_TEXT = "trim(label, ' ' || chr(9) || chr(10) || chr(13))"
IS_VALID_LABEL_TEXT = (
    f"coalesce(regexp_full_match({LABEL_TEXT}, '[+]?0*[0-9]|-0+'), false)"
)
PIXEL_SUM = "coalesce(sum(list_sum(pixels)), 0)::BIGINT"
STANDARDISED_PIXELS = (
    "list_transform(pixels, lambda p: ((p / 255 - 0.1307) / 0.3081)::FLOAT)"
)
VALID_TRAIN_SAMPLES = (
    f"SELECT * FROM train_samples WHERE {IS_VALID_IMAGE} AND label BETWEEN 0 AND 9"
)
VALID_ARRIVALS = f"""
    SELECT * REPLACE (right({LABEL_TEXT}, 1)::INTEGER AS label)
    FROM sample_arrivals WHERE {IS_VALID_IMAGE} AND {IS_VALID_LABEL_TEXT}
"""
