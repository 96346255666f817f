"""Parse and validate class labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from samplerounds.constants import N_CLASSES

# An optional sign and ASCII digits, allowing leading and trailing spaces, tabs and line breaks.
_INTEGER_PATTERN = r"\A[ \t\r\n]*+([+-]?[0-9]++)[ \t\r\n]*+\z"


def parse_label(text: Column) -> Column:
    """Parse the text as a 32-bit integer, returning null on failure."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("int")


def is_valid_class(label: Column) -> Column:
    """Check whether an integer label is a valid digit class. Never returns null."""
    return label.isNotNull() & label.between(0, N_CLASSES - 1)


def get_label_error(text: Column) -> Column:
    """Return the error code ('no_label', 'bad_label' or 'unknown_class'), or null if valid."""
    return (
        when(text.isNull(), "no_label")
        .when(~text.rlike(_INTEGER_PATTERN), "bad_label")
        .when(~is_valid_class(parse_label(text)), "unknown_class")
    )
