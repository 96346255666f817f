"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs).

A sketch has three rows of ``width`` cells. Each paragraph digest is hashed to one cell per row, and
each cell stores a count, the XOR of its digests and the XOR of their checksums. Subtracting two
sketches cancels their shared paragraphs. The difference is decoded by peeling: a pure cell (one
with a single digest) yields that digest, and removing it can make other cells pure. If decoding
stalls, it is retried with wider sketches.

Sketches are sparse arrays of non-empty cells, built by sorting, so cost scales with the number of
paragraphs rather than the width. Everything is a column expression, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    raise_error,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from samplerounds.llm.columns import let

N_SKETCH_ROWS = 3
# Sketches of this width recover up to about thirty differing paragraphs.
SKETCH_WIDTH = 16

_GROWTH_BITS = 2
# Neither limit is a constraint in practice: the final width far exceeds any text's length, and a
# sketch that needs more passes is retried at a larger width, where it needs only a few.
_MAX_ATTEMPTS = 20
_MAX_PASSES = 24

_CELL_TYPE = "struct<place: long, count: int, digests: long, checks: int>"
# Fingerprints serialize each cell's fields as hexadecimal numbers, in the order above.
_FIELD_MARK, _CELL_MARK = ":", ";"


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs (its non-blank lines)."""
    lines = split(replace(coalesce(text, lit("")), lit("\r"), lit("\n")), "\n")
    trimmed = array_remove(transform(lines, lambda line: btrim(line, lit(" \t"))), "")
    return array_distinct(transform(trimmed, lambda paragraph: xxhash64(paragraph)))


def sketch(digests: Column, width: Column | int = SKETCH_WIDTH) -> Column:
    """Build a sketch from an array of distinct digests."""
    return _aggregate_cells(_build_sketch_entries(digests, lit(width).cast("long")))


def serialize_sketch(cells: Column) -> Column:
    """Serialize a sketch to a string for storage or comparison. See ``parse_fingerprint``."""

    def serialize_cell(cell: Column) -> Column:
        fields = (F.hex(cell[name]) for name in ("place", "count", "digests", "checks"))
        return concat_ws(_FIELD_MARK, *fields)

    return concat(
        array_join(transform(cells, serialize_cell), _CELL_MARK), lit(_CELL_MARK)
    )


def parse_fingerprint(fingerprint: Column | str) -> Column:
    """Deserialize a fingerprint string into a sketch."""

    def parse_cell(fields: Column) -> Column:
        return _build_cell(
            *(conv(fields[i], 16, -10).cast("long") for i in range(4))
        ).cast(_CELL_TYPE)

    cells = array_remove(split(fingerprint, _CELL_MARK), "")
    return transform(cells, lambda text: let(split(text, _FIELD_MARK), parse_cell))


def diff_sketches(
    old: Column, new: Column, width: Column | int = SKETCH_WIDTH
) -> Column:
    """Subtract two sketches of the same width and decode the difference by peeling.

    Returns a struct with the ``removed`` and ``added`` digests and a ``complete`` flag that is true
    if all of them were recovered. The original texts are not needed.
    """
    width = lit(width).cast("long")

    def peel(state: Column) -> Column:
        def remove_pure(remaining: Column, pure: Column) -> Column:
            inverse_entries = transform(
                pure, lambda x: _build_digest_entries(x["digest"], -x["sign"], width)
            )
            entries = concat(remaining, flatten(inverse_entries))
            decoded = concat(state["found"], pure)
            return _named_struct(entries=entries, found=decoded, moved=size(pure) > 0)

        remaining = _aggregate_cells(state["entries"])
        return let(
            remaining,
            lambda cells: let(
                _find_pure_digests(cells, width), lambda pure: remove_pure(cells, pure)
            ),
        )

    def build_result(state: Column) -> Column:
        def filter_by_sign(sign: int) -> Column:
            return sort_array(
                F.filter(state["found"], lambda x: x["sign"] == sign)["digest"]
            )

        is_complete = size(state["entries"]) == 0
        return _named_struct(
            complete=is_complete, removed=filter_by_sign(1), added=filter_by_sign(-1)
        )

    negated = transform(
        new, lambda c: _build_cell(c["place"], -c["count"], c["digests"], c["checks"])
    )
    empty_array = array().cast("array<struct<digest: long, sign: int>>")
    initial_state = _named_struct(
        entries=concat(old, negated), found=empty_array, moved=lit(True)
    )
    return _iterate_while(
        peel, initial_state, lambda state: state["moved"], _MAX_PASSES, build_result
    )


def version(text: Column | str) -> Column:
    """Return a struct of a text's paragraph ``digests`` and ``sketch`` for ``diff_versions``."""
    return let(
        paragraph_digests(text),
        lambda digests: _named_struct(digests=digests, sketch=sketch(digests)),
    )


def diff_versions(old: Column, new: Column) -> Column:
    """Diff two ``version`` columns, widening the sketches until decoding succeeds.

    Returns a struct with the ``removed`` and ``added`` digests, the ``width`` that recovered them,
    and ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def try_next_width(state: Column) -> Column:
        width = shiftleft(state["width"], _GROWTH_BITS)
        sketches = (
            when(width == SKETCH_WIDTH, doc["sketch"]).otherwise(
                _build_sketch_entries(doc["digests"], width)
            )
            for doc in (old, new)
        )
        return _named_struct(width=width, found=diff_sketches(*sketches, width))

    def build_result(state: Column) -> Column:
        removed = state["found"]["removed"]
        added = state["found"]["added"]
        n_old = size(old["digests"])
        similarity = try_divide(n_old - size(removed), n_old + size(added))
        result = _named_struct(
            removed=removed,
            added=added,
            width=state["width"],
            likeness=coalesce(similarity, lit(1.0)),
        )
        return when(state["found"]["complete"], result).otherwise(
            raise_error("no sketch was wide enough")
        )

    empty_array = array().cast("array<long>")
    initial_state = _named_struct(
        width=lit(SKETCH_WIDTH >> _GROWTH_BITS).cast("long"),
        found=_named_struct(
            complete=lit(False), removed=empty_array, added=empty_array
        ),
    )
    return _iterate_while(
        try_next_width,
        initial_state,
        lambda state: ~state["found"]["complete"],
        _MAX_ATTEMPTS,
        build_result,
    )


def compare_versions(df: DataFrame, old_text_col: str, new_text_col: str) -> DataFrame:
    """Add ``old_fingerprint``, ``new_fingerprint`` and ``changes`` (see ``diff_versions``).

    Rows are processed independently and other columns are preserved. Null text is treated as empty,
    with no paragraphs. Duplicate paragraphs count once, and paragraph order is ignored.
    """
    versions = col("changes")
    versions_df = df.withColumn(
        "changes", _named_struct(old=version(old_text_col), new=version(new_text_col))
    )
    return versions_df.withColumns(
        {
            "old_fingerprint": serialize_sketch(versions["old"]["sketch"]),
            "new_fingerprint": serialize_sketch(versions["new"]["sketch"]),
            "changes": diff_versions(versions["old"], versions["new"]),
        }
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _iterate_while(
    step: Callable,
    initial_state: Column,
    condition: Callable,
    max_iterations: int,
    finish: Callable,
) -> Column:
    """Apply ``step`` while ``condition`` holds, up to ``max_iterations`` times, then ``finish``."""
    return aggregate(
        sequence(lit(1), lit(max_iterations)),
        initial_state,
        lambda state, _: when(condition(state), step(state)).otherwise(state),
        finish,
    )


def _build_cell(
    index: Column, count: Column, digest_xor: Column, checksum_xor: Column
) -> Column:
    return _named_struct(
        place=index, count=count, digests=digest_xor, checks=checksum_xor
    )


def _cell_index(digest: Column, row: Column, width: Column) -> Column:
    """Return a digest's cell index for a row. Rows are interleaved; the width salts the hash."""
    return pmod(xxhash64(digest, width + row), width) * N_SKETCH_ROWS + row


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(F.hash(digest), 1)


def _build_digest_entries(digest: Column, count: Column, width: Column) -> Column:
    indices = (
        _cell_index(digest, lit(row).cast("long"), width)
        for row in range(N_SKETCH_ROWS)
    )
    return array(
        *(_build_cell(index, count, digest, _checksum(digest)) for index in indices)
    )


def _build_sketch_entries(digests: Column, width: Column) -> Column:
    """Build a sketch's raw entries, before aggregation by cell index."""
    return flatten(
        transform(digests, lambda digest: _build_digest_entries(digest, lit(1), width))
    )


def _find_pure_digests(cells: Column, width: Column) -> Column:
    """Return the distinct digests in pure (single-digest) cells, each with its sign."""

    def is_pure(cell: Column) -> Column:
        digest, index = cell["digests"], cell["place"]
        return (
            (F.abs(cell["count"]) == 1)
            & (cell["checks"] == _checksum(digest))
            & (index == _cell_index(digest, index % N_SKETCH_ROWS, width))
        )

    pure_cells = F.filter(cells, is_pure)
    return array_distinct(
        transform(
            pure_cells, lambda c: _named_struct(digest=c.digests, sign=c["count"])
        )
    )


def _aggregate_cells(entries: Column) -> Column:
    """Aggregate entries by cell index and drop cells that cancel out."""

    def merge_cells(a: Column, b: Column) -> Column:
        digest_xor, checksum_xor = (
            a[name].bitwiseXOR(b[name]) for name in ("digests", "checks")
        )
        return _build_cell(
            b["place"], a["count"] + b["count"], digest_xor, checksum_xor
        )

    def aggregate_runs(sorted_entries: Column) -> Column:
        def mark_run_start(entry: Column, i: Column) -> Column:
            return when(
                ~entry["place"].eqNullSafe(get(sorted_entries, i - 1)["place"]), i
            )

        def reduce_run(starts: Column, start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(sorted_entries))
            return aggregate(
                F.slice(sorted_entries, start + 2, end - start - 1),
                sorted_entries[start],
                merge_cells,
            )

        return let(
            F.filter(
                transform(sorted_entries, mark_run_start), lambda i: i.isNotNull()
            ),
            lambda starts: transform(
                starts, lambda start, run_index: reduce_run(starts, start, run_index)
            ),
        )

    cells = let(sort_array(entries), aggregate_runs)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["digests"] != 0))
