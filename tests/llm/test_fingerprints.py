"""Test sketch subtraction and peeling against Python set differences."""

import pytest
from xxhash import xxh64_intdigest

from samplerounds.llm import fingerprints
from samplerounds.runtime import create_small_frame
from tests.llm.corpus import is_jvm_only_plan
from tests.support.frames import get_physical_plan

SPARK_HASH_SEED = 42


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def digests(text):
    paragraphs = {line.strip(" \t") for line in (text or "").splitlines()} - {""}
    return {
        (xxh64_intdigest(p, SPARK_HASH_SEED) + 2**63) % 2**64 - 2**63
        for p in paragraphs
    }


PAIRS = [
    (None, ""),
    (None, "one"),
    ("a\nb\nb\n\n", " b\r\na"),
    (make_paragraphs(range(5000)), make_paragraphs(range(3, 5002))),
    (make_paragraphs(range(3000)), make_paragraphs(range(2000, 6000))),
    *(
        (make_paragraphs(range(n)), make_paragraphs(range(n // 2, 2 * n)))
        for n in range(1, 60)
    ),
    *[("the same row", "twice")] * 2,
]


@pytest.fixture(scope="module")
def compared(spark):
    rows = [
        {"old": old, "new": new, "changes": "replaced", "width": "kept"}
        for old, new in PAIRS
    ]
    df = create_small_frame(
        spark, rows, "old string, new string, changes string, width string"
    )
    return fingerprints.compare_versions(df.repartition(4), "old", "new").toArrow()


def test_recovers_exact_paragraph_diff(compared):
    assert compared["width"].to_pylist() == ["kept"] * len(PAIRS)
    for row in compared.to_pylist():
        old = digests(row["old"])
        new = digests(row["new"])
        changes = row["changes"]
        assert (changes["removed"], changes["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1.0
        )
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)


def test_sketch_width_scales_with_diff_size_not_text_length(compared):
    widths = {
        (row["old"], row["new"]): row["changes"]["width"]
        for row in compared.to_pylist()
    }
    assert widths[PAIRS[3]] == fingerprints.SKETCH_WIDTH
    assert 6000 < fingerprints.N_SKETCH_ROWS * widths[PAIRS[4]] < 6000 * 6


def test_diffs_stored_fingerprints_without_source_text(spark, compared):
    stored_df = spark.createDataFrame(compared.drop_columns(["old", "new"]))
    sketches = (
        fingerprints.parse_fingerprint(f"{version}_fingerprint")
        for version in ("old", "new")
    )
    for changes, diff in stored_df.select(
        "changes", fingerprints.diff_sketches(*sketches)
    ).collect():
        assert diff.complete == (changes.width == fingerprints.SKETCH_WIDTH)
        assert not diff.complete or diff[1:] == changes[:2]


def test_compare_versions_runs_in_jvm_without_shuffle(spark, capsys):
    texts_df = spark.range(1).selectExpr("string(id) AS text")
    plan = get_physical_plan(
        fingerprints.compare_versions(texts_df, "text", "text"), capsys
    )
    assert is_jvm_only_plan(plan) and "Exchange" not in plan
    assert (
        fingerprints.compare_versions(texts_df.limit(0), "text", "text").collect() == []
    )
