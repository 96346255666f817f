"""Test chunk boundaries, and check passage deduplication against a naive substring search."""

import numpy as np
import pyarrow as pa

from samplerounds.llm import gear_chunks
from samplerounds.llm.substring_dedup import MIN_BYTES, remove_repeated_passages
from samplerounds.llm.text_batches import utf8_bytes
from tests.llm.corpus import documents, sort_nulls_first, generate_text

PASSAGE = generate_text("passage", 51)
CJK_TEXT = "".join(chr(0x4E00 + n * n % 1999) for n in range(400))


def get_chunk_boundaries(*texts):
    return gear_chunks.find_chunk_boundaries(*utf8_bytes(pa.array(texts))).tolist()


def chunks(text):
    boundaries = get_chunk_boundaries(text)
    return [
        text.encode()[start:end].decode()
        for start, end in zip(boundaries, boundaries[1:])
    ]


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(PASSAGE.encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(gear_chunks.GEAR[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_chunks.gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 1000)
    before = chunks(text)
    after = chunks(f"new {text[:3000]}inserted{text[3000:]}")
    assert len(before) > 100 and len(set(before) - set(after)) <= 8


def test_chunks_respect_max_size_and_word_or_character_boundaries():
    assert all(chunk.endswith(" ") for chunk in chunks(generate_text(2, 500))[:-1])
    assert all(
        len(chunk.encode()) <= gear_chunks.MAX_CHUNK_BYTES
        for chunk in chunks(CJK_TEXT)[1:]
    )
    assert set(chunks("=" * 100_000)[1:-2]) == {
        "=" * (gear_chunks.MAX_CHUNK_BYTES // 2)
    }


def test_boundaries_are_independent_of_adjacent_texts():
    other = generate_text(3, 40)
    batch_boundaries = [
        boundary - len(other)
        for boundary in get_chunk_boundaries(other, "", PASSAGE, other)
    ]
    assert [
        boundary for boundary in batch_boundaries if 0 <= boundary <= len(PASSAGE)
    ] == get_chunk_boundaries(PASSAGE)


def test_removes_all_long_repeats_and_keeps_first_occurrences(spark, many_partitions):
    texts = {
        n: f"{generate_text(n, 10 + n)} é {PASSAGE} {generate_text(-n - 100, 30)}"
        for n in range(20)
    }
    texts |= {n: f"{generate_text(n, 200)} {PASSAGE[:90]}" for n in range(20, 30)}
    texts |= {
        30: CJK_TEXT,
        31: f"前{CJK_TEXT}後",
        32: f"{generate_text(32, 60)} and again {generate_text(32, 60)}",
    }
    texts[33] = f"{generate_text(33, 300_000)} {PASSAGE}"
    docs = documents(spark, texts).repartition(5)
    rows = sorted(remove_repeated_passages(docs, within_documents=True).collect())

    assert [row.doc_id for row in rows if row.removed_spans] == [
        *range(1, 20),
        31,
        32,
        33,
    ]
    assert [row.doc_id for row in rows if not row.n_repeated_chars] == list(
        range(20, 30)
    )
    for doc_id, cleaned_text, spans, n_removed, _ in rows:
        text = texts[doc_id]
        for start, end in reversed(spans):
            earlier_texts = [*(texts[n] for n in range(doc_id)), text[: end - 1]]
            assert len(text[start:end].encode()) >= MIN_BYTES
            assert any(text[start:end] in other for other in earlier_texts)
            text = text[:start] + text[end:]
        assert (cleaned_text, n_removed) == (text, len(texts[doc_id]) - len(text))
    assert all(
        row.n_removed_chars >= len(PASSAGE) - gear_chunks.EDGE_BYTES
        for row in rows[1:20]
    )


def test_keeps_within_document_repeats_by_default(spark):
    texts = {
        1: f"{PASSAGE} {PASSAGE}",
        2: "ha " * 90,
        3: f"{generate_text(3, 9)} {'ha ' * 200}",
    }
    self_repeating, first, second = sorted(
        remove_repeated_passages(documents(spark, texts)).collect()
    )
    assert self_repeating == (1, texts[1], [], 0, 0)
    assert (
        first.text == texts[2]
        and first.n_repeated_chars > 100
        and second.n_removed_chars > 400
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (4, PASSAGE),
        (4, "x"),
        (None, PASSAGE),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "text"
    )
    expected = [
        (None, ""),
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (4, ""),
        (4, "x"),
    ]
    assert sort_nulls_first(cleaned_df.collect()) == expected
    assert remove_repeated_passages(documents(spark, [])).collect() == []
