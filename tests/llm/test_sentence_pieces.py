"""Test encoding and decoding against the reference sentencepiece library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from samplerounds.llm import sentence_pieces
from samplerounds.llm.piece_model import parse_model
from samplerounds.llm.queries import piece_digests
from samplerounds.llm.sentence_pieces import MODEL_FILE, load_tokenizer
from samplerounds.runtime import create_small_frame
from tests.llm.corpus import documents, preserves_extra_columns, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x00;=-▁aeh1é梦🧿�",
    "the",
    "ing",
    " " * 17,
    "<s>",
    "<0x41>",
    "*/",
]
TEXTS = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)
TOKEN_IDS = st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    )


def assert_matches_reference_tokenizer(reference, texts):
    encoded = [reference.encode(text) for text in texts]
    expected = [{"ids": ids, "decoded": reference.decode(ids)} for ids in encoded]
    assert load_tokenizer().round_trip(pa.array(texts)).to_pylist() == expected


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_matches_reference(library, texts):
    assert_matches_reference_tokenizer(library, texts)


@pytest.mark.parametrize("length", [255, 256, 30_000])
def test_long_word_encoding_matches_reference(library, length):
    words = (
        unit * length
        for unit in ("a", " ", "=", "ab", generate_text(0, 9000).replace(" ", ""))
    )
    assert_matches_reference_tokenizer(library, [word[:length] for word in words])


@settings(deadline=None, max_examples=150)
@given(ids=TOKEN_IDS, marked=st.booleans())
def test_decoding_matches_reference(library, ids, marked):
    ids = [library.bos_id(), *ids, library.eos_id()] if marked else ids
    decoded = load_tokenizer().decode(pa.array([ids, [], ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids), "", library.decode(ids)]


def test_rejects_unsupported_models_and_out_of_range_ids():
    with pytest.raises(ValueError, match="another algorithm"):
        parse_model(b"")
    with pytest.raises(ValueError, match="ids must be"):
        load_tokenizer().decode(pa.array([[32_000]]))


def test_edge_case_rows_round_trip(spark, library):
    docs = documents(
        spark,
        [(1, None), (None, ""), (2, " a"), (2, " a"), (3, generate_text(0, 400_000))],
    )
    encoded_df = sentence_pieces.encode_texts(docs, load_tokenizer())
    rows = (
        sentence_pieces.decode_ids(encoded_df, load_tokenizer()).toArrow().to_pylist()
    )
    assert len(rows) == 5 and preserves_extra_columns(rows)
    for row in rows:
        text = row["text"] or ""
        assert (row["ids"], row["decoded"]) == (library.encode(text), text)

    ids_df = create_small_frame(
        spark, [{"ids": None}, {"ids": [264, None, 264]}], "ids array<int>"
    )
    decoded_df = sentence_pieces.decode_ids(ids_df, load_tokenizer())
    assert [row.decoded for row in decoded_df.collect()] == ["", "a a"]


def test_query_digests_match_reference(spark, test_data_dir, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = f"{test_data_dir}/sf0.001"
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "")
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                hash_text(ids_csv),
                hash_text(library.decode(ids)),
            )
        )
    assert sorted(piece_digests(spark, data_dir).collect()) == sorted(expected)
