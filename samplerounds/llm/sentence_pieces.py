"""SentencePiece encoding and decoding for DataFrames, matching the reference library's token ids.

Each batch of texts is split into words, and each distinct word is encoded once by vectorised BPE
merges. Decoding concatenates the pieces' bytes. Both are row-wise maps that need no shuffle.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from samplerounds.llm.columns import text_or_empty
from samplerounds.llm.piece_merges import MergeTable, merge_words, pair_keys
from samplerounds.llm.piece_model import (
    SPACE_MARK,
    Piece,
    PieceType,
    PieceModel,
    parse_model,
)
from samplerounds.llm.text_batches import (
    binary_array_from_offsets,
    is_utf8_continuation,
    lengths_to_offsets,
    utf8_bytes,
    with_arrow_column,
)

MODEL_FILE = "piece_bpe_32k.model"

_SPACE = ord(" ")


class PieceTokenizer:
    """A tokenizer backed by lookup arrays. Uses plain spaces internally instead of ``SPACE_MARK``."""

    def __init__(self, model: PieceModel):
        pieces = model.pieces
        piece_types = np.array([piece.kind for piece in pieces])
        vocab = {
            pieces[piece_id].text.replace(SPACE_MARK, " "): piece_id
            for piece_id in np.flatnonzero(piece_types == PieceType.NORMAL).tolist()
        }
        if any(
            " " in text.lstrip(" ") or not vocab.keys() >= set(text) for text in vocab
        ):
            raise ValueError(
                "cannot use pieces that span words or hold unknown characters"
            )

        self._adds_space = model.adds_space
        self._is_normal = piece_types == PieceType.NORMAL
        surfaces = [_surface_bytes(piece, model.unknown_surface) for piece in pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        byte_ids = np.flatnonzero(piece_types == PieceType.BYTE).tolist()
        self._byte_ids = np.array(sorted(byte_ids, key=surfaces.__getitem__), np.int32)

        char_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self._unknown = len(pieces)
        self._letters = pd.Index(char_to_id.keys())
        self._letter_ids = np.array([*char_to_id.values(), self._unknown], np.int32)
        bigrams = {(ord(a), ord(b)) for text in vocab for a, b in pairwise(text)}
        self._neighbours = pd.Index(sorted(a << 32 | b for a, b in bigrams), np.int64)

        _, ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)
        self._merges = MergeTable(
            {
                (vocab[text[:split]], vocab[text[split:]]): (ranks[piece_id], piece_id)
                for text, piece_id in vocab.items()
                for split in range(1, len(text))
                if text[:split] in vocab and text[split:] in vocab
            }
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, without adding BOS or EOS tokens."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = utf8_bytes(texts)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array_from_offsets(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        first_word_indices = word_offsets.searchsorted(offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._unknown:
            raise ValueError(f"ids must be from 0 to {self._unknown - 1}")
        data, piece_offsets = utf8_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[offsets]

        if self._adds_space:
            starts = text_offsets[:-1][np.diff(text_offsets) > 0]
            first_ids = ids[piece_offsets.searchsorted(starts, "right") - 1]
            prefix_offsets = starts[
                (data[starts] == _SPACE) & self._is_normal[first_ids]
            ]
            data = np.delete(data, prefix_offsets)
            text_offsets = text_offsets - prefix_offsets.searchsorted(text_offsets)

        texts = binary_array_from_offsets(data, text_offsets)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Encode and then decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        char_offsets = np.flatnonzero(~is_utf8_continuation(data))
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<i4"
        ).astype(int)
        symbols = self._letter_ids[self._letters.get_indexer(code_points)]

        # Also split words at character bigrams that occur in no piece, since they can never merge.
        is_boundary = (
            self._neighbours.get_indexer(
                pair_keys(np.roll(code_points, 1), code_points)
            )
            < 0
        )
        is_boundary[char_offsets.searchsorted(offsets[:-1])] = True
        ids_by_offset = np.full(len(data), -1, np.int32)
        ids_by_offset[char_offsets] = merge_words(symbols, is_boundary, self._merges)

        is_unknown = np.repeat(
            symbols == self._unknown, np.diff(char_offsets, append=len(data))
        )
        ids_by_offset[is_unknown] = self._byte_ids[data[is_unknown]]
        piece_offsets = np.flatnonzero(ids_by_offset >= 0)
        list_offsets = piece_offsets.searchsorted(offsets).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, ids_by_offset[piece_offsets])


def load_tokenizer(path: str | None = None) -> PieceTokenizer:
    """Load a tokenizer from a local model file, by default ``MODEL_FILE`` in ``$TOKENIZER_DIR``.

    The tokenizer is serialised with the tasks, so executors do not need the file.
    """
    model_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return _build_tokenizer(model_path.read_bytes())


def encode_texts(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Tokenize ``text`` into ``ids``, keeping other columns. Null or empty text yields no ids."""
    return with_arrow_column(
        docs, "ids", "array<int>", tokenizer.encode, text_or_empty()
    )


def decode_ids(df: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode ``ids`` into ``decoded``. Null arrays are treated as empty, and null ids are skipped.

    An out-of-vocabulary id fails the job, since it means the ids came from a different model.
    """
    return with_arrow_column(
        df, "decoded", "string", tokenizer.decode, array_compact("ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass. Lossless, except ``SPACE_MARK`` becomes a space."""
    return_type = "struct<ids: array<int>, decoded: string>"
    round_tripped = with_arrow_column(
        docs, "ids", return_type, tokenizer.round_trip, text_or_empty()
    )
    return round_tripped.withColumns(
        {name: col("ids")[name] for name in ("ids", "decoded")}
    )


@cache
def _build_tokenizer(content: bytes) -> PieceTokenizer:
    return PieceTokenizer(parse_model(content))


def _surface_bytes(piece: Piece, unknown_surface: str) -> bytes:
    if piece.kind == PieceType.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    if piece.kind == PieceType.NORMAL:
        return piece.text.replace(SPACE_MARK, " ").encode()
    return unknown_surface.encode() if piece.kind == PieceType.UNKNOWN else b""
