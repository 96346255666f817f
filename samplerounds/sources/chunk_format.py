"""Chunk file format: a NumPy ``.npz`` archive with parallel ``images`` and ``labels`` arrays."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy

from samplerounds.arrow_batches import to_list_array

_VALUES_PER_BATCH = 4_000_000
_HEADER_READERS = {
    (1, 0): npy.read_array_header_1_0,
    (2, 0): npy.read_array_header_2_0,
    (3, 0): npy.read_array_header_2_0,
}
_LAST_ASCII = 127


class UnreadableChunk(ValueError):
    """Raised when a chunk file is missing, corrupt or malformed."""


def chunk_name(chunk_no: int, is_final: bool, epoch_seconds: int) -> str:
    """Return the canonical file name for a chunk."""
    suffix = "_final" if is_final else ""
    return f"chunk_{chunk_no:04d}{suffix}_{epoch_seconds}.npz"


def encode(images: np.ndarray, labels: np.ndarray) -> bytes:
    """Serialise images and labels as a compressed chunk file."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, images=images.astype(np.uint8), labels=labels.astype(np.int64)
    )
    return buffer.getvalue()


def decode(content: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a chunk file into images and labels without unpickling anything."""
    if content is None:
        raise UnreadableChunk("the file vanished")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _read_npy_array(archive.read("images.npy")), _read_npy_array(
                archive.read("labels.npy")
            )
    except MemoryError:
        raise
    except Exception as error:
        # Corruption surfaces as zip, codec or header parsing errors. The bytes are already in
        # memory, so none of these are transient and a retry would not help.
        raise UnreadableChunk(ascii(error)) from error


def _read_npy_array(npy_bytes: bytes) -> np.ndarray:
    """Return a zero-copy array view, so a bad header cannot allocate more than the file holds."""
    stream = io.BytesIO(npy_bytes)
    shape, fortran_order, dtype = _HEADER_READERS[npy.read_magic(stream)](stream)
    if dtype.hasobject:
        raise ValueError("pickled objects")
    if not shape or min(shape) < 0:
        raise ValueError(f"no sample axis in shape {shape}")
    return np.ndarray(
        shape, dtype, npy_bytes, stream.tell(), order="F" if fortran_order else "C"
    )


def _labels_to_strings(labels: np.ndarray) -> pa.Array | None:
    """Return 1-D integer or string labels as an array for Spark to parse as text, else None."""
    if labels.ndim > 1 or labels.dtype.kind not in "iuUS" or not labels.itemsize:
        return None
    labels = labels.astype(labels.dtype.newbyteorder("="))
    if labels.dtype.kind in "iu":
        return pa.array(labels)
    # Strings may contain invalid code points. Clamping is safe, as only ASCII digits are parsed.
    code_points = labels.view(np.uint32 if labels.dtype.kind == "U" else np.uint8)
    return pa.array(np.minimum(code_points, _LAST_ASCII).view(labels.dtype).tolist())


def decode_chunk_columns(
    content: bytes | None, with_pixels: bool
) -> Iterator[tuple[int, dict]]:
    """Yield ``(n_rows, columns)`` for a file: one metadata row, then its samples in batches."""
    try:
        images, labels = decode(content)
    except UnreadableChunk as error:
        yield 1, {"problem": str(error)}
        return
    yield 1, {"n_images": len(images), "n_labels": len(labels)}
    n_samples = min(len(images), len(labels))
    values_per_image = int(np.prod(images.shape[1:]))
    batch_size = 1 + _VALUES_PER_BATCH // (1 + values_per_image)
    for start in range(0, n_samples, batch_size):
        stop = min(start + batch_size, n_samples)
        columns = {
            "pos": np.arange(start, stop),
            "image_type": images.dtype.name,
            "image_shape": list(images.shape[1:]),
            "label_text": _labels_to_strings(labels[start:stop]),
        }
        if with_pixels and images.dtype == np.uint8:
            columns["pixels"] = to_list_array(
                images[start:stop].reshape(stop - start, values_per_image)
            )
        yield stop - start, columns
