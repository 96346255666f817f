"""Small edge-case input tables. All images, files, models and data corruption are synthetic."""

import io
import zipfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from samplerounds.runtime import arrow_schema
from samplerounds.sources.tables import SCHEMAS

START_TIME = datetime(2026, 3, 1, 22, 30, tzinfo=timezone.utc)
LAYER_WIDTHS = {"full": (4, 6, 64), "slim": (2, 3, 8), "tiny": (1, 1, 2)}
LABEL_TEXTS = [
    *(" 7", "+7", "07", "\t3\r\n", "-0", "0" * 60 + "4", "9\n"),
    *(
        None,
        "",
        " ",
        "7.0",
        "seven",
        "1 1",
        "+",
        "--1",
        "1e0",
        "٧",
        " 7",
        "7\x0b",
        "7\x00",
    ),
    *("10", "-1", "4294967303", "9" * 40),
]


def make_digit_images(rng, labels):
    """Generate images of a noisy bar on a blank background. The bar's row encodes the label."""
    images = np.zeros((len(labels), 28, 28), np.uint8)
    for image, label in zip(images, labels):
        left = rng.integers(0, 9)
        image[2 * label + 3 : 2 * label + 6, left : left + 20] = rng.integers(
            90, 256, (3, 20)
        )
    return images


def serialise_chunk(**arrays):
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    return buffer.getvalue()


def make_valid_chunk(rng, n):
    labels = rng.integers(0, 10, n)
    return serialise_chunk(images=make_digit_images(rng, labels), labels=labels)


def make_valid_samples(rng, n):
    labels = rng.integers(0, 10, n).tolist()
    return [
        {"height": 28, "width": 28, "pixels": image.ravel().tolist(), "label": label}
        for image, label in zip(make_digit_images(rng, labels), labels)
    ]


def make_random_model(rng, widths):
    conv1_channels, conv2_channels, hidden_units = widths
    weight_shapes = {
        "conv1": (conv1_channels, 1, 3, 3),
        "conv2": (conv2_channels, conv1_channels, 3, 3),
        "fc1": (hidden_units, 49 * conv2_channels),
        "fc2": (10, hidden_units),
    }
    return {
        f"{layer}.{name}": (
            rng.uniform(-1, 1, size) / np.prod(shape[1:]) ** 0.5
        ).astype("f4")
        for layer, shape in weight_shapes.items()
        for name, size in (("weight", shape), ("bias", shape[0]))
    }


def to_tensor_list(model):
    return [
        {"tensor": name, "shape": list(tensor.shape), "vals": tensor.ravel().tolist()}
        for name, tensor in model.items()
    ]


def _make_edge_case_images(rng):
    overrides = [
        *({"pixels": pixels} for pixels in (None, [], [1] * 783, [1] * 2352)),
        *({"pixels": [intensity] * 784} for intensity in (0, 255)),
        *({"pixels": [5] * 783 + [last]} for last in (None, -1, 256, -32768)),
        {"pixels": [None] * 784},
        {"height": None},
        {"width": None},
        {"height": 14, "width": 56},
        {"height": -28, "width": -28},
        {"height": 0, "width": 0, "pixels": []},
        {"height": 2**31 - 1, "width": 2**31 - 1},
        {"height": 400, "width": 300, "pixels": [32767] * 120_000},
    ]
    return [
        dict(row, **override)
        for row, override in zip(make_valid_samples(rng, len(overrides)), overrides)
    ]


def _make_samples(rng, n):
    """Generate samples with negative, extreme and sparse IDs that leave shard 5 of 12 empty."""
    rows = make_valid_samples(rng, n) + _make_edge_case_images(rng)
    rows += [dict(rows[0], label=label) for label in (None, -1, 10, rows[0]["label"])]
    ids = [
        -(2**63),
        2**63 - 1,
        *(i for i in rng.permutation(4 * n + 200) - n if i % 12 != 5),
    ]
    return [dict(row, sample_id=int(i)) for row, i in zip(rows, ids)]


def _make_arrivals(rng):
    """Generate arrivals. A third are duplicates of one message, and sender 99 has no valid rows."""
    rows = [dict(row, label=str(row["label"])) for row in make_valid_samples(rng, 1400)]
    rows += [dict(row, label=text) for row, text in zip(rows, LABEL_TEXTS)]
    rows += [dict(row, label=str(row["label"])) for row in _make_edge_case_images(rng)]
    rows += [dict(rows[0], pixels=None, label=None, sender_id=99)]
    messages = []
    for row, idx in zip(rows, rng.permutation(len(rows)).tolist()):
        received_at = START_TIME + timedelta(seconds=20 * int(rng.integers(0, 500)))
        lag = [
            None,
            timedelta(0),
            timedelta(days=3),
            timedelta(hours=-2),
            timedelta(days=21000),
        ]
        lag = lag[idx % len(lag)]
        message = {
            "arrival_id": 3 * idx - 900,
            "sender_id": int(rng.choice([-7, -7, -7, 2**40, *range(30)])),
            "connection_id": int(rng.integers(0, 9)),
            "sent_at": (
                None if lag is None else received_at - lag - timedelta(microseconds=1)
            ),
            "received_at": received_at,
        }
        messages.append(message | row)
    return messages + [messages[3]] * 750


def _build_archive(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, member in members.items():
            archive.writestr(f"{name}.npy", member)
    return buffer.getvalue()


def _make_edge_case_chunks(rng):
    labels = np.arange(6)
    images = make_digit_images(rng, labels)
    valid_chunk = serialise_chunk(images=images, labels=labels)
    read_member = zipfile.ZipFile(io.BytesIO(valid_chunk)).read
    label_variants = [
        *(
            labels.astype(dtype)
            for dtype in (object, float, bool, ">i4", "u1", "S2", ">U3")
        ),
        np.array([" 7", "x", "+03", "٧", "", "12"]),
        np.array([2**63, 2**31, 2**31 - 1, 10, 9, 0], "u8"),
        *(labels[:4], labels[:0], labels[:, None], np.int64(3)),
    ]
    image_variants = [
        *(images.astype(dtype) for dtype in ("f4", "i2", "i1")),
        *(
            np.asfortranarray(images),
            images[:3],
            images[:, :14],
            images[:, :0],
            images[:, 5, 9],
        ),
        *(images.reshape(6, 784), images[:, None]),
    ]
    return [
        *(
            None,
            b"",
            b"PK\x03\x04",
            valid_chunk[:-30],
            valid_chunk[:90] + bytes(20) + valid_chunk[110:],
        ),
        read_member("images.npy"),
        serialise_chunk(images=images),
        serialise_chunk(images=images, labels=labels, other=labels.astype(object)),
        _build_archive(
            images=read_member("images.npy")[:-1], labels=read_member("labels.npy")
        ),
        _build_archive(images=b"text", labels=read_member("labels.npy")),
        *(serialise_chunk(images=images, labels=variant) for variant in label_variants),
        *(serialise_chunk(images=variant, labels=labels) for variant in image_variants),
    ]


def _make_chunk_files(rng):
    shared_content = make_valid_chunk(rng, 7)
    edge_case_paths = [
        *(
            "a/chunk_0002_final_1700000900.npz",
            "a/chunk_00002_5.npz",
            "a/chunk_0002_5 copy.npz",
        ),
        *(
            "a/chunk_002_5.npz",
            "a/Chunk_0009_5.npz",
            "a/chunk_0009_12345678901.npz",
            "a/_x.npz",
        ),
        *(
            f"big/chunk_{'9' * 18}_9999999999.npz",
            "A/chunk_0000_1.npz",
            ".dotted/x.npz",
        ),
        *(
            "_k=v [1]*/b:c%20{d}.npz",
            "a/.hidden.npz",
            "a/.npz",
            "a/x.NPZ",
            "a/x.npz.tmp",
        ),
        *("a/old/chunk_0000_1.npz", "a/dir.npz/x.npz", "top.npz", "notes/readme.txt"),
    ]
    files = {
        "a/chunk_0000_1700000000.npz": make_valid_chunk(rng, 1000),
        "one/chunk_0003_17.npz": make_valid_chunk(rng, 1),
        **dict.fromkeys(edge_case_paths, shared_content),
        **{
            f"odd/chunk_{2 * n:04d}_{n}.npz": chunk
            for n, chunk in enumerate(_make_edge_case_chunks(rng))
        },
    }
    rows = [
        {
            "file_path": path,
            "content": content,
            "modified_at": START_TIME + timedelta(hours=n // 2),
        }
        for n, (path, content) in enumerate(files.items())
    ]
    old_mtime = START_TIME - timedelta(days=9)
    return [*rows, {"file_path": "lost/chunk_0000_9.npz", "modified_at": old_mtime}]


def _make_invalid_tensor_lists(tensors):
    *rest, weight, bias = tensors
    bias_overrides = [
        *({"tensor": name} for name in (None, "FC2.bias", "fc2.bias ", "fc2.weight")),
        *({"shape": shape} for shape in (None, [None], [10, 1])),
        *({"vals": vals} for vals in (None, [], [0.0] * 9)),
        *({"vals": [0.0] * 9 + [last]} for last in (None, np.nan, np.inf, -np.inf)),
    ]
    return [
        *(None, [], rest, [*tensors, bias], [*rest, weight, None]),
        [*rest, dict(weight, shape=weight["shape"][::-1]), bias],
        *([*rest, weight, bias | override] for override in bias_overrides),
    ]


def _make_runs_and_models(rng):
    """Generate training runs and shard models from one status code per shard and round.

    Codes: s = valid, n = valid with a null sample count, e = empty, b = invalid, - = missing.
    """
    run_specs = {
        -3: ("tiny", ["sss", "ses", "sb-", "eee", "nse", "---"]),
        2**40: ("slim", ["se", "es"]),
        5: ("tiny", ["s" * 70, "b" * 20 + "s" * 50, "s" * 69 + "e"]),
        6: ("tiny", ["s" * 12, "sn" * 6, "s" * 11 + "-"]),
        7: ("full", ["s", "-"]),
        8: ("tiny", ["--"]),
    }
    runs, rows = [], []
    for run_id, (size, rounds) in run_specs.items():
        n_shards = len(rounds[0])
        run = {
            "run_id": run_id,
            "start_model": f"{size}_start",
            "n_rounds": len(rounds),
        }
        settings = {
            "local_epochs": 1,
            "learning_rate": 0.0005,
            "started_at": START_TIME,
        }
        runs.append(
            {**run, **settings, "n_shards": None if n_shards == 12 else n_shards}
        )
        for round_no, statuses in enumerate(rounds, start=1):
            for shard, status in enumerate(statuses):
                tensors = to_tensor_list(make_random_model(rng, LAYER_WIDTHS[size]))
                row = {"run_id": run_id, "round_no": round_no, "shard": shard}
                row["n_samples"] = {"e": 0, "n": None}.get(
                    status, int(rng.integers(1, 900))
                )
                row["returned_at"] = START_TIME + timedelta(
                    hours=int(rng.integers(0, 40))
                )
                is_valid = status in "sn"
                invalid_lists = _make_invalid_tensor_lists(tensors)
                row["tensors"] = (
                    tensors[::-1]
                    if is_valid
                    else invalid_lists[shard % len(invalid_lists)]
                )
                rows += [] if status == "-" else [row]
    unmatched_keys = [
        {"run_id": 404},
        {"round_no": 0},
        {"round_no": 7},
        {"shard": -1},
        {"shard": 3},
    ]
    rows += [rows[0] | override for override in unmatched_keys] + [
        rows[0] | {"shard": 99, "n_samples": 0}
    ]
    return runs, rows + rows[::9] + [rows[1]] * 100


def _make_embeddings(rng):
    rows = [
        {"embedding": rng.normal(size=64).tolist(), "label": int(rng.integers(0, 10))}
        for _ in range(60)
    ]
    invalid_embeddings = [
        None,
        [],
        [1.0] * 65,
        *([0.0] * 63 + [last] for last in (None, np.nan, -np.inf)),
    ]
    rows += [dict(rows[0], embedding=embedding) for embedding in invalid_embeddings]
    rows += [dict(rows[0], label=label) for label in (None, -1, 10)]
    ids = (i for i in range(-30, 200) if i % 4 != 2)
    return [dict(row, vec_id=i) for row, i in zip(rows, ids)]


def write_tables(folder, empty=False):
    """Write all tables as Parquet. If ``empty`` is true, only ``model_tensors`` has rows."""
    rng = np.random.default_rng(11)
    model_names = ("full_start", "full_saved", "slim_start", "slim_saved", "tiny_start")
    runs, shard_models = _make_runs_and_models(rng)
    tables = {
        "train_samples": _make_samples(rng, 1100),
        "holdout_samples": _make_samples(rng, 150),
        "sample_arrivals": _make_arrivals(rng),
        "chunk_files": _make_chunk_files(rng),
        "training_runs": runs,
        "shard_models": shard_models,
        "embeddings": _make_embeddings(rng),
        "model_tensors": [
            dict(tensor, model_name=name)
            for name in model_names
            for tensor in to_tensor_list(make_random_model(rng, LAYER_WIDTHS[name[:4]]))
        ],
    }
    for name, rows in tables.items():
        output_rows = (
            [] if empty and name != "model_tensors" else rng.permutation(rows).tolist()
        )
        table = pa.Table.from_pylist(output_rows, arrow_schema(SCHEMAS[name]))
        pq.write_table(table, f"{folder}/{name}.parquet")
