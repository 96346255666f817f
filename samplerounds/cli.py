"""Ingest labelled images into chunk files, and train and apply a network on them."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from samplerounds import queries
from samplerounds.networks.architectures import build_digit_network
from samplerounds.networks.model import Model, Network
from samplerounds.operators.preparation import valid_samples
from samplerounds.plans.chunking import send_batches
from samplerounds.plans.end_to_end import ingest_and_train
from samplerounds.plans.folder_scoring import score_folders
from samplerounds.plans.folder_training import train_on_folders
from samplerounds.plans.training_run import TrainingRun
from samplerounds.runtime import spread
from samplerounds.settings import TrainingSettings
from samplerounds.sources.commits import CommitTable
from samplerounds.sources.model_store import ModelStore
from samplerounds.sources.tables import SAMPLES, SEND_ORDER, SENT_SAMPLES_SCHEMA
from samplerounds.streaming.chunk_feed import ChunkFeed
from samplerounds.streaming.micro_batches import running
from samplerounds.streaming.receiver import FileReceiver
from samplerounds.streaming.trainer import StreamTrainer

_DEFAULTS = TrainingSettings()
_OPTIONS = {
    "samples": dict(required=True, help="Parquet table of raw samples"),
    "landing": dict(required=True, help="folder of sent batches"),
    "chunk-dir": dict(required=True, help="the receiver's folder of chunk files"),
    "root": dict(required=True, help="folder that holds the receivers' folders"),
    "run-dir": dict(
        required=True, help="folder for progress and results; give it again to resume"
    ),
    "data-dir": dict(required=True, help="folder of the input tables"),
    "out": dict(help="new folder to write the result to, instead of showing it"),
    "folders": dict(nargs="+", help="names of the folders to read; by default all"),
    "send-size": dict(type=int, default=500, help="samples per sent batch"),
    "limit": dict(type=int, help="send only the first so many samples"),
    "chunk-size": dict(type=int, default=1000, help="samples per chunk file"),
    "keep-running": dict(
        action="store_true", help="wait for more batches until interrupted"
    ),
    "interval": dict(type=float, default=10.0, help="seconds between deliveries"),
    "files-per-delivery": dict(type=int, help="the most chunks that a round takes"),
    "models": dict(
        help="model store to load the model from; without it, a random one is made"
    ),
    "model": dict(default="final", help="name of the model in that store"),
    "network": dict(
        help="JSON file with the layers of a random model; by default the standard"
    ),
    "holdout": dict(
        help="Parquet table of raw samples to measure each round's model on"
    ),
    "seed": dict(type=int, default=0, help="seed of a random model"),
    "rounds": dict(type=int, default=_DEFAULTS.rounds, help="averagings"),
    "local-epochs": dict(
        type=int, default=_DEFAULTS.local_epochs, help="epochs in a round"
    ),
    "learning-rate": dict(
        type=float, default=_DEFAULTS.learning_rate, help="Adam's step size"
    ),
    "shards": dict(
        type=int, default=_DEFAULTS.shards, help="models averaged in a round"
    ),
    "batch-size": dict(type=int, help="samples per step; by default the whole shard"),
    "samples-per-shard": dict(
        type=int, help="add shards so that the average has no more"
    ),
}
_TRAINING_OPTIONS = (
    "models model network seed local-epochs learning-rate shards batch-size"
)
_FULL_RUN_OPTIONS = f"rounds holdout {_TRAINING_OPTIONS} samples-per-shard"


def send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver a data set to a landing folder in batches."""
    send_batches(_read_samples(spark, args), args.landing, args.send_size, args.limit)


def receive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll the batches of a landing folder into chunk files."""
    receiver = FileReceiver(
        spark,
        args.run_dir,
        args.chunk_dir,
        args.chunk_size,
        SENT_SAMPLES_SCHEMA,
        SEND_ORDER,
    )
    with running(
        receiver.start(CommitTable(spark, args.landing, SENT_SAMPLES_SCHEMA).stream())
    ) as query:
        if args.keep_running:
            shutdown_event = _create_shutdown_event()
            while query.isActive and not shutdown_event.is_set():
                shutdown_event.wait(1)
    receiver.shut_down()


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on chunk folders, every round on all chunks present."""
    initial_model = _model(spark, args)
    settings = _build_training_settings(args)
    # Sharding by position within a file caps the non-empty shards at the samples per file.
    shard_key = None if settings.samples_per_shard else "pos"
    source_options = {
        "folders": args.folders,
        "shard_key": shard_key,
        "holdout": _read_holdout(spark, args),
    }
    _print_run_summary(
        train_on_folders(
            spark, args.root, args.run_dir, initial_model, settings, **source_options
        )
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on chunk folders until interrupted, every round on only the new chunks."""
    trainer = StreamTrainer(
        spark,
        args.run_dir,
        args.root,
        _model(spark, args),
        _build_training_settings(args),
    )
    source = ChunkFeed(spark, f"{args.run_dir}/feed", args.files_per_delivery)
    source.follow(args.root, trainer, _create_shutdown_event(), args.interval)
    trainer.save()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send, receive and train in one go."""
    samples = _read_samples(spark, args)
    initial_model = _model(spark, args)
    extra_args = (
        args.send_size,
        args.chunk_size,
        args.limit,
        _read_holdout(spark, args),
    )
    _print_run_summary(
        ingest_and_train(
            samples,
            initial_model,
            args.chunk_dir,
            args.run_dir,
            _build_training_settings(args),
            *extra_args,
        )
    )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict the samples in chunk folders, and show the accuracy per folder."""
    if not args.models:
        raise SystemExit("score needs --models")
    scores = score_folders(spark, args.root, _model(spark, args), args.run_dir)
    scores.by_folder.orderBy("accuracy").show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the named queries."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


_COMMAND_OPTIONS = {
    send: "samples landing send-size limit",
    receive: "landing chunk-dir run-dir chunk-size keep-running",
    train: f"root run-dir folders {_FULL_RUN_OPTIONS}",
    follow: f"root run-dir interval files-per-delivery {_TRAINING_OPTIONS}",
    run: f"samples chunk-dir run-dir send-size limit chunk-size {_FULL_RUN_OPTIONS}",
    score: "root run-dir models model",
    query: "data-dir out",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``samplerounds.queries`` by name, skipping ``inputs``."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.name != "inputs"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command; the master and all other Spark settings come from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("samplerounds").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"samplerounds {args.command.__name__}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    args.command(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="samplerounds", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMAND_OPTIONS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        if command is query:
            subparser.add_argument("name", choices=sorted(discover_queries()))
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def _read_samples(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(SAMPLES).parquet(args.samples)


def _read_holdout(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.holdout is None:
        return None
    return spread(valid_samples(spark.read.schema(SAMPLES).parquet(args.holdout)))


def _model(spark: SparkSession, args: argparse.Namespace) -> Model:
    if args.models:
        return ModelStore(spark, args.models).load(args.model)
    network = (
        Network.from_json(Path(args.network).read_text())
        if args.network
        else build_digit_network()
    )
    return Model.random(network, args.seed)


def _build_training_settings(args: argparse.Namespace) -> TrainingSettings:
    field_names = (field.name for field in fields(TrainingSettings))
    return TrainingSettings(
        **{name: getattr(args, name) for name in field_names if name in args}
    )


def _print_run_summary(training_run: TrainingRun) -> None:
    round_metrics = training_run.metrics().select(
        "round_no", "n_chunks", "n_samples", "accuracy", "mean_loss"
    )
    round_metrics.orderBy("round_no").show(len(training_run.history))


def _create_shutdown_event() -> Event:
    """Return an event that is set on SIGINT or SIGTERM, so the job can shut down gracefully."""
    shutdown_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown_event.set())
    return shutdown_event
