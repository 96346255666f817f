"""End-to-end CLI tests that use each command's output as the next command's input."""

from samplerounds.cli import main, discover_queries
from samplerounds.networks.architectures import build_batch_norm_digit_network
from samplerounds.sources.model_store import ModelStore


def command(name, *args, **options):
    flags = [
        f"--{option.replace('_', '-')}={value}" for option, value in options.items()
    ]
    main([name, *args, *flags])


def test_separate_stages_match_end_to_end_run(spark, test_data_dir, tmp_path, capsys):
    send_options = {
        "samples": f"{test_data_dir}/sf0.001/train_samples.parquet",
        "limit": 50,
    }
    train_options = {"rounds": 1, "shards": 4}
    root = tmp_path / "root"
    landing = tmp_path / "landing"
    command("send", landing=landing, send_size=8, **send_options)
    command(
        "receive",
        landing=landing,
        chunk_dir=root / "a",
        run_dir=tmp_path / "r",
        chunk_size=20,
    )
    command("train", root=root, run_dir=tmp_path / "staged", **train_options)
    command(
        "run",
        chunk_dir=tmp_path / "b",
        run_dir=tmp_path / "whole",
        **send_options,
        **train_options,
    )

    stores = (
        ModelStore(spark, tmp_path / name / "models") for name in ("staged", "whole")
    )
    staged_model, end_to_end_model = (store.load("final") for store in stores)
    assert staged_model.distance_to(end_to_end_model) < 1e-9

    capsys.readouterr()
    command(
        "score",
        root=root,
        models=tmp_path / "whole/models",
        run_dir=tmp_path / "scores",
    )
    assert "accuracy" in capsys.readouterr().out


def test_custom_network_is_trained_evaluated_and_scored(spark, test_data_dir, tmp_path):
    tables_dir = f"{test_data_dir}/sf0.001"
    network = build_batch_norm_digit_network(2, 2, 2, 4)
    (tmp_path / "network.json").write_text(network.to_json())
    inputs = {
        name: f"{tables_dir}/train_samples.parquet" for name in ("samples", "holdout")
    }
    train_options = {
        "network": tmp_path / "network.json",
        "rounds": 1,
        "batch_size": 16,
    }
    command(
        "run",
        chunk_dir=tmp_path / "root/a",
        run_dir=tmp_path / "run",
        **inputs,
        **train_options,
    )
    final_metrics = (
        spark.read.parquet(f"{tmp_path}/run/metrics").filter("round_no = 1").first()
    )
    assert final_metrics.holdout_correct == final_metrics.correct

    command(
        "score",
        root=tmp_path / "root",
        models=tmp_path / "run/models",
        run_dir=tmp_path / "s",
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/s/predictions")
    assert predictions_df.filter("is_correct").count() == final_metrics.correct


def test_query_command_writes_results(spark, test_data_dir, tmp_path):
    assert "stored_model" not in discover_queries()
    command(
        "query",
        "shard_stats",
        data_dir=f"{test_data_dir}/sf0.001",
        out=tmp_path / "out",
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 24
