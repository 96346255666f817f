"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage has the signature ``(spark, docs, data_dir)``. It processes all of ``docs`` and reads any
labelled training data from the tables in ``data_dir``. Every stage except the last preserves the
input columns, and all stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from samplerounds.llm.columns import text_or_empty
from samplerounds.llm.jaccard_join import drop_near_duplicates
from samplerounds.llm.mixing import resample
from samplerounds.llm.queries import fit_labelled_toxicity_model, fit_language_mix
from samplerounds.llm.secret_scan import redact_secrets, starter_model
from samplerounds.llm.sentence_pieces import encode_and_decode, load_tokenizer
from samplerounds.llm.tables import read_corpus_table
from samplerounds.llm.text_batches import ensure_min_partitions
from samplerounds.llm.toxicity import drop_toxic
from samplerounds.runtime import new_work_dir, release_shuffles
from samplerounds.sources import files


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    return drop_toxic(
        ensure_min_partitions(docs), fit_labelled_toxicity_model(spark, data_dir)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per group. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Null text stays null."""
    redacted = redact_secrets(ensure_min_partitions(docs), starter_model())
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the target language mix. Documents with no words are kept."""
    return resample(docs, fit_language_mix(spark, docs, data_dir))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode text as token ``ids`` and check that it round-trips. Null text yields no tokens."""
    return encode_and_decode(ensure_min_partitions(docs), load_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("mixing", mixed),
    ("sentence_pieces", encoded),
]


def run(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each stage's output to Parquet.

    A stage's output is published under ``run_dir`` only once it is complete. Pass the same
    ``run_dir`` to resume after a failure; the default is a new directory in the shared folder.
    """
    run_dir = (
        files.qualify_path(spark, run_dir) if run_dir else new_work_dir(spark, "corpus")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{run_dir}/{name}"
        if not files.hadoop_exists(spark, output_path):
            with files.staged_folder(spark, output_path) as staging_dir:
                stage(spark, docs, data_dir).write.parquet(staging_dir)
            release_shuffles(spark)
        docs = spark.read.parquet(output_path)
    return docs
