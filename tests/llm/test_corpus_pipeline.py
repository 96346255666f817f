"""End-to-end pipeline tests on a corpus with known cases. All insults and secrets are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from samplerounds.llm.sentence_pieces import load_tokenizer
from tests.llm.corpus import apply_random_edits, generate_text, write_corpus

TOXIC = set(range(0, 120, 4))
COPIES = {200, 201}
LEAKING = 202
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def write_synthetic_corpus(data_dir):
    texts = {
        n: generate_text(n, 80) + " you dunderhead" * (n in TOXIC) for n in range(120)
    }
    texts |= {
        200: texts[1],
        201: apply_random_edits(texts[2], 0, 1),
        203: None,
        204: "",
    }
    texts[LEAKING] = f"{generate_text(202, 80)} password=made-up-for-the-test"
    docs = [{"doc_id": n, "text": text, "lang": "en"} for n, text in texts.items()]
    docs += [
        {"doc_id": n, "text": generate_text(n, 80).upper(), "lang": "de"}
        for n in range(300, 315)
    ]
    labels = [
        {"doc_id": n, "toxic": int(n in TOXIC)} for n in [*range(100), *range(300, 315)]
    ]
    docs += [docs[3], {"text": generate_text(999, 9)}]
    records = [
        dict(doc, n_chars=None if doc["text"] is None else len(doc["text"]))
        for doc in docs
    ]
    return write_corpus(data_dir, documents=records, labels=labels)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    data_dir = write_synthetic_corpus(tmp_path)
    run_dir = f"{tmp_path}/run"
    encoded = corpus_pipeline.run(spark, data_dir, run_dir).collect()
    stage_dfs = [
        spark.read.parquet(f"{run_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == COLUMNS for df in stage_dfs)
    non_toxic, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    raw = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert set(count_ids(raw) - count_ids(non_toxic)) == TOXIC
    assert count_ids(non_toxic) - count_ids(deduplicated) == Counter([*COPIES, 3])
    (changed,) = set(redacted) - set(deduplicated)
    assert changed.doc_id == LEAKING and changed.text.endswith("password=[SECRET]")
    assert changed.n_chars == len(changed.text) and count_ids(redacted) == count_ids(
        deduplicated
    )
    assert set(mixed) <= set(redacted) and sum(row.lang == "de" for row in mixed) > 25

    decoded = (
        load_tokenizer().decode(pa.array([row.ids for row in encoded])).to_pylist()
    )
    assert sorted(decoded) == sorted(row.text or "" for row in mixed)
    assert all(row.round_trips for row in encoded)

    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages)
    assert corpus_pipeline.run(spark, data_dir, run_dir).count() == len(encoded)


@pytest.mark.parametrize("docs", [[], [{}]], ids=["no rows", "a row of nulls"])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, docs):
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=docs, labels=[])
    )
    assert [row.ids for row in result.collect()] == [[]] * len(docs)


def test_stages_checkpoint_and_resume_on_remote_storage(
    spark, tmp_path, remote_folder, monkeypatch
):
    write_corpus(tmp_path, documents=[{"doc_id": 1, "text": "a"}])
    for stage in (corpus_pipeline.encoded, None):
        monkeypatch.setattr(corpus_pipeline, "STAGES", [("only", stage)])
        assert (
            corpus_pipeline.run(spark, remote_folder, f"{remote_folder}/run")
            .first()
            .round_trips
        )
