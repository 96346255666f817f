"""Named queries that run each corpus operator with default settings on a directory of tables.

Constants ending in ``_SQL`` are equivalent DuckDB queries that the tests use as a reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from samplerounds.llm import toxicity
from samplerounds.llm.columns import deterministic_sample
from samplerounds.llm.html_extraction import extract_main_text, starter_tree
from samplerounds.llm.jaccard_join import find_near_duplicate_groups
from samplerounds.llm.mixing import Mix, MixSettings, with_sampling_rates, fit_mix
from samplerounds.llm.nearest_neighbours import find_nearest_neighbours
from samplerounds.llm.sentence_pieces import encode_and_decode, load_tokenizer
from samplerounds.llm.shard_tree import (
    build_uniform_layout,
    assign_shards,
    shard_for_key,
)
from samplerounds.llm.substring_dedup import remove_repeated_passages
from samplerounds.llm.tables import read_corpus_table
from samplerounds.llm.text_batches import ensure_min_partitions
from samplerounds.sources.tables import read_table

N_SHARDS = 24
N_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
LANGUAGE_MIX = MixSettings({"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})
# Cap on the labelled documents used to train the language classifier; their ids are broadcast.
MAX_LANGUAGE_EXAMPLES = 20_000

_ID_BYTES = 8


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size, checksum, and shard after adding a shard.

    ``law`` is always "key": the assignment depends only on the id and the number of shards.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(col("doc_id"), build_uniform_layout(N_SHARDS + 1))
    return assign_shards(records, build_uniform_layout(N_SHARDS)).withColumn(
        "grown_shard", rebalanced_shard
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and near-duplicate group (Jaccard >= 0.75)."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    docs = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return encode_and_decode(docs, load_tokenizer()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return find_nearest_neighbours(queries, vectors, N_NEIGHBOURS)


EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages, starter_tree()).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return toxicity.score_toxicity(
        docs, fit_labelled_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies for ``LANGUAGE_MIX``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_sampling_rates(docs, fit_language_mix(spark, docs, data_dir)).select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "n_copies"
    )


def fit_labelled_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out a third for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def fit_language_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> Mix:
    """Fit ``LANGUAGE_MIX`` to ``docs``. Only the ``lang`` of labelled documents is trusted."""
    labelled_ids = (
        read_corpus_table(spark, data_dir, "labels").select("doc_id").distinct()
    )
    labelled_ids = broadcast(
        deterministic_sample(labelled_ids, MAX_LANGUAGE_EXAMPLES, "doc_id")
    )
    examples = read_corpus_table(spark, data_dir, "documents").join(
        labelled_ids, "doc_id", "semi"
    )
    return fit_mix(
        docs, examples.select("text", col("lang").alias("domain")), LANGUAGE_MIX
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
