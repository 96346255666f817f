"""Helpers for building small synthetic test corpora."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from samplerounds.llm.filler_text import generate_filler_text
from samplerounds.llm.tables import SCHEMAS
from samplerounds.runtime import arrow_schema, create_small_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "root",
    "count",
    "size",
    "bucket",
    "order",
    "col",
    "pos",
    "word",
)


def generate_text(seed, n_words):
    return generate_filler_text(Random(seed), n_words)


def apply_random_edits(text, seed, n_edits):
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) pairs or a dict, adding CONFLICTING_COLUMNS."""
    pairs = rows.items() if isinstance(rows, dict) else rows
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    df = create_small_frame(spark, records, "doc_id long, text string")
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def preserves_extra_columns(rows):
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def sort_nulls_first(rows):
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])


def write_corpus(data_dir, **tables):
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_duckdb_query(query, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()


def is_jvm_only_plan(plan):
    return not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD"))
