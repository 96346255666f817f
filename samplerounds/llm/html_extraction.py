"""Extract the main text of web pages by classifying each text block with a decision tree.

Features are the word count and link density of a block and its two neighbours
(Kohlschütter et al., 2010), plus context from its enclosing elements. Extraction is a map over the
pages, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from samplerounds.arrow_batches import Batches, to_list_array, list_array_to_matrix
from samplerounds.llm.columns import deterministic_sample, text_or_empty
from samplerounds.llm.decision_tree import Tree, fit_tree, predict
from samplerounds.llm.html_blocks import extract_block_features, extract_text_blocks
from samplerounds.llm.html_examples import generate_labelled_pages
from samplerounds.llm.text_batches import with_arrow_column
from samplerounds.runtime import map_batches

MAX_BLOCKS = 200_000
MAX_DEPTH = 8
MIN_LEAF = 8

_STARTER_PAGES = 400


def fit_block_tree(labelled_df: DataFrame, max_blocks: int = MAX_BLOCKS) -> Tree:
    """Train a block classifier on pages with ``html`` and ``main_text`` (one line per block).

    Pages are parsed in Spark, and at most ``max_blocks`` blocks are sampled. Rows with a null
    in either column are ignored.
    """
    pages = labelled_df.select("html", "main_text").dropna()
    pages = pages.select(*(text_or_empty(name).alias(name) for name in pages.columns))
    blocks = map_batches(
        pages, _label_batches, "features array<double>, is_main boolean"
    )
    sample = (
        deterministic_sample(blocks, max_blocks, *blocks.columns)
        .toArrow()
        .combine_chunks()
    )
    if not sample.num_rows:
        raise ValueError("the labelled pages have no text")
    features = list_array_to_matrix(sample["features"].chunk(0))
    return fit_tree(features, sample["is_main"].to_numpy(), MAX_DEPTH, MIN_LEAF)


@cache
def starter_tree() -> Tree:
    """Return a decision tree trained on the built-in synthetic pages."""
    return fit_tree(
        *_build_labelled_blocks(generate_labelled_pages(_STARTER_PAGES)),
        MAX_DEPTH,
        MIN_LEAF,
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html``, in order, one per line.

    Null, empty and boilerplate-only pages give an empty string. Malformed markup is parsed on a
    best-effort basis. Rows are processed independently and other columns are preserved. Streaming
    DataFrames are supported.
    """
    return with_arrow_column(
        pages, "text", "string", partial(main_texts, tree), text_or_empty("html")
    )


def main_texts(tree: Tree, pages: pa.Array) -> pa.Array:
    """Return the main text of each page in a non-empty batch, classifying all blocks at once."""
    blocks_by_page = [extract_text_blocks(page) for page in pages.to_pylist()]
    predictions = iter(
        predict(
            tree,
            np.concatenate(
                [extract_block_features(blocks) for blocks in blocks_by_page]
            ),
        )
    )
    main_blocks = (
        compress(blocks, list(islice(predictions, len(blocks))))
        for blocks in blocks_by_page
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )


def _build_labelled_blocks(
    pages: Iterable[tuple[str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    features, labels = [], []
    for page, main_text in pages:
        blocks = extract_text_blocks(page)
        main_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        features.append(extract_block_features(blocks))
        labels += [block.text in main_lines for block in blocks]
    return np.concatenate(features), np.array(labels, bool)


def _label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels = _build_labelled_blocks(zip(*batch.to_pydict().values()))
        yield pa.record_batch({"features": to_list_array(features), "is_main": labels})
