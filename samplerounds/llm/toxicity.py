"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The features are the words and word prefixes in a text. Each has an independent probability of
making the text toxic (a noisy OR), so one insult is enough and no amount of non-toxic text can
dilute it. Spark counts the features of the labelled documents and selects those associated with
toxicity. Every labelled sentence that mentions an identity group is also paired with counterfactual
versions about other groups, and the squared difference in total weight is added to the loss
(Garg et al., 2019). Scoring is map-only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, log, struct, when

from samplerounds.arrow_batches import Batches, build_record_batch
from samplerounds.llm.columns import deterministic_sample, text_or_empty
from samplerounds.llm.identity_terms import IDENTITY_GROUPS, IdentityTermSwapper
from samplerounds.llm.logistic import Adam
from samplerounds.llm.text_batches import (
    distinct,
    ensure_min_partitions,
    slice_by_size,
    with_arrow_column,
)
from samplerounds.runtime import ScratchScope, arrow_schema, map_batches

TOXICITY_THRESHOLD = 0.7
# A feature is a word prefix of one of these lengths, or the whole word followed by a space.
PREFIX_LENGTHS = (3, 4, 5, 6, 7)

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
# A feature is selected only if its G statistic exceeds this (a p-value of about 1e-4).
_SIGNIFICANCE_THRESHOLD = 15.0
# It must also be this many times more common in toxic documents. Weaker ones would get no weight.
_MIN_LIFT = 5
_STEPS, _LEARNING_RATE = 600, 0.1
_MIN_BIAS = 1e-3
_PAIR_BATCH_SIZE = 2000

_COUNTS_SCHEMA = "feature string, toxic boolean, n long"
_EXAMPLES_SCHEMA = "toxic boolean, features array<int>"
_SWAPS_SCHEMA = "gained array<int>, lost array<int>, n long"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. The three ``max_*`` limits bound memory use during fitting.

    Up to ``max_per_class`` labelled documents are sampled per class and reweighted to the full
    class size. Up to ``max_features`` features are selected. The ``max_swaps`` most frequent
    feature changes from identity swaps are penalised with strength ``counterfactual_weight``.
    ``sparsity`` scales the L1 penalty (the sum of the weights) and ``shrinkage`` the L2 penalty
    (half the sum of their squares), both relative to the summed loss.
    """

    max_per_class: int = 20_000
    max_features: int = 20_000
    max_swaps: int = 200_000
    counterfactual_weight: float = 100.0
    sparsity: float = 0.05
    shrinkage: float = 0.1
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


class ToxicityModel(NamedTuple):
    """A noisy-OR model: P(non-toxic) = exp(-bias - sum of the text's feature weights)."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic. ``texts`` must not contain nulls."""
        row_idx, feature_ids = _match_known_features(texts, self.features)
        totals = self.bias + np.bincount(row_idx, self.weights[feature_ids], len(texts))
        return pa.array(-np.expm1(-totals))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label, 0 or 1.

    Null ids and labels are ignored. A document with both labels counts as toxic, and duplicate
    document rows each count as an example. Unless both classes have examples, the model has no
    features and scores every text with the smoothed toxic rate: 0.5 if there are no examples.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        sampled_labels, class_weights = _sample_labels_per_class(
            labels, settings.max_per_class, scratch
        )
        texts = ensure_min_partitions(
            docs.select("doc_id", text_or_empty().alias("text"))
        )
        examples = scratch.store(
            texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")
        )
        features = _select_features(examples, settings.max_features)

        featurize = partial(
            _featurize_examples, arrow_schema(_EXAMPLES_SCHEMA), features
        )
        example_counts = (
            map_batches(examples, featurize, _EXAMPLES_SCHEMA)
            .groupBy("toxic", "features")
            .count()
        )
        swapper = IdentityTermSwapper(settings.identity_groups)
        featurize_swaps = partial(
            _featurize_swaps, arrow_schema(_SWAPS_SCHEMA), features, swapper
        )
        swaps = (
            map_batches(examples, featurize_swaps, _SWAPS_SCHEMA)
            .groupBy("gained", "lost")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"), "gained", "lost")
            .limit(settings.max_swaps)
        )
        weights, bias = _fit_weights(
            len(features),
            example_counts.toArrow(),
            swaps.toArrow(),
            class_weights,
            settings,
        )
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Set a ``score`` column from 0 to 1, computed only from the full ``text``.

    Null and empty texts get the model's minimum score. Rows are scored independently and other
    columns are preserved. Streaming DataFrames are supported.
    """
    return with_arrow_column(docs, "score", "double", model.scores, text_or_empty())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _sample_labels_per_class(
    labels: DataFrame, limit: int, scratch: ScratchScope
) -> tuple[DataFrame, list]:
    """Return at most ``limit`` ids per class, and the class weights (inverse sampling rates)."""
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_sizes = _count_by_class(valid_labels)
    clean, toxic = (
        deterministic_sample(valid_labels.filter(c), limit, "doc_id")
        for c in ("NOT toxic", "toxic")
    )
    return scratch.store(clean.union(toxic)), [
        max(1.0, size / limit) for size in class_sizes
    ]


def _count_by_class(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(count_if(~col("toxic")), count_if("toxic")).first())


def _select_features(examples: DataFrame, limit: int) -> pa.Array:
    """Select the features most significantly associated with toxic documents, by G-test.

    A prefix is redundant if it matches no more toxic documents than a longer feature that extends
    it. Such prefixes are dropped, so that "path" does not inherit the weight of "pathetic".
    """
    n_clean, n_toxic = _count_by_class(examples)
    if not n_clean or not n_toxic:
        return pa.array([], pa.string())
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    pooled_rate = (in_toxic + in_clean) / (n_toxic + n_clean)

    def g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = sum(
        g_term(n_present, n * pooled_rate)
        + g_term(n - n_present, n * (1 - pooled_rate))
        for n_present, n in ((in_toxic, n_toxic), (in_clean, n_clean))
    )
    toxic_count = col("n") * col("toxic").cast("long")
    top_features = (
        map_batches(
            examples,
            partial(_count_features, arrow_schema(_COUNTS_SCHEMA)),
            _COUNTS_SCHEMA,
        )
        .groupBy("feature")
        .agg(
            F.sum(toxic_count).alias("in_toxic"),
            F.sum(col("n") - toxic_count).alias("in_clean"),
        )
        .filter(
            (in_toxic * n_clean > _MIN_LIFT * in_clean * n_toxic)
            & (g_statistic > _SIGNIFICANCE_THRESHOLD)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(limit)
    )
    counts = {row.feature: row.in_toxic for row in top_features.collect()}
    redundant = {
        feature[:n]
        for feature, count in counts.items()
        for n in PREFIX_LENGTHS
        if n < len(feature) and counts.get(feature[:n]) == count
    }
    return pa.array(
        [feature for feature in counts if feature not in redundant], pa.string()
    )


class _TokenizedTexts(NamedTuple):
    """Texts split on whitespace into tokens, with each distinct token split into words."""

    text_of_token: np.ndarray
    tokens: np.ndarray
    words: pa.ListArray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = token_lists.flatten().dictionary_encode()
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), _NON_WORD_PATTERN, " "
        )
        words = pc.split_pattern(pc.ascii_trim_whitespace(normalised), " ")
        return cls(
            pc.list_parent_indices(token_lists).to_numpy(),
            tokens.indices.to_numpy(),
            words,
        )

    def features(self) -> tuple[np.ndarray, pa.Array]:
        """Extract the distinct tokens' features, as parallel arrays of token ids and features."""
        words = self.words.flatten()
        token_ids = pc.list_parent_indices(self.words).to_numpy()
        lengths = pc.utf8_length(words).to_numpy()
        candidates = [(lengths > 0, pc.binary_join_element_wise(words, "", " "))]
        candidates += [
            (lengths >= n, pc.utf8_slice_codeunits(words, 0, n)) for n in PREFIX_LENGTHS
        ]
        return (
            np.concatenate([token_ids[mask] for mask, _ in candidates]),
            pa.concat_arrays([features.filter(mask) for mask, features in candidates]),
        )

    def by_text(
        self, token_ids: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (token id, feature id) pairs to distinct, sorted (text index, feature id) pairs."""
        order = np.argsort(token_ids)
        offsets = token_ids[order].searchsorted(np.arange(len(self.words) + 1))
        features_by_token = pa.LargeListArray.from_arrays(offsets, feature_ids[order])
        matched_positions = np.flatnonzero((np.diff(offsets) > 0)[self.tokens])
        matches = features_by_token.take(self.tokens[matched_positions])
        text_idx = self.text_of_token[matched_positions][
            pc.list_parent_indices(matches).to_numpy()
        ]
        pairs = distinct(text_idx << 32 | matches.flatten().to_numpy())
        return pairs >> 32, pairs & 0xFFFFFFFF


def _match_known_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, vocabulary index) pairs for the features found in ``texts``."""
    tokenized = _TokenizedTexts.of(texts)
    token_ids, features = tokenized.features()
    feature_ids = pc.index_in(features, vocabulary).fill_null(-1).to_numpy()
    return tokenized.by_text(token_ids[feature_ids >= 0], feature_ids[feature_ids >= 0])


def _build_feature_lists(texts: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    row_idx, feature_ids = _match_known_features(texts, vocabulary)
    offsets = row_idx.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, feature_ids)


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    )


def _count_features(schema: pa.Schema, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency per class and slice."""
    for examples in _slice_batches(batches):
        for toxic in (False, True):
            tokenized = _TokenizedTexts.of(
                examples["text"].filter(pc.equal(examples["toxic"], toxic))
            )
            token_ids, features = tokenized.features()
            features = features.dictionary_encode()
            counts = np.bincount(
                tokenized.by_text(token_ids, features.indices.to_numpy())[1]
            )
            columns = {"feature": features.dictionary, "toxic": toxic, "n": counts}
            yield build_record_batch(schema, len(counts), columns)


def _featurize_examples(
    schema: pa.Schema, vocabulary: pa.Array, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for examples in _slice_batches(batches):
        columns = {
            "toxic": examples["toxic"],
            "features": _build_feature_lists(examples["text"], vocabulary),
        }
        yield build_record_batch(schema, examples.num_rows, columns)


def _featurize_swaps(
    schema: pa.Schema,
    vocabulary: pa.Array,
    swapper: IdentityTermSwapper,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Count the feature sets that sentences gain and lose when identity terms are swapped."""
    for examples in _slice_batches(batches):
        texts = examples["text"].filter(
            pc.match_substring_regex(examples["text"], swapper.pattern)
        )
        pairs = (pair for text in texts.to_pylist() for pair in swapper.pairs(text))
        diff_counts = Counter()
        while sentences := [
            sentence for pair in islice(pairs, _PAIR_BATCH_SIZE) for sentence in pair
        ]:
            feature_sets = map(
                set, _build_feature_lists(pa.array(sentences), vocabulary).to_pylist()
            )
            for old, new in islice(pairwise(feature_sets), None, None, 2):
                diff_counts[tuple(sorted(new - old)), tuple(sorted(old - new))] += 1
        rows = [
            {"gained": gained, "lost": lost, "n": n}
            for (gained, lost), n in diff_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


class _SparseBinaryMatrix:
    """A sparse binary matrix, built from a list of nonzero column indices per row."""

    def __init__(self, index_lists: pa.ChunkedArray, n_columns: int):
        index_lists = index_lists.combine_chunks()
        self._rows = pc.list_parent_indices(index_lists).to_numpy()
        self._columns = index_lists.flatten().to_numpy().astype(np.intp)
        self._n_rows = len(index_lists)
        self._n_columns = n_columns

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, vector[self._columns], self._n_rows)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, vector[self._rows], self._n_columns)


def _fit_weights(
    n_features: int,
    example_counts: pa.Table,
    swaps: pa.Table,
    class_weights: Sequence[float],
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Minimise the penalised log loss, clipping negative weights to 0 after each step."""
    feature_matrix = _SparseBinaryMatrix(example_counts["features"], n_features)
    gained, lost = (
        _SparseBinaryMatrix(swaps[name], n_features) for name in ("gained", "lost")
    )
    toxic = example_counts["toxic"].to_numpy().astype(int)
    counts = example_counts["count"].to_numpy() * np.take(class_weights, toxic)
    n_swaps = swaps["n"].to_numpy()
    swap_weights = (
        settings.counterfactual_weight * counts.sum() * n_swaps / max(1, n_swaps.sum())
    )

    # Laplace smoothing: one featureless pseudo-example per class keeps the bias finite.
    weights = np.zeros(n_features)
    bias = np.log([(counts.sum() + 2) / (counts @ (1 - toxic) + 1)])
    optimiser = Adam([weights, bias])
    for step in range(_STEPS if n_features else 0):
        loss_grads = counts * _log_loss_gradients(
            bias + feature_matrix.times(weights), toxic
        )
        swap_grads = 2 * swap_weights * (gained.times(weights) - lost.times(weights))
        gradient = (
            feature_matrix.transposed_times(loss_grads)
            + gained.transposed_times(swap_grads)
            - lost.transposed_times(swap_grads)
            + settings.shrinkage * weights
            + settings.sparsity
        )
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
        optimiser.step(
            [gradient, loss_grads.sum() + 2 * _log_loss_gradients(bias, 0.5)],
            learning_rate,
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(bias, _MIN_BIAS, out=bias)
    return weights, float(bias[0])


def _log_loss_gradients(totals: np.ndarray, toxic: np.ndarray | float) -> np.ndarray:
    """Return the derivative of each example's log loss with respect to its total weight."""
    return 1 + toxic / np.expm1(-totals)
