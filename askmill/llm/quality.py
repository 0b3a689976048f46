"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are n-grams of words and of *word shapes*. A shape encodes the character classes at the start and end of a word
and whether it repeats the previous word, so shapes generalise to out-of-vocabulary words. The update rule follows
McMahan et al. (2013). Shards of examples are trained in parallel, and their states are averaged after each round.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from askmill.llm.arrays import (
    lengths_to_bounds,
    positions_in_row,
    row_indices,
    slices_by_size,
    unique_counts,
)
from askmill.llm.steps import checkpoint, sum_arrays
from askmill.llm.words import ngram_hashes, mix64, split_words

THRESHOLD = 0.7

_SHARD_EXAMPLES = 1000
_EPOCHS_PER_ROUND = 3
# The lowest indices are reserved for document-level features: intercept, log2 length bins and 0.1-wide diversity bins.
_LENGTH, _VARIETY, _FIRST_HASHED = 1, 40, 64
_CHAR_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the number of labelled rows, which are sampled by id hash.

    ``alpha`` and ``beta`` control the per-coordinate learning rate, and ``l1`` and ``l2`` the regularisation.
    Training stops after the first round that improves the log loss by less than ``tolerance``.
    """

    max_examples: int = 20_000
    ngram_order: int = 2
    feature_bits: int = 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.001
    l2: float = 0.1
    tolerance: float = 0.005


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained model with one weight per hashed feature. ``examples`` is the training set size."""

    weights: np.ndarray
    ngram_order: int
    examples: int

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, from the sparse dot product of the weights and the full text's features.

        Null is scored as an empty string. A model trained on no examples scores every text as 0.5.
        """

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for chunk in slices_by_size(texts):
                features, values, bounds = _extract_features(
                    texts[chunk], self.ngram_order, len(self.weights)
                )
                margins[chunk] = np.add.reduceat(
                    self.weights[features] * values, bounds[:-1]
                )
            return pa.array((1 + np.tanh(margins / 2)) / 2)

        return probability(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Rows with a null id or any other label, including null, are ignored. Duplicate ids keep their lowest label and
    their first text in sort order. The model does not depend on the input partitioning.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("int")).alias("quality")
    )
    num_features = 1 << config.feature_bits
    with checkpoint(
        deduped_labels.orderBy(xxhash64("doc_id")).limit(config.max_examples)
    ) as sample:
        num_shards = max(1, math.ceil(sample.count() / _SHARD_EXAMPLES))
        labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        shuffle_key = xxhash64("doc_id", lit(1)).alias("place")
        examples = labelled.groupBy(shuffle_key, "quality").agg(
            F.min("text").alias("text")
        )
        shards_checkpoint = checkpoint(
            _shard_examples(examples, num_shards, config.ngram_order, num_features)
        )

    with shards_checkpoint as shards:
        state, loss = np.zeros((2, num_features)), math.inf
        while True:
            state, new_loss, num_examples = _train_round(shards, state, config)
            if not num_examples or loss - new_loss < config.tolerance:
                return QualityModel(
                    _weights(*state, config), config.ngram_order, num_examples
                )
            loss = new_loss


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for each row of ``doc_id, text``, without a shuffle.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Only the text is scored, without truncation
    and even if null or empty. Ids may be null or duplicated. Empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows scoring below ``threshold``, preserving all columns. A model trained on no examples drops nothing."""
    return (
        docs.filter(model.score(col("text")) >= threshold) if model.examples else docs
    )


def _extract_features(
    texts: pa.Array, ngram_order: int, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features in CSR layout: each text's distinct feature indices, their values and the row bounds.

    An n-gram's value is the square root of its relative frequency, so long and short texts have the same vector norm.
    """
    words = split_words(texts, lower_case=False)
    hashes = words.hashes()
    lengths = np.diff(words.bounds)
    row_offsets = row_indices(words.bounds) * num_features
    positions = positions_in_row(words.bounds)
    is_repeat = (hashes == np.roll(hashes, 1)) & (positions > 0)
    first_class = _CHAR_SHAPE_TABLE[words.data[words.starts]]
    last_class = _CHAR_SHAPE_TABLE[words.data[words.ends - 1]]
    shapes = mix64((first_class << 16) | (last_class << 8) | is_repeat)

    ngram_keys = [
        (
            row_offsets
            + np.maximum(
                (ngram_hashes(tokens, n) & (num_features - 1)).view(np.int64),
                _FIRST_HASHED,
            )
        )[positions >= n - 1]
        for tokens in (hashes, shapes)
        for n in range(1, ngram_order + 1)
    ]
    distinct_counts = np.bincount(
        unique_counts(ngram_keys[ngram_order - 1])[0] // num_features,
        minlength=len(texts),
    )
    diversity_bins = 10 * distinct_counts // np.maximum(lengths - ngram_order + 2, 1)
    intercept_keys = np.arange(len(texts)) * num_features
    doc_level_keys = (
        intercept_keys,
        intercept_keys + _LENGTH + np.frexp(lengths)[1],
        intercept_keys + _VARIETY + diversity_bins,
    )
    keys, counts = unique_counts(np.concatenate((*ngram_keys, *doc_level_keys)))
    features = keys & (num_features - 1)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * num_features)
    frequencies = counts / np.repeat(np.maximum(lengths, 1), np.diff(bounds))
    return (
        features,
        np.where(features < _FIRST_HASHED, 0.5, np.sqrt(frequencies)),
        bounds,
    )


def _shard_examples(
    examples: DataFrame, num_shards: int, ngram_order: int, num_features: int
) -> DataFrame:
    """Return one row per shard with its examples' labels and sparse features in a deterministic shuffled order."""

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        texts = shard["text"].combine_chunks()
        features, values, bounds = zip(
            *(
                _extract_features(texts[chunk], ngram_order, num_features)
                for chunk in slices_by_size(texts)
            )
        )
        arrays = {
            "labels": np.asarray(shard["quality"]).astype(np.int8),
            "features": np.concatenate(features, dtype=np.int32),
            "values": np.concatenate(values, dtype=np.float32),
            "bounds": lengths_to_bounds(
                np.concatenate([np.diff(chunk_bounds) for chunk_bounds in bounds])
            ),
        }
        return pa.table({name: [array.tobytes()] for name, array in arrays.items()})

    sharded = examples.withColumn("shard", pmod("place", lit(num_shards))).groupBy(
        "shard"
    )
    return sharded.applyInArrow(
        encode_shard, "labels binary, features binary, values binary, bounds binary"
    )


def _train_round(
    shards: DataFrame, state: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float, int]:
    """Train each shard starting from ``state``. Return the mean state, the mean loss and the number of examples."""

    def train_shards(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for shard in batch.to_pylist():
            labels, bounds = np.frombuffer(shard["labels"], np.int8), np.frombuffer(
                shard["bounds"], np.int64
            )
            features, values = np.frombuffer(
                shard["features"], np.int32
            ), np.frombuffer(shard["values"], np.float32)
            local_state = state.copy()
            for _ in range(_EPOCHS_PER_ROUND):
                loss = sum(
                    _ftrl_update(
                        local_state,
                        features[start:end].astype(np.intp),
                        values[start:end],
                        label,
                        config,
                    )
                    for label, (start, end) in zip(labels.tolist(), pairwise(bounds))
                )
            yield np.append(local_state * len(labels), (loss, len(labels)))

    totals = sum_arrays(shards, train_shards, (state.size + 2,))
    means = totals / max(totals[-1], 1)
    return means[:-2].reshape(state.shape), means[-2], int(totals[-1])


def _ftrl_update(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: int,
    config: TrainingConfig,
) -> float:
    """Apply one example's FTRL-Proximal update to ``state`` in place and return its log loss before the update."""
    z, n = state[0][features], state[1][features]
    weights = _weights(z, n, config)
    margin = float(weights @ values)
    gradient = ((1 + math.tanh(margin / 2)) / 2 - label) * values
    new_n = n + gradient**2
    state[0][features] = (
        z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights
    )
    state[1][features] = new_n
    return np.logaddexp(0, -margin if label else margin)


def _weights(z: np.ndarray, n: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Compute weights from the FTRL accumulators: ``z`` sums adjusted gradients and ``n`` sums squared gradients."""
    soft_thresholded = z - np.clip(z, -config.l1, config.l1)
    return -soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)
