"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Updates use FTRL-Proximal (McMahan et al., "Ad click prediction", 2013). Shards of the examples are
trained in parallel and their optimizer states are averaged after every epoch (McDonald, Hall and Mann,
"Distributed training strategies for the structured perceptron", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from poolstay.functions import alias_exprs
from poolstay.llm.batches import (
    TEXT_SQL,
    BatchColumns,
    broadcast,
    from_list_array,
    map_batches,
    select_texts,
    to_list_array,
    limit_arrow_batch_size,
)
from poolstay.llm.storage import temporary_tables
from poolstay.llm.words import Words, ngram_hashes, mix64, split_words

# Byte classes for word-shape features: lowercase and non-ASCII bytes map to "a", uppercase to "A", digits to "0".
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training uses at most ``max_examples`` labelled ids, sampled by hash."""

    max_examples: int = 20_000
    examples_per_shard: int = 2_500
    passes: int = 3
    min_updates: int = 2_500
    bits: int = 18
    longest_gram: int = 2
    alpha: float = 0.1
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, followed by the intercept. Most weights are exactly zero."""

    weights: np.ndarray
    training: TrainingConfig

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1, from the dot product of its sparse features and the weights."""
        words = split_words(texts)
        word_weights = sum(
            self.weights.take(indices)
            for indices in _hash_features(words, self.training)
        )
        totals = np.zeros(len(texts))
        has_words = words.counts > 0
        totals[has_words] = np.add.reduceat(word_weights, words.bounds[:-1][has_words])
        return _sigmoid(totals * _feature_scale(words.counts) + self.weights[-1])


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict each ``doc_id``'s ``label`` (0 or 1) in ``labels`` from the document text alone.

    Labels that are null, invalid, conflicting for an id, or have no matching document are ignored.
    Duplicate rows count once. With no examples, every text scores 0.5. The model depends only on the
    input rows, not on their partitioning.
    """
    spark = docs.sparkSession
    typed_labels = labels.select(
        *alias_exprs(doc_id="cast(doc_id AS bigint)", label="try_cast(label AS double)")
    )
    valid_labels = (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_exprs(label="avg(label)"))
        .filter("label IN (0, 1)")
    )
    candidates = valid_labels.join(select_texts(docs), "doc_id", "left_semi").orderBy(
        xxhash64("doc_id")
    )
    state = np.zeros((2, (1 << training.bits) + 1), np.float32)
    with temporary_tables(spark) as store:
        sampled_labels = store(candidates.limit(training.max_examples))
        n_shards = max(1, -(-sampled_labels.count() // training.examples_per_shard))
        labelled = (
            select_texts(docs).join(F.broadcast(sampled_labels), "doc_id").distinct()
        )
        labelled = labelled.select(
            "text", "label", *alias_exprs(draw="xxhash64(text, doc_id)")
        )
        schema = "draw long, label double, slots array<int>, values array<float>"
        examples = store(
            map_batches(labelled, partial(_build_sparse_vectors, training), schema)
        )
        sharded = examples.select(
            "*", *alias_exprs(shard=f"pmod(draw, {n_shards})")
        ).repartition(n_shards, "shard")
        for _ in range(training.passes):
            train_fn = partial(_train_shard, training, broadcast(spark, state))
            states = sharded.groupBy("shard").applyInArrow(
                lambda table: train_fn(table), "shard long, state binary"
            )
            for (mean_state,) in (
                states.groupBy()
                .applyInArrow(lambda table: _average_states(table), "state binary")
                .collect()
            ):
                state = np.frombuffer(mean_state, np.float32).reshape(state.shape)
    return QualityModel(
        _compute_ftrl_weights(*state.astype(np.float64), training), training
    )


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Score each text without a shuffle, returning ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``).

    Returns one row per input row, including duplicates and null ids; empty input produces empty output.
    A null or blank text is scored by the intercept alone, and long texts are not truncated.
    """
    scored = docs.select(
        *alias_exprs(doc_id="cast(doc_id AS bigint)"),
        _score_column(docs, model).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that :func:`score_documents` predicts as 1, with all columns unchanged."""
    return docs.filter(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    model_bc = broadcast(docs.sparkSession, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.scores(texts))

    return score(expr(TEXT_SQL))


def _hash_features(words: Words, training: TrainingConfig) -> list[np.ndarray]:
    """Return, for each feature type, the hash bucket of the n-gram starting at each word.

    Features are n-grams of words and of word shapes. A shape encodes the classes of a word's first and last
    characters and whether it repeats the previous word, so it generalises to words not seen in training.
    An n-gram that would extend past the end of its text maps to bucket 0, the end-of-text marker.
    """
    hashes = words.hashes()
    remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(len(hashes))
    shapes = (
        _BYTE_SHAPES[words.data[words.starts]] << 16
        | _BYTE_SHAPES[words.data[words.ends - 1]] << 8
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (remaining[:-1] > 1)
    feature_indices = []
    for token_hashes in (hashes, mix64(shapes)):
        for n in range(1, training.longest_gram + 1):
            buckets = ngram_hashes(np.pad(token_hashes, (0, n - 1)), n) >> (
                64 - training.bits
            )
            buckets[remaining < n] = 0
            feature_indices.append(buckets.view(np.int64))
    return feature_indices


def _feature_scale(n_words: np.ndarray) -> np.ndarray:
    """Return the feature value of one occurrence, scaled so that signal, like noise, grows with the square root of text length."""
    return 1 / np.sqrt(np.maximum(n_words, 1))


def _build_sparse_vectors(
    training: TrainingConfig, batch: pa.RecordBatch
) -> BatchColumns:
    words = split_words(batch["text"])
    n_features = (1 << training.bits) + 1
    row_starts = np.arange(batch.num_rows + 1) * n_features
    word_row_starts = np.repeat(row_starts[:-1], words.counts)
    flat_indices = np.concatenate(
        [
            row_starts[1:] - 1,
            *(word_row_starts + indices for indices in _hash_features(words, training)),
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    offsets, (doc_idx, indices) = np.searchsorted(flat_indices, row_starts), np.divmod(
        flat_indices, n_features
    )
    values = np.where(
        indices == n_features - 1, 1, counts * _feature_scale(words.counts)[doc_idx]
    )
    return {
        "draw": batch["draw"],
        "label": batch["label"],
        "slots": to_list_array(offsets, indices.astype(np.int32)),
        "values": to_list_array(offsets, values.astype(np.float32)),
    }


def _train_shard(
    training: TrainingConfig, start: Broadcast, examples: pa.Table
) -> pa.Table:
    """Update a copy of the optimizer state with one shard's examples, cycling a small shard to reach ``min_updates``."""
    state = start.value.astype(np.float64)
    linear_accum, sq_grad_accum = state
    offsets, all_indices = from_list_array(examples["slots"].combine_chunks())
    all_indices = all_indices.to_numpy()
    all_values = examples["values"].combine_chunks().flatten().to_numpy()
    labels = examples["label"].to_numpy()
    order = np.argsort(examples["draw"].to_numpy())
    for i in np.resize(order, max(len(order), training.min_updates)):
        row_slice = slice(offsets[i], offsets[i + 1])
        indices = all_indices[row_slice]
        values = all_values[row_slice]
        old_sq_grad = sq_grad_accum[indices]
        weights = _compute_ftrl_weights(linear_accum[indices], old_sq_grad, training)
        gradient = (_sigmoid(weights @ values) - labels[i]) * values
        new_sq_grad = old_sq_grad + gradient**2
        linear_accum[indices] += (
            gradient
            - (np.sqrt(new_sq_grad) - np.sqrt(old_sq_grad)) / training.alpha * weights
        )
        sq_grad_accum[indices] = new_sq_grad
    return pa.table(
        {"shard": examples["shard"][:1], "state": [state.astype(np.float32).tobytes()]}
    )


def _average_states(states: pa.Table) -> pa.Table:
    """Average the few shard states in a deterministic order, so that only one state is collected to the driver."""
    shard_states = [
        np.frombuffer(state, np.float32)
        for state in states.sort_by("shard")["state"].to_pylist()
    ]
    return pa.table({"state": [np.mean(shard_states, axis=0).tobytes()]})


def _compute_ftrl_weights(
    linear_accum: np.ndarray, sq_grad_accum: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the closed-form FTRL-Proximal weights from the accumulators (``z`` and ``n`` in the paper)."""
    soft_thresholded = linear_accum - np.clip(linear_accum, -training.l1, training.l1)
    return -soft_thresholded / (
        (training.beta + np.sqrt(sq_grad_accum)) / training.alpha + training.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
