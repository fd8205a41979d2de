"""Train a causal self-attention language model on subword ids and score documents with it.

A full-vocabulary softmax would dominate the cost, so the network predicts a token's class and corpus
counts give the token's probability within that class (Goodman, "Classes for fast maximum entropy
training", 2001). The product is still a distribution over the whole vocabulary.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from feedmill.llm.arrays import to_binary_array, flatten, mix64, sum_segments
from feedmill.llm.attention import (
    Adam,
    Architecture,
    AttentionNetwork,
    build_context_windows,
)
from feedmill.llm.corpus import BATCH_BYTES, documents, split_batches
from feedmill.llm.tokens import Encoder

# (fraction of documents, learning rate) for each training phase.
TRAINING_SCHEDULE = ((1 / 8, 0.02), (3 / 8, 0.01), (1 / 2, 0.004))

_ID_BYTES_PER_BATCH = 256 << 10
_WINDOWS_PER_STEP = 128
_CONTEXT_BINS = 64
_SMOOTHING = 0.1


@dataclass(frozen=True)
class Vocabulary:
    """The embedding row, class and within-class log probability of each token id.

    The last id is the end-of-sequence (EOS) token.
    """

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def examples(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the network input and target at each position. EOS also precedes a text's first token."""
        return self.rows.take(np.roll(ids, 1)), self.classes.take(ids)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model."""

    architecture: Architecture
    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, encoded_df: DataFrame, overlap: int = 4) -> DataFrame:
        """Return ``doc_id``, ``n_subwords`` and ``score`` (log10 probability) for each ``encode_documents`` row.

        Every token, including EOS, is scored once. Windows overlap by ``overlap`` tokens so that every
        token has context. An empty text gets the probability of an immediate EOS.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, ids, offsets in _iter_sequence_batches(
                batches, len(self.vocabulary.rows)
            ):
                scores = sum_segments(
                    self.log_probabilities(ids, offsets, overlap), offsets
                ) / math.log(10)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_subwords": np.diff(offsets),
                        "score": scores,
                    }
                )

        if not 0 <= overlap < self.architecture.window:
            raise ValueError("windows must overlap by less than their length")
        return encoded_df.mapInArrow(
            score_batches, "doc_id bigint, n_subwords bigint, score double"
        )

    def log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray, overlap: int
    ) -> np.ndarray:
        """Return the natural log probability of each token in the flattened sequences."""
        network = AttentionNetwork(self.architecture, self.weights)
        window_size = self.architecture.window
        inputs, targets = self.vocabulary.examples(ids)
        positions, target_mask = build_context_windows(
            offsets, window_size, window_size - overlap
        )
        windows = inputs.take(positions), targets.take(positions), target_mask
        class_log_probs = [
            network.log_probabilities(*_rows(windows, chunk))
            for chunk in network.portions(len(positions))
        ]
        return np.concatenate(class_log_probs) + self.vocabulary.log_shares.take(ids)


def encode_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize documents into ``doc_id`` and EOS-terminated ``ids``. Materialize the result before training.

    EOS is the first id beyond the vocabulary, and ids use the smallest integer type that fits. A null or
    empty text encodes to EOS only. Rows with a null id are ignored, rows with the same id count as one
    document, and empty input returns no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=4 * BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], encoder.vocabulary_size)
            downcast_ids = ids.astype(np.min_scalar_type(encoder.vocabulary_size))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(downcast_ids, offsets),
                }
            )

    return documents(docs).mapInArrow(encode_batches, "doc_id bigint, ids binary")


def train_language_model(
    encoded_df: DataFrame,
    vocabulary_size: int,
    architecture: Architecture = Architecture(),
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
) -> LanguageModel:
    """Train a model for one epoch over the encoded documents.

    In each phase, all tasks start from the same weights and train on their own partition of that phase's
    documents; Spark then averages their weights. Empty input returns a valid but untrained model.
    """
    vocabulary = _build_vocabulary(
        _count_contexts(encoded_df, vocabulary_size + 1), architecture
    )
    model = LanguageModel(architecture, vocabulary, architecture.initial_weights())
    fractions, learning_rates = zip(*schedule)
    split_key = pmod(xxhash64("doc_id"), lit(1 << 30)) / (1 << 30) * sum(fractions)
    for (low, high), learning_rate in zip(
        pairwise(accumulate(fractions, initial=0)), learning_rates
    ):
        model = _train_phase(
            model,
            encoded_df.filter((split_key >= low) & (split_key < high)),
            learning_rate,
        )
    return model


def _train_phase(
    model: LanguageModel, encoded_df: DataFrame, learning_rate: float
) -> LanguageModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = AttentionNetwork(model.architecture, model.weights)
        window_size = model.architecture.window
        optimizer = Adam(network.weights, learning_rate)
        rng = np.random.default_rng(0)
        n_tokens = 0
        for _, ids, offsets in _iter_sequence_batches(
            batches, len(model.vocabulary.rows)
        ):
            inputs, targets = model.vocabulary.examples(ids)
            positions, target_mask = build_context_windows(
                offsets, window_size, window_size
            )
            windows = _rows(
                (inputs.take(positions), targets.take(positions), target_mask),
                rng.permutation(len(positions)),
            )
            for start in range(0, len(positions), _WINDOWS_PER_STEP):
                optimizer.step(
                    network.gradient(
                        *_rows(windows, slice(start, start + _WINDOWS_PER_STEP))
                    )
                )
            n_tokens += len(ids)
        if n_tokens:
            yield pa.record_batch(
                {"tokens": [n_tokens], "weights": [network.weights.astype(np.float64)]}
            )

    task_weights_df = encoded_df.mapInArrow(
        train_partition, "tokens bigint, weights array<double>"
    )
    exploded_df = task_weights_df.select(
        "tokens", posexplode("weights").alias("cell", "weight")
    )
    weighted_mean = F.sum(col("weight") * col("tokens")) / F.sum("tokens")
    weights = (
        exploded_df.groupBy("cell")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("cell")["weight"]
    )
    return (
        LanguageModel(model.architecture, model.vocabulary, weights.to_numpy())
        if len(weights)
        else model
    )


def _iter_sequence_batches(
    batches: Iterator[pa.RecordBatch], vocabulary_size: int
) -> Iterator[tuple]:
    """Yield small batches of encoded documents with their flattened ids and offsets."""
    for batch in split_batches(batches, "ids", _ID_BYTES_PER_BATCH):
        ids, offsets = flatten(batch["ids"], np.min_scalar_type(vocabulary_size - 1))
        yield batch, ids.astype(np.int64), offsets


def _rows(
    matrices: Sequence[np.ndarray], indices: np.ndarray | slice
) -> list[np.ndarray]:
    return [matrix[indices] for matrix in matrices]


def _count_contexts(encoded_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count each token by the hash bin of the preceding token. The vocabulary size bounds the result size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = (mix64(np.arange(vocabulary_size)) % _CONTEXT_BINS).astype(np.int64)
        counts = np.zeros(vocabulary_size * _CONTEXT_BINS, np.int64)
        for _, ids, _ in _iter_sequence_batches(batches, vocabulary_size):
            np.add.at(counts, ids * _CONTEXT_BINS + bins.take(np.roll(ids, 1)), 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts[nonzero_indices]}
        )

    totals = (
        encoded_df.mapInArrow(count_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size * _CONTEXT_BINS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(vocabulary_size, _CONTEXT_BINS)


def _build_vocabulary(
    context_counts: np.ndarray, architecture: Architecture
) -> Vocabulary:
    """Build the vocabulary. Frequent tokens get dedicated embedding rows; the rest share the last quarter."""
    counts = context_counts.sum(axis=1) + _SMOOTHING
    ids_by_frequency = np.argsort(-counts, kind="stable")
    ranks = ids_by_frequency.argsort()
    n_shared = max(architecture.inputs // 4, 1)
    n_dedicated = architecture.inputs - n_shared
    rows = np.where(ranks < n_dedicated, ranks, n_dedicated + ranks % n_shared)
    classes = _cluster_tokens(context_counts, ids_by_frequency[: architecture.classes])
    return Vocabulary(
        rows.astype(np.int32),
        classes,
        np.log(counts / np.bincount(classes, counts)[classes]),
    )


def _cluster_tokens(
    context_counts: np.ndarray, seed_ids: np.ndarray, n_iterations: int = 20
) -> np.ndarray:
    """Cluster tokens by preceding context using k-means with KL divergence. Each seed stays in its own class."""
    classes = np.arange(len(context_counts), dtype=np.int32) % len(seed_ids)
    seen_ids = np.flatnonzero(context_counts.any(axis=1))
    centroids = context_counts[seed_ids]
    for _ in range(n_iterations):
        centroids = centroids + _SMOOTHING
        classes[seen_ids] = (
            context_counts[seen_ids]
            @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        classes[seed_ids] = np.arange(len(seed_ids))
        centroids = (
            classes[seen_ids] == np.arange(len(seed_ids))[:, None]
        ) @ context_counts[seen_ids]
    return classes
