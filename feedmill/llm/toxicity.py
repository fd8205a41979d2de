"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and bigrams" (ACL 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, ln, when
from pyspark.sql.types import StructType

from feedmill.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_boundaries,
)
from feedmill.llm.blocks import BLOCK_SCHEMA, Buckets
from feedmill.llm.corpus import documents, split_batches
from feedmill.llm.words import ASCII_NON_ALPHANUMERIC
from feedmill.scratch import Scratch

# Broadcast up to this many labels; larger label sets use a shuffle join.
_MAX_BROADCAST_LABELS = 2_000_000

_BATCH_BYTES = 256 << 10
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    ASCII_NON_ALPHANUMERIC, b" " * len(ASCII_NON_ALPHANUMERIC)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of lowercased text, treating ASCII punctuation as spaces."""

    shortest: int = 3
    longest: int = 6
    hash_bits: int = 22

    def present(
        self, texts: pa.Array, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, n-gram hash) pairs, optionally filtered by ``feature_mask``."""
        encoded = texts.cast(pa.binary()).to_pylist()
        normalized = [
            f" {text.translate(_PUNCTUATION_TO_SPACE).decode(errors='replace').lower()} "
            for text in encoded
        ]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        row_indices = lengths_to_segment_ids(
            np.array([len(text) for text in normalized], np.int64)
        )
        pairs, hashes = [], code_points * _HASH_MULTIPLIER
        for shift in range(1, self.longest):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[shift:]
            ) * _HASH_MULTIPLIER
            if shift + 1 >= self.shortest:
                ngrams = hashes >> 32 - self.hash_bits
                positions = (
                    np.arange(len(ngrams))
                    if feature_mask is None
                    else np.flatnonzero(feature_mask.take(ngrams))
                )
                positions = positions[
                    row_indices[positions] == row_indices[positions + shift]
                ]
                pairs.append(
                    row_indices[positions] << self.hash_bits | ngrams[positions]
                )
        sorted_pairs = np.sort(np.concatenate(pairs))
        distinct_pairs = sorted_pairs[find_run_boundaries(sorted_pairs)[:-1]]
        return (
            distinct_pairs >> self.hash_bits,
            distinct_pairs & (1 << self.hash_bits) - 1,
        )

    def mask(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a boolean mask over the hash space that selects ``ngrams``."""
        feature_mask = np.zeros(1 << self.hash_bits, bool)
        feature_mask[ngrams] = True
        return feature_mask


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected ``features`` in sorted order and their log-odds ``weights``."""

    grams: CharNgramHasher
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1], and ``predicted``, which is 1 if the score is at least 0.5.

        The score depends only on the full text. Null or empty text is scored by the intercept alone.
        Rows with a null id are dropped and the rest are deduplicated by id. Empty input returns no rows.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            feature_mask = self.grams.mask(self.features)
            for batch in split_batches(batches, size=_BATCH_BYTES):
                row_indices, ngrams = self.grams.present(batch["text"], feature_mask)
                logits = self.intercept + np.bincount(
                    row_indices,
                    self.weights[self.features.searchsorted(ngrams)],
                    len(batch),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": np.exp(-np.logaddexp(0, -logits)),
                    }
                )

        scored_df = documents(docs_df).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    min_g_statistic: float = 14.0,
    max_features: int = 1 << 16,
    regularization: float = 1.0,
) -> ToxicityModel:
    """Train a classifier on all documents with a ``toxic`` label (1 or 0) in ``labels_df``.

    N-grams are counted per class over the full training set. Feature selection keeps the top
    ``max_features`` n-grams associated with the toxic class whose G statistic is at least
    ``min_g_statistic``. Their log-count ratios are the feature values for a logistic regression on all
    labeled rows. ``regularization`` is relative to the summed loss. N-grams associated with the clean
    class are excluded: they mostly identify heavily duplicated clean pages and would allow evasion by padding.

    Null labels and labels without a matching document are ignored. A document is toxic if any of its
    labels is. If no features are selected, as with a single class or no labels, every text is scored
    with the smoothed toxic class prior, which is below 0.5 unless toxic labels are the majority.
    """
    with Scratch(docs_df.sparkSession) as scratch:
        max_label = F.max(col("toxic").cast("boolean").cast("int")).alias("label")
        doc_labels_df = scratch.keep(
            labels_df.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
            .agg(max_label)
            .dropna()
        )
        if doc_labels_df.count() <= _MAX_BROADCAST_LABELS:
            doc_labels_df = broadcast(doc_labels_df)
        train_df = (
            documents(docs_df).join(doc_labels_df, "doc_id").select("text", "label")
        )

        counts_df = scratch.keep(_count_ngrams_by_class(train_df, hasher))
        candidates_df = _compute_log_count_ratios(counts_df).filter(
            (col("evidence") >= min_g_statistic) & (col("ratio") > 0)
        )
        selected = (
            candidates_df.orderBy(desc("evidence"), "gram")
            .limit(max_features)
            .toArrow()
            .sort_by("gram")
        )
        features = selected["gram"].to_numpy()
        ratios = selected["ratio"].to_numpy()
        num_examples, num_toxic = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if not len(features):
            return ToxicityModel(
                hasher,
                features,
                ratios,
                math.log((num_toxic + 0.5) / (num_examples - num_toxic + 1)),
            )

        # Standardization would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            regParam=regularization / num_examples,
            standardization=False,
            maxIter=60,
            tol=1e-5,
        )
        model = estimator.fit(
            scratch.keep(_build_feature_vectors(train_df, hasher, features, ratios))
        )
        return ToxicityModel(
            hasher, features, model.coefficients.toArray() * ratios, model.intercept
        )


def _count_ngrams_by_class(train_df: DataFrame, hasher: CharNgramHasher) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each ``gram``."""
    buckets = Buckets.for_records(train_df.sparkSession, 1 << hasher.hash_bits)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << hasher.hash_bits, np.int32)
        for batch in split_batches(batches, size=_BATCH_BYTES):
            row_indices, ngrams = hasher.present(batch["text"])
            np.add.at(
                counts, 2 * ngrams + batch["label"].to_numpy()[row_indices], np.int32(1)
            )
        seen = np.flatnonzero(counts[::2] | counts[1::2])
        yield buckets.pack(mix64(seen), seen, counts[2 * seen], counts[2 * seen + 1])

    def merge_counts(
        ngrams: np.ndarray, clean_counts: np.ndarray, toxic_counts: np.ndarray
    ) -> pa.RecordBatch:
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        sums = {
            "clean": np.bincount(inverse, clean_counts),
            "toxic": np.bincount(inverse, toxic_counts),
        }
        return pa.record_batch({"gram": ngrams, **sums})

    return buckets.reduce(
        train_df.mapInArrow(count_partition, BLOCK_SCHEMA),
        merge_counts,
        "gram bigint, clean double, toxic double",
    )


def _compute_log_count_ratios(counts_df: DataFrame) -> DataFrame:
    """Compute the smoothed log-count ``ratio`` and the G statistic (``evidence``) for each ``gram``."""
    clean_total, toxic_total, num_ngrams = (
        counts_df.agg(F.sum("clean"), F.sum("toxic"), count("*")).fillna(0).first()
    )

    def g_test_term(class_name: str, class_total: float) -> Column:
        expected = (
            (col("clean") + col("toxic")) * class_total / (clean_total + toxic_total)
        )
        return when(
            col(class_name) > 0, 2 * col(class_name) * ln(col(class_name) / expected)
        ).otherwise(0.0)

    ratio = ln((col("toxic") + 1) / (toxic_total + num_ngrams)) - ln(
        (col("clean") + 1) / (clean_total + num_ngrams)
    )
    g_statistic = g_test_term("clean", clean_total) + g_test_term("toxic", toxic_total)
    return counts_df.select("gram", ratio.alias("ratio"), g_statistic.alias("evidence"))


def _build_feature_vectors(
    train_df: DataFrame,
    hasher: CharNgramHasher,
    features: np.ndarray,
    ratios: np.ndarray,
) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask = hasher.mask(features)
        for batch in split_batches(batches, size=_BATCH_BYTES):
            row_indices, ngrams = hasher.present(batch["text"], feature_mask)
            indices = features.searchsorted(ngrams)
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
            sparse_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(features), np.int32),
                "indices": to_list_array(indices.astype(np.int32), offsets),
                "values": to_list_array(ratios[indices], offsets),
            }
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "features": pa.record_batch(sparse_fields).to_struct_array(),
                }
            )

    return train_df.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )
