"""A word-level unigram model, used as a baseline for other language models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, log10

from feedmill.llm.arrays import to_list_array, lengths_to_offsets, sum_segments
from feedmill.llm.corpus import documents, split_batches
from feedmill.llm.frequent import broadcast_frequent
from feedmill.llm.words import Hashes, hash_words
from feedmill.scratch import Scratch, materialize_result

_END_TOKEN = 0
_BATCH_BYTES = 256 << 10


def compute_unigram_scores(
    docs_df: DataFrame,
    train_filter: Column,
    smoothing: float = 0.1,
    max_broadcast: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (a log10 probability).

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Tokens are counted
    over all documents whose ``doc_id`` matches ``train_filter``. A token with count c has probability
    (c + s) / (N + s (V + 1)), where s is ``smoothing``, N the total token count and V the vocabulary size.
    Up to ``max_broadcast`` frequent tokens use a broadcast lookup; the rest are joined.

    Null or empty text yields only the end token. With no training documents, all tokens are unknown and
    every score is 0. Rows with a null id are dropped and the rest are deduplicated by id. Empty input
    returns no rows.
    """
    docs_df = documents(docs_df)
    with Scratch(docs_df.sparkSession) as scratch:
        partial_counts_df = docs_df.filter(train_filter).mapInArrow(
            _count_tokens, "token bigint, count bigint"
        )
        counts_df = scratch.keep(
            partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total_tokens, vocab_size = counts_df.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        frequent_scores_df = scratch.keep(
            _score_frequent(docs_df, counts_df, smoothing, max_broadcast)
        )

        rare_tokens_df = frequent_scores_df.select(
            "doc_id", explode("rare").alias("token")
        ).join(counts_df, "token", "left")
        rare_scores_df = rare_tokens_df.groupBy("doc_id").agg(
            count_if(col("count").isNull()).alias("unknown"),
            F.sum(log10(coalesce("count", lit(0)) + smoothing)).alias("rare_sum"),
        )
        log_denominator = col("n_tokens") * math.log10(
            total_tokens + smoothing * (vocab_size + 1)
        )
        return materialize_result(
            frequent_scores_df.join(rare_scores_df, "doc_id", "left")
            .fillna({"unknown": 0, "rare_sum": 0.0})
            .select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - col("unknown")).alias("n_known"),
                lit(total_tokens).cast("bigint").alias("train_tokens"),
                (col("frequent_sum") + col("rare_sum") - log_denominator).alias(
                    "base_score"
                ),
            )
        )


def _tokenize(texts: pa.Array) -> Hashes:
    words = hash_words(texts)
    return Hashes(
        np.insert(words.values.view(np.int64), words.offsets[1:], _END_TOKEN),
        lengths_to_offsets(words.counts + 1),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=32 << 20):
        tokens = np.concatenate(
            [
                _tokenize(chunk["text"]).values
                for chunk in split_batches([batch], size=_BATCH_BYTES)
            ]
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "count"]
        )


def _score_frequent(
    docs_df: DataFrame, counts_df: DataFrame, smoothing: float, max_broadcast: int
) -> DataFrame:
    """Sum the log numerators of each document's frequent tokens and collect its ``rare`` tokens."""
    frequent_counts = broadcast_frequent(counts_df, "token", max_broadcast)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # On a hash collision, keep the most frequent token and treat the others as rare.
        entries = np.stack(frequent_counts.value, axis=1)[
            frequent_counts.value[1].argsort()
        ]
        hash_table = np.zeros((2 << len(entries).bit_length(), 2), np.int64)
        hash_table[entries[:, 0] & len(hash_table) - 1] = entries
        for batch in split_batches(batches, size=_BATCH_BYTES):
            tokens = _tokenize(batch["text"])
            slot_tokens, token_counts = hash_table.take(
                tokens.values & len(hash_table) - 1, axis=0
            ).T
            token_counts = token_counts * (slot_tokens == tokens.values)
            rare_indices = np.flatnonzero(token_counts == 0)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.counts,
                "frequent_sum": sum_segments(
                    np.log10(token_counts + smoothing) * (token_counts > 0),
                    tokens.offsets,
                ),
                "rare": to_list_array(
                    tokens.values[rare_indices],
                    rare_indices.searchsorted(tokens.offsets),
                ),
            }
            yield pa.record_batch(columns)

    return docs_df.mapInArrow(
        score_batches,
        "doc_id bigint, n_tokens bigint, frequent_sum double, rare array<bigint>",
    )
