"""Tests for the attention network, the trained language model and the unigram baseline."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedmill.llm.arrays import lengths_to_offsets
from feedmill.llm.attention import Architecture, AttentionNetwork, build_context_windows
from feedmill.llm.language_model import encode_documents, train_language_model
from feedmill.llm.tokens import Encoder
from feedmill.llm.unigram import compute_unigram_scores
from tests.llm.corpora import make_edge_case_corpus, collect_by_id, generate_text, words

TINY_ARCHITECTURE = Architecture(inputs=7, width=4, window=5, classes=3)


@pytest.fixture
def network():
    return AttentionNetwork(
        TINY_ARCHITECTURE, 5 * TINY_ARCHITECTURE.initial_weights().astype(float)
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(0)
    inputs = rng.integers(7, size=(3, 5))
    targets = rng.integers(3, size=(3, 5))
    loss_mask = rng.random((3, 5)) < 0.7

    def loss(delta):
        return (
            -AttentionNetwork(TINY_ARCHITECTURE, network.weights + delta)
            .log_probabilities(inputs, targets, loss_mask)
            .mean()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(inputs, targets, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_attention_is_causal(network):
    inputs = np.array([[1, 2, 3, 4, 5], [1, 2, 6, 4, 5]])
    original, perturbed = network.log_probabilities(
        inputs, np.zeros_like(inputs), inputs > 0
    ).reshape(2, 5)
    assert np.isclose(original, perturbed, rtol=1e-12).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("stride", [1, 5, 8])
def test_windows_score_each_position_once_with_context(stride):
    offsets = lengths_to_offsets(np.array([1, 7, 8, 9, 13, 14, 40]))
    positions, loss_mask = build_context_windows(offsets, 8, stride)
    assert positions[loss_mask].tolist() == list(range(offsets[-1]))
    assert not loss_mask[~np.isin(positions[:, 0], offsets), : 8 - stride].any()


def test_model_learns_non_adjacent_token_dependencies(spark, scratch):
    def generate_pair_text(seed, pairs):
        indices = np.random.default_rng(seed).choice(len(pairs), 400)
        return "".join(f" {pairs[index][0]} and {pairs[index][1]}" for index in indices)

    train_pairs = [("cat", "dog"), ("sun", "moon")]
    swapped_pairs = [("cat", "moon"), ("sun", "dog")]
    docs, texts = make_edge_case_corpus(
        spark,
        [
            generate_pair_text(0, train_pairs),
            generate_pair_text(0, swapped_pairs),
            *(generate_pair_text(n, train_pairs) for n in range(1, 900)),
        ],
    )
    encoder = Encoder(spark)
    encoded = scratch.keep(encode_documents(docs, encoder))
    model = train_language_model(encoded.filter("doc_id > 1"), encoder.vocabulary_size)
    scores = collect_by_id(model.score(encoded), "score")

    assert scores.keys() == texts.keys()
    assert all(-math.inf < score < 0 for score in scores.values())
    assert scores[-1] == pytest.approx(scores[-2])
    # Each pair has one bit of entropy. A bigram model would incur two bits of loss per pair.
    assert (
        scores[1] < 2 * 400 * math.log10(0.5) < 1.3 * 400 * math.log10(0.5) < scores[0]
    )

    end_id = encoder.vocabulary_size
    token_ids = np.stack(
        [np.arange(end_id + 1), np.full(end_id + 1, end_id)], axis=1
    ).ravel()
    first_token_log_probs = model.log_probabilities(
        token_ids, np.arange(0, len(token_ids) + 1, 2), overlap=4
    )[::2]
    assert np.exp(first_token_log_probs).sum() == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize(("modulus", "max_broadcast"), [(2, 1 << 20), (2, 10), (1, 10)])
def test_unigram_scores_match_brute_force(spark, modulus, max_broadcast):
    docs, texts = make_edge_case_corpus(
        spark, [generate_text(seed, 40).title() for seed in range(30)]
    )
    tokens_by_id = {doc_id: [*words(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if doc_id % modulus
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    scores = compute_unigram_scores(
        docs, col("doc_id") % modulus != 0, max_broadcast=max_broadcast
    )
    assert collect_by_id(scores, "n_tokens", "n_known", "train_tokens") == {
        doc_id: (len(tokens), sum(token in counts for token in tokens), counts.total())
        for doc_id, tokens in tokens_by_id.items()
    }
    assert collect_by_id(scores, "base_score") == pytest.approx(
        {
            doc_id: sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            )
            for doc_id, tokens in tokens_by_id.items()
        }
    )
