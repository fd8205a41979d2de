"""Tests that sequence packing includes every token exactly once and leaves little unused capacity."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm.cutting_stock import find_best_pattern, plan_bins
from feedmill.llm.packing import pack
from tests.llm.corpora import make_edge_case_corpus, generate_text
from tests.support import rows


@settings(deadline=None, database=None)
@given(st.lists(st.floats(-1, 1), min_size=4, max_size=4))
def test_best_pattern_matches_brute_force(prices):
    sizes = np.array([3, 4, 7, 9])
    prices = np.array(prices)
    feasible_patterns = [
        counts for counts in product(range(6), repeat=4) if sizes @ counts <= 17
    ]
    pattern = find_best_pattern(sizes, prices, 17)
    assert sizes @ pattern <= 17
    assert prices @ pattern == pytest.approx(max(feasible_patterns @ prices))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
def test_plan_meets_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = plan_bins(sizes, demand, 40)
    assert all(0 < sizes @ pattern <= 40 for pattern, _ in plan)
    assert (sum(pattern * n_bins for pattern, n_bins in plan) == demand).all()


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    plan = plan_bins(
        np.array([23, 26, 27, 51]), np.array([12_000, 6000, 6000, 6000]), 100
    )
    assert sum(n_bins for _, n_bins in plan) == 9000


@pytest.mark.parametrize(
    ("capacity", "granularity", "waste"), [(2048, 8, 0.04), (96, 1, 0.005)]
)
def test_documents_round_trip_through_packed_sequences(
    spark, plain_ids, capacity, granularity, waste
):
    boundary_texts = [
        " a" * (length - 1) for length in (capacity, capacity + 1, 2 * capacity)
    ]
    docs, texts = make_edge_case_corpus(
        spark,
        [
            *boundary_texts,
            *["tie"] * 40,
            *(generate_text(seed, 3 * seed) for seed in range(200)),
        ],
    )
    packing = pack(docs, end_id=1, capacity=capacity, granularity=granularity)
    chunks = rows(
        packing.pieces.join(packing.placements, ["doc_id", "start"]).drop("ids")
    )
    padded_rows = rows(packing.sequences(pad_id=9))
    sequences = [
        (np.frombuffer(ids, "<u4").tolist(), sum(lengths))
        for _, ids, _, lengths in padded_rows
    ]

    reconstructed = defaultdict(list)
    for doc_id, start, length, doc_tokens, sequence_id, offset in chunks:
        assert (start, length) == (
            len(reconstructed[doc_id]),
            min(capacity, doc_tokens - start),
        )
        reconstructed[doc_id] += sequences[sequence_id][0][offset : offset + length]
    assert reconstructed == {
        doc_id: [*plain_ids(text), 1] for doc_id, text in texts.items()
    }

    for ids, n_tokens in sequences:
        assert ids[n_tokens:] == [9] * (
            0 if n_tokens.bit_count() == 1 else capacity - n_tokens
        )
    assert sum(n_tokens for _, n_tokens in sequences) == sum(
        map(len, reconstructed.values())
    )
    assert sum(n_tokens for _, n_tokens in sequences) > (1 - waste) * capacity * len(
        sequences
    )
