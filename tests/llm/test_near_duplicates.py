"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from feedmill.llm import corpus, set_join
from feedmill.llm.near_duplicates import find_near_duplicate_groups
from feedmill.llm.shingles import FREQUENCY_SHIFT
from feedmill.scratch import Scratch
from tests.llm.corpora import (
    make_edge_case_corpus,
    collect_by_id,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import make_df

SET_SCHEMA = "id bigint, size bigint, elements array<bigint>"


def brute_force_groups(
    texts: dict[int, str], width: int = 5, min_jaccard_pct: int = 75
) -> dict[int, tuple[int, int]]:
    shingle_sets = {
        doc_id: {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for doc_id, tokens in zip(texts, map(words, texts.values()))
    }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and group_ids[a] != group_ids[b]
            and 100 * overlap >= min_jaccard_pct * (len(set_a) + len(set_b) - overlap)
        ):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), group_ids[doc_id])
        for doc_id in shingle_sets
    }


def make_sample_texts() -> list[str]:
    original = generate_text(1, 150)
    tokens = generate_text(2, 400).split()
    long_text = generate_text(-4, 25_000)
    duplicates = [original, original.upper(), original.replace(" ", "\n\t")] * 10
    near_threshold_texts = [
        replace_random_words(original, seed, 1 + seed % 7) for seed in range(90)
    ]
    overlapping_texts = [
        " ".join(tokens[start : start + 60]) for start in range(0, 300, 7)
    ]
    short_texts = [
        " ".join(tokens[start : start + length])
        for start in range(4)
        for length in range(1, 18)
    ]
    return [
        *near_threshold_texts,
        *duplicates,
        *overlapping_texts,
        *short_texts,
        "Two words",
        "two  words",
        replace_random_words(long_text, 0, 300),
        "",
        None,
    ]


@pytest.mark.parametrize(
    "boundary", [None, 12, 200], ids=["by cost", "mixed", "nearly all small"]
)
def test_groups_match_brute_force_for_any_size_boundary(spark, boundary):
    docs, texts = make_edge_case_corpus(spark, make_sample_texts())
    groups = find_near_duplicate_groups(docs, boundary=boundary)
    assert collect_by_id(groups, "n_shingles", "component_id") == brute_force_groups(
        texts
    )
    assert {collect_by_id(groups, "copy_of")[doc_id] for doc_id in (90, 91, 119)} == {
        90
    }


def test_finds_all_matches_in_long_posting_lists_of_mostly_dissimilar_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(set_join, "_PAIRS_PER_LANE", 500)
    rng = random.Random(0)
    docs, texts = make_edge_case_corpus(
        spark, (" ".join(rng.sample("abcdefghijklmnopqrst", 7)) for _ in range(300))
    )
    groups = find_near_duplicate_groups(docs, shingle_words=1, boundary=0)
    assert collect_by_id(groups, "n_shingles", "component_id") == brute_force_groups(
        texts, width=1
    )


def test_tables_over_row_limit_are_not_broadcast_regardless_of_file_size(
    spark, monkeypatch, capsys
):
    original_keep = Scratch.keep

    def explain_and_keep(scratch, df):
        df.explain()
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", explain_and_keep)
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_IDS", -1, raising=False)
    texts = dict(
        enumerate(
            [generate_text(2, 60)] * 2
            + [f"{generate_text(1, 60)} {suffix}" for suffix in range(300)]
        )
    )
    groups = find_near_duplicate_groups(
        make_df(spark, "doc_id bigint, text string", texts.items())
    )

    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {"SortMergeJoin"}
    assert collect_by_id(groups, "n_shingles", "component_id") == brute_force_groups(
        texts
    )


def test_connects_large_group_without_enumerating_all_pairs(spark, scratch):
    sets = make_df(
        spark, SET_SCHEMA, [(set_id, 105, list(range(100))) for set_id in range(2000)]
    )
    assert set_join.find_connecting_edges(sets, 75, scratch).count() == 1999


def test_size_boundary_treats_sets_as_small_only_when_posting_lists_are_long(spark):
    def make_set_row(log_frequency, size):
        return (
            size,
            size,
            [log_frequency << FREQUENCY_SHIFT | element for element in range(size)],
        )

    sets = make_df(
        spark,
        SET_SCHEMA,
        [
            make_set_row(12, 8),
            make_set_row(12, 20),
            make_set_row(1, 40),
            make_set_row(12, 500),
        ],
    )
    assert set_join.choose_size_boundary(sets, 75) == 20
