"""Test repeated substring detection against a brute-force sliding window count."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm.arrays import flatten
from feedmill.llm.bwt import StringCollection, longest_repeats
from feedmill.llm.repeats import remove_repeats
from tests.llm.corpora import (
    make_edge_case_corpus,
    collect_by_id,
    replace_random_words,
    generate_text,
)


def brute_force_remove_repeats(texts: dict[int, str], width: int) -> dict[int, tuple]:
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[offset : offset + width]
        for data in encoded.values()
        for offset in range(len(data) - width + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        repeat_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - width + 1):
            if window_counts[data[offset : offset + width]] > 1:
                repeat_mask[offset : offset + width] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), repeat_mask.item)
            if is_repeated
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results[doc_id] = (
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=12), min_size=1, max_size=6),
    st.sampled_from([1, 3, 255, 300]),
)
def test_bwt_and_lcp_match_sorted_suffixes(strings, max_lcp):
    collection = StringCollection(*flatten(pa.array(strings)), max_lcp)
    table = np.zeros(0, int)
    for _ in range(collection.passes):
        table = collection.insert_column(table)

    suffixes = sorted(
        (text[offset:], index, offset)
        for index, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    lcp_lengths = [
        min(len(commonprefix([previous[0], current[0]])), max_lcp)
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    assert (table & 0xFF).tolist() == [
        ord(strings[index][offset - 1]) if offset else 0xFF
        for _, index, offset in suffixes
    ]
    assert (table >> 8).tolist() == [0, *lcp_lengths]


def test_collections_sharing_temp_files_are_isolated_and_cleaned_up(tmp_path):
    collections = [
        StringCollection(*flatten(pa.array(strings)), 9)
        for strings in (["banana"], ["ban", "an"])
    ]
    actual = [
        repeats.tolist() for repeats in longest_repeats(collections, tmp_path.as_uri())
    ]
    assert actual == [[0, 3, 2, 3, 2, 1], [0, 2, 1, 2, 1]]
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(("width", "segments_per_lane"), [(200, 2000), (23, 3)])
def test_remove_repeats_matches_brute_force(spark, width, segments_per_lane):
    passage = generate_text(1, 120)
    boundary_text = generate_text(2, 90)
    adjacent_text = generate_text(3, 200)
    shared_cases = [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 20)}"
        for seed in range(10, 30)
    ]
    boundary_cases = [
        f"<{boundary_text[:width]}>",
        f"[{boundary_text[:width]}]",
        f"<{boundary_text[-width + 1 :]}>",
        f"[{boundary_text[-width + 1 :]}]",
    ]
    periodic_cases = [
        "x" * width,
        "y" * (width + 1),
        "z" * 5000,
        "ab" * (width // 2 + 2),
        "é語" * width,
    ]
    adjacent_cases = [
        adjacent_text[:width],
        adjacent_text[-width:],
        adjacent_text[:width] + adjacent_text[-width:],
    ]
    split_cases = [
        generate_text(4, 50)[: width - 5],
        generate_text(4, 50)[width - 5 : width + 10],
        generate_text(4, 50),
    ]
    duplicate_cases = [
        passage,
        passage,
        replace_random_words(passage, 0, 1),
        f"{generate_text(5, 60)} | {generate_text(5, 60)}",
    ]
    docs, texts = make_edge_case_corpus(
        spark,
        [
            *shared_cases,
            *boundary_cases,
            *periodic_cases,
            *adjacent_cases,
            *split_cases,
            *duplicate_cases,
        ],
    )

    cleaned_df = remove_repeats(docs, width, segments_per_lane)
    assert collect_by_id(
        cleaned_df, "n_bytes", "spans", "kept"
    ) == brute_force_remove_repeats(texts, width)
