"""Tests for detecting verbatim, partially reworded and reordered benchmark items."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import decontamination
from feedmill.llm.arrays import mix64
from feedmill.llm.tiling import find_greedy_tiles
from tests.llm.corpora import make_edge_case_corpus, collect_by_id, generate_text
from tests.support import make_df

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_TOKENS = [f"w{index}" for index in range(30)]


def brute_force_tiles(item: list, text: list, min_length: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        matches = [
            (-length, i, j)
            for i in range(len(item))
            for j in range(len(text))
            for length in range(min_length, len(item) - i + 1)
            if item[i : i + length] == text[j : j + length]
        ]
        if not matches:
            return tiles
        neg_length, i, j = min(matches)
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], text[j : j - neg_length] = ["used"] * -neg_length, [
            "taken"
        ] * -neg_length


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=20),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, text, min_length):
    tiles = find_greedy_tiles(
        mix64(np.array(item, int)), mix64(np.array(text, int)), min_length
    )
    assert tiles == brute_force_tiles(item, text, min_length)


def test_flags_documents_that_meet_coverage_threshold(spark):
    def embed_in_filler(*spans):
        return " gap ".join(
            [generate_text(1, 50), *map(" ".join, spans), generate_text(2, 50)]
        )

    coverage_by_text = {
        embed_in_filler(ITEM_TOKENS): 1.0,
        ", ".join(ITEM_TOKENS).upper(): 1.0,
        embed_in_filler(ITEM_TOKENS[20:], ITEM_TOKENS[10:20], ITEM_TOKENS[:10]): 1.0,
        embed_in_filler(ITEM_TOKENS[:15]): 0.5,
        f"{generate_text(3, 30_000)} {' '.join(ITEM_TOKENS)}": 1.0,
    }
    clean_texts = [
        embed_in_filler(ITEM_TOKENS[:14]),
        embed_in_filler(*[ITEM_TOKENS[:10]] * 3),
        embed_in_filler(*(ITEM_TOKENS[start : start + 4] for start in range(0, 30, 4))),
        "a b",
    ]
    docs, texts = make_edge_case_corpus(spark, [*coverage_by_text, *clean_texts])
    items = [
        (7, " ".join(ITEM_TOKENS)),
        (7, " ".join(ITEM_TOKENS)),
        (8, " ".join(ITEM_TOKENS)),
        (1, None),
        (2, ""),
        (3, "a b"),
        (None, "x"),
    ]

    flagged = decontamination.flag_contaminated(
        docs, make_df(spark, ITEM_SCHEMA, items)
    )
    expected_matches = {
        doc_id: (True, 2, 7, coverage)
        for doc_id, coverage in enumerate(coverage_by_text.values())
    }
    columns = ("contaminated", "n_items", "item_id", "coverage")
    assert (
        collect_by_id(flagged, *columns)
        == dict.fromkeys(texts, (False, 0, None, None)) | expected_matches
    )


def test_tile_offsets_are_correct_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    docs, _ = make_edge_case_corpus(
        spark,
        [
            " ".join(
                [
                    generate_text(1, 100),
                    *ITEM_TOKENS[18:],
                    generate_text(2, 40),
                    *ITEM_TOKENS[:18],
                ]
            )
        ],
    )
    matches = decontamination.find_benchmark_matches(
        docs, make_df(spark, ITEM_SCHEMA, [(None, " ".join(ITEM_TOKENS))])
    )
    [tiles] = collect_by_id(matches, "tiles").values()
    assert [tuple(tile.values()) for tile in tiles] == [(0, 152, 18), (18, 100, 12)]


def test_empty_benchmark_flags_no_documents(spark):
    docs, texts = make_edge_case_corpus(spark, [" ".join(ITEM_TOKENS)])
    flagged = decontamination.flag_contaminated(docs, make_df(spark, ITEM_SCHEMA, []))
    assert collect_by_id(flagged, "contaminated") == dict.fromkeys(texts, False)
