"""Greedy string tiling with running Karp-Rabin matching.

Implements Wise, "String similarity via greedy string tiling and running Karp-Rabin matching"
(1993). Tiles can match in any order, so a passage is still detected if its parts are reordered.
"""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from feedmill.llm.arrays import lengths_to_offsets, rolling_hashes, find_run_boundaries


class Tile(NamedTuple):
    """A run of tokens that an item and a text have in common."""

    item_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Find non-overlapping matches between two sequences of token hashes, selecting the longest first.

    Ties are broken by the earliest position in the item, then in the text.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    for width in _search_widths(len(item), min_length):
        heap = [
            (-match.length, match)
            for match in _find_maximal_matches(
                item, item_unmarked, text, text_unmarked, width
            )
        ]
        heapq.heapify(heap)
        while heap:
            _, (i, j, length) = heapq.heappop(heap)
            unmarked = item_unmarked[i : i + length] & text_unmarked[j : j + length]
            if unmarked.all():
                item_unmarked[i : i + length] = text_unmarked[j : j + length] = False
                tiles.append(Tile(i, j, length))
                continue
            bounds = find_run_boundaries(unmarked).tolist()
            for start, end in zip(bounds, bounds[1:]):
                if unmarked[start] and end - start >= width:
                    heapq.heappush(
                        heap, (start - end, Tile(i + start, j + start, end - start))
                    )
    return tiles


def _search_widths(max_length: int, min_length: int) -> list[int]:
    return [
        min_length << shift
        for shift in reversed(range((max_length // min_length).bit_length()))
    ]


def _find_maximal_matches(
    item: np.ndarray,
    item_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    width: int,
) -> list[Tile]:
    """Return all maximal matches of at least ``width`` unmarked tokens."""
    item_starts = defaultdict(list)
    for start, window_hash in _hash_unmarked_windows(item, item_unmarked, width):
        item_starts[window_hash].append(start)

    matches, diagonal_ends = [], {}
    for j, window_hash in _hash_unmarked_windows(text, text_unmarked, width):
        for i in item_starts.get(window_hash, ()):
            if j >= diagonal_ends.get(j - i, 0):
                max_length = min(len(item) - i, len(text) - j)
                item_slice = slice(i, i + max_length)
                text_slice = slice(j, j + max_length)
                is_match = (
                    (item[item_slice] == text[text_slice])
                    & item_unmarked[item_slice]
                    & text_unmarked[text_slice]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                diagonal_ends[j - i] = j + length
                if length >= width:
                    matches.append(Tile(i, j, length))
    return matches


def _hash_unmarked_windows(
    tokens: np.ndarray, unmarked: np.ndarray, width: int
) -> list[tuple[int, int]]:
    """Return the start and rolling hash of each window that contains no marked tokens."""
    cumulative_marked = lengths_to_offsets(~unmarked)
    starts = np.flatnonzero(cumulative_marked[width:] == cumulative_marked[:-width])
    return list(zip(starts.tolist(), rolling_hashes(tokens, width)[starts].tolist()))
