"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets" (WABI 2012). Pass j inserts each string's j-byte suffix into the sorted
suffixes. Suffixes are never compared directly: a new suffix's rank and its LCPs with its neighbours
are derived from the previous pass's table.

A table stores one integer per suffix, in sorted order. The low byte is the symbol preceding the suffix,
and the remaining bits are the length of its LCP with the previous row.
"""

from collections.abc import Sequence
from uuid import uuid4

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

# Sentinel prepended to each string. This byte never occurs in UTF-8 and sorts last.
_BOUNDARY_MARKER = 0xFF


class StringCollection:
    """Strings stored as flat bytes and offsets, with the suffixes pending insertion in the next pass.

    LCP lengths are capped at ``max_lcp`` bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, max_lcp: int):
        self.passes = int(np.diff(offsets).max(initial=0)) + 1
        self._text = np.insert(data, offsets[:-1], _BOUNDARY_MARKER)
        self._ends = offsets[1:] + np.arange(1, len(offsets))
        self._cap = max_lcp
        self._type = np.min_scalar_type(max_lcp << 8 | _BOUNDARY_MARKER)
        self._size = 0
        # Each pending suffix's start offset, row (ascending), and LCPs with the previous and next rows.
        self._starts, self._rows = self._ends, np.arange(len(self._ends))
        self._above = self._below = np.zeros(len(self._ends), self._type)

    def read(self, source: NativeFile) -> np.ndarray:
        """Read this collection's table from the current position in the previous pass's file."""
        return np.frombuffer(
            source.read_buffer(self._size * self._type.itemsize), self._type
        )

    def insert_column(self, table: np.ndarray) -> np.ndarray:
        """Return the table with the next suffix of each unfinished string inserted."""
        self._size += len(self._rows)
        is_new = np.zeros(self._size, bool)
        is_new[self._rows] = True
        new_table = np.zeros(self._size + 1, self._type)
        new_table[:-1][~is_new] = table
        new_table[self._rows + 1] = self._below << 8 | new_table[self._rows + 1] & 0xFF
        new_table[self._rows] = self._above << 8 | self._text[self._starts - 1]
        self._extend(new_table, is_new)
        return new_table[:-1]

    def longest_repeats(self, table: np.ndarray) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that repeats in the collection."""
        lf_mapping = np.empty(len(table), np.int64)
        lf_mapping[table.astype(np.uint8).argsort(kind="stable")] = np.arange(
            len(table)
        ) + len(self._ends)
        lcp = np.append(table >> 8, 0)
        repeat_lengths = np.zeros(len(self._text), self._type)
        starts = self._ends
        rows = np.arange(len(self._ends))
        while (is_active := self._text[starts - 1] != _BOUNDARY_MARKER).any():
            starts = starts[is_active] - 1
            rows = lf_mapping[rows[is_active]]
            repeat_lengths[starts] = np.maximum(lcp[rows], lcp[rows + 1])
        return repeat_lengths[self._text != _BOUNDARY_MARKER]

    def _extend(self, table: np.ndarray, is_new: np.ndarray) -> None:
        """Extend each new suffix by its preceding symbol. ``table`` ends with one padding row.

        An extended suffix's neighbours come from the nearest rows with the same symbol. Its LCP with
        each is one more than the minimum LCP over the range between the two rows.
        """
        symbols = table[:-1].astype(np.uint8)
        order = symbols.argsort(kind="stable")
        ranks = np.flatnonzero(is_new.take(order))
        ranks = ranks[symbols[order[ranks]] != _BOUNDARY_MARKER]
        rows, prev_rows, next_rows = (
            order.take(ranks + step, mode="clip") for step in (0, -1, 1)
        )
        prev_rows, next_rows = (
            np.where(symbols[adj] == symbols[rows], adj, rows)
            for adj in (prev_rows, next_rows)
        )

        # In descending row order, reduceat skips the gaps between the ranges of consecutive suffixes.
        descending = rows.argsort()[::-1]
        range_minima = np.empty((len(rows), 3), self._type)
        bounds = np.stack([prev_rows, rows, next_rows], axis=1)[descending] + 1
        range_minima[descending] = np.minimum.reduceat(table, bounds.ravel()).reshape(
            -1, 3
        )
        lcp = np.minimum(range_minima >> 8, self._cap - 1) + 1
        self._above, self._below = lcp[:, 0] * (prev_rows < rows), lcp[:, 1] * (
            next_rows > rows
        )
        self._starts = self._starts[self._rows.searchsorted(rows)] - 1
        self._rows = ranks + len(self._ends)


def longest_repeats(
    collections: Sequence[StringCollection], scratch_uri: str
) -> list[np.ndarray]:
    """Build all tables in lockstep and return ``StringCollection.longest_repeats`` for each collection.

    Each pass reads the unfinished tables sequentially from one file and writes the updated tables to the
    next, so only one table is in memory at a time. The files are written to a temporary directory under
    ``scratch_uri``; that directory is deleted afterwards.
    """
    filesystem, parent = FileSystem.from_uri(scratch_uri)
    temp_dir, results = f"{parent}/{uuid4().hex}", {}
    filesystem.create_dir(temp_dir)
    try:
        filesystem.open_output_stream(f"{temp_dir}/0").close()
        for pass_number in range(
            1, max((collection.passes for collection in collections), default=0) + 1
        ):
            input_path, output_path = (
                f"{temp_dir}/{pass_number - 1}",
                f"{temp_dir}/{pass_number}",
            )
            with filesystem.open_input_stream(
                input_path
            ) as source, filesystem.open_output_stream(output_path) as sink:
                for collection in (
                    collection
                    for collection in collections
                    if pass_number <= collection.passes
                ):
                    table = collection.insert_column(collection.read(source))
                    if pass_number < collection.passes:
                        sink.write(table)
                    else:
                        results[collection] = collection.longest_repeats(table)
            filesystem.delete_file(input_path)
    finally:
        filesystem.delete_dir(temp_dir)
    return [results[collection] for collection in collections]
