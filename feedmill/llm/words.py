"""Vectorized word splitting and 64-bit hashing for batches of texts."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedmill.llm.arrays import (
    flatten,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")


@dataclass(frozen=True)
class Hashes:
    """A ragged array with one sequence of hashes per text in a batch."""

    values: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        )

    @property
    def counts(self) -> np.ndarray:
        """The length of each text's sequence."""
        return np.diff(self.offsets)

    def grams(self, n: int) -> "Hashes":
        """Return each text's n-gram hashes in order. Sequences shorter than ``n`` produce none."""
        counts = np.maximum(self.counts - n + 1, 0)
        return Hashes(
            rolling_hashes(self.values, n)[concat_ranges(self.offsets[:-1], counts)],
            lengths_to_offsets(counts),
        )

    def padded(self, min_length: int) -> "Hashes":
        """Right-pad non-empty sequences with zeros to at least ``min_length``."""
        pad_lengths = np.where(
            self.counts > 0, np.maximum(min_length - self.counts, 0), 0
        )
        values = np.insert(self.values, np.repeat(self.offsets[1:], pad_lengths), 0)
        return Hashes(values, lengths_to_offsets(self.counts + pad_lengths))


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Hashes:
    """Lowercase A-Z, split on ``separators`` and spaces, and hash each word."""
    data, offsets = flatten(texts)
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    normalized = (
        np.insert(data, offsets[:-1], _SPACE).tobytes().translate(translation_table)
        + b" "
    )
    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return Hashes(
        hash_spans(normalized, starts, ends - starts),
        starts.searchsorted(offsets + np.arange(len(offsets))),
    )
