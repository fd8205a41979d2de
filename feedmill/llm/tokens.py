"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedmill.llm.arrays import to_binary_array, flatten

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# DataFrames store each token id sequence as a single binary value with this element type.
ID_TYPE = np.dtype("<u4")

# Lead bytes of the UTF-8 sequences that can encode non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Split before a space or newline (1) followed by a visible character (4), and between a letter (2) and punctuation (8).
_BYTE_CLASS_FLAGS = bytes(
    (chr(code) in " \n")
    + 2 * (chr(code) in string.ascii_letters)
    + 4 * (code > ord(" ") and code not in _WHITESPACE_LEAD_BYTES)
    + 8 * (chr(code) in string.punctuation)
    for code in range(256)
)

# Byte-level vocabularies map unprintable Latin-1 bytes to characters starting at U+0100.
_UNPRINTABLE = [
    code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE.index(code) if code in _UNPRINTABLE else code
    for code in range(256)
]
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


class Encoder:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs the vocabulary file.

    ``path`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``. No special tokens are added, and
    special token strings are encoded as plain text so that documents cannot inject them.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self.vocabulary_size = Tokenizer.from_str(definition).get_vocab_size()
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        state = self._per_worker.value
        if "words" not in state:
            state["words"] = WordCache(state["definition"])
        ids, offsets = state["words"].encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class WordCache:
    """Caches token ids per distinct word, which is many times faster than tokenizing full texts.

    A byte-level tokenizer never merges across the last whitespace before a word, or between a letter and
    punctuation, so splitting there yields the same ids as the full text. Other tokenizers receive unsplit
    texts. The cache is cleared once it exceeds ``max_bytes``.
    """

    def __init__(self, definition: str, max_bytes: int = 16 << 20):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._splits_at_blanks = _splits_at_blanks(json.loads(definition))
        self._max_bytes = max_bytes
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets."""
        if self._words.nbytes > self._max_bytes:
            self._clear()
        data, offsets = flatten(texts)
        boundaries = self._cuts(data, offsets)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            boundaries.searchsorted(offsets)
        ].astype(np.int64)

    def _clear(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_blanks:
            byte_flags = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASS_FLAGS), np.uint8
            )
            pair_flags = byte_flags[:-1] & byte_flags[1:] >> 2
            is_boundary[:-2] = pair_flags == 1
            is_boundary[1:-1] |= pair_flags == 2
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word, encoding and caching any misses. ``words`` must be distinct."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        new_ids = (
            pa.array(chunk, self._ids.type)
            for chunk in batched(map(self._encode_word, new_words.to_pylist()), 512)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self._splits_at_blanks and _LATIN_WORD.fullmatch(text):
            # Fast path: Latin words need no pre-tokenization, which would cost more than the BPE merges.
            return [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _splits_at_blanks(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
