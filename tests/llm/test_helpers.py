"""Tests for word hashing, packed shuffles and cached tokenisation."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmill.llm.arrays import mix64
from feedmill.llm.blocks import BLOCK_SCHEMA, Buckets
from feedmill.llm.frequent import broadcast_frequent
from feedmill.llm.tokens import DEFAULT_TOKENIZER, WordCache
from feedmill.llm.words import hash_words
from tests.llm.corpora import words
from tests.support import make_df, rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé\0 \n\x1c", max_size=40)), st.integers(1, 6))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    sliced = pa.array(["skipped", *texts])[1:]
    hashes = [
        doc_hashes.tolist() for doc_hashes in hash_words(sliced).grams(ngram_size)
    ]
    ngrams = [
        list(zip(*(words(text)[offset:] for offset in range(ngram_size))))
        for text in texts
    ]

    assert list(map(len, hashes)) == list(map(len, ngrams))
    pairs = set(zip(sum(hashes, []), sum(ngrams, [])))
    assert len(pairs) == len(dict(pairs)) == len({ngram for _, ngram in pairs})


@pytest.mark.parametrize("fan_out", [3, 100])
def test_single_and_multi_stage_shuffles_colocate_records_by_hash(spark, fan_out):
    buckets = Buckets(count=11, fan_out=fan_out)

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield buckets.pack(mix64(ids % 50), ids % 50, -ids)

    def sum_by_key(keys, values):
        return pa.record_batch(
            {
                "key": np.unique(keys),
                "total": np.bincount(keys, values)[np.unique(keys)],
            }
        )

    blocks = spark.range(1000, numPartitions=4).mapInArrow(pack_batches, BLOCK_SCHEMA)
    totals = buckets.reduce(blocks, sum_by_key, "key bigint, total double")
    assert rows(totals) == [(key, -sum(range(key, 1000, 50))) for key in range(50)]


def test_broadcast_frequent_respects_key_limit(spark):
    counts = make_df(
        spark, "key bigint, count bigint", [(9, 900), (1, 40), (2, 5), (3, 6), (4, 1)]
    )
    assert [array.tolist() for array in broadcast_frequent(counts, "key", 3).value] == [
        [1, 9],
        [40, 900],
    ]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    return WordCache(tokenizer_json, max_bytes=500), reference_tokenizer


_FRAGMENTS = [
    *" \n\t\r\x1c\x7f\x85\xa0\xad 　'.,-<7²éß×ɏ語🙂\0",
    "'s",
    "ll",
    "word",
    "It",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([" ", "\n", *_FRAGMENTS]), max_size=30).map("".join),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizers, texts):
    word_cache, reference_tokenizer = tokenizers
    ids, offsets = word_cache.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
