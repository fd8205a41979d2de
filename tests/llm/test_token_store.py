"""Test token store round trips, both by key lookup and in file order."""

import numpy as np
import pytest

from feedmill.llm.perfect_hash import PerfectHash
from feedmill.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import make_edge_case_corpus, collect_by_id, generate_text


@pytest.mark.parametrize("count", [0, 1, 33, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, count)
    serialized = PerfectHash.build(keys).to_bytes()

    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert serialized == PerfectHash.build(keys[::-1]).to_bytes()
    assert 8 * len(serialized) < 3.6 * count + 600


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([4, 4]))


@pytest.mark.parametrize(
    ("end_id", "id_type", "per_part"), [(0, "<u2", 30), (70_000, "<u4", 1)]
)
def test_round_trip(spark, tmp_path, plain_ids, end_id, id_type, per_part):
    store_dir = tmp_path / "my store"
    docs, texts = make_edge_case_corpus(
        spark,
        [
            "same",
            "same",
            "<|endoftext|>",
            *(generate_text(seed, seed) for seed in range(60)),
        ],
    )
    tokens_by_doc = {
        doc_id: [*plain_ids(texts[doc_id]), end_id] for doc_id in sorted(texts)
    }
    offsets = np.cumsum([0, *map(len, tokens_by_doc.values())]).tolist()
    write_token_store(docs, str(store_dir), end_id, documents_per_index_part=per_part)
    store = TokenStore.open(str(store_dir))

    payload = b"".join(path.read_bytes() for path in sorted(store_dir.glob("shards/*")))
    assert np.frombuffer(payload, id_type).tolist() == sum(tokens_by_doc.values(), [])
    with_unknown_keys = docs.select("doc_id").union(spark.range(1000, 3000))
    assert collect_by_id(store.read(with_unknown_keys), "start", "n_tokens", "ids") == {
        doc_id: (offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    }
    assert {
        doc_id: store.get(doc_id).tolist() for doc_id in tokens_by_doc
    } == tokens_by_doc
    assert all(store.get(unknown_id) is None for unknown_id in range(1000, 1100))


def test_write_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_store(make_edge_case_corpus(spark, [])[0], str(tmp_path), 0)
    assert list(tmp_path.iterdir()) == []
