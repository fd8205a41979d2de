"""Store token ids in flat binary files with constant-time lookup by document id.

A store is a directory that must be accessible from every executor:

- ``shards/N.bin``: raw little-endian token ids. Documents are sorted by id across shards in order of N.
- ``index/N.bin``: the byte size of a minimal perfect hash function, the serialized function, and one
  ``INDEX_SLOT_DTYPE`` record per document. Documents are partitioned by ``crc32(id as text) mod index_parts``.
- ``store.json``: ``id_bytes`` and ``index_parts``. Written last, as the commit marker.

Tasks write to a unique temporary file and then rename it, and retries are idempotent, so executor loss
and speculative execution never expose a partial file.
"""

import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, octet_length

from feedmill import files
from feedmill.llm.arrays import mix64, find_run_boundaries
from feedmill.llm.corpus import BATCH_BYTES, documents, split_batches
from feedmill.llm.perfect_hash import PerfectHash
from feedmill.llm.tokens import ID_TYPE, Encoder
from feedmill.scratch import Scratch
from feedmill.session import get_shuffle_partitions

# ``offset`` is the document's token offset within its shard; ``start`` is its global token offset.
INDEX_SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u4"),
        ("shard", "<u4"),
        ("offset", "<u8"),
        ("length", "<u4"),
        ("start", "<u8"),
    ]
)
_LOCATION_SCHEMA = "doc_id bigint, shard bigint, offset bigint, length bigint"


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. Missing ids are detected by fingerprint, with a false positive rate of 1 in 2**32."""

    uri: str
    id_bytes: int
    index_parts: int
    _functions: dict[int, PerfectHash] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a committed store by URI or absolute path. Does not require a Spark session."""
        with _open_for_read(uri, "store.json") as source:
            return cls(uri, **json.loads(source.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is missing, using a constant number of reads."""
        locations = self._locate(
            zlib.crc32(str(doc_id).encode()) % self.index_parts, np.array([doc_id])
        )
        for batch in self._fetch(locations.to_batches()):
            return np.frombuffer(batch["ids"][0].as_py(), ID_TYPE)
        return None

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct stored ``doc_id`` in ``keys_df``.

        ``start`` is the document's global token offset. ``ids`` holds little-endian 32-bit integers.
        """

        def locate_group(group: pa.Table) -> pa.Table:
            return self._locate(group["part"][0].as_py(), group["doc_id"].to_numpy())

        doc_ids_df = keys_df.select(col("doc_id").cast("bigint")).dropna().distinct()
        by_partition = doc_ids_df.withColumn(
            "part", _index_part(self.index_parts)
        ).groupBy("part")
        locations_df = by_partition.applyInArrow(
            locate_group, f"{_LOCATION_SCHEMA}, start bigint"
        )
        sorted_df = locations_df.repartition(
            get_shuffle_partitions(keys_df.sparkSession), "shard"
        ).sortWithinPartitions("start")
        return sorted_df.mapInArrow(
            self._fetch, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def _locate(self, partition_id: int, keys: np.ndarray) -> pa.Table:
        """Return the shard locations of the keys found in an index partition."""
        fs, root = FileSystem.from_uri(self.uri)
        if (
            fs.get_file_info(f"{root}/{_index_file(partition_id)}").type
            == FileType.NotFound
        ):
            keys, slots = keys[:0], np.zeros(0, INDEX_SLOT_DTYPE)
        else:
            keys, slots = self._read_slots(partition_id, keys)
        is_match = slots["fingerprint"] == _compute_fingerprints(keys)
        locations = {
            name: slots[name][is_match].astype(np.int64)
            for name in INDEX_SLOT_DTYPE.names[1:]
        }
        return pa.table({"doc_id": keys[is_match], **locations})

    def _read_slots(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        with _open_for_read(self.uri, _index_file(partition_id)) as source:
            header_size = int.from_bytes(source.read(8), "little")
            if partition_id not in self._functions:
                self._functions[partition_id] = PerfectHash.from_bytes(
                    source.read(header_size)
                )
            slot_indices = self._functions[partition_id].slots(keys)
            keys, slot_indices = (
                keys[slot_indices >= 0],
                slot_indices[slot_indices >= 0],
            )
            start, end = (
                (slot_indices.min(), slot_indices.max() + 1)
                if len(slot_indices)
                else (0, 0)
            )
            data = source.read_at(
                (end - start) * INDEX_SLOT_DTYPE.itemsize,
                8 + header_size + start * INDEX_SLOT_DTYPE.itemsize,
            )
        return keys, np.frombuffer(data, INDEX_SLOT_DTYPE)[slot_indices - start]

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in ("shard", "offset", "length")
            )
            bounds = find_run_boundaries(shards, lengths.cumsum() // BATCH_BYTES)
            for start, end in zip(bounds, bounds[1:]):
                with _open_for_read(self.uri, _shard_file(shards[start])) as source:
                    spans = zip(
                        lengths[start:end] * self.id_bytes,
                        offsets[start:end] * self.id_bytes,
                    )
                    token_arrays = [
                        np.frombuffer(source.read_at(*span), f"<u{self.id_bytes}")
                        for span in spans
                    ]
                ids = pa.array(
                    [values.astype(ID_TYPE).tobytes() for values in token_arrays],
                    pa.binary(),
                )
                rows = batch[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "start": rows["start"],
                        "n_tokens": rows["length"],
                        "ids": ids,
                    }
                )


def write_token_store(
    docs_df: DataFrame,
    output_dir: str,
    end_id: int,
    tokenizer_path: str | None = None,
    text_bytes_per_shard: int = 256 << 20,
    documents_per_index_part: int = 500_000,
) -> TokenStore:
    """Tokenize all documents, append ``end_id`` to each, and write them to a new store.

    ``output_dir`` must not exist. Token ids use two bytes if the vocabulary fits, otherwise four. Null or
    empty text is stored as just ``end_id``, long texts are never split, and identical texts with different
    ids are stored separately. Rows with a null id are dropped and the rest are deduplicated by id. An
    empty store is valid and returns no matches.
    """
    spark = docs_df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    docs_df = documents(docs_df)
    encoder = Encoder(spark, tokenizer_path)
    num_docs, text_bytes = docs_df.agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
    store = TokenStore(
        files.uri(spark, output_dir), id_bytes, num_docs // documents_per_index_part + 1
    )
    for name in ("shards", "index"):
        files.ensure_directory(spark, f"{output_dir}/{name}")

    num_shards = max(
        get_shuffle_partitions(spark), text_bytes // text_bytes_per_shard + 1
    )
    with Scratch(spark) as scratch:
        sorted_df = docs_df.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id")
        _write_index(
            store, scratch.keep(_write_shards(store, sorted_df, encoder, end_id))
        )
    metadata = {"id_bytes": store.id_bytes, "index_parts": store.index_parts}
    files.write_marker(spark, f"{output_dir}/store.json", json.dumps(metadata))
    return store


def _write_shards(
    store: TokenStore, sorted_df: DataFrame, encoder: Encoder, end_id: int
) -> DataFrame:
    """Write each partition as a shard and return the location of each document."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        with _open_for_atomic_write(store.uri, _shard_file(shard_id)) as sink:
            for batch in split_batches(batches, size=4 * BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"], end_id)
                sink.write(ids.astype(f"<u{store.id_bytes}"))
                locations = [
                    batch["doc_id"],
                    np.full(len(batch), shard_id),
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    locations, names=["doc_id", "shard", "offset", "length"]
                )
                tokens_written += len(ids)

    return sorted_df.mapInArrow(write_shard, _LOCATION_SCHEMA)


def _write_index(store: TokenStore, locations_df: DataFrame) -> None:
    def write_partition(group: pa.Table) -> pa.Table:
        keys = group["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        slots = np.empty(len(keys), INDEX_SLOT_DTYPE)
        slot_indices = perfect_hash.slots(keys)
        slots["fingerprint"][slot_indices] = _compute_fingerprints(keys)
        for name in INDEX_SLOT_DTYPE.names[1:]:
            slots[name][slot_indices] = group[name].to_numpy()
        header = perfect_hash.to_bytes()
        with _open_for_atomic_write(
            store.uri, _index_file(group["part"][0].as_py())
        ) as sink:
            sink.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
        return group.select(["part"])[:1]

    shard_sizes_df = locations_df.groupBy("shard").agg(F.sum("length").alias("size"))
    shard_offsets_df = shard_sizes_df.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("base"),
    )
    entries_df = locations_df.join(shard_offsets_df, "shard").withColumns(
        {"start": col("base") + col("offset"), "part": _index_part(store.index_parts)}
    )
    entries_df.groupBy("part").applyInArrow(
        write_partition, "part bigint"
    ).write.format("noop").mode("append").save()


def _index_part(num_partitions: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_partitions


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix64(keys).astype(np.uint32)


def _shard_file(shard_id: int) -> str:
    return f"shards/{shard_id:08}.bin"


def _index_file(partition_id: int) -> str:
    return f"index/{partition_id:08}.bin"


def _open_for_read(uri: str, name: str) -> pa.NativeFile:
    fs, root = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{root}/{name}")


@contextmanager
def _open_for_atomic_write(uri: str, name: str) -> Iterator[pa.NativeFile]:
    fs, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/{name}.{uuid4().hex}.part"
    with fs.open_output_stream(temp_path) as sink:
        yield sink
    fs.move(temp_path, f"{root}/{name}")
