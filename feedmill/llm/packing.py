"""Pack documents into fixed-length training sequences with few splits and little padding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.arrays import to_binary_array, lengths_to_segment_ids, concat_ranges
from feedmill.llm.corpus import BATCH_BYTES, documents, split_batches
from feedmill.llm.cutting_stock import plan_bins
from feedmill.llm.tokens import ID_TYPE, Encoder
from feedmill.operators.frames import create_literal_df
from feedmill.scratch import materialize_result
from feedmill.session import get_shuffle_partitions

_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


@dataclass(frozen=True)
class Packing:
    """Document chunks and their sequence assignments, both keyed by ``doc_id`` and ``start``.

    ``pieces`` also has ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit integers), and
    ``placements`` has ``sequence_id`` and ``offset``. Sequence ids are contiguous and start at 0.
    """

    pieces: DataFrame
    placements: DataFrame
    capacity: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``sequence_id`` and ``ids``, plus the chunks' ``doc_ids`` and ``lengths`` for attention masks.

        A sequence is padded to the capacity, unless its length is a power of two.
        """
        assigned_df = self.pieces.join(self.placements, ["doc_id", "start"])
        chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
        ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
        length = aggregate(
            "parts.length", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        padded_bytes = (
            when(bit_count(length) == 1, length).otherwise(self.capacity)
            * ID_TYPE.itemsize
        )
        return (
            assigned_df.groupBy("sequence_id")
            .agg(chunks.alias("parts"))
            .select(
                "sequence_id",
                rpad(
                    ids,
                    padded_bytes.cast("int"),
                    lit(np.array(pad_id, ID_TYPE).tobytes()),
                ).alias("ids"),
                col("parts.doc_id").alias("doc_ids"),
                col("parts.length").alias("lengths"),
            )
        )


def pack(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    granularity: int = 8,
    tokenizer_path: str | None = None,
) -> Packing:
    """Encode the documents, append ``end_id`` to each, and pack them into sequences of ``capacity`` ids.

    Only documents that exceed the capacity are split, into full-length chunks and a remainder. Chunk
    lengths are rounded up to multiples of ``granularity``, and cutting-stock column generation turns their
    histogram (at most ``capacity / granularity`` rows) into patterns. Chunks are then ranked within each
    size and assigned in order to that size's slots in the patterns. Ties are broken by a hash of the id.

    A null or empty text encodes to ``end_id`` only, and identical texts with different ids are not
    deduplicated. Rows with a null id are ignored, rows with the same id count as one document, and empty
    input produces no sequences.
    """
    if granularity < 1 or capacity < 1 or capacity % granularity:
        raise ValueError("capacity must be a positive multiple of granularity")
    chunks_df = materialize_result(
        _chunk_documents(
            documents(docs),
            Encoder(docs.sparkSession, tokenizer_path),
            end_id,
            capacity,
        )
    )
    sizes_df = chunks_df.select(
        "doc_id", "start", "length", ceil(col("length") / granularity).alias("size")
    )
    slots_df = _plan_slots(sizes_df, capacity // granularity)

    in_slot = (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    sequence_id = expr("first_sequence + (rank - first_rank) div per_sequence")
    assigned_df = (
        _rank_within_size(sizes_df)
        .join(broadcast(slots_df), "size")
        .filter(in_slot)
        .withColumn("sequence_id", sequence_id)
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    placements_df = assigned_df.select(
        "doc_id", "start", "sequence_id", (end_offset - col("length")).alias("offset")
    )
    return Packing(chunks_df, placements_df, capacity)


def _chunk_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int
) -> DataFrame:
    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, size=4 * BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], end_id)
            token_counts = np.diff(offsets)
            chunk_counts = (token_counts + capacity - 1) // capacity
            doc_indices = lengths_to_segment_ids(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            chunk_offsets = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(ids, chunk_offsets),
                }
            )

    return docs.mapInArrow(
        encode_and_chunk,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _plan_slots(sizes_df: DataFrame, capacity: int) -> DataFrame:
    """Assign a rank range to each size in each pattern. The number of distinct sizes bounds the row count."""
    histogram = sorted(sizes_df.groupBy("size").count().collect())
    sizes, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    slots = []
    next_ranks = np.zeros_like(demand)
    next_sequence_id = 0
    for pattern, n_bins in plan_bins(sizes, demand, capacity):
        rows = np.stack(
            [
                sizes,
                next_ranks,
                next_ranks + n_bins * pattern,
                pattern,
                np.full_like(sizes, next_sequence_id),
            ],
            axis=1,
        )
        slots += rows[pattern > 0].tolist()
        next_ranks = next_ranks + n_bins * pattern
        next_sequence_id = next_sequence_id + n_bins
    return create_literal_df(
        sizes_df.sparkSession, slots, dict.fromkeys(_SLOT_COLUMNS, "bigint")
    )


def _rank_within_size(sizes_df: DataFrame) -> DataFrame:
    """Rank chunks from 0 within each size. The key is salted to avoid skew, as one size may hold most chunks."""
    salt = pmod(
        xxhash64("doc_id", "start"), lit(get_shuffle_partitions(sizes_df.sparkSession))
    )
    salted_df = sizes_df.withColumn("lane", salt)
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("lane")) - col(
        "count"
    )
    offsets_df = (
        salted_df.groupBy("size", "lane")
        .count()
        .select("size", "lane", rank_offset.alias("earlier"))
    )
    local_rank = row_number().over(
        Window.partitionBy("size", "lane").orderBy("doc_id", "start")
    )
    return salted_df.join(offsets_df, ["size", "lane"]).select(
        *sizes_df.columns, (col("earlier") + local_rank - 1).alias("rank")
    )
