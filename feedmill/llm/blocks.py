"""Group billions of small numeric records in Spark by packing many records into each row.

A corpus has about as many shingles as words. One row per shingle would produce shuffle files several times
the size of the corpus, so records are shuffled in compressed blocks, one per batch and bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from feedmill.llm.arrays import find_run_boundaries
from feedmill.session import get_shuffle_partitions

BLOCK_SCHEMA = "bucket bigint, records int, size int, payload binary"
_ARROW_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "records": pa.int32(),
        "size": pa.int32(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Buckets:
    """A hash partitioning of records into buckets that each fit in a task's memory.

    A batch is split at most ``fan_out`` ways, so blocks stay large regardless of the bucket count.
    With more than ``fan_out`` buckets, records are routed through multiple shuffles.
    """

    count: int
    fan_out: int = 4096

    @classmethod
    def for_records(
        cls, spark: SparkSession, num_records: int, records_per_bucket: int = 500_000
    ) -> "Buckets":
        """Choose a bucket count for ``num_records``, with at least one bucket per shuffle partition."""
        return cls(
            max(get_shuffle_partitions(spark), num_records // records_per_bucket + 1)
        )

    def pack(self, hashes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack integer ``columns`` into ``BLOCK_SCHEMA`` rows. Records with equal hashes share a bucket."""
        bucket_ids = (hashes.view(np.uint64) >> 32) * np.uint64(self.count) >> 32
        records = np.stack(
            [column.astype(np.int64, copy=False) for column in (bucket_ids, *columns)],
            axis=1,
        )
        return _encode_blocks(records, self._strides()[0])

    def reduce(
        self, blocks: DataFrame, reducer: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Call ``reducer`` with each bucket's columns as int64 arrays. Record order is not guaranteed."""

        def make_repartitioner(stride: int) -> Callable[[pa.Table], pa.Table]:
            return lambda group: pa.table(_encode_blocks(_decode_blocks(group), stride))

        def reduce_bucket(group: pa.Table) -> pa.Table:
            return pa.table(
                reducer(*map(np.ascontiguousarray, _decode_blocks(group).T[1:]))
            )

        for stride in self._strides()[1:]:
            blocks = blocks.groupBy("bucket").applyInArrow(
                make_repartitioner(stride), BLOCK_SCHEMA
            )
        return blocks.groupBy("bucket").applyInArrow(reduce_bucket, schema)

    def _strides(self) -> list[int]:
        """Return, for each shuffle, the width of the bucket range that it narrows a record down to."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def _encode_blocks(records: np.ndarray, stride: int) -> pa.RecordBatch:
    buckets = records[:, 0]
    if stride > 1:
        buckets = buckets // stride * stride + TaskContext.get().partitionId() % stride
    order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
        kind="stable"
    )
    buckets, records = buckets[order], records.take(order, axis=0)
    bounds = find_run_boundaries(buckets)
    # Store bytes of equal significance together to improve compression.
    planes = [
        records[start:end].view(np.uint8).T.tobytes()
        for start, end in zip(bounds, bounds[1:])
    ]
    payloads = [pa.compress(plane, "zstd", asbytes=True) for plane in planes]
    columns = [
        buckets[bounds[:-1]],
        np.diff(bounds).astype(np.int32),
        list(map(len, planes)),
        payloads,
    ]
    return pa.record_batch(columns, schema=_ARROW_BLOCK_SCHEMA)


def _decode_blocks(blocks: pa.Table) -> np.ndarray:
    parts = [
        np.frombuffer(
            pa.decompress(block["payload"], block["size"], "zstd"), np.uint8
        ).reshape(-1, block["records"])
        for block in blocks.to_pylist()
    ]
    return np.concatenate(
        [np.ascontiguousarray(part.T).view(np.int64) for part in parts]
    )
