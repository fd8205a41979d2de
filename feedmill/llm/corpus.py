"""Helpers for preparing an operator's input documents, as DataFrames and as Arrow batches within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    struct,
    to_json,
)

from feedmill.llm.arrays import find_run_boundaries
from feedmill.operators.ranking import first_per_key

BATCH_BYTES = 2 << 20

# A hash table of this many ids takes about 32 MB.
_MAX_BROADCAST_IDS = 500_000


def documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and the given columns, deduplicated by id."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), text, *columns))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id, choosing the one whose text sorts last.

    Checks for duplicate ids first, to avoid shuffling the text when they are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    nested = docs.select("doc_id", struct("*").alias("row"))
    return first_per_key(nested, ["doc_id"], [desc("row.text"), to_json("row")]).select(
        "row.*"
    )


def broadcast_if_small(ids: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if ``count``, an upper bound on the number of ids, is small, else a sort-merge join.

    Spark would decide from the compressed file size, which is a poor estimate of a broadcast's memory use.
    """
    return ids.hint("broadcast" if count <= _MAX_BROADCAST_IDS else "merge")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join documents to materialized ``ids`` on ``doc_id``. Text is shuffled only if there are many ids."""
    return docs.join(
        broadcast_if_small(ids.select("doc_id"), ids.count()), "doc_id", "left_anti"
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``size`` bytes of ``column`` each, to bound a task's memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        bounds = find_run_boundaries((sizes.cumsum() - sizes) // size)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)
