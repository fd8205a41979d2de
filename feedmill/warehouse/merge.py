"""Keyed writes: insert-if-absent, upsert, their order-independent variants, and appends with serial IDs.

Each operation is idempotent, reads only the partitions affected by its batch, and is a no-op for an
empty batch. Batches are evaluated several times, so materialize expensive ones first.

``order`` lists the columns that sort batch rows with the same key, earliest first.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import col, count_if, struct, when

from feedmill.operators.membership import split_by_keys
from feedmill.operators.ranking import first_per_key, latest_per_key
from feedmill.operators.skew import with_serial_ids
from feedmill.scratch import Scratch
from feedmill.warehouse.table import Table, parse_partition_list

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """The partitions affected by a merge's batch, and the counts of inserted and matched keys."""

    partitions: list[Row] = field(default_factory=list)
    inserted: int = 0
    matched: int = 0


def import_rows(table: Table, df: DataFrame) -> None:
    """Import external rows as-is, without validation, skipping existing keys. Input keys must be unique."""
    existing = table.scan()
    is_initial_load = not existing.inputFiles()
    table.append(df.join(existing, list(table.spec.key), "left_anti"), is_initial_load)


def insert_absent(
    table: Table, batch: DataFrame, order: Sequence[str] = ()
) -> list[Row]:
    """Insert the first row for each key not already in the table. Existing files are never rewritten.

    Without ``order``, rows with the same key are assumed to be duplicates. Returns the batch's partitions.
    """
    key = list(table.spec.key)
    incoming = table.conform(batch)
    partitions = table.partitions_of(incoming)
    if partitions:
        deduplicated = (
            first_per_key(incoming, key, order)
            if order
            else incoming.dropDuplicates(key)
        )
        table.append(deduplicated.join(table.scan(partitions), key, "left_anti"))
    return partitions


def upsert(table: Table, batch: DataFrame, order: Sequence[str] = ()) -> MergeResult:
    """Upsert the batch's latest row for each key. Matched rows are fully overwritten, even with nulls."""
    return append_with_serial_ids(table, batch, lambda new, _stored: new, order)


def keep_earliest(table: Table, batch: DataFrame, order: Sequence[str]) -> list[Row]:
    """Like ``insert_absent``, but for out-of-order batches: an earlier row replaces a later one.

    Imported rows are treated as earlier than any batch.
    """

    def pick_earlier(new: Column, stored: Column) -> Column:
        return when(
            _stored_sort_key(table, new, order)
            < _stored_sort_key(table, stored, order),
            new,
        ).otherwise(stored)

    return append_with_serial_ids(
        table, batch, pick_earlier, order, first_per_key
    ).partitions


def keep_latest(table: Table, batch: DataFrame, order: Sequence[str]) -> MergeResult:
    """Like ``upsert``, but for out-of-order batches: an earlier row never replaces a later one.

    Imported rows are treated as earlier than any batch.
    """

    def pick_later(new: Column, stored: Column) -> Column:
        return when(
            _stored_sort_key(table, stored, order)
            > _stored_sort_key(table, new, order),
            stored,
        ).otherwise(new)

    return append_with_serial_ids(table, batch, pick_later, order)


def append_with_serial_ids(
    table: Table,
    batch: DataFrame,
    resolve: Callable[[Column, Column], Column],
    order: Sequence[str] = (),
    deduplicate: Callable = latest_per_key,
) -> MergeResult:
    """Merge one row per key into the table. No keys are deleted, and an interrupted merge loses no rows.

    ``resolve(new, stored)`` receives both rows for a matched key as structs and returns the row to store.
    ``deduplicate`` selects one row per key by ``order``. Without ``order``, batch keys must already be unique.

    Only partitions where an existing row changes are rewritten; new keys in other partitions are appended.
    Existing rows whose keys are definitely not in the batch are never shuffled and are written at most once.
    """
    key = list(table.spec.key)
    incoming = table.conform(batch)
    partitions = table.partitions_of(incoming) if table.spec.partitions else [Row()]
    if not partitions:
        return MergeResult()

    is_insert = col("is_new")
    is_update = col("is_revised")
    observation = Observation()
    existing, _ = split_by_keys(table.scan(partitions), incoming, key, incoming.count())
    resolved = _resolve_conflicts(
        table,
        deduplicate(incoming, key, order) if order else incoming,
        existing,
        resolve,
    ).observe(
        observation,
        count_if(is_insert).alias("inserted"),
        count_if(~is_insert).alias("matched"),
        count_if(is_update).alias("revisions"),
        table.partition_list(col("row"), is_insert).alias("grown"),
        table.partition_list(col("row"), is_update).alias("revised"),
    )
    with Scratch(table.spark) as scratch:
        changes = scratch.keep(
            resolved.filter(is_insert | is_update).select(
                "row.*", is_update.alias("_revised")
            )
        )
        metrics = observation.get
        rewrite_partitions = parse_partition_list(metrics["revised"])
        if rewrite_partitions:
            upserts = table.within(changes, rewrite_partitions)
            stale_keys = upserts.filter("_revised").select(*key)
            candidates, unaffected = split_by_keys(
                table.scan(rewrite_partitions), stale_keys, key, metrics["revisions"]
            )
            unmatched = candidates.join(stale_keys.hint("merge"), key, "left_anti")
            table.rewrite(unmatched.unionByName(upserts.drop("_revised")), unaffected)
        if append_partitions := set(parse_partition_list(metrics["grown"])).difference(
            rewrite_partitions
        ):
            table.append(table.within(changes, append_partitions))
    inserted = metrics["inserted"]
    matched = metrics["matched"]
    log.info("%s: %d keys inserted, %d matched", table.name, inserted, matched)
    return MergeResult(partitions if inserted or matched else [], inserted, matched)


def append_numbered(
    table: Table, batch: DataFrame, identity: Sequence[str]
) -> MergeResult:
    """Append to a log table keyed by a serial ID. New IDs are unique and greater than all existing IDs.

    Events are deduplicated on the ``identity`` columns, both within the batch and against the table.
    """
    partitions = table.partitions_of(batch)
    if not partitions:
        return MergeResult()
    (id_column,) = table.spec.key
    new_events = batch.dropDuplicates(list(identity)).join(
        table.scan(partitions), list(identity), "left_anti"
    )
    events_with_ids = with_serial_ids(
        new_events, id_column, identity, above=table.highest(id_column)
    )
    return MergeResult(
        partitions, inserted=table.append(table.conform(events_with_ids))
    )


def _resolve_conflicts(
    table: Table,
    incoming: DataFrame,
    existing: DataFrame,
    resolve: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the ``row`` to store for each incoming key. Join keys are unique on both sides, so there is no skew."""
    key = list(table.spec.key)
    row_struct = struct(*table.columns)
    new = col("new")
    stored = col("stored")
    existing = existing.select(*key, row_struct.alias("stored"))
    joined = incoming.select(*key, row_struct.alias("new")).join(existing, key, "left")
    resolved = joined.withColumn(
        "row", when(stored.isNull(), new).otherwise(resolve(new, stored))
    )
    is_update = stored.isNotNull() & (col("row") != stored)
    return resolved.select(
        "row", stored.isNull().alias("is_new"), is_update.alias("is_revised")
    )


def _stored_sort_key(table: Table, row: Column, order: Sequence[str]) -> Column:
    """Build a sort key from the stored ``order`` columns. Null for imported rows, which lack the tie-breaker."""
    sort_fields = [row[name] for name in order if name in table.columns]
    return when(sort_fields[-1].isNotNull(), struct(*sort_fields))
