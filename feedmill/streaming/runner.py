"""Helpers for starting checkpointed streaming queries and replaying stored tables through them."""

from collections.abc import Callable, Sequence
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedmill import files
from feedmill.sources.landing import Landing
from feedmill.sources.snapshot import Snapshot
from feedmill.warehouse import TableSpec, Warehouse

StreamStarter = Callable[..., StreamingQuery]
"""``(warehouse, stream, every=None) -> query``: any of this package's ``watch_*`` functions."""


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent, as the last batch may be retried.

    ``every`` sets a processing-time trigger, such as ``"1 minute"``. Without it, the query processes all
    available data and stops. The checkpoint is stored in the warehouse, alongside the output tables.
    """
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def replay(
    warehouse: Warehouse,
    start_stream: StreamStarter,
    snapshot: Snapshot,
    spec: TableSpec,
    together: Sequence[str] = (),
    arrivals: int = 3,
) -> None:
    """Replay a snapshot table through a stream in ``arrivals`` batches, restarting the query for each.

    Row order is not guaranteed, but rows with equal values in the ``together`` columns share a batch.
    A source directory that was already replayed into this warehouse is not delivered again.
    """
    landing = Landing(
        warehouse.spark,
        f"{warehouse.root}/replays/{start_stream.__name__}",
        spec,
        "parquet",
    )
    source_id = uuid5(
        NAMESPACE_URL, files.qualify_path(snapshot.spark, snapshot.folder)
    ).hex
    for _ in landing.deliver_in_parts(
        snapshot.read(spec), source_id, together or spec.key, arrivals
    ):
        start_stream(warehouse, landing.stream()).awaitTermination()
