"""Broadcast the counts of the most frequent keys, which would otherwise skew a join."""

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2


def broadcast_frequent(counts: DataFrame, key: str, max_keys: int) -> Broadcast:
    """Broadcast the sorted keys whose ``count`` meets a threshold, with their counts, for ``arrays.lookup_sorted``.

    The threshold is the lowest power of two that selects at most ``max_keys`` keys. It comes from a histogram
    of log2 counts, so that no task has to rank all keys. ``counts`` is read twice.
    """
    log_count = floor(log2("count"))
    min_log_count, num_selected = 64, 0
    for bucket, num_keys in sorted(
        counts.groupBy(log_count).count().collect(), reverse=True
    ):
        if num_selected + num_keys > max_keys:
            break
        min_log_count = bucket
        num_selected = num_selected + num_keys
    frequent = counts.filter(log_count >= min_log_count).toArrow().sort_by(key)
    return counts.sparkSession.sparkContext.broadcast(
        (frequent[key].to_numpy(), frequent["count"].to_numpy())
    )
