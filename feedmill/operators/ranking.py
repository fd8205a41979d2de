"""Select the first, latest or top N rows per key.

A rank filter with a constant limit is planned as a window group limit on both sides of the shuffle: each
map task emits at most that many rows per key, so a hot key cannot overload one task. Unlike ``max_by``
over a struct, this form also lets Catalyst prune the columns that the caller does not use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the column named by ``rank``."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, keeping all columns."""
    return top_n_per_key(rows, key, order, 1, rank="_rank").drop("_rank")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, keeping all columns."""
    return first_per_key(rows, key, [desc(name) for name in order])
