"""Aggregate expressions. All support map-side partial aggregation before the shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)


def rounded_mean(column: Column | str) -> Column:
    """Return the mean of an integer column, rounded once to two decimals (half away from zero).

    ``avg`` either returns a double or rounds twice, and both can change the last digit.
    """
    total = F.sum(column).cast("decimal(20,0)")
    return try_divide(total, count(column)).cast("decimal(18,2)")


def pivot_aggregates(
    pivot_column: str, value_column: str, aliases: Mapping[object, str]
) -> list[Column]:
    """Build one conditional aggregate per pivot value in ``aliases``, aliased to its mapped name.

    This needs one shuffle, whereas ``pivot`` needs two.
    """
    return [
        F.max(when(col(pivot_column) == pivot_value, col(value_column))).alias(name)
        for pivot_value, name in aliases.items()
    ]


def concat_ordered(value_column: str, order_by: str, separator: str) -> Column:
    """Concatenate a group's values, sorted by ``order_by`` and keeping duplicates."""
    return array_join(
        sort_array(collect_list(struct(order_by, value_column)))[value_column],
        separator,
    )


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values, with a standard error below 1%."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)
