"""Column profiling, to help decide which checks to declare."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from feedmill.functions.aggregates import distinct_sketch


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count.

    Uses a single scan, and shuffles only a fixed-size HyperLogLog sketch per column and task.
    """
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(df[name].isNull()).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(df[name])).alias("distinct_values"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
