"""Salting helpers for skewed workloads that would otherwise run in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

from feedmill.session import get_shuffle_partitions


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with skewed keys to a lookup table of any size that has one row per key.

    Rows are salted with a hash of ``spread_by``. Each lookup row is replicated only to the salts that
    its key uses, avoiding needless copies for non-skewed keys. ``how`` must be an inner or left join type.
    ``df`` is read twice.
    """
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def with_serial_ids(
    df: DataFrame, id_col: str, key_cols: Sequence[str], above: int
) -> DataFrame:
    """Assign each row a unique id greater than ``above``, without a single-partition sort.

    Rows are hashed into ``n`` buckets, and bucket ``i`` uses offsets ``i``, ``i + n``, ``i + 2n`` and so on,
    which leaves few gaps. The ids are deterministic across task retries if ``key_cols`` is a unique key.
    """
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    bucket = pmod(xxhash64(*key_cols), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key_cols)).cast("bigint")
        - 1
    )
    return df.withColumn(id_col, row_index * num_buckets + bucket + (above + 1))
