"""Small helpers for building DataFrame query plans."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it. Generators act as an
    optimization barrier, so the columns are produced by a single-row generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns), inline(array(values))
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of null-padded literal rows. Unlike ``createDataFrame``, this needs no Python worker."""
    row_schema = ", ".join(f"{name}: {sql_type}" for name, sql_type in columns.items())
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows], default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{row_schema}>>"))
    )
