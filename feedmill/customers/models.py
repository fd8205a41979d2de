"""Transformations for the customer model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif

from feedmill.functions.text import strip, to_flag


def summary(raw_customers: DataFrame) -> DataFrame:
    """Return records with a valid active flag, keeping duplicates. Empty names and blank flags become null."""
    return raw_customers.filter(_is_valid_flag()).select(
        "customer_id",
        *(nullif(name, lit("")).alias(name) for name in ("first_name", "last_name")),
        to_flag(col("is_active")).alias("is_active"),
    )


def get_rejected_records(raw_customers: DataFrame) -> DataFrame:
    """Return the records excluded from ``summary`` because their active flag is invalid."""
    return raw_customers.filter(~_is_valid_flag())


def _is_valid_flag() -> Column:
    flag = col("is_active")
    return flag.isNull() | to_flag(flag).isNotNull() | (strip(flag) == "")
