"""Rule-based classification expressions."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def bucketize(value: Column, thresholds: Mapping[str, int], otherwise: str) -> Column:
    """Return the label of the highest threshold the value meets, or ``otherwise`` if it meets none or is null."""
    sorted_labels = sorted(thresholds, key=thresholds.get, reverse=True)
    return coalesce(
        *(when(value >= thresholds[label], label) for label in sorted_labels),
        lit(otherwise)
    )


def dominant_label(
    values_by_label: Mapping[str, Column], ratio: Decimal, otherwise: str
) -> Column:
    """Return the label of whichever of two values exceeds ``ratio`` times the other, using exact arithmetic.

    Falls back to ``otherwise`` if neither does or either is null.
    """
    (first_label, first), (second_label, second) = values_by_label.items()
    return (
        when(first > second * lit(ratio), first_label)
        .when(second > first * lit(ratio), second_label)
        .otherwise(otherwise)
    )
