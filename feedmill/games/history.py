"""Change history derived from snapshots, which the upserted details table does not retain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    struct,
    when,
)

from feedmill.functions.clock import epoch_hour
from feedmill.games.fetches import DETAILS_ORDER
from feedmill.games.models import (
    PRICE_COLUMNS,
    SNAPSHOT_ORDER,
    to_catalogue_schema,
    get_latest_snapshots,
    with_prices,
)
from feedmill.operators.ranking import latest_per_key
from feedmill.operators.sequences import find_runs
from feedmill.operators.skew import salted_join

# Catalogue columns compared for change detection.
_COMPARED_COLUMNS = (
    "app_name",
    "app_type",
    "is_free",
    "required_age",
    "price_initial_cents",
    "price_final_cents",
    "discount_percent",
    "price_currency",
)


def price_periods(snapshots: DataFrame) -> DataFrame:
    """Build each app's SCD Type 2 price history. Null prices get their own periods; failed fetches are ignored."""
    successes = latest_per_key(
        snapshots.filter("success"), ["appid", "ingested_at"], ["snapshot_id"]
    )
    periods = find_runs(
        with_prices(successes),
        ["appid"],
        order=col("ingested_at"),
        time_slice=epoch_hour("ingested_at"),
        state=PRICE_COLUMNS,
    )
    return periods.select(
        col("appid").alias("app_id"),
        col("first").alias("valid_from"),
        col("next").alias("valid_to"),
        *PRICE_COLUMNS,
        col("length").alias("snapshots"),
    )


def last_good_details(snapshots: DataFrame) -> DataFrame:
    """Return each app's last successful snapshot and count later failures, which hide it from the catalogue."""
    sort_key = struct(*SNAPSHOT_ORDER)
    last_success = with_prices(get_latest_snapshots(snapshots.filter("success")))
    failures = snapshots.filter("NOT success").select("appid", *SNAPSHOT_ORDER)
    later_failures = (
        salted_join(
            failures,
            last_success.select("appid", sort_key.alias("good")),
            ["appid"],
            spread_by=["snapshot_id"],
        )
        .filter(sort_key > col("good"))
        .groupBy("appid")
        .agg(count_distinct("snapshot_id").alias("failures"))
    )
    return last_success.join(later_failures, "appid", "left").select(
        col("appid").alias("app_id"),
        "snapshot_id",
        col("name").alias("app_name"),
        "price_final_cents",
        col("ingested_at").alias("last_success_at"),
        coalesce("failures", lit(0)).alias("failures_since"),
        col("failures").isNotNull().alias("hidden"),
    )


def detect_catalogue_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalogue entries that loading ``updates`` would add, restore, remove or change.

    ``existing`` has one details row per stored app. ``updates`` is deduplicated to the latest fetch per app.
    """

    def select_catalogue_state(
        df: DataFrame, side: str, *extra_columns: Column
    ) -> DataFrame:
        return to_catalogue_schema(df).select(
            "app_id",
            when(col("success"), struct(*_COMPARED_COLUMNS)).alias(side),
            *extra_columns,
        )

    new_state = select_catalogue_state(
        latest_per_key(updates, ["appid"], DETAILS_ORDER),
        "new",
        col("ingested_at").alias("changed_at"),
    )
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",",
        *(when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS),
    )
    change_type = (
        when(new.isNull(), "removed")
        .when(old.isNotNull(), "changed")
        .when(col("was_stored"), "restored")
        .otherwise("added")
    )
    return (
        new_state.join(
            select_catalogue_state(existing, "old", lit(True).alias("was_stored")),
            "app_id",
            "left",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "app_id",
            change_type.alias("change"),
            when(change_type == "changed", changed_columns).alias("changed_columns"),
            *(col(f"{side}.app_name").alias(f"{side}_name") for side in ("old", "new")),
            *(
                col(f"{side}.price_final_cents").alias(f"{side}_price_cents")
                for side in ("old", "new")
            ),
            "changed_at",
        )
    )
