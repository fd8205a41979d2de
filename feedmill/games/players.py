"""Reports on player count readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from feedmill.functions.aggregates import distinct_sketch
from feedmill.functions.clock import epoch_day, utc_date, utc_hour
from feedmill.functions.documents import as_plain_text, parse_as
from feedmill.games.fetches import READINGS_ORDER, build_reading_rows
from feedmill.games.models import SNAPSHOT_ORDER, get_chart_readings, with_prices
from feedmill.games.tables import PLAYER_COUNTS
from feedmill.operators.ranking import latest_per_key, top_n_per_key
from feedmill.operators.sequences import aggregate_as_of

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The inverse of the relative rank error of a percentile.
_PERCENTILE_ACCURACY = 1000


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Compute each app's month-over-month growth in average players. Null if the previous month has no average."""
    # The input is already one row per app and month, so window partitions stay small even for the busiest app.
    app_window = Window.partitionBy("app_id").orderBy("month")
    is_consecutive = lag("month").over(app_window) == add_months("month", -1)
    return (
        _get_monthly_means(monthly)
        .withColumn(
            "previous_avg", when(is_consecutive, lag("avg_players").over(app_window))
        )
        .withColumn(
            "gain", (col("avg_players") - col("previous_avg")).cast("decimal(18,2)")
        )
        .withColumn(
            "gain_percent", _safe_divide(100 * col("gain"), col("previous_avg"))
        )
    )


def top_games(monthly: DataFrame, catalogue: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's top games by average players, with their share of the total across all games."""
    games = catalogue.filter(col("app_type") == "game").select("app_id", "app_name")
    monthly_means = _get_monthly_means(monthly).join(games, "app_id")
    totals = monthly_means.groupBy("month").agg(F.sum("avg_players").alias("total"))
    top_ranked = top_n_per_key(
        monthly_means, ["month"], [desc("avg_players"), "app_id"], limit
    )
    share = _safe_divide(col("avg_players"), col("total"))
    return top_ranked.join(totals, "month").select(
        "month", "position", "app_id", "app_name", "avg_players", share.alias("share")
    )


def by_genre(monthly: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sum average players by genre and month. An app counts in full toward each of its genres."""
    parsed_genres = parse_as(col("genres"), "array<struct<description: string>>")[
        "value"
    ]
    genre_names = array_distinct(transform(parsed_genres["description"], as_plain_text))
    app_genres = catalogue.select("app_id", explode(genre_names).alias("genre"))
    return (
        _get_monthly_means(monthly)
        .join(app_genres.filter(col("genre").isNotNull()), "app_id")
        .groupBy("genre", "month")
        .agg(
            count("*").alias("apps"),
            F.sum("avg_players").alias("total_avg_players"),
            min_by("app_id", struct(-col("avg_players"), "app_id")).alias("top_app_id"),
        )
    )


def by_discount(player_counts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate player counts by app and discount, using the latest successful snapshot as of each reading."""
    discount = coalesce("discount_percent", lit(0)).alias("discount_percent")
    prices = with_prices(snapshots.filter("success")).select(
        col("appid").alias("app_id"),
        col("ingested_at").alias("observed_at"),
        struct(*SNAPSHOT_ORDER, discount).alias("version"),
    )
    partial_aggs = [
        count("*").alias("readings"),
        F.sum("players").alias("total"),
        F.max("players").alias("peak"),
    ]
    return (
        aggregate_as_of(
            _get_non_null_readings(player_counts),
            prices,
            ["app_id"],
            "observed_at",
            epoch_day("observed_at"),
            partial_aggs,
        )
        .groupBy("app_id", "version.discount_percent")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("avg_players"),
            F.max("peak").alias("peak_players"),
        )
    )


def hourly_profile(player_counts: DataFrame) -> DataFrame:
    """Compute each app's average players by UTC hour of day, and the ratio to its overall average."""
    hourly_totals = (
        _get_non_null_readings(player_counts)
        .groupBy("app_id", utc_hour("observed_at").alias("hour_of_day"))
        .agg(count("*").alias("readings"), F.sum("players").alias("total"))
    )
    app_window = Window.partitionBy("app_id")
    overall_avg = F.sum("total").over(app_window) / F.sum("readings").over(app_window)
    hourly_avg = col("total") / col("readings")
    return hourly_totals.withColumns(
        {
            "avg_players": hourly_avg,
            "relative_load": try_divide(hourly_avg, overall_avg),
        }
    ).drop("total")


def percentiles(player_counts: DataFrame) -> DataFrame:
    """Estimate player count percentiles per app, using a mergeable sketch with a rank error of 0.1%."""
    estimates = percentile_approx(
        "players", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_cols = (
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return (
        _get_non_null_readings(player_counts)
        .groupBy("app_id")
        .agg(count("*").alias("readings"), *percentile_cols)
    )


def active_apps(player_counts: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the number of distinct apps with players on each date and over the trailing ``days`` days, inclusive.

    Readings are pre-aggregated to one HLL sketch per date, so only the sketches are exploded across later dates.
    """
    daily_sketches = (
        get_chart_readings(player_counts)
        .filter(col("players") > 0)
        .groupBy(utc_date("observed_at").alias("date"))
        .agg(count("*").alias("readings"), distinct_sketch(col("app_id")).alias("apps"))
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("date", "age").alias("observed_date"))
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("readings"),
            F.max(when(is_same_day, hll_sketch_estimate("apps"))).alias("active_apps"),
            hll_sketch_estimate(hll_union_agg("apps")).alias(f"active_apps_{days}d"),
        )
        .filter(col("readings").isNotNull())
    )


def summarize_revisions(player_counts: DataFrame, charts: DataFrame) -> DataFrame:
    """Summarize new, unchanged and revised readings in the parsed charts per app. An upsert does not record this."""
    key_cols = list(PLAYER_COUNTS.key)
    incoming = latest_per_key(build_reading_rows(charts), key_cols, READINGS_ORDER)
    existing = player_counts.select(
        *key_cols, struct(col("concurrent_players").alias("players")).alias("stored")
    )
    is_new = col("stored").isNull()
    delta = col("concurrent_players").cast("bigint") - col("stored.players")
    return (
        incoming.join(existing, key_cols, "left")
        .groupBy(col("appid").alias("app_id"))
        .agg(
            count_if(is_new).alias("new_readings"),
            count_if(delta == 0).alias("confirmed_readings"),
            count_if(~is_new & ~delta.eqNullSafe(0)).alias("revised_readings"),
            F.max(F.abs(delta)).alias("largest_revision"),
        )
    )


def _get_non_null_readings(player_counts: DataFrame) -> DataFrame:
    return get_chart_readings(player_counts).filter(col("players").isNotNull())


def _get_monthly_means(monthly: DataFrame) -> DataFrame:
    monthly_means = monthly.select(
        "app_id", "month", col("avg_concurrent_players").alias("avg_players")
    )
    return monthly_means.filter(col("avg_players").isNotNull())


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid the precision loss of decimal division. Returns null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
