"""Build HTTP requests from runs and listings without sending them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    lit,
    posexplode,
    replace,
    struct,
    when,
)

from feedmill.functions.documents import as_plain_text, is_object, parse_as
from feedmill.operators.frames import evaluate_once
from feedmill.settings import FeedConfig
from feedmill.sources import tables
from feedmill.sources.responses import is_http_success, http_failure_reason
from feedmill.sources.targets import get_target_apps


def build_forecast_requests(
    runs_df: DataFrame, feeds: FeedConfig = FeedConfig()
) -> DataFrame:
    """Build one request per weather run. Coordinates stay strings, as a double would format 0.0005 as 5.0E-4."""
    defaults = {
        "latitude": feeds.latitude,
        "longitude": feeds.longitude,
        "past_days": feeds.past_days,
    }
    params_df = runs_df.filter(col("domain") == tables.WEATHER).select(
        "run_id",
        *(
            coalesce(name, lit(default)).alias(name)
            for name, default in defaults.items()
        ),
    )
    return params_df.withColumn("url", forecast_url(*map(col, defaults), feeds))


def forecast_url(
    latitude: Column,
    longitude: Column,
    past_days: Column,
    feeds: FeedConfig = FeedConfig(),
) -> Column:
    """Build the forecast URL for a location, including ``past_days`` days of history."""
    return _with_query(
        feeds.forecast_url,
        latitude=latitude,
        longitude=longitude,
        past_days=past_days,
        hourly=lit(",".join(feeds.hourly_measures)),
        daily=lit(",".join(feeds.daily_measures)),
        timezone=lit("auto"),
    )


def build_app_requests(
    runs_df: DataFrame, feeds: FeedConfig = FeedConfig()
) -> DataFrame:
    """Build the details, chart and probe requests for each target app of each valid game run."""
    url_templates = {
        tables.STORE_DETAILS: feeds.app_details_url,
        tables.PLAYER_CHART: feeds.app_chart_url,
        tables.PAGE_PROBE: feeds.app_probe_url,
    }
    appid = col("appid").cast("string")
    request_structs = [
        struct(
            lit(source).alias("source"),
            replace(lit(url), lit("{appid}"), appid).alias("url"),
        )
        for source, url in url_templates.items()
    ]
    return get_target_apps(runs_df, feeds).select(
        "run_id", "appid", inline(array(*request_structs))
    )


def build_listing_requests(
    runs_df: DataFrame, feeds: FeedConfig = FeedConfig()
) -> DataFrame:
    """Build one listing request per creature run, using the run's listing limit or the default."""
    limit = coalesce("listing_limit", lit(feeds.listing_limit))
    return runs_df.filter(col("domain") == tables.CREATURES).select(
        "run_id",
        limit.alias("listing_limit"),
        _with_query(feeds.listing_url, limit=limit).alias("url"),
    )


def build_detail_requests(
    responses_df: DataFrame, runs_df: DataFrame, feeds: FeedConfig = FeedConfig()
) -> DataFrame:
    """Build one request per listing entry with a URL, enforcing the run's limit even if the feed returned more."""
    entries = parse_as(
        col("body"), "struct<results: array<struct<name: string, url: string>>>"
    )["value"]["results"]
    listings_df = (
        responses_df.filter(
            (col("source") == tables.CREATURE_LISTING) & is_http_success()
        )
        .select("response_id", "run_id", entries.alias("entries"))
        .dropDuplicates(["response_id"])
        .join(runs_df.select("run_id", "listing_limit"), "run_id", "left")
    )
    limit = greatest(coalesce("listing_limit", lit(feeds.listing_limit)), lit(0))
    exploded_entries = posexplode(F.slice("entries", 1, limit)).alias("index", "entry")
    entry_cols = (
        as_plain_text(col("entry")[name]).alias(name) for name in ("name", "url")
    )
    return (
        listings_df.select("response_id", "run_id", exploded_entries)
        .select(
            "response_id", (col("index") + 1).alias("position"), "run_id", *entry_cols
        )
        .filter(col("url").isNotNull())
    )


def find_failed_listings(responses_df: DataFrame) -> DataFrame:
    """Return the listings that could not be fetched or parsed, with the failure reason."""
    reason = coalesce(
        http_failure_reason(),
        when(~is_object(col("body")), "body is not a JSON object"),
    )
    listings_df = evaluate_once(
        responses_df.filter(col("source") == tables.CREATURE_LISTING), reason=reason
    )
    return (
        listings_df.filter(col("reason").isNotNull())
        .select(*tables.FAILED_LISTINGS.columns)
        .distinct()
    )


def _with_query(base_url: str, **query_params: Column) -> Column:
    pairs = (
        concat(lit(f"{name}="), value.cast("string"))
        for name, value in query_params.items()
    )
    return concat(lit(f"{base_url}?"), concat_ws("&", *pairs))
