"""Parse and validate the manually entered, comma-separated target app IDs of game runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    split,
    transform,
)

from feedmill.functions.text import strip, to_integer
from feedmill.operators.frames import evaluate_once
from feedmill.settings import FeedConfig
from feedmill.sources.tables import GAMES, REJECTED_TARGET_LISTS


def get_target_apps(runs_df: DataFrame, feeds: FeedConfig = FeedConfig()) -> DataFrame:
    """Return one row per game run and distinct app ID, excluding runs with any invalid token."""
    app_ids = array_distinct(
        transform("tokens", lambda token: to_integer(token, "bigint"))
    )
    valid_df = _parse_target_lists(runs_df, feeds).filter(col("bad_token").isNull())
    return valid_df.select("run_id", explode(app_ids).alias("appid"), "started_at")


def find_rejected_target_lists(
    runs_df: DataFrame, feeds: FeedConfig = FeedConfig()
) -> DataFrame:
    """Return the game runs excluded by ``get_target_apps``, each with its first invalid token."""
    return (
        _parse_target_lists(runs_df, feeds)
        .filter(col("bad_token").isNotNull())
        .select(*REJECTED_TARGET_LISTS.columns)
    )


def _parse_target_lists(runs_df: DataFrame, feeds: FeedConfig) -> DataFrame:
    app_ids_csv = coalesce(
        "target_app_ids", lit(",".join(map(str, feeds.target_app_ids)))
    )
    tokens = array_remove(transform(split(app_ids_csv, ","), strip), "")
    invalid_tokens = F.filter(
        "tokens", lambda token: to_integer(token, "bigint").isNull()
    )
    game_runs_df = runs_df.filter(col("domain") == GAMES)
    return evaluate_once(game_runs_df, tokens=tokens).withColumn(
        "bad_token", get(invalid_tokens, 0)
    )
