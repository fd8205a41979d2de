"""Tests for the physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest

from feedmill.creatures import documents
from feedmill.creatures import queries as creatures
from feedmill.games import fetches, models, tables
from feedmill.games import queries as games
from feedmill.quality import queries as quality
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import RESPONSES
from feedmill.weather import forecasts
from feedmill.weather import queries as weather


@pytest.fixture
def stored(spark, data_root):
    """Return a snapshot whose session disables automatic broadcast joins to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Snapshot(session, str(data_root / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (weather.weather_hourly_utc, 0),
        (weather.weather_rolling_day, 1),
        (weather.weather_temperature_spikes, 1),
        (weather.weather_hour_gaps, 2),
        (weather.weather_quality_scorecard, 4),
        (games.approx_player_percentiles, 1),
        (games.approx_active_apps, 2),
        (games.players_by_discount, 3),
        (games.fetch_outages, 2),
        (games.monthly_player_growth, 2),
        (games.catalogue_monthly_players, 3),
        (creatures.strongest_per_type, 4),
        (quality.check_accepted_values, 4),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_reports_run_in_jvm_with_expected_shuffle_count(
    stored, plan_of, query, shuffles
):
    plan = plan_of(query(stored.spark, stored.folder))
    assert plan.count("Exchange ") == shuffles
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("rows_of", "parses"),
    [
        (
            lambda responses_df: forecasts.hourly_rows(
                forecasts.parse_forecasts(responses_df)
            ),
            3,
        ),
        (
            lambda responses_df: fetches.build_reading_rows(
                fetches.parse_charts(responses_df)
            ),
            2,
        ),
        (
            lambda responses_df: documents.get_unloaded_responses(
                documents.parse_documents(responses_df)
            ),
            3,
        ),
    ],
    ids=["forecasts", "charts", "creatures"],
)
def test_parsing_avoids_shuffles_and_is_not_inlined_into_filters(
    stored, plan_of, rows_of, parses
):
    plan = plan_of(rows_of(stored.read(RESPONSES)))
    # Each body is parsed once. The other parse expressions are fallbacks that only run if the first one fails.
    assert plan.count('{"parts":') == parses
    assert "Exchange" not in plan and "EqualTo(source," in plan


def test_focus_filter_is_pushed_down_to_both_scans_and_snapshots_are_ranked_before_shuffle(
    stored, plan_of
):
    focus_df = models.filter_focus_games(
        models.build_catalogue(
            models.get_latest_snapshots(stored.read(tables.APP_SNAPSHOTS))
        ),
        [1, 2],
    )
    plan = plan_of(
        models.with_monthly_players(
            focus_df, models.monthly_players(stored.read(tables.PLAYER_COUNTS))
        )
    )

    assert plan.count("In(appid, [1,2])") == 2
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)
    assert "payload" not in plan


def test_merge_scan_prunes_partitions_to_batch_months(warehouse, stored, plan_of):
    counts_table = warehouse.table(tables.PLAYER_COUNTS)
    counts_table.append(stored.read(tables.PLAYER_COUNTS))
    months = counts_table.partitions_of(stored.read(tables.PLAYER_COUNTS).limit(1))
    assert re.search(
        rf"PartitionFilters: \[.*{months[0].month}", plan_of(counts_table.scan(months))
    )
