"""Tests that streams converge to the batch result despite out-of-order input, duplicates and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql.functions import percent_rank, xxhash64

from feedmill.creatures import sql as creatures_sql
from feedmill.creatures.tables import SUMMARY
from feedmill.games import sql as games_sql
from feedmill.games import tables as game_tables
from feedmill.games.audit import summarize_log
from feedmill.plans import build, creatures, games, weather
from feedmill.plans.adoption import import_tables
from feedmill.sources.landing import Landing
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import DOMAIN_SOURCES, RESPONSES, RUNS, STORE_DETAILS
from feedmill.streaming import monitors, readiness, refresh, runner
from feedmill.streaming import sql as streaming_sql
from feedmill.weather import sql as weather_sql
from feedmill.weather import tables as weather_tables
from tests.support import (
    Stopped,
    assert_matches_sql,
    parse_utc,
    make_df,
    responses,
    rows,
)


@pytest.fixture
def stored(spark, data_root):
    return Snapshot(spark, str(data_root / "sf0.01"))


@pytest.fixture
def feed(spark, warehouse, tmp_path, monkeypatch):
    """Deliver and process batches one at a time. The second micro-batch fails after writing, forcing a replay."""
    batch_ids_to_fail = [1]

    def start_with_injected_failure(target, name, stream, handle, *args, **kwargs):
        def process_batch(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.remove(batch_id)
                raise Stopped

        return runner.start(target, name, stream, process_batch, *args, **kwargs)

    for module in (refresh, monitors, readiness):
        monkeypatch.setattr(module, "start", start_with_injected_failure)

    def deliver_and_process(start_query, spec, batches):
        landing_zone = Landing(spark, str(tmp_path), spec)
        for batch_df in batches:
            landing_zone.deliver(batch_df)
            try:
                start_query(warehouse, landing_zone.stream()).awaitTermination()
            except StreamingQueryException as error:
                if "Stopped" not in str(error):
                    raise
                start_query(warehouse, landing_zone.stream()).awaitTermination()

    yield deliver_and_process
    assert not batch_ids_to_fail


def split_in_half(df, *order_by):
    """Split a DataFrame by sort order into (later half, earlier half). Tied rows stay in the same half."""
    ranked_df = df.withColumn("rank", percent_rank().over(Window.orderBy(*order_by)))
    return ranked_df.filter("rank >= 0.5"), ranked_df.filter("rank < 0.5")


@pytest.mark.parametrize("shards", [1, 3])
def test_weather_stream_keeps_earliest_forecast_when_out_of_order(
    warehouse, stored, feed
):
    import_tables(warehouse, stored, weather.RAW_TABLES)
    later_df, earlier_df = split_in_half(
        stored.read(RESPONSES), "fetched_at", "response_id"
    )
    feed(refresh.watch_weather, RESPONSES, [later_df, earlier_df, later_df])

    assert_matches_sql(
        warehouse.read(weather_tables.HOURLY),
        stored.folder,
        weather_sql.HOURLY_AFTER_LOAD,
    )
    quality_df = warehouse.read(weather_tables.DAILY_QUALITY)
    assert_matches_sql(quality_df, stored.folder, weather_sql.DAILY_QUALITY_AFTER_LOAD)


@pytest.mark.parametrize("shards", [1, 3])
def test_games_stream_keeps_latest_response_when_out_of_order(warehouse, stored, feed):
    import_tables(
        warehouse, stored, [game_tables.APP_DETAILS, game_tables.PLAYER_COUNTS]
    )
    feed(
        refresh.watch_games,
        RESPONSES,
        split_in_half(stored.read(RESPONSES), "fetched_at", "response_id"),
    )

    expected_queries = {
        game_tables.APP_DETAILS: games_sql.DETAILS_AFTER_LOAD,
        game_tables.MONTHLY_PLAYERS: games_sql.MONTHLY_PLAYERS_AFTER_LOAD,
        game_tables.FOCUS_GAMES_MONTHLY: games_sql.FOCUS_BY_MONTH_AFTER_LOAD,
    }
    for spec, query in expected_queries.items():
        assert_matches_sql(warehouse.read(spec), stored.folder, query)


@pytest.mark.parametrize("shards", [1, 3])
def test_creature_runs_can_arrive_in_any_order(warehouse, stored, feed):
    import_tables(warehouse, stored, creatures.RAW_TABLES)
    feed(
        refresh.watch_creatures,
        RESPONSES,
        split_in_half(stored.read(RESPONSES), "run_id"),
    )
    assert_matches_sql(
        warehouse.read(SUMMARY), stored.folder, creatures_sql.SUMMARY_AFTER_LOAD
    )


def test_fetch_log_deduplicates_redelivered_responses(warehouse, stored, feed):
    import_tables(warehouse, stored, [game_tables.FETCH_LOG])
    later_df, earlier_df = split_in_half(stored.read(RESPONSES), "fetched_at")
    feed(refresh.watch_fetch_log, RESPONSES, [later_df, earlier_df, later_df])

    log_df = warehouse.table(game_tables.FETCH_LOG).scan()
    assert_matches_sql(summarize_log(log_df), stored.folder, streaming_sql.LOG_TOTALS)
    assert log_df.select("id").distinct().count() == log_df.count()


def test_stale_snapshot_does_not_overwrite_app_state(warehouse, stored, feed):
    later_df, earlier_df = split_in_half(
        stored.read(game_tables.APP_SNAPSHOTS), "ingested_at", "snapshot_id"
    )
    feed(
        monitors.watch_app_state,
        game_tables.APP_SNAPSHOTS,
        [later_df, earlier_df, later_df],
    )
    assert_matches_sql(
        warehouse.read(monitors.APP_STATE), stored.folder, streaming_sql.APP_STATE
    )


def test_replayed_readings_are_not_double_counted(warehouse, stored, feed):
    batches = split_in_half(
        stored.read(game_tables.PLAYER_COUNTS), xxhash64("observed_at")
    )
    feed(monitors.watch_daily_players, game_tables.PLAYER_COUNTS, batches)
    assert_matches_sql(
        warehouse.read(monitors.DAILY_PLAYERS),
        stored.folder,
        streaming_sql.DAILY_PLAYERS,
    )


def test_late_arriving_successes_retract_alerts(spark, warehouse, feed):
    def make_fetch_log_df(ok, time):
        return make_df(
            spark,
            game_tables.FETCH_LOG.schema,
            [{"source": "s", "ok": ok, "fetched_at": parse_utc(time)}] * 3,
        )

    feed(
        monitors.watch_failures,
        game_tables.FETCH_LOG,
        [make_fetch_log_df(False, "2024-11-03T06:00")],
    )
    assert warehouse.read(monitors.FAILURE_ALERTS).count() == 6

    feed(
        monitors.watch_failures,
        game_tables.FETCH_LOG,
        [make_fetch_log_df(True, "2024-11-03T05:59:59.999999")],
    )
    alerts_df = warehouse.read(monitors.FAILURE_ALERTS)
    assert rows(alerts_df) == [
        ("s", parse_utc("2024-11-03T06:00"), parse_utc("2024-11-03T12:00"), 3, 3)
    ]


def test_alert_windows_span_year_boundary(spark, warehouse, feed):
    def make_failures_df(time, count):
        failure = {"source": "s", "ok": False, "fetched_at": parse_utc(time)}
        return make_df(spark, game_tables.FETCH_LOG.schema, [failure] * count)

    batches = [
        make_failures_df("2024-12-31T21:00", 1),
        make_failures_df("2025-01-01T02:00", 2),
    ]
    feed(monitors.watch_failures, game_tables.FETCH_LOG, batches)
    assert rows(
        warehouse.read(monitors.FAILURE_ALERTS), "window_start", "failures"
    ) == [(parse_utc("2024-12-31T21:00"), 3)]


@pytest.mark.parametrize("shards", [64])
def test_quality_checks_run_per_batch_and_failed_fetch_clears_shard(
    spark, warehouse, feed
):
    unnamed_app_response = {"appid": 10, "body": {"10": {"success": True, "data": {}}}}
    chart_response = {"appid": 10, "source": "steamcharts_chart_data", "body": [[0, 5]]}
    responses_df = responses(
        spark,
        STORE_DETAILS,
        unnamed_app_response,
        chart_response,
        {"appid": 10, "status_code": 503},
    )
    model_specs = (
        game_tables.CATALOGUE,
        game_tables.FOCUS_GAMES,
        game_tables.FOCUS_GAMES_MONTHLY,
    )

    def ingest_and_summarize(predicate):
        feed(refresh.watch_games, RESPONSES, [responses_df.filter(predicate)])
        failed_checks_df = warehouse.read(build.CHECK_RESULTS).filter("NOT passed")
        return [
            warehouse.read(spec).count()
            for spec in (*model_specs, game_tables.FETCH_LOG)
        ], rows(failed_checks_df, "column_name")

    assert ingest_and_summarize("response_id < 3") == ([1, 1, 1, 2], [("app_name",)])
    assert ingest_and_summarize("response_id = 3") == ([0, 0, 0, 3], [])


def test_run_is_ready_only_after_all_responses_are_logged(
    spark, warehouse, feed, monkeypatch
):
    run = {
        "run_id": 1,
        "domain": "games",
        "started_at": parse_utc("2025-01-01"),
        "target_app_ids": "7",
    }
    warehouse.table(RUNS).append(make_df(spark, RUNS.schema, [run]))
    responses_df = responses(
        spark,
        "",
        *({"appid": 7, "source": source} for source in DOMAIN_SOURCES["games"]),
    )

    def raise_write_error(*_):
        raise OSError("the log cannot be written")

    feed(readiness.watch_game_runs, RESPONSES, [responses_df.filter("response_id < 3")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="log cannot be written"
    ):
        patch.setattr(games, "_append_log", raise_write_error)
        feed(readiness.watch_game_runs, RESPONSES, [responses_df])
    assert rows(warehouse.read(readiness.RUN_STATES)) == [(1, 3, 2, "waiting", None)]

    feed(readiness.watch_game_runs, RESPONSES, [responses_df.limit(0)])
    assert rows(warehouse.read(readiness.RUN_STATES)) == [
        (1, 3, 3, "ready", parse_utc("2025-01-05"))
    ]
    assert warehouse.read(game_tables.FETCH_LOG).count() == 3


def make_single_reading_df(spark, player_count):
    record = (
        "steamcharts",
        1,
        parse_utc(f"2024-01-01T0{player_count}:00"),
        player_count,
        parse_utc("2025-01-01"),
    )
    return make_df(spark, game_tables.PLAYER_COUNTS.schema, [record])


def test_running_query_processes_each_new_batch(spark, warehouse, tmp_path):
    landing_zone = Landing(spark, str(tmp_path), game_tables.PLAYER_COUNTS)
    query = monitors.watch_daily_players(
        warehouse, landing_zone.stream(), every="1 second"
    )
    try:
        for sample_count, player_count in enumerate([4, 6], start=1):
            landing_zone.deliver(make_single_reading_df(spark, player_count))
            query.processAllAvailable()
            assert rows(
                warehouse.read(monitors.DAILY_PLAYERS), "samples", "peak_players"
            ) == [(sample_count, player_count)]
    finally:
        query.stop()


def test_replay_is_idempotent_per_snapshot_directory(spark, warehouse, tmp_path):
    for player_count in (4, 6):
        make_single_reading_df(spark, player_count).write.parquet(
            f"{tmp_path}/{player_count}/player_counts.parquet"
        )
    for player_count in (4, 6, 4):
        snapshot = Snapshot(spark, f"{tmp_path}/{player_count}")
        runner.replay(
            warehouse,
            monitors.watch_daily_players,
            snapshot,
            game_tables.PLAYER_COUNTS,
            arrivals=1,
        )
    assert rows(warehouse.read(monitors.DAILY_PLAYERS), "samples", "avg_players") == [
        (2, 5.0)
    ]
