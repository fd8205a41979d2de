"""Test CLI configuration, commands and exit codes."""

from uuid import uuid4

import pytest

from feedmill import cli
from feedmill.games import sql as games_sql
from feedmill.games.tables import APP_SNAPSHOTS, FOCUS_GAMES_MONTHLY
from feedmill.plans import intake, reports
from feedmill.settings import Settings
from feedmill.sources.landing import Landing
from feedmill.sources.snapshot import Snapshot
from feedmill.sources.tables import FORECAST, RESPONSES, RUNS
from feedmill.streaming import sql as streaming_sql
from feedmill.streaming.monitors import APP_STATE
from feedmill.warehouse import Warehouse
from feedmill.weather import forecasts
from feedmill.weather import sql as weather_sql
from feedmill.weather.tables import DAILY, DAILY_QUALITY
from tests.support import assert_matches_sql, parse_utc, column, make_df, responses


@pytest.fixture
def config(tmp_path):
    path = tmp_path / "feedmill.toml"
    path.write_text(
        f'warehouse = "{tmp_path}/tables"\nnamespace_prefix = "test_{uuid4().hex}_"\n'
    )
    return path


@pytest.fixture
def deployed(spark, config):
    return Warehouse(spark, Settings.from_toml(config.read_text()))


@pytest.fixture
def feedmill(spark, config):
    return lambda *args: cli.main(["--config", str(config), *map(str, args)], spark)


def test_settings_are_read_from_toml():
    text = 'warehouse = "a"\n[app_names]\n7 = "Seven"\n[feeds]\npast_days = 3\n[fetch]\nthreads = 2\n'
    settings = Settings.from_toml(text, warehouse="b")
    assert (settings.warehouse, settings.app_names) == ("b", {7: "Seven"})
    assert (
        settings.feeds.past_days,
        settings.fetch.threads,
        settings.fetch.timeout_seconds,
    ) == (3, 2, 30)


def test_unknown_setting_raises_usage_error(feedmill, config, capsys):
    config.write_text('warehouse = "a"\nfocus_apps = [1]\n')
    with pytest.raises(SystemExit, match="2"):
        feedmill("build")
    assert "focus_apps" in capsys.readouterr().err


def test_failed_checks_set_exit_code_and_keep_published_tables(
    spark, feedmill, deployed, tmp_path, capsys
):
    customers_csv = tmp_path / "customers.csv"
    header = "customer_id,first_name,last_name,is_active\n"
    rename_args = (
        "--namespace",
        "analytics=marts",
        "--table",
        "customer_summary=people",
    )

    for record, exit_code in (("1,A,B,t", 0), (",C,D,f", cli.EXIT_CHECKS_FAILED)):
        customers_csv.write_text(header + record)
        assert (
            feedmill(*rename_args, "all", customers_csv, "--domains", "customers")
            == exit_code
        )

    assert (
        "FAILED not_null on customer_summary.customer_id: 1" in capsys.readouterr().out
    )
    assert column(
        spark.table(f"{deployed.settings.namespace_prefix}marts.people"), "first_name"
    ) == ["C"]


def test_builds_models_and_all_reports_from_landing_zone(
    spark, feedmill, deployed, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    Landing(spark, str(tmp_path / "landing"), RESPONSES).deliver(
        Snapshot(spark, str(data_dir)).read(RESPONSES)
    )

    assert feedmill("adopt", data_dir) == feedmill("archive", tmp_path / "landing") == 0
    assert feedmill("refresh") == cli.EXIT_CHECKS_FAILED
    assert_matches_sql(
        deployed.read(DAILY_QUALITY), data_dir, weather_sql.DAILY_QUALITY_AFTER_LOAD
    )
    assert_matches_sql(
        deployed.read(FOCUS_GAMES_MONTHLY),
        data_dir,
        games_sql.FOCUS_BY_MONTH_AFTER_LOAD,
    )

    assert feedmill("report", *reports.REPORTS) == 0
    namespace = deployed.settings.namespace_prefix + reports.NAMESPACE
    assert [
        name for name in reports.REPORTS if spark.table(f"{namespace}.{name}").isEmpty()
    ] == []


def test_failed_fetch_sets_exit_code(feedmill, config, capsys):
    config.write_text(config.read_text() + '[feeds]\nforecast_url = "nowhere"\n')
    assert feedmill("fetch", "--domains", "weather") == cli.EXIT_RUNS_FAILED
    assert "FAILED weather run 1: http_error" in capsys.readouterr().out


def test_ingest_reports_failed_runs_and_parses_each_archived_response_once(
    spark, feedmill, deployed, monkeypatch, capsys
):
    valid_body = {"latitude": 1, "longitude": 2, "daily": {"time": ["2025-01-01"]}}
    deployed.table(RUNS).append(
        make_df(
            spark,
            RUNS.schema,
            [(run_id, "weather", parse_utc("2025-01-01")) for run_id in (1, 2)],
        )
    )
    intake.archive_responses(
        deployed,
        responses(spark, FORECAST, {"body": valid_body}, {"run_id": 2, "body": "{"}),
    )

    assert feedmill("ingest", "--domains", "weather") == cli.EXIT_RUNS_FAILED
    assert capsys.readouterr().out == "FAILED weather run 2: bad_json\n"
    assert deployed.read(DAILY).count() == 1

    monkeypatch.delattr(forecasts, "parse_forecasts")
    assert feedmill("ingest", "--domains", "weather") == 0


def test_watch_processes_new_files_in_landing_zone(
    spark, feedmill, deployed, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    landing_dir = tmp_path / "landing"
    assert feedmill("watch", "app-state", landing_dir) == 0

    Landing(spark, str(landing_dir), APP_SNAPSHOTS).deliver(
        Snapshot(spark, str(data_dir)).read(APP_SNAPSHOTS)
    )
    assert feedmill("watch", "app-state", landing_dir) == 0
    assert_matches_sql(deployed.read(APP_STATE), data_dir, streaming_sql.APP_STATE)
