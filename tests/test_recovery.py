"""Tests that rerunning a job interrupted between two writes produces the correct tables."""

import pytest

from feedmill.creatures import queries as creatures
from feedmill.creatures import sql as creatures_sql
from feedmill.creatures.tables import STATS, SUMMARY
from feedmill.games import queries as games
from feedmill.games import sql as games_sql
from feedmill.games.tables import FOCUS_GAMES, PLAYER_COUNTS
from feedmill.plans import build
from feedmill.warehouse import LoadUnfinished, Table
from feedmill.weather import queries as weather
from feedmill.weather import sql as weather_sql
from feedmill.weather.tables import DAILY, DAILY_FROM_HOURLY
from tests.support import Stopped, assert_matches_sql


@pytest.mark.parametrize(
    ("refresh", "domain", "raw_table", "model", "statement"),
    [
        (
            weather.weather_refresh,
            build.WEATHER,
            DAILY,
            DAILY_FROM_HOURLY,
            weather_sql.DAILY_QUALITY_AFTER_LOAD,
        ),
        (
            games.games_refresh,
            build.GAMES,
            PLAYER_COUNTS,
            FOCUS_GAMES,
            games_sql.FOCUS_BY_MONTH_AFTER_LOAD,
        ),
        (
            creatures.creatures_refresh,
            build.CREATURES,
            STATS,
            SUMMARY,
            creatures_sql.SUMMARY_AFTER_LOAD,
        ),
    ],
    ids=["weather", "games", "creatures"],
)
def test_refresh_recovers_from_interrupted_load_and_build(
    spark,
    warehouse,
    data_root,
    monkeypatch,
    refresh,
    domain,
    raw_table,
    model,
    statement,
):
    data_dir = str(data_root / "sf0.001")

    def run_with_write_failure(spec):
        def inject_failure(write):
            def wrapper(table, *args):
                if table.spec is spec and warehouse.load_state(domain.namespace):
                    raise Stopped
                return write(table, *args)

            return wrapper

        with monkeypatch.context() as patch, pytest.raises(Stopped):
            for method in ("append", "_overwrite"):
                patch.setattr(Table, method, inject_failure(getattr(Table, method)))
            refresh(spark, data_dir, warehouse.settings)

    run_with_write_failure(raw_table)
    with pytest.raises(LoadUnfinished):
        build.publish(warehouse, domain)

    run_with_write_failure(model)
    assert warehouse.load_state(domain.namespace) == "ready"

    assert_matches_sql(
        refresh(spark, data_dir, warehouse.settings), data_dir, statement
    )
