"""Tests that loading a small batch does not shuffle existing rows or rewrite them more than once."""

from contextlib import contextmanager, suppress
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    pmod,
    timestamp_seconds,
    when,
)

from feedmill import files
from feedmill.games.tables import CHART_READINGS_SOURCE, PLAYER_COUNTS
from feedmill.operators import membership
from feedmill.scratch import Scratch
from feedmill.session import unsorted_writes
from feedmill.sources.landing import Landing
from feedmill.sources.tables import PLAYER_CHART, RESPONSES, RUNS
from feedmill.streaming import readiness, refresh
from feedmill.warehouse import LoadUnfinished, Table, Warehouse, merge
from tests.support import Stopped, parse_utc, column, make_df, responses, rows

READINGS = 300_000
START = parse_utc("2024-01-31")
FETCHED = parse_utc("2024-03-01")
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def series(spark, warehouse) -> Table:
    """Create a player counts table with one reading per second for app 7, spanning two monthly partitions."""
    table = warehouse.table(PLAYER_COUNTS)
    readings_df = spark.range(READINGS).select(
        lit(CHART_READINGS_SOURCE).alias("source"),
        lit(7).alias("appid"),
        timestamp_seconds(col("id") + int(START.timestamp())).alias("observed_at"),
        (pmod(F.hash("id"), lit(1 << 30)) + 10).alias("concurrent_players"),
        lit(START).alias("ingested_at"),
    )
    table.append(readings_df)
    return table


@contextmanager
def shuffling_under(spark, limit: float):
    """Assert that the block leaves fewer than `limit` bytes in new shuffle files."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    yield
    assert (
        sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in sizes_before
        )
        < limit
    )


@contextmanager
def revising_cheaply(series: Table):
    """Assert that the block updates the first reading to 5 with little shuffle and about one partition rewrite."""
    storage_stats = series.spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
        "file"
    )
    january_files = [
        path for path in series.scan().inputFiles() if "month=2024-01" in path
    ]
    partition_bytes = sum(
        Path(urlparse(path).path).stat().st_size for path in january_files
    )
    bytes_written_before = storage_stats.getLong("bytesWritten")
    with shuffling_under(series.spark, 0.25 * partition_bytes):
        yield
    assert (
        storage_stats.getLong("bytesWritten") - bytes_written_before
        < 1.5 * partition_bytes
    )
    assert rows(series.read().filter("concurrent_players = 5"), "observed_at") == [
        (START,)
    ]
    assert series.read().count() == READINGS


def make_revisions_df(spark, *timestamps):
    return make_df(
        spark,
        PLAYER_COUNTS.schema,
        [(CHART_READINGS_SOURCE, 7, ts, 5, FETCHED) for ts in timestamps],
    )


def test_upsert_rewrites_unchanged_rows_once_without_shuffle(spark, series):
    with revising_cheaply(series):
        merge.upsert(series, make_revisions_df(spark, START))


def test_upsert_interrupted_during_file_move_recovers_without_loss_or_duplicates(
    spark, warehouse, series, monkeypatch
):
    original_move = files.move
    timestamps = [START, parse_utc("2024-02-01")]

    def move_then_fail(*args):
        original_move(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "move", move_then_fail)
        merge.upsert(series, make_revisions_df(spark, *timestamps))

    reopened_warehouse = Warehouse(spark, warehouse.settings)
    with pytest.raises(LoadUnfinished):
        reopened_warehouse.read(PLAYER_COUNTS)
    recovered_df = reopened_warehouse.table(PLAYER_COUNTS).read()
    assert rows(recovered_df.agg(F.count("*"), count_distinct("observed_at"))) == [
        (READINGS, READINGS)
    ]
    assert (
        column(recovered_df.filter("concurrent_players = 5"), "observed_at")
        == timestamps
    )


@pytest.mark.parametrize(
    ("count", "most"), [(1000, 1500), (0, 20_000), (10**9, 20_000)]
)
def test_split_by_keys_has_no_false_negatives_at_any_filter_saturation(
    spark, count, most
):
    split_dfs = membership.split_by_keys(
        spark.range(20_000), spark.range(0, 20_000, 20), ["id"], count
    )
    candidate_ids, unmatched_ids = (column(df, "id") for df in split_dfs)
    assert (
        set(range(0, 20_000, 20)) <= set(candidate_ids) and len(candidate_ids) <= most
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))


def test_split_by_keys_uses_join_equality_and_preserves_nulls_and_duplicates(spark):
    existing_df = make_df(
        spark,
        "id int, key double",
        enumerate([0.0, -0.0, float("nan"), None, 1.5, 1.5]),
    )
    keys_df = make_df(spark, "key double", [(-0.0,), (float("nan"),)])
    split_dfs = membership.split_by_keys(existing_df, keys_df, ["key"], 2)
    assert [column(df, "id") for df in split_dfs] == [[0, 1, 2], [3, 4, 5]]


@pytest.mark.parametrize("tasks", [32, 128])
def test_filter_build_shuffles_bounded_bytes_per_key_regardless_of_task_count(
    spark, tasks
):
    key_count = 2000 * tasks
    keys_df = spark.range(key_count, numPartitions=tasks)
    with shuffling_under(spark, 16 * key_count):
        candidates_df, _ = membership.split_by_keys(
            spark.range(100), keys_df, ["id"], key_count
        )
        assert column(candidates_df, "id") == list(range(100))


@pytest.mark.parametrize(("own", "inside"), [(None, "16"), ("0", "0")])
def test_unsorted_writes_restores_session_config(spark, own, inside):
    session = spark.newSession()
    if own:
        session.conf.set(MAX_WRITERS_CONF, own)
    with pytest.raises(Stopped), unsorted_writes(session):
        with unsorted_writes(session):
            pass
        assert session.conf.get(MAX_WRITERS_CONF) == inside
        raise Stopped
    assert session.conf.get(MAX_WRITERS_CONF, None) == own


@pytest.fixture
def revising_chart(spark, tmp_path) -> Landing:
    landing = Landing(spark, str(tmp_path), RESPONSES, "parquet")
    landing.deliver(
        responses(
            spark, PLAYER_CHART, {"appid": 7, "body": [[1000 * START.timestamp(), 5]]}
        )
    )
    return landing


def test_games_stream_uses_zstd_landing_files_and_rewrites_updated_partition_once(
    warehouse, series, revising_chart
):
    with revising_cheaply(series):
        refresh.watch_games(warehouse, revising_chart.stream()).awaitTermination()
    file_metadata = [
        pq.read_metadata(urlparse(path).path)
        for path in revising_chart.read().inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_readiness_stream_rewrites_updated_partition_once(
    warehouse, series, revising_chart
):
    with revising_cheaply(series):
        readiness.watch_game_runs(warehouse, revising_chart.stream()).awaitTermination()


def test_readiness_stream_matches_requests_without_materializing_urls(
    spark, warehouse, revising_chart, monkeypatch
):
    original_keep = Scratch.keep
    materialized_columns = set()

    def spy_on_keep(scratch, df):
        materialized_columns.update(df.columns)
        return original_keep(scratch, df)

    run = {"run_id": 1, "domain": "games", "started_at": START, "target_app_ids": "7,8"}
    warehouse.table(RUNS).append(make_df(spark, RUNS.schema, [run]))
    monkeypatch.setattr(Scratch, "keep", spy_on_keep)
    readiness.watch_game_runs(warehouse, revising_chart.stream()).awaitTermination()
    assert rows(warehouse.read(readiness.RUN_STATES)) == [(1, 6, 1, "waiting", None)]
    assert "answered_at" in materialized_columns and "url" not in materialized_columns


@pytest.mark.parametrize("months", [3, 24])
def test_import_into_empty_table_avoids_shuffle_and_preserves_null_timestamp_rows(
    spark, warehouse, months
):
    ts_col = when(col("id") > 0, timestamp_seconds(col("id") % months * 31 * 86_400))
    readings_df = spark.range(20_000, numPartitions=2).select(
        col("id").alias("appid"), ts_col.alias("observed_at")
    )
    table = warehouse.table(PLAYER_COUNTS)
    with shuffling_under(spark, 1):
        merge.import_rows(
            table, readings_df.withColumn("source", lit(CHART_READINGS_SOURCE))
        )
    assert rows(table.read(), *readings_df.columns) == rows(readings_df)


def test_deliver_in_parts_uses_concurrent_writers_instead_of_sorting(
    spark, series, tmp_path, monkeypatch
):
    original_save = DataFrameWriter.save
    writer_limits = []

    def spy_on_save(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_CONF)))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_on_save)
    landing = Landing(spark, str(tmp_path), PLAYER_COUNTS, "parquet")
    assert list(
        landing.deliver_in_parts(series.read(), "series", PLAYER_COUNTS.key, 3)
    ) == [0, 1, 2]
    assert min(writer_limits) >= 3
    assert landing.read().count() == READINGS
