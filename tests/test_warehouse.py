"""Tests for table creation, schema evolution and writes, including recovery from interrupted writes."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error, rand

from feedmill.scratch import Scratch
from feedmill.settings import Settings
from feedmill.warehouse import (
    LoadUnfinished,
    Table,
    TableSpec,
    Warehouse,
    by_month,
    merge,
    work_items,
)
from tests.support import Stopped, parse_utc, column, make_df, rows

JANUARY = parse_utc("2024-01-31T23:59:59.999999")
FEBRUARY = parse_utc("2024-02-01")
MARCH = parse_utc("2024-03-15")

READINGS = TableSpec(
    "raw",
    "readings",
    "A table that's only for tests.",
    columns={"id": "bigint", "time": "timestamp", "note": "string"},
    key=("id", "time"),
    entity=("id",),
    max_lengths={"note": 5},
    bookkeeping={"turn": "int"},
    partitions=by_month("time"),
)


@pytest.fixture
def batch(spark):
    return lambda *records: make_df(
        spark, "id bigint, time timestamp, note string, turn int", records
    )


@pytest.fixture(params=["by month", "unpartitioned"])
def table(request, warehouse, batch):
    readings_table = warehouse.table(
        READINGS if request.param == "by month" else replace(READINGS, partitions=())
    )
    merge.import_rows(readings_table, batch((1, JANUARY, "old"), (2, FEBRUARY, "old")))
    return readings_table


def get_data_files(table: Table) -> set[str]:
    return set(table.scan().inputFiles())


def test_insert_absent_keeps_existing_rows_and_inserts_first_row_per_new_key(
    table, batch
):
    files_before = get_data_files(table)
    for _ in range(2):
        merge.insert_absent(
            table,
            batch((1, JANUARY, "new", 1), (3, MARCH, "late", 2), (3, MARCH, None, 1)),
            ["turn"],
        )
        assert rows(table.read()) == [
            (1, JANUARY, "old"),
            (2, FEBRUARY, "old"),
            (3, MARCH, None),
        ]
    assert files_before <= get_data_files(table)


def test_upsert_replaces_entire_rows_and_keeps_unmatched_rows(table, batch):
    updates_df = batch(
        (1, JANUARY, "new", 1), (1, JANUARY, None, 2), (3, MARCH, "new", 1)
    )
    first = merge.upsert(table, updates_df, ["turn"])
    second = merge.upsert(table, updates_df, ["turn"])

    assert rows(table.read()) == [
        (1, JANUARY, None),
        (2, FEBRUARY, "old"),
        (3, MARCH, "new"),
    ]
    assert (first.inserted, first.matched, second.inserted, second.matched) == (
        1,
        1,
        0,
        2,
    )


@pytest.mark.parametrize(
    "write", [merge.insert_absent, merge.upsert, merge.keep_earliest, merge.keep_latest]
)
def test_merging_empty_batch_is_noop(table, batch, write):
    files_before = get_data_files(table)
    write(table, batch(), ["turn"])
    assert get_data_files(table) == files_before


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (merge.keep_earliest, ["old", "old", "1"]),
        (merge.keep_latest, ["3", "old", "3"]),
    ],
    ids=["earliest", "latest"],
)
def test_ranked_merges_are_independent_of_batch_order(table, batch, write, expected):
    for version in (2, 3, 1, 2):
        write(
            table,
            batch(
                (1, JANUARY, str(version), version),
                (3, FEBRUARY, str(version), version),
            ),
            ["turn"],
        )
    assert rows(table.read(), "id", "note") == list(enumerate(expected, start=1))


def test_upsert_does_not_rewrite_files_for_new_keys_or_unchanged_rows(table, batch):
    files_before = get_data_files(table)
    results = [merge.upsert(table, batch((1, JANUARY, "old"), (3, JANUARY, "new")))]
    files_after_insert = get_data_files(table)
    results.append(merge.upsert(table, batch((1, JANUARY, "old"), (3, JANUARY, "new"))))

    assert files_before < files_after_insert == get_data_files(table)
    assert [(result.inserted, result.matched) for result in results] == [(1, 1), (0, 2)]


def test_max_serial_id_requires_scan_only_after_interrupted_append(
    warehouse, batch, monkeypatch
):
    log_table = warehouse.table(replace(READINGS, key=("id",), serial=True))
    original_insert = Table._insert
    for records in ([(70, JANUARY)], [(5, MARCH)], []):
        log_table.append(batch(*records))
    with monkeypatch.context() as patch:
        patch.delattr(Table, "scan")
        assert log_table.highest("id") == 70

    def insert_then_fail(*args):
        original_insert(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_insert", insert_then_fail)
        log_table.append(batch((90, MARCH)))
    assert log_table.highest("id") == 90


def test_publish_clears_target_partition_with_no_new_rows(warehouse, batch):
    warehouse.publish(READINGS, batch((1, JANUARY), (2, FEBRUARY), (3, MARCH)))
    target_partitions = warehouse.table(READINGS).partitions_of(
        batch((1, JANUARY), (2, FEBRUARY))
    )
    warehouse.publish(READINGS, batch((4, FEBRUARY)), target_partitions)
    assert column(
        Warehouse(warehouse.spark, warehouse.settings).read(READINGS), "id"
    ) == [3, 4]


def test_column_comments_apply_to_existing_table_and_survive_rebuilds(
    warehouse, table, batch
):
    commented_spec = replace(table.spec, meanings={"note": "What's noted."})
    for row_id in (5, 6):
        published_df = warehouse.publish(commented_spec, batch((row_id, MARCH)))
        assert column(published_df, "id") == [row_id]
        assert published_df.schema["note"].metadata["comment"] == "What's noted."


def test_upsert_rewrites_only_affected_month_partitions(warehouse, batch):
    table = warehouse.table(READINGS)
    table.append(batch((1, JANUARY, "old"), (2, FEBRUARY, "old")))
    files_before = get_data_files(table)
    merge.upsert(table, batch((1, JANUARY, "new")))
    assert [
        Path(path).parent.name for path in files_before & get_data_files(table)
    ] == ["month=2024-02-01"]


@pytest.mark.parametrize("shards", [4])
def test_upsert_rewrites_only_affected_shards(spark, warehouse, batch):
    table = warehouse.table(READINGS)
    table.append(batch(*((row_id, JANUARY, "old") for row_id in range(40))))
    files_before = get_data_files(table)
    merge.upsert(table, batch((7, JANUARY, "new")))

    assert (len(files_before), len(files_before & get_data_files(table))) == (4, 3)
    assert column(table.read(), "note") == ["new"] + ["old"] * 39
    with pytest.raises(ValueError, match="is stored as table/month/shard_of_4"):
        Warehouse(spark, replace(warehouse.settings, shards=8)).read(READINGS)


def test_upsert_handles_calendar_boundary_timestamps(warehouse, batch):
    table = warehouse.table(READINGS)
    boundary_times = (
        parse_utc("0001-01-01"),
        parse_utc("1582-10-10"),
        parse_utc("9999-12-31T23:59:59.999"),
    )
    for note in ("old", "new"):
        merge.upsert(table, batch(*((1, time, note) for time in boundary_times)))
    assert rows(table.read()) == [(1, time, "new") for time in boundary_times]


def test_interrupted_upsert_recovers_without_data_loss(
    warehouse, table, batch, monkeypatch
):
    original_overwrite = Table._overwrite
    table.append(batch((3, FEBRUARY, "old")))

    def truncate_then_fail(self, df, _mode):
        original_overwrite(self, df.limit(0), "static")
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_overwrite", truncate_then_fail)
        merge.upsert(table, batch((1, JANUARY, "new"), (3, FEBRUARY, "new")))
    assert table.read().isEmpty()

    reopened_warehouse = Warehouse(warehouse.spark, warehouse.settings)
    with pytest.raises(LoadUnfinished):
        reopened_warehouse.read(table.spec)
    assert rows(reopened_warehouse.table(table.spec).read(), "id", "note") == [
        (1, "new"),
        (2, "old"),
        (3, "new"),
    ]

    merge.upsert(reopened_warehouse.table(table.spec), batch((1, JANUARY, "newer")))
    assert rows(reopened_warehouse.read(table.spec), "id", "note") == [
        (1, "newer"),
        (2, "old"),
        (3, "new"),
    ]


def test_orphaned_task_output_from_killed_append_is_not_committed(table, batch):
    new_df = batch((3, MARCH, "new"))
    orphaned_task_dir = f"{table.location}/_temporary/0/task_202501010000_0001_m_000000"
    table.conform(new_df).write.partitionBy(*table.spec.partition_names).parquet(
        orphaned_task_dir
    )

    merge.insert_absent(table, new_df)
    assert column(table.read(), "id") == [1, 2, 3]


@pytest.mark.parametrize("write", [merge.insert_absent, merge.upsert])
@pytest.mark.parametrize(
    ("record", "message"),
    [
        ((None, JANUARY, "x"), "id must not be null"),
        ((9, JANUARY, "sixsix"), "longer than 5"),
    ],
)
def test_constraint_violation_rejects_entire_batch(
    table, batch, write, record, message
):
    with pytest.raises(Exception, match=message):
        write(table, batch((8, JANUARY, "🙂🙂🙂🙂🙂"), record).repartition(2))
    assert column(table.read(), "id") == [1, 2]


def test_loads_cast_values_and_fill_in_defaults(spark, warehouse):
    table = warehouse.table(replace(READINGS, defaults={"note": "'none'"}))
    merge.insert_absent(
        table,
        make_df(spark, "time timestamp, id string, stray int", [(MARCH, "12", 1)]),
    )
    assert rows(table.read()) == [(12, MARCH, "none")]


def test_append_numbered_deduplicates_events_and_assigns_increasing_ids(
    spark, warehouse
):
    log_table = warehouse.table(replace(READINGS, key=("id",)))
    log_table.append(make_df(spark, READINGS.schema, [(70, JANUARY, "old")]))
    for event_keys in ([1, 2, 2], [2, 3]):
        events_df = make_df(
            spark,
            "turn int, time timestamp",
            [(event_key, MARCH) for event_key in event_keys],
        )
        merge.append_numbered(log_table, events_df, identity=["turn"])

    ids = dict(rows(log_table.scan(), "turn", "id"))
    assert log_table.scan().count() == len(set(ids.values())) == 4
    assert ids[None] == 70 < min(ids[1], ids[2]) <= max(ids[1], ids[2]) < ids[3]


def test_reimport_adds_only_missing_rows(table, batch):
    merge.import_rows(table, batch((1, JANUARY, "other"), (3, MARCH, "new")))
    assert rows(table.read(), "id", "note") == [(1, "old"), (2, "old"), (3, "new")]


def test_schema_evolution_adds_missing_columns_and_preserves_rows(
    spark, warehouse, table
):
    evolved_spec = replace(
        table.spec, columns={"id": "bigint", "level": "int", **READINGS.columns}
    )
    merge.upsert(
        warehouse.table(evolved_spec),
        make_df(spark, evolved_spec.schema, [(3, 7, JANUARY, "new")]),
    )

    expected = [
        (1, None, JANUARY, "old"),
        (2, None, FEBRUARY, "old"),
        (3, 7, JANUARY, "new"),
    ]
    assert rows(Warehouse(spark, warehouse.settings).read(evolved_spec)) == expected


def test_table_missing_from_catalog_is_recovered_from_files(spark, warehouse, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert column(Warehouse(spark, warehouse.settings).read(table.spec), "id") == [1, 2]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_publish_overwrites_all_or_only_specified_partitions(
    spark, warehouse, session_mode
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", session_mode)
    target = Warehouse(session, warehouse.settings)

    def make_readings_df(*times):
        return make_df(session, READINGS.schema, [(1, time, "x") for time in times])

    target.publish(READINGS, make_readings_df(JANUARY, FEBRUARY))
    target.publish(
        READINGS,
        make_readings_df(MARCH),
        target.table(READINGS).partitions_of(make_readings_df(MARCH)),
    )
    assert column(target.read(READINGS), "time") == [JANUARY, FEBRUARY, MARCH]
    assert column(target.publish(READINGS, make_readings_df(FEBRUARY)), "time") == [
        FEBRUARY
    ]
    assert target.publish(READINGS, make_readings_df()).isEmpty()


def test_publish_writes_one_file_per_small_partition(warehouse, batch):
    repartitioned_df = batch(
        *((row_id, time) for row_id in range(50) for time in (JANUARY, MARCH))
    ).repartition(8)
    warehouse.publish(READINGS, repartitioned_df)
    assert len(get_data_files(warehouse.table(READINGS))) == 2


def test_failed_rebuild_preserves_existing_rows(warehouse, table, batch):
    failing_df = (
        batch((5, JANUARY), (6, FEBRUARY))
        .repartition(2)
        .withColumn("note", raise_error("no notes today"))
    )
    with pytest.raises(Exception, match="no notes today"):
        warehouse.publish(table.spec, failing_df)
    assert column(warehouse.read(table.spec), "id") == [1, 2]


def test_table_names_and_paths_come_from_settings(spark, tmp_path, batch):
    warehouse_dir = tmp_path / "Ann's 100% warehouse"
    settings = Settings(
        str(warehouse_dir),
        namespaces={"raw": "landing_zone"},
        tables={"readings": "meter"},
    )
    for note in ("old", "new"):
        merge.upsert(
            Warehouse(spark, settings).table(READINGS), batch((1, MARCH, note))
        )

    assert column(spark.table("landing_zone.meter"), "note") == ["new"]
    assert (warehouse_dir / "landing_zone" / "meter" / "month=2024-03-01").is_dir()
    with pytest.raises(ValueError, match="already registered"):
        Warehouse(spark, replace(settings, warehouse=str(tmp_path / "other"))).table(
            READINGS
        )


def test_publish_rejects_directory_not_created_by_warehouse(
    spark, warehouse, tmp_path, batch
):
    unmanaged_dir = tmp_path / f"{warehouse.settings.namespace_prefix}raw" / "readings"
    unmanaged_dir.mkdir(parents=True)
    (unmanaged_dir / "precious.txt").write_text("keep me")

    for _ in range(2):
        with pytest.raises(ValueError, match="not a table of this warehouse"):
            Warehouse(
                spark, replace(warehouse.settings, warehouse=str(tmp_path))
            ).publish(READINGS, batch())
    assert (unmanaged_dir / "precious.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", ["../up", "a.b", "a`b", "_hidden", ""])
def test_table_name_validation_prevents_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="must start with a letter"):
        Warehouse(spark, replace(warehouse.settings, tables={"readings": name})).table(
            READINGS
        )


def test_namespace_is_ready_only_after_interrupted_load_is_fully_rerun(
    spark, warehouse
):
    other_spec = replace(READINGS, name="other")

    def load_context(ids, *target_specs):
        return warehouse.loading(
            "raw", work_items(make_df(spark, "id bigint", zip(ids)), target_specs)
        )

    assert warehouse.load_state("raw") is None
    with pytest.raises(Stopped), load_context([1, 2], READINGS, other_spec):
        raise Stopped
    for ids, target_specs in (
        ([], [READINGS, other_spec]),
        ([2, 3], [READINGS, other_spec]),
        ([1, 2], [READINGS]),
    ):
        with load_context(ids, *target_specs):
            pass
        with pytest.raises(LoadUnfinished):
            warehouse.require_settled("raw")

    with load_context([3, 2, 1], READINGS, other_spec):
        assert warehouse.load_state("raw") == "loading"
    assert warehouse.load_state("raw") == "ready"


def test_scratch_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep me")
    with Scratch(spark, str(tmp_path)) as scratch:
        materialized_df = scratch.keep(spark.range(3).select(rand().alias("draw")))
        assert rows(materialized_df) == rows(materialized_df)
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]
