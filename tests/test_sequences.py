"""Tests that time-bucketed operators match brute-force loops over each key's full history."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, spark_partition_id, struct

from feedmill.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_day
from feedmill.operators import sequences
from feedmill.operators.sequences import (
    aggregate_as_of,
    find_runs,
    with_rolling_sums,
    with_neighbours,
)
from tests.support import parse_utc, make_df, sort_rows, rows

START = parse_utc("1969-12-20")
HOUR = timedelta(hours=1)


def generate_irregular_series(seed: int) -> dict[tuple, float | None]:
    """Generate readings on a 20-minute grid spanning the Unix epoch, with gaps and nulls, skewed towards key 0."""
    rng = random.Random(seed)
    return {
        (key, START + timedelta(minutes=20 * step)): rng.choice(
            [None, 0.0, 0.25, -3.5, 8.0]
        )
        for key, size in enumerate([1200, 60, 1])
        for step in rng.sample(range(2000), size)
    }


def series_to_df(spark, series):
    return make_df(
        spark,
        "key int, time timestamp, value double",
        [(*key, value) for key, value in series.items()],
    )


@pytest.mark.parametrize("slice_width", [1, 7, 40, 10_000])
@pytest.mark.parametrize("max_step", [None, 2])
def test_find_runs_is_independent_of_slice_width(spark, slice_width, max_step):
    rng = random.Random(slice_width)
    records = []
    state = "a"
    for key, size in enumerate([400, 30, 1]):
        for position in sorted(rng.sample(range(-300, 300), size)):
            state = rng.choice(["a", "b", None]) if rng.random() < 0.3 else state
            records.append((key, position, state, rng.randrange(100)))

    expected_runs = []
    for key, position, state, height in records:
        run = (
            expected_runs[-1]
            if expected_runs and expected_runs[-1]["key"] == key
            else None
        )
        if (
            run
            and run["state"] == state
            and position - run["last"] <= (max_step or math.inf)
        ):
            run.update(
                last=position,
                length=run["length"] + 1,
                height=max(run["height"], height),
            )
            continue
        if run:
            run["next"] = position
        expected_runs.append(
            dict(
                key=key,
                state=state,
                first=position,
                last=position,
                length=1,
                next=None,
                height=height,
            )
        )

    result_df = find_runs(
        make_df(
            spark, "key int, position int, state string, height int", records
        ).repartition(5),
        ["key"],
        order=col("position"),
        time_slice=floor(col("position") / slice_width),
        state=["state"],
        adjacent=max_step
        and (lambda previous, current: current - previous <= max_step),
        maxima=["height"],
    )
    assert rows(result_df, *expected_runs[0]) == sort_rows(
        tuple(run.values()) for run in expected_runs
    )


def test_neighbours_are_exactly_one_step_away(spark):
    series = generate_irregular_series(seed=1)
    expected = [
        (
            key,
            time,
            value,
            series.get((key, time - HOUR)),
            series.get((key, time + HOUR)),
        )
        for (key, time), value in series.items()
    ]
    result_df = with_neighbours(
        series_to_df(spark, series), ["key"], "time", "value", MICROS_PER_HOUR
    )
    assert rows(result_df) == sort_rows(expected)


def test_rolling_sums_include_only_rows_in_half_open_window(spark):
    series = generate_irregular_series(seed=2) | {(0, START + 100 * HOUR): math.inf}
    expected = []
    for key, time in series:
        window = [
            value
            for (row_key, ts), value in series.items()
            if row_key == key and time - 24 * HOUR < ts <= time
        ]
        expected.append((key, time, len(window), float(sum(filter(None, window)))))

    sum_exprs = {"rows": lit(1), "total": col("value")}
    assert rows(
        with_rolling_sums(
            series_to_df(spark, series), ["key"], "time", MICROS_PER_DAY, sum_exprs
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("version_count", [0, 6, 300])
def test_aggregate_as_of_matches_facts_to_effective_version(spark, version_count):
    series = generate_irregular_series(seed=3)
    rng = random.Random(version_count)
    times = [time for _, time in series]
    versions = [
        (rng.choice([0, 0, 1, 9]), rng.choice(times), number)
        for number in range(version_count)
    ]
    expected = Counter()
    for key, time in series:
        if candidates := [
            (ts, number)
            for version_key, ts, number in versions
            if version_key == key and ts <= time
        ]:
            expected[key, max(candidates)[1]] += 1

    versions_df = make_df(spark, "key int, time timestamp, number int", versions)
    partials_df = aggregate_as_of(
        series_to_df(spark, series),
        versions_df.select("key", "time", struct("time", "number").alias("version")),
        ["key"],
        "time",
        epoch_day("time"),
        [count("*").alias("facts")],
    )
    totals_df = partials_df.groupBy("key", "version.number").agg(F.sum("facts"))
    assert rows(totals_df) == sort_rows(
        (*group, fact_count) for group, fact_count in expected.items()
    )


def test_aggregate_as_of_scales_partitions_with_fact_count(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_ROWS_PER_TASK", 200, raising=False)
    facts_df = spark.range(4000).select(
        col("id").alias("key"), lit(START).alias("time")
    )
    versions_df = facts_df.withColumn("version", struct("time"))
    partials_df = aggregate_as_of(
        facts_df,
        versions_df,
        ["key"],
        "time",
        epoch_day("time"),
        [count("*").alias("facts")],
    )

    rows_per_partition = Counter(rows(partials_df.select(spark_partition_id())))
    assert rows_per_partition.total() == 4000
    assert max(rows_per_partition.values()) <= 200
