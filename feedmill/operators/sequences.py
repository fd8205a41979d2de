"""Order-dependent operators on time series.

A window partitioned only by key would send all rows of a hot app or location to one task. These operators
split each key's history into time slices, process each slice separately, and exchange only boundary rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from feedmill.session import get_shuffle_partitions

_STEPS_PER_SLICE = 256
_ROWS_PER_TASK = 500_000


def find_runs(
    rows: DataFrame,
    key: Sequence[str],
    order: Column,
    time_slice: Column,
    state: Sequence[str] = (),
    adjacent: Callable[[Column, Column], Column] | None = None,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state`` (null-safe) into one row per run.

    ``order`` must be unique within a key, and ``time_slice`` must be non-decreasing in that order. If given,
    ``adjacent(earlier, later)`` determines whether two consecutive order values can belong to the same run.

    Returns the key, the state, the run's ``first`` and ``last`` order values, its ``length``, the
    ``next`` run's first order value (null for the last run) and the maximum of each column in ``maxima``.
    """

    def merge_segments(segments: DataFrame) -> DataFrame:
        window = Window.partitionBy("_hash", *key, "_lane").orderBy("first")
        previous_end = lag("last").over(window)
        # A segment with a non-null "next" already ended within its own slice.
        continues_run = previous_end.isNotNull() & lag("next").over(window).isNull()
        for name in state:
            continues_run &= lag(name).over(window).eqNullSafe(col(name))
        if adjacent:
            continues_run &= adjacent(previous_end, col("first"))
        # Partition by a hash to reuse one shuffle. Floating-point keys would reshuffle for each window and aggregate.
        return (
            segments.withColumn("_hash", F.hash(*key, "_lane"))
            .repartition("_hash")
            .withColumn("_starts", ~continues_run)
            .withColumn(
                "_run",
                count_if("_starts").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy("_hash", *key, "_lane", "_run", *state)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("length").alias("length"),
                *(F.max(name).alias(name) for name in ("next", *maxima)),
            )
            .withColumn("next", coalesce("next", lead("first").over(window)))
        )

    single_row_segments = rows.select(
        *key,
        *state,
        *maxima,
        time_slice.alias("_lane"),
        order.alias("first"),
        order.alias("last"),
        lit(1).alias("length"),
        when(lit(False), order).alias("next"),
    )
    # Only a slice's first and last runs can cross its boundaries. Merge them in one window partition per key.
    is_interior_run = (col("_run") > 1) & col("next").isNotNull()
    segments = merge_segments(single_row_segments).withColumn(
        "_lane", when(is_interior_run, col("_lane"))
    )
    return merge_segments(segments).drop("_hash", "_lane", "_run")


def with_neighbours(
    rows: DataFrame, key: Sequence[str], time: str, value: str, step_micros: int
) -> DataFrame:
    """Add ``previous`` and ``next``: the key's value exactly one step earlier and later, or null if missing.

    Timestamps must be unique within a key. Each window partition contains only rows that are a whole number
    of steps apart, and is limited to one slice plus one boundary row replicated from each adjacent slice.
    """
    micros = unix_micros(time)
    phase = pmod(micros, lit(step_micros))
    step_index = col("_tick")

    def get_slice_id(offset: int) -> Column:
        return floor((step_index + offset) / _STEPS_PER_SLICE)

    window = Window.partitionBy(*key, "_phase", "_slice").orderBy(step_index)

    def get_neighbour_value(offset: int) -> Column:
        return when(
            lead(step_index, offset).over(window) == step_index + offset,
            lead(value, offset).over(window),
        )

    return (
        rows.withColumns(
            {
                "_phase": phase,
                "_tick": call_function("div", micros - phase, lit(step_micros)),
            }
        )
        .withColumn("_slice", explode(sequence(get_slice_id(-1), get_slice_id(1))))
        .withColumns(
            {"previous": get_neighbour_value(-1), "next": get_neighbour_value(1)}
        )
        .filter(col("_slice") == get_slice_id(0))
        .drop("_phase", "_tick", "_slice")
    )


def resample(
    rows: DataFrame,
    key: Sequence[str],
    time: str,
    values: Sequence[str],
    step_micros: int,
    max_gap_micros: int,
) -> DataFrame:
    """Add a row for each missing step between a key's first and last timestamps, and interpolate short gaps.

    A null value is interpolated linearly if the nearest non-null values on both sides are at most
    ``max_gap_micros`` apart. ``stored`` flags the input rows and ``filled`` counts a row's interpolated
    values. Rows within that gap of a slice are replicated into it, so no window needs a key's full history.
    """
    slice_micros = max(
        step_micros * _STEPS_PER_SLICE, max_gap_micros // step_micros * step_micros
    )
    micros = col("_micros")
    slice_id = expr(f"(_micros - pmod(_micros, {slice_micros})) div {slice_micros}")

    def explode_slices(start_sql: str, end_sql: str) -> Column:
        slice_bounds = (
            f"({bound} - pmod({bound}, {slice_micros})) div {slice_micros}"
            for bound in (start_sql, end_sql)
        )
        return explode(sequence(*map(expr, slice_bounds))).alias("_slice")

    observed_df = rows.select(
        *key, *values, unix_micros(time).alias("_micros"), lit(True).alias("stored")
    )
    bounds_df = observed_df.groupBy(*key).agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last")
    )
    steps = sequence(
        col("_slice") * slice_micros,
        (col("_slice") + 1) * slice_micros - 1,
        lit(step_micros),
    )
    grid_df = (
        bounds_df.select("*", explode_slices("_first", "_last"))
        .repartition(get_shuffle_partitions(rows.sparkSession), *key, "_slice")
        .select("*", explode(steps).alias("_micros"))
        .filter(micros.between(col("_first"), col("_last")))
        .select(*key, "_micros", "_slice", lit(False).alias("stored"))
    )
    replicated_df = observed_df.select(
        "*",
        explode_slices(f"_micros - {max_gap_micros}", f"_micros + {max_gap_micros}"),
    )

    slice_window = Window.partitionBy(*key, "_slice")
    forward_window, backward_window = (
        slice_window.orderBy(order, desc("stored")) for order in (micros, micros.desc())
    )

    def get_last_observations(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        observations = (
            when(isnotnull(name), struct(micros, col(name).alias("value")))
            for name in values
        )
        return struct(
            *(
                last(point, True).over(running_window).alias(name)
                for name, point in zip(values, observations)
            )
        )

    def interpolate(name: str) -> Column:
        before = col("_before")[name]
        after = col("_after")[name]
        gap = after["_micros"] - before["_micros"]
        estimate = before["value"] + (after["value"] - before["value"]) * try_divide(
            micros - before["_micros"], gap
        )
        return when(isnull(name) & (gap <= max_gap_micros), estimate)

    return (
        replicated_df.unionByName(grid_df, allowMissingColumns=True)
        .withColumns(
            {
                "_before": get_last_observations(forward_window),
                "_previous": lag(micros).over(forward_window),
            }
        )
        .withColumn("_after", get_last_observations(backward_window))
        .filter((col("_slice") == slice_id) & ~micros.eqNullSafe(col("_previous")))
        .select(
            *key,
            timestamp_micros(micros).alias(time),
            *(coalesce(name, interpolate(name)).alias(name) for name in values),
            "stored",
            sum(interpolate(name).isNotNull().cast("int") for name in values).alias(
                "filled"
            ),
        )
    )


def with_rolling_sums(
    rows: DataFrame,
    key: Sequence[str],
    time: str,
    period_micros: int,
    terms: Mapping[str, Column],
) -> DataFrame:
    """Compute each term's rolling sum per key over ``(time - period, time]`` for every row.

    Slices are one period long, so a row's window is a prefix of its own slice plus a suffix of the previous
    one. Both are running sums, so the cost is linear regardless of row density. Nothing is subtracted, so
    an outlier cannot affect the precision of windows that exclude it. Null terms count as 0.
    The names in ``terms`` must not collide with existing columns.
    """
    is_replica = col("_lent")
    shifted_micros = unix_micros(time) + when(is_replica, period_micros).otherwise(0)
    offset = pmod(shifted_micros, lit(period_micros))
    replicated_df = rows.withColumn(
        "_lent", explode(array(lit(False), lit(True)))
    ).withColumns({"_slice": shifted_micros - offset, "_offset": offset})

    slice_window = Window.partitionBy(*key, "_slice")
    prefix_window = slice_window.orderBy("_offset").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = slice_window.orderBy(desc("_offset"), is_replica).rowsBetween(
        Window.unboundedPreceding, 0
    )

    suffix_sums = {
        name: F.sum(when(is_replica, term)).over(suffix_window)
        for name, term in terms.items()
    }
    rolling_sums = {
        name: zeroifnull(name) + zeroifnull(F.sum(term).over(prefix_window))
        for name, term in terms.items()
    }
    return (
        replicated_df.withColumns(suffix_sums)
        .filter(~is_replica)
        .withColumns(rolling_sums)
        .select(*key, time, *terms)
    )


def aggregate_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    time: str,
    time_slice: Column,
    partial_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate facts by the version of their key that was effective as of each fact's timestamp.

    ``versions`` has the key, the timestamp and ``version``, a struct that sorts in effective order.
    A version is effective from its timestamp, inclusive. Facts before the first version are dropped.

    Returns the key, ``version`` and the ``partial_aggs``, computed per slice, for the caller to combine.
    Each fact matches at most one version, and only partial aggregates are shuffled across slices.

    Runs a count first so that the number of partitions scales with the input, limiting each task's sort.
    """
    version = col("version")
    is_fact = col("_is_fact")
    timeline_df = facts.unionByName(versions, allowMissingColumns=True).withColumns(
        {"_slice": time_slice, "_is_fact": version.isNull()}
    )
    num_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        timeline_df.count() // _ROWS_PER_TASK + 1,
    )
    running_window = (
        Window.partitionBy(*key, "_slice")
        .orderBy(time, is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials_df = (
        timeline_df.repartition(num_partitions, *key, "_slice")
        .withColumn("version", F.max(version).over(running_window))
        .groupBy(*key, "_slice", version, is_fact)
        .agg(*partial_aggs)
    )

    # To forward-fill facts before a slice's first version, partition them with the last version of every slice.
    is_last_version = ~is_fact & (
        version == F.max(version).over(Window.partitionBy(*key, "_slice"))
    )
    window_group = when(version.isNotNull() & ~is_last_version, col("_slice"))
    prior_slices_window = (
        Window.partitionBy(*key, "_lane")
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials_df.withColumn("_lane", window_group)
        .repartition(num_partitions, *key, "_lane")
        .withColumn(
            "version", coalesce(version, F.max(version).over(prior_slices_window))
        )
        .filter(is_fact & version.isNotNull())
        .drop("_slice", "_lane", "_is_fact")
    )
