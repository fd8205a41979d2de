"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A refresh generates far more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum concurrent partition writers per task in ``unsorted_writes`` before Spark sorts the remaining rows.
MAX_OPEN_FILES = 16

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_WRITING_LOCK = Lock()
_writing_sessions: list[SparkSession] = []


def session_builder(app_name: str = "feedmill") -> SparkSession.Builder:
    """Return a session builder with the recommended config. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers to avoid the sort and spill before a partitioned write.

    Spark only exposes this as a session-level setting, so it is unset when the session's last active
    context exits. A value already set by the caller is left unchanged.
    """
    with _WRITING_LOCK:
        if (
            owns_config := spark in _writing_sessions
            or spark.conf.get(_MAX_OPEN_FILES_KEY, None) is None
        ):
            spark.conf.set(_MAX_OPEN_FILES_KEY, MAX_OPEN_FILES)
            _writing_sessions.append(spark)
    try:
        yield
    finally:
        if owns_config:
            with _WRITING_LOCK:
                _writing_sessions.remove(spark)
                if spark not in _writing_sessions:
                    spark.conf.unset(_MAX_OPEN_FILES_KEY)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so one job can start while another's last tasks finish.

    Results are returned in input order. If a step fails, its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
