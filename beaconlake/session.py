"""Spark sessions and the session settings that the library relies on."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Let AQE use a shuffled hash join, avoiding a sort, when all partitions of one side fit this limit.
_DEFAULT_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# These would affect the caller's own code, so they apply only to sessions started here.
_STARTUP_SETTINGS = {
    # Unlike the default INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Reference counts for each session's temporary settings, and the lock that guards them.
_BORROWERS = Counter()
_BORROWING = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    merged_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("beaconlake").config(map=merged_settings)
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which all event times, dates and partitions use.

    The library's other defaults apply only to settings that the user has not configured.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    _apply_default_settings(spark, _DEFAULT_SETTINGS)
    return spark


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same catalog and an isolated copy of the settings."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for settings that the user has not configured.

    When contexts overlap across threads, a setting stays in effect until the last one exits.
    """
    with _BORROWING:
        acquired_keys = [key for key in defaults if _BORROWERS[spark, key]]
        acquired_keys += _apply_default_settings(spark, defaults)
        _BORROWERS.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _BORROWING:
            for key in acquired_keys:
                _BORROWERS[spark, key] -= 1
                if not _BORROWERS[spark, key]:
                    del _BORROWERS[spark, key]
                    spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
