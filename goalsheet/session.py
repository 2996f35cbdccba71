"""Spark session settings."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let identical stages, which are common in iterative jobs, reuse one generated class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, deferring to the cluster's master, memory and partition settings."""
    builder = SparkSession.builder.appName("goalsheet")
    spark = builder.config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    ).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location to the ``PYTHONPATH`` of a local session's Python workers.

    On a cluster, install the library or distribute it with ``--py-files`` instead.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
