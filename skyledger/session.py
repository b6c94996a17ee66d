"""Create and tune Spark sessions, and run independent steps concurrently."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Observations compress to under three bytes per row, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    # Early years have few rows but need a file each, so avoid coalescing them into one write task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Loads and micro-batches repeat their query plans, and cached classes stay JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes partitions by compressed bytes, but observations are 40 times larger in memory.
LARGE_ARCHIVE_BYTES = 128 * 2**20
ARCHIVE_BYTES_PER_PARTITION = 4 * 2**20
ARCHIVE_BYTES_PER_TASK = 8 * 2**20
LARGE_ARCHIVE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MIN_PARTITIONS_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's tuning; master and resources come from spark-submit."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("skyledger").config(map=config).getOrCreate()


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with the given cores and driver memory."""
    java_options = ["-XX:+UseParallelGC", "-XX:ReservedCodeCacheSize=512m"]
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a `chmod` process for every local file.
        java_options.append("-Djdk.lang.Process.launchMechanism=vfork")
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": " ".join(java_options),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing a local folder on the driver is faster than scheduling a task to list it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session({**local_settings, **(settings or {})})


def tune_partitioning(spark: SparkSession, archive_bytes: int) -> None:
    """Configure the session so that a large archive gets more partitions instead of larger ones.

    Plans are evaluated lazily, after their job returns, so the settings are not restored. Explicitly
    configured sizes are kept as upper bounds, but the task count still scales with the archive.
    Shuffles start with more partitions, and adaptive query execution coalesces the small ones.
    """
    if archive_bytes <= LARGE_ARCHIVE_BYTES:
        return
    for key, value in LARGE_ARCHIVE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    target_partitions = ceil(archive_bytes / ARCHIVE_BYTES_PER_PARTITION)
    if target_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None) or shuffle_partitions
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, target_partitions)
    min_tasks = ceil(archive_bytes / ARCHIVE_BYTES_PER_TASK)
    for key in MIN_PARTITIONS_KEYS:
        if min_tasks > int(
            spark.conf.get(key, None) or spark.sparkContext.defaultParallelism
        ):
            spark.conf.set(key, min_tasks)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, wait for all, then return their results or raise."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
