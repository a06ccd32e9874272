"""Session defaults, library-specific Spark settings and concurrent execution of steps."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TILE_ROWS = "spark.starcast.tileRows"
HOT_KEY_ROWS = "spark.starcast.hotKeyRows"

# Task sizing for fan-out steps. The task count is capped at MAX_TASK_FACTOR * shuffle partitions.
ROWS_PER_TASK = 500_000
MAX_TASK_FACTOR = 16

# These take effect only when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small plans, so the default codegen cache size causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE replaces sort-merge joins with shuffled hash joins when partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming deduplication keeps every event id in state, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. ``settings`` and spark-submit options override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName("starcast")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def tile_rows(spark: SparkSession) -> int:
    """Return the rows per key that one task takes from each side of a many-to-many join."""
    return int(spark.conf.get(TILE_ROWS, "1000"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is salted in a many-to-one join."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, estimated_rows: float) -> int:
    """Return the task count for a fan-out step that outputs about ``estimated_rows`` rows.

    Adaptive query execution sizes tasks by input only, so it would give such a step too few.
    """
    num_partitions = shuffle_partitions(spark)
    min_tasks = min(num_partitions, spark.sparkContext.defaultParallelism)
    return min(
        max(int(estimated_rows / ROWS_PER_TASK), min_tasks),
        MAX_TASK_FACTOR * num_partitions,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
