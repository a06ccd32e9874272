"""Intermediate tables stored in the shared directory set by ``spark.checkpoint.dir``.

A materialized table survives executor loss, is computed only once, and gives the optimizer
accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from starcast.filesystem import Folder
from starcast.session import run_concurrently

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# With the default 1 MiB dictionary, columns with over 40,000 distinct ids fall back to plain encoding.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 * 2**20),
}

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_local_dir_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    with _local_dir_lock:
        return _get_local_temp_dir().name


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints unless a checkpoint directory is already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starcast-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared directory."""
    path = f"{get_shared_dir(spark)}/starcast-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables created inside the block."""
    tracked_paths: list[str] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            Folder(spark, path).remove()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it.

    Without cleanup, shuffle files from every step accumulate until garbage collection removes them.
    """
    with _active_writes_lock:
        if (
            owns_setting := spark in _active_writes
            or spark.conf.get(SHUFFLE_CLEANUP, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read the result back, optionally in another session.

    ``compact`` trades a little time for lower disk usage, which suits large tables of ids.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.options(**(COMPACT_PARQUET if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
