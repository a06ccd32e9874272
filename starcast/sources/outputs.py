"""Versioned outputs that are replaced or updated atomically on any file system.

Each write goes to a new numbered subdirectory, which becomes visible only once it has a commit
marker. A failed job therefore leaves the previous version intact, a rerun never mixes with earlier
output, and caller-supplied paths are never deleted. Concurrent writers are not supported.

For external readers, the text file ``_CURRENT`` names the directory of the latest full snapshot.
It is updated atomically after that directory is committed.
"""

import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starcast.filesystem import Folder

COMMIT_MARKER = "_COMMITTED"
CURRENT_POINTER = "_CURRENT"
VERSION_PATTERN = re.compile(r"v(\d{6,})(?:-(.+))?")


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedOutput:
    """Manages the versions ``v000001``, ``v000002-<label>``, ... under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def publish(self, write_fn: Callable[[str], None], label: str = "") -> str:
        """Write a new version with ``write_fn``, commit it and return its path.

        An unlabeled version is a full snapshot that supersedes all earlier ones.
        """
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        name = f"v{next_number:06d}-{label}" if label else f"v{next_number:06d}"
        write_fn(f"{self._folder.path}/{name}")
        self._folder.touch(f"{name}/{COMMIT_MARKER}")
        if not label:
            self._folder.write(CURRENT_POINTER, [f"{name}\n".encode()])
        return f"{self._folder.path}/{name}"

    def versions(
        self, label: str | None = None, before_version: float = math.inf
    ) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by label and version number."""
        for version in sorted(self._started(), reverse=True):
            matches_filter = (
                label in (None, version.label) and version.number < before_version
            )
            if matches_filter and self._is_committed(version):
                yield version

    def exists(self) -> bool:
        return any(self.versions())

    def current(
        self, label: str | None = None, before_version: float = math.inf
    ) -> str:
        """Return the path of the latest committed version that matches the filters."""
        for version in self.versions(label, before_version):
            return version.path
        raise FileNotFoundError(f"Nothing has been published under {self._folder.path}")

    def superseded(self) -> list[str]:
        """Return the paths of superseded or aborted snapshots, which the owner may delete."""
        if not self._folder.contains(CURRENT_POINTER):
            return []
        current_number = int(
            VERSION_PATTERN.match(self._folder.read(CURRENT_POINTER))[1]
        )
        older = (
            version
            for version in sorted(self._started())
            if version.number < current_number
        )
        return [version.path for version in older if not version.label]

    def _is_committed(self, version: Version) -> bool:
        return Folder(self._spark, version.path).contains(COMMIT_MARKER)

    def _started(self) -> Iterator[Version]:
        for name in self._folder.names():
            if match := VERSION_PATTERN.fullmatch(name):
                yield Version(
                    int(match[1]), match[2] or "", f"{self._folder.path}/{name}"
                )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table under ``path`` and return its new content."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        VersionedOutput(spark, path).publish(df.write.parquet)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published by :func:`publish_table`."""
    return spark.read.parquet(VersionedOutput(spark, path).current())
