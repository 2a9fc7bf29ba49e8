"""Versioned directories whose contents can be replaced during concurrent reads.

Writes alternate between two subdirectories, and a marker file with an increasing version number identifies
the current one. Readers always see a complete version, which stays valid until the second write after it.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from skyledger.sinks.folders import create_marker, glob_paths

_VERSION_MARKER_PREFIX = "_EDITION-"


def get_version_path(path: str, version: int) -> str:
    """Return the directory for `version`. Version 0 has no marker and is current until another is committed."""
    return f"{path}/edition={version % 2}"


def get_current_versions(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each directory that matches a glob pattern to its current version, omitting those still at version 0."""
    markers = glob_paths(spark, f"{pattern}/edition=*/{_VERSION_MARKER_PREFIX}*")
    return dict(
        sorted(
            (
                marker.rsplit("/", 2)[0],
                int(marker.rpartition(_VERSION_MARKER_PREFIX)[2]),
            )
            for marker in markers
        )
    )


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the current version."""
    return get_version_path(
        path, max(get_current_versions(spark, path).values(), default=0)
    )


@contextmanager
def stage_next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the inactive directory to overwrite, and commit it as the current version if the block succeeds."""
    next_version = max(get_current_versions(spark, path).values(), default=0) + 1
    yield get_version_path(path, next_version)
    create_marker(
        spark,
        f"{get_version_path(path, next_version)}/{_VERSION_MARKER_PREFIX}{next_version}",
    )
