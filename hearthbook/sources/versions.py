"""Versioned data directories for atomic multi-table updates.

Each version is a subdirectory containing a complete set of tables. An empty marker file commits it
as the current version, so readers see either all of its tables or none.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hearthbook.sources.folders import HadoopDirectory

_VERSION_MARKERS_DIR = "_versions"


def get_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the subdirectory name of the latest committed version, or ``None`` if unversioned."""
    return max(HadoopDirectory(spark, folder).names(_VERSION_MARKERS_DIR), default=None)


def resolve_current_dir(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version, or ``folder`` itself if it is unversioned."""
    version = get_current_version(spark, folder)
    return folder if version is None else f"{folder}/{version}"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new version and commit it as current if the block succeeds."""
    root = HadoopDirectory(spark, folder)
    version = f"version-{len(root.names(_VERSION_MARKERS_DIR)):010d}-{uuid.uuid4().hex}"
    yield f"{root.path}/{version}"
    root.touch(f"{_VERSION_MARKERS_DIR}/{version}")
