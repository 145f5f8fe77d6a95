"""Directory operations and staged output publishing on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark readers ignore names that start with an underscore.
STAGING_DIR = "_staging"
BACKUP_DIR = "_replaced"


class HadoopDirectory:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        with _as_os_error():
            self._files = self._hadoop_path(path).getFileSystem(
                spark._jsc.hadoopConfiguration()
            )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entries, excluding dotfiles; empty if it is missing."""
        if not self.exists(name):
            return []
        entries = [
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        ]
        return sorted(entry for entry in entries if not entry.startswith("."))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._at("")).getLength()

    def create(self, name: str = "") -> None:
        """Create a subdirectory and any missing parents. Raises ``OSError`` on failure."""
        with _as_os_error():
            if not self._files.mkdirs(self._at(name)):
                raise OSError(f"cannot create {self.path}/{name}")

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if it already exists."""
        self._files.create(self._at(name), False).close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file. Fails if it already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        """Return the contents of a small file."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    @contextmanager
    def temporary(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent``, yield its name, then delete it."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._files.delete(self._at(name), True)

    def until_exit(self, parent: str) -> str:
        """Create a directory under ``parent``, deleted on application exit, and return its name."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._at(name))
        return name

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a staging path whose entries are moved into this directory when the block exits.

        If the block fails, nothing is published. Existing entries with the same names are moved
        to a timestamped backup directory under ``_replaced``, so they can be restored.
        """
        with self.temporary(STAGING_DIR) as staging_dir:
            yield f"{self.path}/{staging_dir}"
            self._swap_in(staging_dir)

    def _swap_in(self, staging_dir: str) -> None:
        """Move the staged entries into place, rolling back earlier moves if one fails."""
        backup_dir = f"{BACKUP_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        moves = []
        for name in self.names(staging_dir):
            if self.exists(name):
                self.create(backup_dir)
                moves.append((name, f"{backup_dir}/{name}"))
            moves.append((f"{staging_dir}/{name}", name))
        with ExitStack() as rollback:
            for source, target in moves:
                self._move(source, target)
                rollback.callback(self._move, target, source)
            rollback.pop_all()

    def _move(self, source: str, target: str) -> None:
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


@contextmanager
def _as_os_error() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise OSError(error.java_exception.getMessage()) from error
