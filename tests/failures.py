"""Fault injection for interrupting a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from hearthbook.sources.folders import HadoopDirectory


@contextmanager
def stop_before_commit(table_folder: str) -> Iterator[None]:
    """Inject and expect a failure between the table's data write and its commit marker."""
    original_touch = HadoopDirectory.touch

    def touch_or_fail(directory: HadoopDirectory, name: str) -> None:
        if directory.path.endswith(f"/{table_folder}"):
            raise InterruptedError("stopped by the test")
        original_touch(directory, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopDirectory, "touch", touch_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
