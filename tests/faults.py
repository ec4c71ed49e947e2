"""Fault injection for simulating a job failure just before commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tastegrid.sources import folders


@contextmanager
def stop_before_commit(path_part: str) -> Iterator[None]:
    """Inject a failure between writing a matching table's data and its commit marker, and assert the job raises."""
    original_write_text = folders.write_text

    def write_or_fail(spark, path: str, text: str) -> None:
        if path_part in path:
            raise RuntimeError("stopped by the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(folders, "write_text", write_or_fail)
        yield
