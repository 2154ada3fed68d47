"""Fault injection for simulating a job that fails mid-run."""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopping_at(path_part: str, after_writing: bool = False):
    """Inject a failure on writes to paths containing ``path_part`` and expect the block to raise.

    If ``after_writing`` is true, the write completes before the failure.
    """
    original_save = DataFrameWriter.save

    def save_or_fail(writer, path=None, *args, **options):
        should_fail = path_part in (path or "")
        if after_writing or not should_fail:
            original_save(writer, path, *args, **options)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(DataFrameWriter, "save", save_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
