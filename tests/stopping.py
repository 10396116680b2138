"""Fault injection that simulates a job crashing at a given commit."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillwatch.sources.files import FileSystem


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Fail the ``number``-th commit (1-based) before it is written, and assert that the block raises that error."""
    commit_counter = itertools.count(1)
    original_create_text = FileSystem.create_text

    def failing_create_text(fs: FileSystem, path: str, text: str) -> None:
        if next(commit_counter) == number:
            raise InterruptedError("stopped by the test")
        original_create_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystem, "create_text", failing_create_text)
        yield
