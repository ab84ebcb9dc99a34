"""Fault injection helpers that fail a job partway through a write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from eventlens.sources import files
from eventlens.sources.sinks import Table


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stopped_while_writing(
    table_name: str, method: str, after: int = 0
) -> Iterator[None]:
    """Let a table's write method succeed `after` times, then write one row and fail the job."""
    original_write, calls = getattr(Table, method), []

    def write_or_fail(table, df, *args, **options):
        if table.name == table_name:
            calls.append(table)
            if len(calls) > after:
                original_write(table, df.limit(1))
                raise InjectedFailure
        original_write(table, df, *args, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, method, write_or_fail)
        yield


@contextmanager
def stopped_while_moving_files(after: int = 1) -> Iterator[None]:
    """Fail the job once it has moved `after` files to their destination."""
    original_rename = files.rename
    completed_renames = []

    def rename_then_fail(*args):
        completed_renames.append(original_rename(*args))
        if len(completed_renames) == after:
            raise InjectedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(files, "rename", rename_then_fail)
        yield
