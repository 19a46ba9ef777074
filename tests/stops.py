"""Fault injection for simulating a job crash at a specific table write."""

from contextlib import contextmanager
from itertools import count

import pytest

from reelmill.sinks.tables import StoredTable


@contextmanager
def stopped_at(table, write_number=1, *, after_writing=False):
    """Inject a failure at the given write to a stored table and assert that the block raises it.

    ``table`` is the name of the stored table's folder.
    """
    original_save = StoredTable._save
    write_counter = count(1)

    def failing_save(self, *args):
        should_fail = (
            self.folder.endswith(f"/{table}") and next(write_counter) == write_number
        )
        if after_writing or not should_fail:
            original_save(self, *args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "_save", failing_save)
        yield
