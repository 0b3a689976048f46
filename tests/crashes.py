"""Fault injection helpers that simulate crashes between a job's writes."""

from contextlib import contextmanager
from unittest.mock import patch

from askmill.sources.table import Table


@contextmanager
def crashing_after_writes(label):
    """Simulate an application crash by raising once per table, right after its write with this label."""
    original_write = Table._write
    crashed_paths = set()

    def write_and_crash(table, df, kind, write_label, *args):
        original_write(table, df, kind, write_label, *args)
        if write_label == label and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise RuntimeError("made-up crash")

    with patch.object(Table, "_write", write_and_crash):
        yield


def restart_until_done(run):
    """Call ``run`` again after every made-up crash. Return its result and the number of crashes."""
    crash_count = 0
    while True:
        try:
            return run(), crash_count
        except Exception as error:
            if "made-up crash" not in str(error):
                raise
            crash_count += 1
