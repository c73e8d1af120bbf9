"""Fault injection helpers that crash a job after its files are written, while it renames them into place."""

import threading
from contextlib import contextmanager

import pytest

from lanetally.sources.files import HadoopFileSystem


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at_rename(number: int, into: str = ""):
    """Fail the ``number``-th rename (1-based) and all later ones; yield the list of failed target paths.

    Only renames whose target path contains ``into`` are counted or failed.
    """
    original_move = HadoopFileSystem.move
    lock = threading.Lock()
    attempts = []
    failed_targets = []

    def move_or_crash(fs, source, target):
        if into in target:
            with lock:
                attempts.append(target)
                if len(attempts) >= number:
                    failed_targets.append(target)
                    raise SimulatedCrash
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "move", move_or_crash)
        try:
            yield failed_targets
        except Exception:
            if not failed_targets:
                raise


def crash_at_commit(number: int, table_name: str = ""):
    """Like ``stop_at_rename``, but count only the renames that commit a load to a table."""
    return stop_at_rename(number, f"{table_name}.parquet/generation-")
