"""Helpers for injecting failures into a job and checking which files it wrote."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(owner, name, call=1, after=False):
    """Inject a crash before or after the given call to `owner.name` and assert the block raises."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_crash)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def list_data_files(directory):
    """List data files under a directory recursively. Every write produces new file names."""
    return set(Path(directory).rglob("part-*"))
