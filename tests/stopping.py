"""Fault injection helper for simulating a crash partway through a job."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1, afterwards: bool = False):
    """Inject a failure just before or after the given call to a method, and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
