"""Fault injection: interrupt a job at a given step to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedInterruption(Exception):
    """The job was stopped on purpose."""


@contextmanager
def stopping_at(owner: object, step: str, after: bool = False) -> Iterator[None]:
    """Expect the block to call ``owner.step`` and interrupt it before the step runs, or afterwards if ``after``."""
    original = getattr(owner, step)

    def interrupt(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedInterruption("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, step, interrupt)
        yield
