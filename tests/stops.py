"""Fault injection for interrupting a job at a specific commit."""

import itertools
from contextlib import contextmanager

import pytest

from fleettally.sources.commits import CommitLog


@contextmanager
def stopped_at_commit(position: int = 1, published: bool = False):
    """Fail the enclosed job at commit number ``position``, just before or after it is published."""
    original_publish = CommitLog.publish
    commit_counter = itertools.count(1)

    def publish_or_fail(log, *args):
        should_fail = next(commit_counter) == position
        if published or not should_fail:
            original_publish(log, *args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
