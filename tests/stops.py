"""Fault injection that fails a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from demandlens.sources.files import Location


@contextmanager
def stopped_before_commit(path_part: object, after: int = 0) -> Iterator[None]:
    """Fail commits whose path contains ``path_part`` and assert that the block raises.

    The first ``after`` matching commits are allowed to succeed.
    """
    original_publish = Location.publish_text
    attempts = count()

    def publish_or_fail(location: Location, text: str) -> None:
        if str(path_part) in location.path and next(attempts) >= after:
            raise OSError("stopped by the test")
        original_publish(location, text)

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(Exception, match="stopped by the test"),
    ):
        patch.setattr(Location, "publish_text", publish_or_fail)
        yield
