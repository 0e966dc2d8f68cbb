"""Named load stages, so that logs and errors show how far a load progressed."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a load fails at ``stage``. Earlier stages are persisted; rerun the load to complete it."""

    def __init__(self, load: str, stage: str):
        super().__init__(f"{load}: stage '{stage}' failed")
        self.stage = stage


@contextmanager
def stage(load: str, name: str) -> Iterator[None]:
    """Log the duration of the block and wrap any exception it raises in ``StageFailed``."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("%s: %s failed: %s", load, name, error)
        raise StageFailed(load, name) from error
    log.info("%s: %s took %.1f s", load, name, time.monotonic() - start_time)
