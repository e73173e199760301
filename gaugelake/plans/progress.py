"""Progress callbacks for reporting committed job steps and simulating interruptions."""

import logging
from collections.abc import Callable

logger = logging.getLogger("gaugelake")

# Called after each step with the step name and its subject, such as a run or a chunk.
ProgressCallback = Callable[[str, object], None]


class Stopped(Exception):
    """A job was stopped deliberately to test restart recovery."""


def log_progress(step: str, subject: object) -> None:
    """Log a completed step. This is the default progress callback."""
    logger.info("%s: %s", step, subject)


def stop_after(step: str, subject: object = None) -> ProgressCallback:
    """Return a callback that raises `Stopped` after ``step``, only for ``subject`` if given."""

    def callback(completed_step: str, step_subject: object) -> None:
        log_progress(completed_step, step_subject)
        if completed_step == step and subject in (None, step_subject):
            raise Stopped(f"{completed_step}: {step_subject}")

    return callback
