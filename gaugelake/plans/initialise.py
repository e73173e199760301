"""Initialise a new or partially created lake."""

from gaugelake import schemas
from gaugelake.domain import METRICS_JOB
from gaugelake.plans.marks import initialise_watermark
from gaugelake.storage.lake import Lake


def create_tables(lake: Lake) -> Lake:
    """Create the namespace and the four standard tables if they do not exist."""
    lake.location.make_folder()
    lake.good.create(schemas.GOOD, by_day=True)
    lake.bad.create(schemas.BAD)
    lake.metrics.create(schemas.METRICS)
    lake.state.create(schemas.STATE)
    return lake


def initialise(lake: Lake, now_ms: int, job: str = METRICS_JOB) -> None:
    """Create the tables and the watermark for ``job``, leaving existing ones unchanged."""
    create_tables(lake)
    initialise_watermark(lake.state, job, now_ms)
