"""End-to-end pipeline: download, initialise, ingest, transform and optionally run maintenance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugelake.domain import DEFAULT_WINDOW, DayWindow, current_time_ms
from gaugelake.frames import literal_frame
from gaugelake.operators.pages import plan_requests
from gaugelake.plans.fetch import download
from gaugelake.plans.ingest import (
    IngestOptions,
    IngestReport,
    store_window,
    validated_records,
)
from gaugelake.plans.initialise import initialise
from gaugelake.plans.ledger import refresh_metrics
from gaugelake.plans.maintain import maintain
from gaugelake.schemas import LONG, columns
from gaugelake.sources.landing import read_responses
from gaugelake.sources.service import Service
from gaugelake.storage.lake import Lake


@dataclass(frozen=True)
class Download:
    """Source and landing path for a download. ``service`` defines the page size and timeout.

    Each request covers one of the ``areas`` for up to ``chunk_days`` days. If ``areas`` is empty,
    requests are not filtered by area.
    """

    service: Service
    landing: str
    areas: Sequence[int] = ()
    chunk_days: int = 7

    def fetch(self, spark: SparkSession, window: DayWindow) -> DataFrame:
        """Download the missing pages for ``window`` and return each request's completeness."""
        areas = literal_frame(spark, zip(self.areas or [None]), columns(area_id=LONG))
        return download(
            plan_requests(areas, window, self.chunk_days), self.service, self.landing
        )


def load_window(
    lake: Lake,
    source: DataFrame | Download,
    window: DayWindow = DEFAULT_WINDOW,
    now_ms: int | None = None,
    options: IngestOptions = IngestOptions(),
    with_maintenance: bool = False,
) -> IngestReport:
    """Ingest ``window`` from a download or from landed responses, then refresh station metrics.

    The load is idempotent: rerunning it does not duplicate rows, rejects or counts. An incomplete
    download is rejected before the lake is modified, unless ``options`` allows it.
    """
    if isinstance(source, Download):
        source.fetch(lake.spark, window)
        source = read_responses(lake.spark, source.landing)
    now_ms = current_time_ms() if now_ms is None else now_ms
    with validated_records(source, now_ms, options) as records:
        initialise(lake, now_ms)
        report = store_window(lake, records, window, options)
    refresh_metrics(lake, now_ms)
    if with_maintenance:
        maintain(lake.stored_tables().values())
    return report
