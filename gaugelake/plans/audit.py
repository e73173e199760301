"""Run data quality checks on a lake, typically as a post-load quality gate."""

from pyspark.sql import DataFrame

from gaugelake.domain import DayWindow
from gaugelake.frames import empty_frame
from gaugelake.operators.checks import build_check_report
from gaugelake.operators.metrics import get_watermark
from gaugelake.schemas import DAY_REPORT
from gaugelake.storage.lake import Lake


def audit(
    lake: Lake, window: DayWindow, reports: DataFrame | None = None
) -> dict[str, int]:
    """Return the number of failures per check, without modifying any table.

    The 'rows_per_day' check requires the source's ``reports`` and is omitted without them.
    """
    check_report = build_check_report(
        good=lake.good.read(),
        bad=lake.bad.read(),
        metrics=lake.metrics.read(),
        reports=empty_frame(lake.spark, DAY_REPORT) if reports is None else reports,
        mark=get_watermark(lake.state.read()),
        window=window,
    )
    failures = dict(check_report.select("check_name", "failures").collect())
    if reports is None:
        del failures["rows_per_day"]
    return failures
