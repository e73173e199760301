"""Stages that buffer rows in memory must scale by task count rather than task size."""

import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from gaugelake import sizing
from gaugelake.models.faults import detect_suspect_readings
from gaugelake.operators.rain import rain_spells
from gaugelake.operators.reports import outages
from gaugelake.plans.repair import upsert_readings
from tests.samples import make_page_body, make_reading, readings, collect_rows

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def get_shuffle_exchanges(rows: DataFrame) -> list[str]:
    with redirect_stdout(StringIO()) as plan:
        rows.explain()
    return re.findall(r"\bExchange (.*)", plan.getvalue())


def largest_task(rows: DataFrame) -> int:
    return max(
        count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
    )


def make_gauge_readings(*values: int, loaded: int = 1000) -> DataFrame:
    """Build 1000 readings: 50 gauges cycling through ``values``, twice a day for ten days."""
    times = [datetime(2010, 5, 1) + timedelta(hours=12 * step) for step in range(20)]
    rows = [
        make_reading(time, values[step % len(values)], str(station), loaded=loaded)
        for station in range(50)
        for step, time in enumerate(times)
    ]
    return readings(*rows)


def test_upsert_shuffles_once_and_bounds_task_size_and_file_count(lake, written):
    upsert_readings(lake.good, make_gauge_readings(9))
    upsert_readings(lake.good, make_gauge_readings(2, loaded=2000))
    assert [len(get_shuffle_exchanges(df)) for df in written] == [1, 1]
    assert max(map(largest_task, written)) <= 2 * ROWS_PER_TASK
    num_days, num_tasks = 10, 2000 // ROWS_PER_TASK
    assert lake.good.files().count() < num_days + num_tasks
    assert collect_rows(lake.good.read(), "value", "candidates") == [(2, 2)] * 1000


def test_stuck_gauge_detection_bounds_task_size(written):
    detect_suspect_readings(make_gauge_readings(1, 2))
    (runs_df,) = [df for df in written if "octave" in df.columns]
    assert runs_df.count() == 1000 and largest_task(runs_df) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("find_runs", [outages, rain_spells])
def test_outage_and_rain_event_detection_bounds_task_size(find_runs):
    runs_df = find_runs(make_gauge_readings(1, 99999))
    assert runs_df.count() == 500 and largest_task(runs_df) <= 2 * ROWS_PER_TASK
