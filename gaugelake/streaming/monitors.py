"""Live missing-data monitors built on streaming aggregations.

Spark keeps one state row per station or per hour and emits the rows updated by each batch. These
hold running totals rather than deltas, so replaying a batch is idempotent. There is no watermark:
arbitrarily late rows still update their station or hour.

Updates are appended, so write cost scales with batch size rather than table size. Counts and
timestamps never decrease, so the row with the highest value is the current one. Superseded rows
are dropped during compaction.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from gaugelake.frames import cached
from gaugelake.functions.measures import is_missing, missing_pct, observation_counts
from gaugelake.functions.time import HOUR_MICROS
from gaugelake.operators.validation import classify
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.schemas import DOUBLE, INT, LONG, TEXT, TIME, columns
from gaugelake.storage.lake import Lake
from gaugelake.storage.table import Table
from gaugelake.streaming.sink import (
    BATCH_STORED,
    MicroBatch,
    LakeStream,
    create_lake_stream,
    maintain_sink_table,
)

_MISSING_METRIC_COLUMNS = {
    "total_observations": LONG,
    "missing_observations": LONG,
    "missing_pct": DOUBLE,
}
LIVE_METRICS = columns(station=TEXT, **_MISSING_METRIC_COLUMNS, max_ingestion_ts=LONG)
HOURLY = columns(
    hour_start=TIME, datatype=TEXT, **_MISSING_METRIC_COLUMNS, alert=BooleanType()
)
STATION_STATUS = columns(
    station=TEXT, last_seen=TIME, last_measured=TIME, last_value=INT, status=TEXT
)

_STATION = ["station"]
_HOUR = ["hour_start", "datatype"]

ALERT_MIN_ROWS = 10
ALERT_MISSING_PCT = 10
SILENT_AFTER_HOURS = 72

# Commit metadata key for the cutoff, in epoch microseconds. Stations last seen earlier are silent.
_SILENT_BEFORE = "silent before"


def live_metrics_table(lake: Lake) -> Table:
    """Get or create the sink table for `track_stations`."""
    return lake.table("live_metrics").create(LIVE_METRICS)


def hourly_table(lake: Lake) -> Table:
    """Get or create the sink table for `track_hours`."""
    return lake.table("hourly_missing").create(HOURLY)


def station_status_table(lake: Lake) -> Table:
    """Get or create the sink table for `track_status`."""
    return lake.table("station_board").create(STATION_STATUS)


def read_live_metrics(lake: Lake) -> DataFrame:
    """Return the latest row for each station in `live_metrics_table`."""
    return _get_latest_per_key(live_metrics_table(lake).read(), _STATION)


def read_hourly_missing(lake: Lake) -> DataFrame:
    """Return the latest row for each hour and datatype in `hourly_table`."""
    return _get_latest_per_key(hourly_table(lake).read(), _HOUR)


def read_station_status(lake: Lake) -> DataFrame:
    """Return the latest row for each station in `station_status_table`."""
    return _get_latest_statuses(station_status_table(lake).read())


def track_stations(
    good: DataFrame, lake: Lake, progress: ProgressCallback = log_progress
) -> LakeStream:
    """Stream each station's percentage of missing readings to `live_metrics_table`."""
    metrics_df = (
        good.groupBy("station")
        .agg(*observation_counts(), F.max("ingestion_ts").alias("max_ingestion_ts"))
        .select("*", missing_pct())
    )
    return _append_changes(
        metrics_df, lake, live_metrics_table(lake), _STATION, progress
    )


def track_hours(
    raw: DataFrame, lake: Lake, progress: ProgressCallback = log_progress
) -> LakeStream:
    """Stream the missing percentage and an alert flag per event-time hour to `hourly_table`."""
    total = F.col("total_observations")
    missing = F.col("missing_observations")
    should_alert = (total >= ALERT_MIN_ROWS) & (
        missing * 100 >= total * ALERT_MISSING_PCT
    )
    hourly_df = (
        classify(raw)
        .where(F.col("bad_reason").isNull())
        .groupBy(F.window("eventtime", "1 hour").start.alias("hour_start"), "datatype")
        .agg(*observation_counts())
        .select("*", missing_pct(), should_alert.alias("alert"))
    )
    return _append_changes(hourly_df, lake, hourly_table(lake), _HOUR, progress)


def track_status(
    good: DataFrame, lake: Lake, progress: ProgressCallback = log_progress
) -> LakeStream:
    """Stream each station's status (ok, outage or silent) to `station_status_table`.

    Rows with an event time after their ingestion time are ignored. Otherwise, a single skewed
    clock could mark all stations as silent.
    """
    measurement = F.when(~is_missing(), F.struct("eventtime", "value"))
    stations_df = (
        good.where(
            F.unix_micros("eventtime")
            <= F.col("ingestion_ts").cast("decimal(19)") * 1000
        )
        .groupBy("station")
        .agg(F.max("eventtime").alias("last_seen"), F.max(measurement).alias("latest"))
        .select(
            "station",
            "last_seen",
            F.col("latest.eventtime").alias("last_measured"),
            F.col("latest.value").alias("last_value"),
        )
    )
    status_table = station_status_table(lake)

    def write_batch(batch: MicroBatch) -> None:
        # Repartition to clear the aggregation's sort order, which stops Spark caching the batch.
        with cached(batch.rows.repartition(*_STATION)) as updates_df:
            _update_station_status(status_table, updates_df)
        maintain_sink_table(status_table, _get_latest_statuses)
        progress(BATCH_STORED, batch.number)

    return create_lake_stream(
        stations_df, lake, status_table.name, write_batch, mode="update"
    )


def _update_station_status(board: Table, updates_df: DataFrame) -> None:
    """Append the updated stations, plus any that become silent as the cutoff advances.

    Newly silent stations were last seen between the old and the new cutoff. That range filter is
    pushed down to the scan, and the table is not read at all if the cutoff is unchanged.
    """
    last_seen = F.col("last_seen")
    last_measured = F.col("last_measured")
    max_seen_micros = updates_df.agg(F.max(F.unix_micros(last_seen))).first()[0]
    if max_seen_micros is None:
        return
    batch_cutoff = max_seen_micros - SILENT_AFTER_HOURS * HOUR_MICROS
    old_cutoff = board.head.notes.get(_SILENT_BEFORE, batch_cutoff)
    new_cutoff = max(old_cutoff, batch_cutoff)

    def last_seen_before(micros: int) -> Column:
        return last_seen < F.timestamp_micros(F.lit(micros))

    if new_cutoff > old_cutoff:
        newly_silent_df = board.read().where(
            last_seen_before(new_cutoff) & ~last_seen_before(old_cutoff)
        )
        updates_df = updates_df.unionByName(newly_silent_df.drop("status"))
    status = (
        F.when(last_seen_before(new_cutoff), "silent")
        .when(last_measured.isNull() | (last_measured < last_seen), "outage")
        .otherwise("ok")
    )
    board.append(updates_df.withColumn("status", status), {_SILENT_BEFORE: new_cutoff})


def _get_latest_statuses(board: DataFrame) -> DataFrame:
    """Return the latest status per station. On equal readings, the silent row is the later one."""
    is_silent = F.col("status") == "silent"
    return _get_latest_per_key(
        board, _STATION, F.struct("last_seen", "last_measured", "last_value", is_silent)
    )


def _get_latest_per_key(
    rows: DataFrame, key: list[str], order: Column | str = "total_observations"
) -> DataFrame:
    value_struct = F.struct(*(name for name in rows.columns if name not in key))
    latest_df = rows.groupBy(key).agg(F.max_by(value_struct, order).alias("latest"))
    return latest_df.select(*key, "latest.*")


def _append_changes(
    counts_df: DataFrame,
    lake: Lake,
    table: Table,
    key: list[str],
    progress: ProgressCallback,
) -> LakeStream:
    def write_batch(batch: MicroBatch) -> None:
        table.append(batch.rows)
        maintain_sink_table(table, partial(_get_latest_per_key, key=key))
        progress(BATCH_STORED, batch.number)

    return create_lake_stream(counts_df, lake, table.name, write_batch, mode="update")
