"""Reload individual areas from fully downloaded requests."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import broadcast_if_small
from gaugelake.operators.page_audit import request_completeness
from gaugelake.operators.validation import good_rows
from gaugelake.plans.ingest import (
    GOOD_STORED,
    REJECTS_STORED,
    IngestOptions,
    store_rejects,
    validated_records,
)
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.schemas import TEXT, columns
from gaugelake.storage.lake import Lake
from gaugelake.storage.scratch import materialize

REQUESTS_CHECKED = "requests checked"

AREA_DAY_KEY = ["area_id", "event_day"]


def reload_areas(
    lake: Lake,
    requests: DataFrame,
    responses: DataFrame,
    station_areas: DataFrame,
    ingestion_ts: int,
    options: IngestOptions = IngestOptions(),
    progress: ProgressCallback = log_progress,
) -> DataFrame:
    """Load the complete ``requests`` and return the incomplete ones with their page counts.

    Each request's good records are filtered to its date range and its area's stations. They
    overwrite the area's stored rows on each day they cover, using the latest request where
    several overlap. Other areas are unaffected. An incomplete request writes nothing, not even
    rejects. Rerunning leaves all counts unchanged.
    """
    extra_keys = options.extra_keys
    lenient_options = replace(options, accept_incomplete=True)
    with validated_records(responses, ingestion_ts, lenient_options) as validated:
        request_status = materialize(request_completeness(requests, validated))
        incomplete_requests = request_status.where("NOT complete").drop("complete")
        progress(REQUESTS_CHECKED, f"{incomplete_requests.count()} held back")

        records = validated.join(
            broadcast_if_small(request_status.where("complete")), "request_id"
        )
        in_scope = (
            good_rows(records, *requests.columns, *extra_keys)
            .where(F.col("event_day").between(F.col("start_day"), F.col("end_day")))
            .join(station_areas, ["station", "area_id"], "left_semi")
        )
        latest_id = F.max(F.struct("requested_at", "request_id"))["request_id"].alias(
            "request_id"
        )
        latest_requests = broadcast_if_small(
            materialize(in_scope.groupBy(AREA_DAY_KEY).agg(latest_id))
        )
        days = [
            day for (day,) in latest_requests.select("event_day").distinct().collect()
        ]
        delete_keys = station_areas.join(latest_requests, "area_id").select(
            "station", "event_day"
        )
        lake.good.add_columns(columns(**dict.fromkeys(extra_keys, TEXT)))
        lake.good.replace_rows(
            delete_keys,
            in_scope.join(latest_requests, latest_requests.columns, "left_semi"),
            days,
        )
        progress(GOOD_STORED, f"{len(days)} days")
        store_rejects(lake.bad, records, extra_keys)
        progress(REJECTS_STORED, f"{len(days)} days")
    return incomplete_requests


def area_day_changes(
    before: DataFrame, after: DataFrame, station_areas: DataFrame
) -> DataFrame:
    """Return row counts before and after a reload, and the new value sum, per area and day.

    Only groups that have good rows in ``after`` are included.
    """
    is_after = F.col("is_after")
    combined = before.select(
        "station", "event_day", "value", F.lit(False).alias("is_after")
    ).union(after.select("station", "event_day", "value", F.lit(True)))
    agg_exprs = {
        "rows_before": F.count_if(~is_after),
        "rows_after": F.count_if(is_after),
        "value_sum": F.sum(F.when(is_after, F.col("value"))),
    }
    return (
        combined.groupBy("station", "event_day")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(station_areas, "station", "left")
        .groupBy(AREA_DAY_KEY)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .where(F.col("rows_after") > 0)
    )
