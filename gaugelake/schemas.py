"""Explicit schema definitions. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DAY = DateType()
TIME = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType(schema.fields + columns(**types).fields)


# Key columns for a reading and for a page of a request.
READING_KEY = ["station", "datatype", "eventtime"]
PAGE_KEY = ["request_id", "page_offset"]

# Source data.
OBSERVATION = columns(
    date=TEXT, datatype=TEXT, station=TEXT, attributes=TEXT, value=INT
)
RUN_OBSERVATION = StructType(columns(run_id=LONG).fields + OBSERVATION.fields)
INGEST_RUN = columns(run_id=LONG, ingestion_ts=LONG, start_day=DAY, end_day=DAY)
LATEST_RUN_PER_DAY = columns(event_day=DAY, run_id=LONG)
PAGE_REQUEST = columns(
    request_id=LONG, area_id=LONG, start_day=DAY, end_day=DAY, requested_at=TIME
)
RESPONSE = columns(
    page_id=LONG,
    request_id=LONG,
    page_offset=LONG,
    fetched_at=TIME,
    http_status=INT,
    body=TEXT,
)
DAY_REPORT = columns(area_id=LONG, event_day=DAY, reported_rows=LONG, reported_at=TIME)
STATION_AREA = columns(station=TEXT, area_id=LONG)

# Field trial gauge readings and inspection findings.
FIELD_READING = columns(eventtime=TIME, datatype=TEXT, station=TEXT, value=INT)
INSPECTION = columns(
    inspection_id=LONG,
    station=TEXT,
    datatype=TEXT,
    first_time=TIME,
    last_time=TIME,
    finding=TEXT,
)

# Lake tables.
GOOD = columns(
    eventtime=TIME,
    datatype=TEXT,
    station=TEXT,
    attributes_arr=ArrayType(TEXT),
    value=INT,
    date_epoch_ms=LONG,
    ingestion_ts=LONG,
)
BAD = extend_schema(OBSERVATION, bad_reason=TEXT, ingestion_ts=LONG)
METRICS = columns(
    station=TEXT,
    total_observations=LONG,
    missing_observations=LONG,
    missing_pct=DOUBLE,
    updated_at_ms=LONG,
)
STATE = columns(job_name=TEXT, last_ingestion_ts_ms=LONG, updated_at_ms=LONG)
LEDGER = columns(
    station=TEXT,
    total_observations=LONG,
    missing_observations=LONG,
    max_ingestion_ts=LONG,
)

# Table metadata: snapshot and data file inventories.
SNAPSHOT = columns(snapshot_id=LONG, table_name=TEXT, committed_at=TIME, operation=TEXT)
DATA_FILE = columns(
    file_path=TEXT,
    table_name=TEXT,
    event_day=DAY,
    size_bytes=LONG,
    modified_at=TIME,
    added_snapshot_id=LONG,
    removed_snapshot_id=LONG,
)
