"""Shared common table expressions (CTEs) and fragments used to build the queries' SQL."""

_EVENTTIME = r"""CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}')
    AND date NOT LIKE '0000%' THEN try_strptime(date, '%Y-%m-%dT%H:%M:%S') END"""

COUNTS = """count(*) AS total_observations,
    count(*) FILTER (value = 99999) AS missing_observations"""

COUNTS_AND_PCT = f"""{COUNTS},
    100.0 * count(*) FILTER (value = 99999) / count(*) AS missing_pct"""

WATERMARK = """(SELECT coalesce(max(last_ingestion_ts_ms), 0) FROM lake_state
    WHERE job_name = 'station_missing')"""

IN_MAY = "BETWEEN DATE '2010-05-01' AND DATE '2010-05-31'"

MAY_DAYS_CTE = (
    "may AS (SELECT DATE '2010-05-01' + range::INT AS event_day FROM range(31))"
)

STORED_CTE = """stored AS (
    SELECT *, eventtime::DATE AS event_day
    FROM (SELECT * REPLACE (timezone('UTC', eventtime) AS eventtime) FROM lake_good))"""

CHECKED_CTE = f"""checked AS (
    SELECT *, eventtime::DATE AS event_day,
        CASE WHEN eventtime IS NULL THEN 'eventtime not parseable'
             WHEN datatype IS NULL THEN 'datatype is null'
             WHEN station IS NULL THEN 'station is null'
             WHEN value IS NULL THEN 'value is null'
             WHEN value < 0 THEN 'value < 0' END AS bad_reason
    FROM (SELECT *, {_EVENTTIME} AS eventtime FROM raw_observations))"""

KEPT_CTE = f"""{CHECKED_CTE},
delivered AS (
    SELECT *, string_split(attributes, ',') AS attributes_arr, epoch_ms(eventtime) AS date_epoch_ms,
        event_day BETWEEN start_day AND end_day AS in_window
    FROM checked JOIN ingest_runs USING (run_id)),
kept AS (SELECT * FROM delivered WHERE bad_reason IS NULL AND in_window),
newest AS (
    SELECT * FROM kept
    QUALIFY rank() OVER (PARTITION BY event_day ORDER BY ingestion_ts DESC, run_id DESC) = 1)"""

GOOD_COLUMNS = (
    "eventtime, datatype, station, attributes_arr, value, date_epoch_ms, ingestion_ts"
)
BAD_COLUMNS = "date, datatype, station, attributes, value, bad_reason, ingestion_ts"

OVERWRITTEN_CTE = f"""{STORED_CTE}, {KEPT_CTE},
overwritten AS (
    SELECT {GOOD_COLUMNS}, event_day FROM newest
    UNION ALL
    SELECT {GOOD_COLUMNS}, event_day FROM stored ANTI JOIN newest USING (event_day))"""

COUNTED_CTE = r"""attempts AS (
    SELECT *, coalesce(http_status < 400
        AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS usable
    FROM landed_pages),
latest AS (
    SELECT page_id, request_id, page_offset, (CASE WHEN usable THEN body END)::JSON AS page
    FROM attempts WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY request_id, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1),
counted AS (
    SELECT page_id, request_id, page_offset,
        CASE WHEN json_type(page, '$.results') = 'ARRAY'
             THEN json_extract(page, '$.results[*]') ELSE [] END AS results,
        CASE WHEN json_type(page, '$.metadata.resultset.count') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(page ->> '$.metadata.resultset.count' AS BIGINT) END AS declared
    FROM latest)"""

RECORDS_CTE = rf"""{COUNTED_CTE},
records AS (
    SELECT *, record ->> '$.date' AS date, record ->> '$.datatype' AS datatype,
        record ->> '$.station' AS station, record ->> '$.attributes' AS attributes,
        record ->> '$.value' AS value_text,
        regexp_full_match(value_text, ' *[+-]?[0-9]+ *') AS is_integer,
        CASE WHEN is_integer THEN try_cast(value_text AS INT) END AS value
    FROM (SELECT page_id, request_id, page_offset, unnest(results) AS record,
              generate_subscripts(results, 1)::INT AS record_no
          FROM counted)),
judged AS (
    SELECT *, eventtime::DATE AS event_day,
        CASE WHEN eventtime IS NULL THEN 'eventtime not parseable'
             WHEN datatype IS NULL THEN 'datatype is null'
             WHEN station IS NULL THEN 'station is null'
             WHEN value_text IS NULL THEN 'value is null'
             WHEN value IS NULL THEN 'value not an integer'
             WHEN value < 0 THEN 'value < 0' END AS bad_reason
    FROM (SELECT *, {_EVENTTIME} AS eventtime FROM records))"""
