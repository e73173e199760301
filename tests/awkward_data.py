"""Generate a small data directory in which nearly every row is an edge case.

All of the data, including the malformed dates and response bodies, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gaugelake.domain import TARGET_FILE_BYTES
from gaugelake.sources.datasets import DATASETS
from tests.samples import (
    epoch_ms,
    parse_timestamp,
    may_date,
    make_page_body,
    request,
    make_response,
    make_run,
)

# Skewed on purpose: the first station accounts for about half of all rows.
STATIONS = ["GAUGE:00000007"] * 7 + [
    "GAUGE:00000001",
    "gauge:00000001",
    "GAUGE:00000001\n",
]
STATIONS += ["", " ", "é", "é", "\U0001f327", "G" * 500]
DATATYPES = ["RAIN"] * 5 + ["LEVEL", "rain", "RAIN ", ""]
ATTRIBUTES = [",,R"] * 3 + [None, "", ",", 'a,"b,c"', " ,\n,é", "x," * 40]
VALUES = [0, 1, 2, 3, 3, 400, 401, 99999, 99999, 99999, 100000, -1, 2**31 - 1]
DAYS = [
    "1969-12-31",
    "2010-04-30",
    "2010-05-01",
    "2010-05-02",
    "2010-05-26",
    "2037-01-01",
]
TIMES_OF_DAY = [
    "00:00:00",
    "00:15:00",
    "01:00:00",
    "07:00:00",
    "13:00:01",
    "23:00:00",
    "23:59:59",
]
MALFORMED_DATES = [
    None,
    "",
    "2010-05-01",
    "2010-05-01 00:15:00",
    "2010-05-02T00:15:01Z",
    "2010-05-02T00:15:00.000",
    "2010-05-02 00:15:00Z",
    "2010-02-30T00:00:00",
    "2010-5-1T0:15:00",
    "2010-05-01T00:15:00\n",
]
INGESTION_TIMESTAMPS = [
    epoch_ms(parse_timestamp(day)) for day in ("2010-04-01", "2010-05-02", "2010-06-01")
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "[]",
    "7",
    "null",
    "<html>",
    '{"results":[{"date":',
    "{} {}",
]
EMPTY_BODIES = [
    "{}",
    '{"results":null}',
    '{"results":{}}',
    '{"metadata":3,"results":[]}',
]
MISTYPED_VALUES = [
    1.5,
    "7",
    " +7 ",
    "-3",
    "trace",
    "",
    True,
    99999999999,
    [1],
    {"a": 1},
]
COMPLETE_REQUEST_IDS = range(20, 26)
FINDINGS = [None, "sound", "spike", "drift"]
TABLES = ["good", "Good", "bad", "job_state"]


def write_datasets(
    data_dir: Path, tables: dict[str, list[tuple]], files: int = 1
) -> str:
    """Write each dataset as ``files`` Parquet files. Datasets missing from ``tables`` are empty."""
    for name, schema in DATASETS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        dataset_dir = data_dir / f"{name}.parquet"
        dataset_dir.mkdir()
        for part in range(files):
            table = pa.Table.from_pylist(rows[part::files], to_arrow_schema(schema))
            pq.write_table(table, dataset_dir / f"{part}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every dataset. Low-cardinality values make ties and duplicates common."""
    rng = random.Random(seed)
    choice = rng.choice
    return {
        "raw_observations": [
            (choice([1, 2, 3, 4, 9]), *_random_observation(rng)) for _ in range(900)
        ],
        "ingest_runs": [
            make_run(3, INGESTION_TIMESTAMPS[1]),
            make_run(1, INGESTION_TIMESTAMPS[2] + 1, last=2),
            make_run(2, INGESTION_TIMESTAMPS[2] + 1, first=2, last=2),
            make_run(4, INGESTION_TIMESTAMPS[2] + 2, first=10, last=11),
            make_run(5, INGESTION_TIMESTAMPS[2] + 3),
        ],
        "page_requests": [
            *(request(request_id) for request_id in range(1, 12)),
            *(
                (n, n % 2, may_date(1), may_date(n - 19), _random_timestamp(rng))
                for n in COMPLETE_REQUEST_IDS
            ),
        ],
        "landed_pages": [
            *(_random_response(rng, page_id) for page_id in range(70)),
            *(
                make_response(
                    80 + n, make_page_body(*(_random_record(rng) for _ in range(40))), n
                )
                for n in COMPLETE_REQUEST_IDS
            ),
        ],
        "station_areas": [
            ("GAUGE:00000007", 1),
            ("GAUGE:00000001", 0),
            ("", 0),
            (" ", None),
        ],
        "field_readings": [
            (*row[:3], row[4]) for row in (_random_stored_row(rng) for _ in range(300))
        ],
        "gauge_inspections": [
            (
                n,
                choice(STATIONS),
                "RAIN",
                parse_timestamp(choice(DAYS)),
                parse_timestamp(choice(DAYS)),
                choice(FINDINGS),
            )
            for n in range(12)
        ],
        "source_day_counts": [
            (
                choice([1, 2]),
                may_date(choice([1, 2, 3, 26])),
                choice([None, 0, 40, 90]),
                _random_timestamp(rng),
            )
            for _ in range(25)
        ],
        "lake_good": [_random_stored_row(rng) for _ in range(700)],
        "lake_bad": [
            (
                *_random_observation(rng, broken=0.7),
                choice(["value < 0", "other", ""]),
                choice(INGESTION_TIMESTAMPS),
            )
            for _ in range(100)
        ]
        * 2,
        "lake_metrics": [
            ("GAUGE:00000007", 10, 1, 10.0, 1),
            ("GAUGE:00000001", 10, 1, 0.1, 1),
            ("", 3, 4, 0.0, 1),
            ("retired", 0, 0, 0.0, 1),
        ],
        "lake_state": [
            ("station_missing", INGESTION_TIMESTAMPS[1], 1),
            ("Station_Missing", 0, 1),
            ("level", INGESTION_TIMESTAMPS[2], 1),
            ("ahead", INGESTION_TIMESTAMPS[2] + 1, 1),
        ],
        "table_snapshots": [
            (n, choice(TABLES[:3]), _random_timestamp(rng), "append") for n in range(16)
        ],
        "table_files": [
            _random_data_file(rng, file_index) for file_index in range(400)
        ],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2010, 6, 1, rng.randrange(4))


def _random_observation(rng: random.Random, broken: float = 0.1) -> tuple:
    def choice_or_null(choices: list) -> object:
        return None if rng.random() < 0.05 else rng.choice(choices)

    timestamp = f"{rng.choice(DAYS)}T{rng.choice(TIMES_OF_DAY)}"
    if rng.random() < broken:
        timestamp = rng.choice(MALFORMED_DATES)
    return (
        timestamp,
        choice_or_null(DATATYPES),
        choice_or_null(STATIONS),
        rng.choice(ATTRIBUTES),
        choice_or_null(VALUES),
    )


def _random_stored_row(rng: random.Random) -> tuple:
    choice = rng.choice
    timestamp = parse_timestamp(f"{choice(DAYS)}T{choice(TIMES_OF_DAY)}") + timedelta(
        microseconds=choice([0, 0, 0, 1500])
    )
    attributes = choice(ATTRIBUTES)
    flags = None if attributes is None else attributes.split(",")
    epoch = epoch_ms(timestamp) // choice([1] * 30 + [1000])
    return (
        timestamp,
        choice(DATATYPES),
        choice(STATIONS),
        flags,
        choice(VALUES),
        epoch,
        choice([0, *INGESTION_TIMESTAMPS]),
    )


def _random_record(rng: random.Random) -> object:
    if rng.random() < 0.02:
        return rng.choice([None, 7, "text", []])
    keys = ["date", "datatype", "station", "attributes", "value"]
    fields = dict(zip(keys, _random_observation(rng), strict=True))
    if rng.random() < 0.2:
        fields["value"] = rng.choice(MISTYPED_VALUES)
    fields |= rng.choice([{}, {"sensor": "s1"}, {"sensor": None}, {"Value": 5}])
    fields.pop(rng.choice([*keys, *[None] * 30]), None)
    return dict(rng.sample(list(fields.items()), len(fields)))


def _random_response(rng: random.Random, page_id: int) -> tuple:
    choice = rng.choice
    duplicate_record = _random_record(random.Random(choice([1, 2])))
    records = [
        duplicate_record,
        *[_random_record(rng) for _ in range(rng.randrange(30))],
        duplicate_record,
    ]
    valid_body = make_page_body(
        *records, count=choice([0, 5, 1000, 1001, 3500, "9", 2.5])
    )
    bodies = [valid_body] * 4 + [json.dumps(json.loads(valid_body), indent=1)]
    return make_response(
        page_id,
        choice([*bodies, choice(MALFORMED_BODIES), choice(EMPTY_BODIES)]),
        request=rng.randrange(10),
        offset=choice([1, 1, 1001, 2001]),
        status=choice([200] * 6 + [None, 399, 400, 429, 503]),
        minute=rng.randrange(3),
    )


def _random_data_file(rng: random.Random, file_index: int) -> tuple:
    choice = rng.choice
    day = choice([None, may_date(1), date(1970, 1, 1)])
    size_bytes = choice(
        [0, 1, 10**6, TARGET_FILE_BYTES - 1, TARGET_FILE_BYTES, 3 * 2**30]
    )
    added_snapshot = choice([None, *range(18)])
    removed_snapshot = choice([None] * 9 + [*range(18)])
    return (
        f"file-{file_index}",
        choice(TABLES),
        day,
        size_bytes,
        _random_timestamp(rng),
        added_snapshot,
        removed_snapshot,
    )
