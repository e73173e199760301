"""Helpers for comparing a Spark result with the equivalent DuckDB query."""

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugelake.sources.datasets import DATASETS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB, with each dataset in ``data_dir`` as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, order and types match, as do the rows, including duplicates."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert _normalised_types(actual) == _normalised_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalised_types(table: pa.Table) -> dict[str, str]:
    """Return column types without engine-specific time zones, nested field names or nullability."""
    ignored_pattern = re.compile(r", tz=[^\]]*|\w+: | not null")
    return {
        column.name: ignored_pattern.sub("", str(column.type))
        for column in table.schema
    }


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
