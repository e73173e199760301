"""End-to-end tests for typical CLI workflows."""

import json
import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

from gaugelake import Lake, cli
from gaugelake.queries import catalog
from gaugelake.sources.landing import land_responses
from gaugelake.sources.service import Reply, Service
from tests.samples import (
    may_timestamp,
    collect_column,
    collect_counts,
    make_page_body,
    make_record,
    make_response,
    make_responses_df,
    collect_rows,
)

TWO_DAY_ARGS = ["--start", "2010-05-01", "--end", "2010-05-02"]
BODY = make_page_body(
    make_record(may_timestamp(1), 5), make_record(may_timestamp(2), 99999)
)

# The URL and token are dummy test values.
SOURCE_ARGS = [
    "--url",
    "https://gauges.example/data",
    "--dataset",
    "RAIN",
    "--connections",
    "1",
]
TOKEN = "made-up-token"


@pytest.fixture
def gaugelake(spark):
    """Provide a callable that runs a command in the test SparkSession and returns its exit code."""
    parser = cli.build_parser()
    return lambda *args: cli.execute(spark, parser.parse_args(list(map(str, args))))


@pytest.fixture
def lake(spark, tmp_path):
    """Return an uninitialized lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def into_lake(lake):
    return ["--lake", lake.location.path]


def prepare_landing_args(landing_dir: Path, body: str) -> list[str]:
    land_responses(make_responses_df(make_response(1, body)), str(landing_dir))
    return ["--landing", str(landing_dir)]


def stub_service_reply(monkeypatch, reply: Reply) -> None:
    monkeypatch.setenv(cli.TOKEN_VARIABLE, TOKEN)
    monkeypatch.setattr(cli, "Service", partial(Service, get=lambda *_: reply))


def test_run_fetches_data_and_produces_valid_metrics(
    gaugelake, lake, into_lake, tmp_path, monkeypatch
):
    stub_service_reply(monkeypatch, Reply(200, BODY))
    assert (
        gaugelake(
            "run",
            *into_lake,
            "--landing",
            tmp_path / "pages",
            *TWO_DAY_ARGS,
            *SOURCE_ARGS,
        )
        == 0
    )
    assert collect_counts(lake.metrics.read()) == [("A", 2, 1)]
    assert gaugelake("check", *into_lake, *TWO_DAY_ARGS) == 0


def test_incomplete_download_is_not_loaded(
    gaugelake, lake, into_lake, tmp_path, monkeypatch
):
    stub_service_reply(monkeypatch, Reply(400, "refused"))
    assert (
        gaugelake(
            "run",
            *into_lake,
            "--landing",
            tmp_path / "pages",
            *TWO_DAY_ARGS,
            *SOURCE_ARGS,
        )
        == 1
    )
    assert lake.stored_tables() == {}


@pytest.mark.parametrize("command", ["run", "ingest"])
def test_partial_download_overwrites_rows_only_with_accept_incomplete(
    gaugelake, lake, into_lake, tmp_path, command
):
    gaugelake(
        "run",
        *into_lake,
        *prepare_landing_args(
            tmp_path / "whole", make_page_body(*[make_record()] * 1500)
        ),
    )
    partial_landing_args = prepare_landing_args(
        tmp_path / "partial", make_page_body(*[make_record()] * 1000, count=1500)
    )
    land_responses(
        make_responses_df(make_response(2, "", offset=1001, status=503)),
        partial_landing_args[1],
    )
    assert gaugelake(command, *into_lake, *partial_landing_args) == 1
    assert lake.good.read().count() == 1500
    assert (
        gaugelake(command, *into_lake, *partial_landing_args, "--accept-incomplete")
        == 0
    )
    assert lake.reopened().good.read().count() == 1000


def test_run_forwards_options_to_each_stage(
    gaugelake, lake, into_lake, tmp_path, monkeypatch
):
    malformed_record = make_record(station="A")

    def fake_get(url, _, timeout_s):
        request_summary = f"{url.rpartition('&')[2]} within {timeout_s}"
        valid_record = {
            **malformed_record,
            "station": "GAUGE:00000001",
            "sensor": request_summary,
        }
        return Reply(200, json.dumps({"results": [valid_record, malformed_record]}))

    monkeypatch.setenv(cli.TOKEN_VARIABLE, TOKEN)
    monkeypatch.setattr(cli, "Service", partial(Service, get=fake_get))
    options = ["--strict", "--extra-key", "sensor", "--page-size", 50, "--timeout", 5]
    options += [
        "--good-table",
        "kept",
        "--bad-table",
        "refused",
        "--landing",
        tmp_path / "pages",
    ]
    assert gaugelake("run", *into_lake, *TWO_DAY_ARGS, *SOURCE_ARGS, *options) == 0
    assert collect_column(lake.table("kept").read(), "sensor") == [
        "limit=50 within 5.0"
    ]
    assert collect_column(lake.table("refused").read(), "bad_reason") == [
        "malformed station"
    ]


def test_fetch_requires_token(gaugelake, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(cli.TOKEN_VARIABLE, raising=False)
    assert gaugelake("fetch", "--landing", tmp_path, *SOURCE_ARGS) == 1
    assert cli.TOKEN_VARIABLE in capsys.readouterr().err


def test_repeated_ingest_does_not_duplicate_rejects(
    gaugelake, lake, into_lake, tmp_path
):
    gaugelake("init", *into_lake)
    landing_args = prepare_landing_args(
        tmp_path / "pages", make_page_body(make_record(value=-1))
    )
    for _ in range(2):
        gaugelake("ingest", *into_lake, *landing_args)
    land_responses(
        make_responses_df(
            make_response(2, make_page_body(make_record(value=-2)), request=2)
        ),
        landing_args[1],
    )
    gaugelake("ingest", *into_lake, *landing_args)
    assert collect_column(lake.bad.read()) == [-2, -1]


def test_load_that_fails_checks_can_be_rolled_back(
    gaugelake, lake, into_lake, tmp_path, capsys
):
    gaugelake("init", *into_lake)
    for name, body in {
        "sound": BODY,
        "spiking": make_page_body(make_record(may_timestamp(1), 5000)),
    }.items():
        gaugelake("ingest", *into_lake, *prepare_landing_args(tmp_path / name, body))
    gaugelake("transform", *into_lake, "--accumulate")
    assert gaugelake("check", *into_lake, *TWO_DAY_ARGS) == 1
    assert "checks failed: value_range\n" in capsys.readouterr().err

    gaugelake("rollback", *into_lake, "good", 1)
    gaugelake("transform", *into_lake)
    gaugelake("maintain", *into_lake, "--keep", 2)
    assert gaugelake("check", *into_lake, *TWO_DAY_ARGS) == 0
    capsys.readouterr()
    gaugelake("history", *into_lake, "good")
    assert capsys.readouterr().out == "3: restore, 2 folders\n4: compact, 2 folders\n"


def test_streamed_and_repaired_rows_can_be_read_with_sql(
    spark, gaugelake, into_lake, tmp_path
):
    body = make_page_body(make_record(value=1), make_record("2010-05-02 12:00:00", 2))
    gaugelake("init", *into_lake)
    gaugelake("stream", *into_lake, *prepare_landing_args(tmp_path / "pages", body))
    gaugelake("repair", *into_lake)
    gaugelake(
        "sql", *into_lake, "SELECT value FROM good", "--output", tmp_path / "result"
    )
    assert collect_column(spark.read.parquet(str(tmp_path / "result"))) == [1, 2]


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_package_runs_from_command_line(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    command = [sys.executable, "-m", "gaugelake", "--local-cores", "2"]
    args = ["query", "missing_pct", "--data", data_dir, "--output", output_dir]
    subprocess.run(
        [*command, *args], cwd=Path(cli.__file__).parents[1], check=True, timeout=300
    )
    expected_df = catalog.QUERIES["missing_pct"](spark, data_dir)
    assert collect_rows(spark.read.parquet(output_dir)) == collect_rows(expected_df)
