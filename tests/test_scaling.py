"""Query plan properties that are not visible in small results but matter at scale."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from gaugelake.plans.compaction import MAX_SMALL_WRITES
from gaugelake.plans.runs import ingest_runs
from gaugelake.plans.transform import update_metrics_incrementally
from gaugelake.queries import catalog
from gaugelake.session import default_settings
from gaugelake.storage.table import Table
from gaugelake.streaming import monitors, observations, sink
from tests.samples import (
    may_timestamp,
    delivered,
    make_deliveries_df,
    may_date,
    make_page_body,
    make_reading,
    readings,
    make_reject,
    make_rejects_df,
    collect_rows,
    make_run,
    make_runs_df,
)


@pytest.fixture
def plan_of(spark, data_root):
    def explain_query(name: str) -> str:
        with redirect_stdout(StringIO()) as plan:
            catalog.QUERIES[name](spark, str(data_root / "sf0.001")).explain(
                "formatted"
            )
        return plan.getvalue()

    return explain_query


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("station_missing_batch", "GreaterThan(ingestion_ts,"),
        ("ingest_window", "GreaterThanOrEqual(date,2010-05-01"),
        ("rain_events", "EqualTo(datatype,RAIN)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in line for line in re.findall("PushedFilters: .*", plan_of(name))
    )


def test_metrics_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<station:string,value:int>" in plan_of("missing_pct")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("normalize_good", 0), ("missing_pct", 1), ("check_ingest", 1)],
)
def test_core_operators_minimise_shuffles_and_run_in_jvm(plan_of, name, shuffles):
    plan = plan_of(name)
    page_key_pattern = r"(request_id|page_offset|count|_groupingexpression|bit_or)#\w+"
    page_exchange_pattern = rf"Exchange\nInput \[\d\]: \[({page_key_pattern}(, )?)+\]"
    assert (
        steps(plan, "Exchange") - len(re.findall(page_exchange_pattern, plan))
        == shuffles
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.fixture
def counted(spark):
    """Provide a function that returns an instrumented DataFrame and an accumulator of rows read."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return lambda df: (df.mapInArrow(count_rows, df.schema), rows_read)


def test_ingest_runs_reads_input_once_for_both_tables(lake, counted):
    raw_df, rows_read = counted(
        make_deliveries_df(delivered(value=1), delivered(value=-1))
    )
    ingest_runs(lake, raw_df, make_runs_df(make_run(1, loaded=10)))
    assert (lake.good.read().count(), lake.bad.read().count(), rows_read.value) == (
        1,
        1,
        2,
    )


def test_route_reads_micro_batch_once_for_both_tables(spark, lake, counted, tmp_path):
    df = make_deliveries_df(delivered(value=1), delivered(value=-1))
    source_dir = str(tmp_path / "raw")
    df.write.parquet(source_dir)
    raw_df, rows_read = counted(spark.readStream.schema(df.schema).parquet(source_dir))
    sink.run_available_now(observations.route(raw_df, lake))
    assert (lake.good.read().count(), lake.bad.read().count(), rows_read.value) == (
        1,
        1,
        2,
    )


def test_new_rows_are_read_once_for_metrics_and_watermark(lake, counted):
    good_df, rows_read = counted(readings(make_reading(), make_reading(loaded=2000)))
    assert (
        update_metrics_incrementally(lake, good_df, now_ms=3000),
        rows_read.value,
    ) == (2000, 2)


def test_append_to_unpartitioned_table_writes_one_file_per_input_partition(lake):
    lake.bad.append(make_rejects_df(*[make_reject()] * 8).coalesce(4))
    assert lake.bad.files().count() == 4


@pytest.mark.parametrize(
    ("job", "table_of"),
    [
        (observations.pass_on_once, observations.distinct_table),
        (monitors.track_hours, monitors.hourly_table),
    ],
)
def test_long_running_stream_bounds_rows_scanned_and_folder_count(
    spark, lake, tmp_path, monkeypatch, job, table_of
):
    hours = [
        may_timestamp(day, f"{hour:02}:00:00") for day in (1, 2) for hour in range(20)
    ]
    rows = [delivered(hour, datatype=str(i)) for hour in hours for i in range(10)]
    random.Random(0).shuffle(rows)
    make_deliveries_df(*rows).repartition(20).write.parquet(str(tmp_path / "raw"))
    reader = spark.readStream.schema(make_deliveries_df().schema).option(
        "maxFilesPerTrigger", 1
    )
    table = table_of(lake)
    original_rows_in = Table._rows_in
    read_counts = []
    folder_counts = []

    def spy_rows_in(*args):
        df = original_rows_in(*args)
        read_counts.append(df.count())
        return df

    def record_folder_count(*_):
        folder_counts.append(max(map(len, table.head.folders.values())))

    monkeypatch.setattr(Table, "_rows_in", spy_rows_in)
    monkeypatch.setattr(sink, "STREAM_VERSIONS_KEPT", 3)
    sink.run_available_now(
        job(reader.parquet(str(tmp_path / "raw")), lake, record_folder_count)
    )
    assert len(folder_counts) == 20 and max(folder_counts) <= MAX_SMALL_WRITES
    assert sum(read_counts) < 2 * len(rows) and len(table.retained()) <= 6
    assert table.read().count() == len(rows)


def test_validation_parses_each_date_once(plan_of):
    assert plan_of("normalize_good").count("try_cast(date") == 1


def test_freshness_check_scans_good_table_once_for_all_jobs(plan_of):
    assert plan_of("check_state_fresh").count("lake_good.parquet") == 1


@pytest.mark.parametrize("name", ["worst_stations", "reject_review_sample"])
def test_window_group_limit_is_applied_before_and_after_shuffle(plan_of, name):
    assert steps(plan_of(name), "WindowGroupLimit") == 2


def test_output_file_count_scales_with_partition_size(spark, lake):
    template_row = readings(make_reading(may_timestamp(1))).first().asDict()
    large_df = spark.range(200_000, numPartitions=8).select(
        *[
            F.lit(value).alias(name)
            for name, value in template_row.items()
            if name != "value"
        ],
        F.abs(F.hash("id") % 99999).alias("value"),
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        lake.good.append(
            large_df.unionByName(readings(*[make_reading(may_timestamp(2))] * 50))
        )
    file_counts = dict(collect_rows(lake.good.files().groupBy("event_day").count()))
    assert file_counts[may_date(1)] >= 4 and file_counts[may_date(2)] == 1
    assert lake.good.read().count() == 200_050


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    partitions = spark.conf.get(set_key)
    with default_settings(spark, {set_key: 999, unset_key: 3}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == (partitions, "3")
    assert spark.conf.get(unset_key, None) is None
