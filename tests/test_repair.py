"""Tests for row-level repairs of readings and rejects, and for stratified reject sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugelake.operators.quarantine import sample_per_reason
from gaugelake.plans import repair
from gaugelake.plans.ingest import GOOD_STORED, REJECTS_STORED
from gaugelake.plans.progress import Stopped, stop_after
from gaugelake.schemas import GOOD, TEXT, columns
from tests.samples import (
    NOON,
    may_timestamp,
    collect_column,
    may_date,
    make_reading,
    readings,
    make_reject,
    make_rejects_df,
    collect_rows,
)


def test_upsert_applies_late_row_and_correction_and_preserves_other_rows(lake):
    morning = may_timestamp(1, "06:00:00")
    evening = may_timestamp(1, "18:00:00")
    lake.good.append(
        readings(
            make_reading(morning, 1),
            make_reading(NOON, 2),
            make_reading(may_timestamp(2), 3),
        )
    )
    unaffected_files = lake.good.read([may_date(2)]).inputFiles()
    repair.upsert_readings(
        lake.good,
        readings(make_reading(NOON, 0, loaded=2000), make_reading(evening, 4)),
    )
    assert collect_column(lake.good.read()) == [0, 1, 3, 4]
    assert lake.good.read([may_date(2)]).inputFiles() == unaffected_files


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0, 1]])
def test_upsert_result_is_independent_of_merge_order(lake, order):
    candidates = [
        make_reading(value=9, loaded=1),
        make_reading(value=99999),
        make_reading(value=3),
    ]
    for index in order:
        repair.upsert_readings(lake.good, readings(candidates[index]))
    assert collect_column(lake.good.read()) == [3]


def test_upsert_preserves_columns_added_by_schema_evolution(lake):
    lake.good.add_columns(columns(sensor=TEXT))
    existing_df = readings(make_reading(value=1), make_reading(station="B"))
    lake.good.append(existing_df.withColumn("sensor", F.lit("old")))
    correction_df = readings(make_reading(NOON, 2, "B", loaded=2000)).withColumn(
        "sensor", F.lit("new")
    )
    repair.upsert_readings(lake.good, correction_df)
    repair.upsert_readings(lake.good, readings(make_reading(value=3, station="C")))
    assert collect_rows(lake.good.read(), "value", "sensor") == [
        (1, "old"),
        (2, "new"),
        (3, None),
    ]


def test_recovering_deduplicated_reject_counts_all_copies(lake):
    lake.bad.append(make_rejects_df(*[make_reject(f"{NOON}Z")] * 3))
    repair.deduplicate_bad_table(lake.bad)
    lake.bad.append(make_rejects_df(make_reject(f"{NOON}.000")))
    assert collect_column(repair.recover_rejects(lake, 2000), "copies") == [4]
    assert (lake.good.read().count(), lake.bad.read().count()) == (1, 0)


def test_rejects_are_recovered_exactly_once_after_interruption_between_writes(lake):
    lake.good.append(readings(make_reading(NOON, 1)))
    new_key_reject = make_reject("2010-05-01 06:00:00", 2)
    existing_key_reject = make_reject(f"{NOON}Z", 3)
    lake.bad.append(
        make_rejects_df(
            new_key_reject, new_key_reject, existing_key_reject, make_reject(value=4)
        )
    )
    with pytest.raises(Stopped):
        repair.recover_rejects(lake, 2000, stop_after(GOOD_STORED))
    lake = lake.reopened()
    repair.recover_rejects(lake, 3000)
    assert collect_rows(lake.good.read(), "value", "ingestion_ts") == [
        (1, 1000),
        (2, 2000),
    ]
    assert collect_column(lake.bad.read()) == [4]
    assert repair.recover_rejects(lake, 4000).isEmpty()


def test_repeated_deduplication_preserves_earlier_counts(lake):
    lake.bad.append(
        make_rejects_df(
            make_reject(None, loaded=1),
            make_reject(None, loaded=1),
            make_reject("", loaded=1),
        )
    )
    repair.deduplicate_bad_table(lake.bad)
    lake.bad.append(make_rejects_df(make_reject(None, loaded=2)))
    repair.deduplicate_bad_table(lake.bad)
    audit_columns = ["copies", "loads", "first_ingestion_ts", "ingestion_ts"]
    assert collect_rows(lake.bad.read(), "date", *audit_columns) == [
        (None, 3, 2, 1, 2),
        ("", 1, 1, 1, 1),
    ]


def test_repair_quarantines_invalid_rows_once_and_corrects_epochs(lake):
    valid_row = make_reading(may_timestamp(1), 1)
    epoch_seconds_row = (*valid_row[:5], valid_row[5] // 1000, valid_row[6])
    lake.good.append(
        readings(
            epoch_seconds_row,
            make_reading(may_timestamp(2), -2),
            make_reading(may_timestamp(3), 3),
        )
    )
    unaffected_files = lake.good.read([may_date(3)]).inputFiles()
    with pytest.raises(Stopped):
        repair.repair_stored_rows(lake, stop_after(REJECTS_STORED))
    lake = lake.reopened()
    assert collect_rows(repair.repair_stored_rows(lake)) == [
        (may_date(1), 0, 1),
        (may_date(2), 1, 0),
    ]
    assert collect_rows(lake.good.read(), *GOOD.names) == collect_rows(
        readings(valid_row, make_reading(may_timestamp(3), 3))
    )
    assert collect_rows(lake.bad.read()) == [
        make_reject(may_timestamp(2), -2, reason="value < 0")
    ]
    assert lake.good.read([may_date(3)]).inputFiles() == unaffected_files


def test_sample_is_deterministic_and_includes_all_rows_of_small_groups():
    small_group_rows = [make_reject(None, reason="few")] * 2 + [
        make_reject("", reason="few")
    ]
    bad_df = make_rejects_df(
        *small_group_rows,
        *[make_reject(value=value, reason="many") for value in range(100)],
    )
    sample_df = sample_per_reason(bad_df)
    assert collect_rows(sample_df, "bad_reason", "sample_no", "reason_rows") == [
        *[("few", sample_no, 3) for sample_no in range(1, 4)],
        *[("many", sample_no, 100) for sample_no in range(1, 21)],
    ]
    assert collect_column(sample_df.where("bad_reason = 'few'"), "date") == [
        None,
        None,
        "",
    ]
    assert len(set(collect_column(sample_df.where("bad_reason = 'many'")))) == 20
    assert collect_rows(sample_per_reason(bad_df.repartition(3))) == collect_rows(
        sample_df
    )


def test_duplicate_rows_are_sampled_in_proportion_to_frequency():
    values = [0] * 30 + list(range(1, 61))
    bad_df = make_rejects_df(
        *[
            make_reject(value=v, reason=str(reason))
            for reason in range(100)
            for v in values
        ]
    )
    sample_counts = Counter(collect_column(sample_per_reason(bad_df)))
    assert sample_counts[0] / sample_counts.total() == pytest.approx(1 / 3, abs=0.04)
    assert set(sample_counts) == set(values)
