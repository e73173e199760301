"""Tests for daily overwrite precedence, run count reconciliation and overwrite previews."""

from gaugelake.operators.deliveries import (
    get_accepted_rows,
    apply_day_overwrites,
    preview_overwrite,
    reconcile_run_counts,
)
from tests.samples import (
    may_timestamp,
    collect_column,
    delivered,
    make_deliveries_df,
    may_date,
    make_reading,
    readings,
    collect_rows,
    make_run,
    make_runs_df,
)


def test_overwrite_keeps_latest_run_with_accepted_rows_and_breaks_ties_by_id():
    runs_df = make_runs_df(
        make_run(9, loaded=1),
        make_run(1, loaded=2),
        make_run(2, loaded=2),
        make_run(3, loaded=3, first=2),
    )
    raw_df = make_deliveries_df(*[delivered(value=n, run=n) for n in (9, 1, 2, 3, 77)])
    assert collect_column(apply_day_overwrites(get_accepted_rows(raw_df, runs_df))) == [
        2
    ]


def test_reconciles_row_counts_for_each_listed_run():
    raw_df = make_deliveries_df(
        delivered(),
        delivered(),
        delivered(may_timestamp(9)),
        delivered(None),
        delivered(run=7),
    )
    counts_df = reconcile_run_counts(
        raw_df, make_runs_df(make_run(1, loaded=1, last=2), make_run(2, loaded=2))
    )
    assert collect_rows(counts_df) == [(1, 4, 1, 2, 1, 1), (2, 0, 0, 0, 0, 0)]


def test_overwrite_preview_compares_distinct_values_per_reading():
    existing = {"same": [1, 2, 2], "changed": [1, 2], "lost": [1]}
    incoming = {"same": [2, 1], "changed": [1], "added": [1], "added too": [1]}
    good_df = readings(
        *[
            make_reading(value=v, station=name)
            for name in existing
            for v in existing[name]
        ]
    )
    raw_df = make_deliveries_df(
        *[delivered(value=v, station=name) for name in incoming for v in incoming[name]]
    )
    (diff,) = preview_overwrite(
        get_accepted_rows(raw_df, make_runs_df(make_run(1, loaded=1))), good_df
    ).collect()
    assert (diff.event_day, diff.added, diff.lost, diff.changed, diff.unchanged) == (
        may_date(1),
        2,
        1,
        1,
        1,
    )
