"""Boundary condition tests for reports, with hand-written expected rows."""

from datetime import date, datetime, timedelta

import pytest

from rosterline.plans import audits, checks, history, operations, stewardship
from rosterline.providers.columns import TRACKED_COLUMNS
from rosterline.reports.history import (
    resolve_lookups,
    repair_history,
    build_version_finder,
)
from rosterline.reports.violations import history_faults
from rosterline.session import checkpoint
from tests.comparison import assert_same_rows
from tests.samples import day, make_df, record, values, write_folder

TICK = timedelta(microseconds=1)


def make_delivery(
    file_name, record_count, reject_count, batch_at=day(1), source_system="registry"
):
    lineage = {
        "source_system": source_system,
        "source_file_name": file_name,
        "batch_at": batch_at,
    }
    return [
        record(n, state=None if n < reject_count else "me", **lineage)
        for n in range(record_count)
    ]


def versions(*rows):
    """Build history rows from (npi, valid_from, valid_to, overrides), with version IDs from 1."""
    columns = ("version_id", "npi", "valid_from", "valid_to")
    defaults = {"network_status": "ACTIVE", "state": "ME"}
    return [
        dict(zip(columns, (n, *row[:3]))) | defaults | row[3]
        for n, row in enumerate(rows, 1)
    ]


def test_reject_rate_of_exactly_25_percent_is_allowed(spark, tmp_path):
    rows = make_delivery("at the limit", 100, 25) + make_delivery("above it", 99, 25)
    result_df = checks.check_reject_rate_range(
        spark, write_folder(tmp_path, raw_provider=rows)
    )
    assert values(result_df, "source_file_name", "reject_rate") == [
        ("above it", 0.2525)
    ]


def test_baseline_lookback_is_exactly_14_days(spark, tmp_path):
    rows = make_delivery("too old", 1, 0, day(1) - TICK) + make_delivery(
        "just in", 2, 0, day(1)
    )
    rows += make_delivery("same batch", 4, 0, day(15)) + make_delivery(
        "judged", 8, 0, day(15)
    )
    result_df = audits.file_quality_degradation(
        spark, write_folder(tmp_path, raw_provider=rows)
    )
    assert values(
        result_df.filter("source_file_name = 'judged'"), "baseline_records"
    ) == [2]


def test_degradation_requires_over_10_point_increase_and_at_least_20_records(
    spark, tmp_path
):
    rows = make_delivery("baseline", 10, 7) + make_delivery(
        "at the margin", 20, 16, day(2)
    )
    rows += make_delivery("beyond it", 20, 17, day(2)) + make_delivery(
        "too small", 19, 19, day(2)
    )
    result_df = audits.file_quality_degradation(
        spark, write_folder(tmp_path, raw_provider=rows)
    )
    assert values(result_df.filter("is_degraded"), "source_file_name") == ["beyond it"]


def test_spans_merge_when_contiguous_but_not_across_microsecond_gap(spark, tmp_path):
    rows = versions(
        ("1", day(1), day(2), {}),
        ("1", day(2), day(3), {}),
        ("1", day(3) + TICK, None, {}),
    )
    result_df = history.network_status_spans(
        spark, write_folder(tmp_path, stored_history=rows)
    )
    assert values(result_df, "span_from", "span_to", "versions") == [
        (day(1), day(3), 2),
        (day(3) + TICK, None, 1),
    ]


def test_interstate_move_counts_as_departure_and_addition(spark, tmp_path):
    moved_at = datetime(2026, 2, 10)
    rows = versions(("1", day(5), moved_at, {}), ("1", moved_at, None, {"state": "VT"}))
    result_df = history.monthly_network_movement(
        spark, write_folder(tmp_path, stored_history=rows)
    )
    assert values(result_df, *result_df.columns) == [
        (date(2026, 1, 1), "ME", 0, 1, 0, 1),
        (date(2026, 2, 1), "ME", 1, 0, 1, 0),
        (date(2026, 2, 1), "VT", 0, 1, 0, 1),
    ]


def test_new_rejects_are_attributed_to_first_run_at_or_after_batch(spark, tmp_path):
    rows = make_delivery("a", 2, 2, day(1)) + make_delivery("a", 5, 5, day(2) + TICK)
    rows += make_delivery("never seen", 1, 1, day(9))
    run_times = {
        "setup": day(1, 0),
        "b": day(1),
        "a": day(1),
        "quiet": day(2),
        "last": day(3),
    }
    runs = [
        {"invocation_id": run_id, "run_at": run_at}
        for run_id, run_at in run_times.items()
    ]
    data_dir = write_folder(tmp_path, raw_provider=rows, load_runs=runs)
    result_df = stewardship.reject_count_changes(spark, data_dir)
    columns = [
        "invocation_id",
        "previous_invocation_id",
        "previous_count",
        "rejected_record_count",
    ]
    assert values(result_df, *columns) == [
        ("a", "setup", 0, 2),
        ("last", "quiet", 2, 5),
    ]


def test_reject_summary_lists_current_groups_before_stale_groups(spark, tmp_path):
    march = datetime(2026, 3, 1)
    rows = (
        make_delivery("gone", 2, 2)
        + make_delivery("both", 3, 3)
        + make_delivery("both", 1, 1, march)
    )
    result_df = operations.reject_summary_listing(
        spark, write_folder(tmp_path, raw_provider=rows)
    )
    actual = result_df.select(
        "source_file_name", "rejected_record_count", "recency"
    ).collect()
    assert actual == [("both", 1, 1), ("gone", 2, 2)]


def test_repair_resumes_interrupted_version_and_retains_all_providers(spark):
    rows = versions(
        ("1", day(1), None, {"gender": "F"}),
        ("1", day(3), day(4), {"state": "VT"}),
        ("1", day(6), day(7), {}),
        ("2", day(5), day(2), {}),
    )
    columns = ["version_id", "npi", "valid_from", "valid_to", "state", "gender"]
    assert values(repair_history(make_df(spark, rows, "stored_history")), *columns) == [
        (1, "1", day(1), day(3), "ME", "F"),
        (2, "1", day(3), day(4), "VT", None),
        (4, "2", day(5), day(5), "ME", None),
        (5, "1", day(4), None, "ME", "F"),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_repair_preserves_schema_and_lookup_results(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    corrupt_df = spark.read.parquet(f"{data_dir}/stored_history.parquet")
    repaired_df = checkpoint(repair_history(corrupt_df))
    assert repaired_df.dtypes == corrupt_df.dtypes
    assert repaired_df.select("version_id").distinct().count() == repaired_df.count()
    assert not {"overlap", "open_not_last"} & set(
        values(history_faults(repaired_df), "problem")
    )

    lookups_df = spark.read.parquet(f"{data_dir}/history_lookups.parquet")
    columns = ["lookup_id", "outcome", *(f"version.{name}" for name in TRACKED_COLUMNS)]
    result_dfs = [
        resolve_lookups(lookups_df, build_version_finder(df))
        for df in (corrupt_df, repaired_df)
    ]
    assert_same_rows(*(df.select(columns).collect() for df in result_dfs))
