"""Batch runs against stored tables: deliveries, replays, quality gate failures and crash recovery."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from rosterline.batch import (
    load_layers,
    recover,
    reload_corrections,
    run_batch,
    take_snapshot,
)
from rosterline.batch.run import LAYERS
from rosterline.functions import timestamp
from rosterline.plans import inputs
from rosterline.plans.history import history_backfill
from rosterline.reports.history import (
    resolve_lookups,
    attribute_changes,
    build_version_finder,
)
from rosterline.reports.lineage import record_lineage
from rosterline.reports.stored import REPORTS, report
from rosterline.reports.violations import history_faults
from rosterline.sources.declaration import FeedError
from rosterline.sources.store import Store, Table
from rosterline.statements import load_statement
from tests.awkward import BATCH_TIMES
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.samples import day, make_df, record, values, write_folder

ILSE = "4455667788"
CLINIC = "5000000001"
NEWCOMER = "6000000002"
CLINIC_FIELDS = {
    "npi": CLINIC,
    "provider_type": "organization",
    "organization_name": "QUAY CARE LLC",
}
LATER_BATCH_FIELDS = {
    "source_file_name": "third.csv",
    "ingested_at": day(20, 5),
    "batch_at": day(20),
}

FIRST_DELIVERY = [
    record(1),
    record(2, **CLINIC_FIELDS),
    record(3, npi=None),
    record(4, npi="7000000003", tin="90XX70605", email="no at sign"),
    record(1, provider_id="B22", source_file_name="second.csv", ingested_at=day(1, 6)),
]
SECOND_DELIVERY = [
    record(1, address_line_1="80 HILL ST", **LATER_BATCH_FIELDS),
    record(2, network_status="terminated", **CLINIC_FIELDS, **LATER_BATCH_FIELDS),
    record(3, npi=NEWCOMER, **LATER_BATCH_FIELDS),
    record(4, npi="8000000004", tin="XYZ070605", **LATER_BATCH_FIELDS),
]
LOAD_TIME_COLUMNS = (
    "loaded_at silver_loaded_at max_silver_loaded_at gold_loaded_at rejected_at".split()
)


class SimulatedCrash(Exception):
    pass


def crash_after(table_name):
    def on_loaded(name):
        if name == table_name:
            raise SimulatedCrash(name)

    return on_loaded


def run(store, rows, day_number, **options):
    feed_df = make_df(store.spark, rows)
    return run_batch(
        feed_df, store.location, f"run {day_number}", day(day_number), **options
    )


def sizes(store, table_names=LAYERS):
    return [store[name].read().count() for name in table_names]


def assert_same_layers(store, expected_store):
    for name in LAYERS:
        assert_same_rows(
            *(
                s[name].read().drop(*LOAD_TIME_COLUMNS).collect()
                for s in (store, expected_store)
            )
        )


def copy_of(store, target_dir):
    return Store(
        store.spark, str(shutil.copytree(store.location, target_dir / "store"))
    )


@pytest.fixture(scope="module")
def after_first(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("first")))
    assert run(store, FIRST_DELIVERY, 1).passed
    return store


@pytest.fixture(scope="module")
def after_second(after_first, tmp_path_factory):
    store = copy_of(after_first, tmp_path_factory.mktemp("second"))
    result = run(store, SECOND_DELIVERY, 20)
    assert result.passed and not result.failed_audit_checks
    return store


@pytest.fixture
def store(after_first, tmp_path):
    return copy_of(after_first, tmp_path)


def test_row_counts_after_two_deliveries(after_first, after_second):
    assert sizes(after_first) == [5, 5, 2, 2, 2, 2]
    assert sizes(after_second) == [9, 9, 3, 3, 3, 3]


def test_history_after_two_deliveries(after_second):
    columns = [
        "npi",
        "valid_from",
        "valid_to",
        "provider_id",
        "address_line_1",
        "network_status",
    ]
    assert values(after_second["history"].read(), *columns) == [
        (ILSE, day(1), day(20), "B22", "4 Quay Rd", "ACTIVE"),
        (ILSE, day(20), None, "A17", "80 Hill St", "ACTIVE"),
        (CLINIC, day(1), day(20), "A17", "4 Quay Rd", "ACTIVE"),
        (CLINIC, day(20), None, "A17", "4 Quay Rd", "TERMINATED"),
        (NEWCOMER, day(20), None, "A17", "4 Quay Rd", "ACTIVE"),
    ]


def test_quality_and_audits_after_two_deliveries(after_second):
    reject_rates = values(
        after_second["file_quality"].read(), "source_file_name", "reject_rate"
    )
    assert reject_rates == [
        ("first.csv", 0.5),
        ("second.csv", 0.0),
        ("third.csv", 0.25),
    ]
    audit_df = after_second["row_count_audit"].read()
    assert audit_df.count() == 10
    bronze_audit_df = audit_df.filter("model_name = 'bronze'")
    assert values(bronze_audit_df, "invocation_id", "row_count") == [
        ("run 1", 5),
        ("run 20", 9),
    ]
    summary_df = after_second["reject_summary"].read()
    assert values(
        summary_df, "reject_reason_text", "rejected_record_count", "audited_at"
    ) == [
        ("NPI_NULL", 1, day(20)),
        ("TIN_NOT_9_DIGITS", 1, day(20)),
        ("TIN_NOT_9_DIGITS|INVALID_EMAIL", 1, day(20)),
    ]


def test_reports_read_stored_tables(after_second):
    history_df = after_second["history"].read()
    assert history_faults(history_df).isEmpty()
    assert values(attribute_changes(history_df), "npi", "attribute", "new_value") == [
        (ILSE, "address_line_1", "80 Hill St"),
        (CLINIC, "network_status", "TERMINATED"),
    ]
    lineage_df = record_lineage(after_second["validated"].read())
    assert values(lineage_df, "npi", "superseded_records") == [
        (ILSE, 2),
        (CLINIC, 1),
        (NEWCOMER, 0),
    ]


def test_replay_changes_only_audit_tables(store, after_first):
    corrected_rows = [row | {"city": "ELSEWHERE"} for row in FIRST_DELIVERY]
    assert run(store, corrected_rows, 2).passed
    for name in (*LAYERS, "history"):
        assert_same_rows(
            store[name].read().collect(), after_first[name].read().collect()
        )
        assert store[name].parts() == after_first[name].parts()
    assert sizes(store, ["row_count_audit", "reject_summary"]) == [10, 2]


def test_rerun_with_same_id_replaces_audit_rows(store):
    run(store, FIRST_DELIVERY, 1)
    assert sizes(store, ["row_count_audit"]) == [5]


def test_late_invalid_and_untracked_changes_create_no_history_version(store):
    late = record(7, city="OLD TOWN", ingested_at=day(1, 0))
    invalid = record(8, city="NEW TOWN", ingested_at=day(2), state="nowhere")
    untracked = record(9, address_line_2="SUITE 9", ingested_at=day(2), **CLINIC_FIELDS)
    assert run(store, [late, invalid, untracked], 2).passed
    assert values(
        store["dimension"].read(), "npi", "city", "address_line_2", "gold_loaded_at"
    ) == [
        (ILSE, "Tarnby", None, day(1)),
        (CLINIC, "Tarnby", "Suite 9", day(2)),
    ]
    assert (
        values(store["history"].read(), "address_line_2", "valid_to")
        == [(None, None)] * 2
    )
    assert values(store["file_quality"].read(), "total_records") == [1, 7]


def test_failed_quality_gate_skips_only_history_and_audits(store):
    missing_name_record = record(9, npi=NEWCOMER, provider_type=None)
    assert run(store, [missing_name_record], 2).failed_checks == [
        "dimension.provider_display_name.not_blank",
        "dimension.provider_display_name.not_null",
    ]
    assert sizes(store, ["dimension", "history", "row_count_audit"]) == [3, 2, 5]
    assert run(store, [record(10, npi=NEWCOMER)], 3).passed
    assert sizes(store, ["dimension", "history", "row_count_audit"]) == [3, 3, 10]


@pytest.mark.parametrize("table", ["bronze", "validated", "clean"])
def test_later_run_completes_crashed_run(store, after_second, table):
    with pytest.raises(SimulatedCrash):
        run(store, SECOND_DELIVERY, 20, on_loaded=crash_after(table))
    assert sizes(store, ["dimension", "history"]) == [2, 2]
    load_layers(make_df(store.spark, []), store, day(21))
    assert_same_layers(store, after_second)


def test_incremental_load_is_independent_of_batch_grouping(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    landed_df = inputs.landed(spark, awkward_dir)
    for day_number, batch_times in enumerate(
        [BATCH_TIMES[:1], BATCH_TIMES[:6], BATCH_TIMES[4:]], start=1
    ):
        feed_df = landed_df.filter(col("batch_at").isin(*map(timestamp, batch_times)))
        load_layers(feed_df, store, day(day_number))
    for table, statement_name in [
        ("clean", "incremental_survivors"),
        ("dimension", "incremental_dimension"),
        ("file_quality", "incremental_file_quality"),
    ]:
        stored_df = store[table].read().drop(*LOAD_TIME_COLUMNS)
        expected_sql = f"SELECT {', '.join(stored_df.columns)} FROM ({load_statement(statement_name)})"
        assert_matches_sql(stored_df, expected_sql, awkward_dir)


def test_full_refresh_overwrites_only_layer_tables(store):
    assert run(store, SECOND_DELIVERY[2:], 2, full_refresh=True).passed
    assert sizes(store) == [2, 2, 1, 1, 1, 1]
    assert sizes(store, ["history", "row_count_audit", "reject_summary"]) == [2, 5, 2]


def test_incremental_run_completes_crashed_full_refresh(store):
    with pytest.raises(SimulatedCrash):
        run(
            store,
            SECOND_DELIVERY[2:],
            2,
            full_refresh=True,
            on_loaded=crash_after("bronze"),
        )
    load_layers(make_df(store.spark, SECOND_DELIVERY[2:]), store, day(3))
    assert sizes(store) == [2, 2, 1, 1, 1, 1]


def test_new_records_require_later_run_time(store):
    with pytest.raises(Exception, match="use a later run time"):
        run(store, SECOND_DELIVERY, 1)
    assert sizes(store, ["bronze"]) == [5]


def test_invalid_feed_is_rejected_before_any_write(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FeedError):
        run_batch(
            make_df(spark, FIRST_DELIVERY).drop("npi"), store.location, "run", day(1)
        )
    with pytest.raises(FeedError):
        run(store, [record("x")], 1, strict=True)
    assert not store["bronze"].exists()


def test_outdated_table_schemas_are_migrated(store, after_first):
    old_dimension_df = (
        store["dimension"].read().drop("email").withColumn("fax", lit("1"))
    )
    store["dimension"].replace(old_dimension_df)
    store["file_quality"].replace(
        store["file_quality"].read().drop("max_silver_loaded_at")
    )
    load_layers(make_df(store.spark, []), store, day(2))
    assert store["dimension"].read().columns == after_first["dimension"].read().columns
    assert values(store["dimension"].read(), "email") == [None, None]
    load_times = values(
        store["file_quality"].read(), "max_silver_loaded_at", "gold_loaded_at"
    )
    assert load_times == [(day(1), day(2))] * 2


def test_run_extends_backfilled_history(spark, tmp_path, after_second):
    store = Store(spark, str(tmp_path / "store"))
    data_dir = write_folder(tmp_path / "data", raw_provider=FIRST_DELIVERY)
    history_backfill(spark, data_dir, store.location)
    run(store, FIRST_DELIVERY + SECOND_DELIVERY, 20)
    assert_same_rows(
        store["history"].read().collect(), after_second["history"].read().collect()
    )


def test_backdated_snapshot_is_rejected(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    data_dir = write_folder(tmp_path / "data", raw_provider=[record(batch_at=day(9))])
    history_backfill(spark, data_dir, store.location)
    with pytest.raises(Exception, match="use a later run time"):
        run(store, [record(city="ELSEWHERE")], 3)
    assert values(store["history"].read(), "valid_from", "valid_to") == [(day(9), None)]


def test_snapshot_does_not_rewrite_closed_versions(after_second, tmp_path):
    store = copy_of(after_second, tmp_path)
    store["dimension"].replace(
        store["dimension"].read().replace("80 Hill St", "1 New St")
    )
    existing_parts = set(store["history"].parts())
    take_snapshot(store, day(21))
    new_part_dfs = [
        store["history"].read(part)
        for part in set(store["history"].parts()) - existing_parts
    ]
    valid_to_by_part = sorted(
        (values(part_df, "valid_to") for part_df in new_part_dfs), key=len
    )
    assert valid_to_by_part == [[day(21)], [None] * 3]
    assert (
        sizes(store, ["history"]) == [6]
        and history_faults(store["history"].read()).isEmpty()
    )


def test_bronze_without_file_hashes_still_ignores_replays(store):
    store["bronze"].replace(store["bronze"].read().drop("file_hash"))
    for day_number in (20, 21):
        load_layers(
            make_df(store.spark, FIRST_DELIVERY + SECOND_DELIVERY),
            store,
            day(day_number),
        )
    assert sizes(store, ["bronze"]) == [9]


@pytest.mark.parametrize("is_dropped", [True, False])
def test_file_counts_are_recomputed_when_missing_or_null(spark, is_dropped):
    store = Store(spark)
    load_layers(
        make_df(spark, [record(1, npi=None), record(2, npi=None)]), store, day(1)
    )
    null_counts_df = store["file_quality"].read().replace(2, None, "rejected_records")
    store["file_quality"].replace(
        null_counts_df.drop("rejected_records") if is_dropped else null_counts_df
    )
    load_layers(make_df(spark, [record(3)]), store, day(2))
    columns = ["total_records", "rejected_records", "reject_rate"]
    assert values(store["file_quality"].read(), *columns) == [(3, 2, 0.6667)]


def test_all_reports_run_on_populated_and_empty_stores(spark, after_second, tmp_path):
    def check_report_and_count_rows(name):
        populated_df, empty_df = (
            report(spark, name, path) for path in (after_second.location, str(tmp_path))
        )
        assert empty_df.dtypes == populated_df.dtypes and empty_df.collect() == []
        return populated_df.count()

    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(zip(REPORTS, pool.map(check_report_and_count_rows, REPORTS)))
    expected = {
        "provider_directory": 3,
        "reject_drilldown": 3,
        "file_traceability": 3,
        "record_lineage": 3,
        "provider_history_report": 5,
        "check_history_intervals": 0,
        "audit_report": 10,
        "reject_summary_listing": 3,
        "reject_count_changes": 3,
    }
    assert expected.items() <= row_counts.items()


def test_overview_joins_directory_lineage_rejects_and_history(spark, after_second):
    overview_df = report(spark, "provider_overview", after_second.location)
    columns = [
        "position",
        "npi",
        "source_record_number",
        "version_count",
        "history_status",
    ]
    assert values(overview_df, *columns) == [
        (1, ILSE, 1, 2, "ACTIVE"),
        (2, CLINIC, 2, 2, "TERMINATED"),
        (3, NEWCOMER, 3, 1, "ACTIVE"),
    ]


def test_point_in_time_lookups_read_stored_history(spark, after_second):
    lookups = [{"lookup_id": n, "npi": CLINIC, "as_of": day(n)} for n in (19, 20)]
    finder = build_version_finder(after_second["history"].read())
    versions_df = resolve_lookups(
        make_df(spark, lookups, "history_lookups"), finder
    ).select("version.*")
    assert values(versions_df, "network_status") == ["ACTIVE", "TERMINATED"]
    assert len(set(values(versions_df.dropna(subset="version_id"), "version_id"))) == 2


GATE_FAILING_RECORDS = [
    record(None, npi=NEWCOMER),
    record(1, npi=NEWCOMER, source_system="a-b", source_file_name="c"),
    *[record(n, npi=None, source_system="a", source_file_name="b-c") for n in (2, 3)],
    record(7, npi="7000000003"),
    record(7, npi="7000000003", state=None, ingested_at=day(2)),
    record(8, provider_type=None, ingested_at=day(2)),
    record(9, provider_type=None, ingested_at=day(3)),
    record(10, provider_type=None, ingested_at=day(1, 0)),
]
EXPECTED_QUARANTINE = [
    ("file_key_collision", 1, "ME"),
    ("nameless", 8, "ME"),
    ("nameless", 9, "ME"),
    ("null_lineage", None, "ME"),
    ("repeated_key", 7, None),
]


def read_quarantine(store):
    return values(
        store["quarantine"].read(), "quarantine_reason", "source_record_number", "state"
    )


def test_recovery_quarantines_only_records_failing_quality_gate(store, after_first):
    assert not run(store, GATE_FAILING_RECORDS, 2).passed
    assert recover(store, "recovery", day(3)).passed
    assert read_quarantine(store) == EXPECTED_QUARANTINE
    assert values(store["dimension"].read(), "npi") == [ILSE, CLINIC, "7000000003"]
    assert store["history"].parts() == after_first["history"].parts()

    parts_after_recovery = [store[name].parts() for name in (*LAYERS, "quarantine")]
    assert (
        recover(store, "again", day(4)).passed
        and run(store, GATE_FAILING_RECORDS, 5).passed
    )
    assert [
        store[name].parts() for name in (*LAYERS, "quarantine")
    ] == parts_after_recovery


@pytest.mark.parametrize("last_written", ["quarantine", "bronze"])
def test_interrupted_recovery_completes_on_retry(store, last_written):
    load_layers(make_df(store.spark, GATE_FAILING_RECORDS), store, day(2))
    original_write = Table._write

    def write_then_crash(table, *args):
        original_write(table, *args)
        if table is store[last_written]:
            raise SimulatedCrash(last_written)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_write", write_then_crash)
        recover(store, "stopped", day(3))
    assert recover(store, "finished", day(4)).passed
    assert read_quarantine(store) == EXPECTED_QUARANTINE and sizes(
        store, ["bronze", "validated"]
    ) == [9, 9]


def test_ignored_corrections_are_reloaded_once(store):
    resent_rows = [
        record(1, city="tarnby ", batch_at=day(2)),
        record(2, city="FIRST TRY", batch_at=day(2), **CLINIC_FIELDS),
        record(
            2, city="OLD NEWS", ingested_at=day(1, 0), batch_at=day(3), **CLINIC_FIELDS
        ),
        record(3, npi=NEWCOMER, batch_at=day(2)),
        record(4, npi="7000000003", tin="9", batch_at=day(2)),
    ]
    landed_df = make_df(store.spark, FIRST_DELIVERY + resent_rows)
    columns = ["source_record_number", "was_rejected", "reject_reason_text", "outcome"]
    assert values(reload_corrections(landed_df, store, day(4)), *columns) == [
        ("2", False, None, "superseded"),
        ("3", True, None, "published"),
        ("4", True, "TIN_NOT_9_DIGITS", "rejected"),
    ]
    new_provider_df = store["clean"].read().filter(col("npi") == NEWCOMER)
    assert values(new_provider_df, "source_file_name") == [
        "first.csv.reload_20260102060000"
    ]
    assert (
        values(reload_corrections(landed_df, store, day(5)), "outcome")
        == ["ignored"] * 3
    )
    assert sizes(store) == [8, 8, 3, 3, 3, 4]
