"""Tests for filtering large stored tables without shuffling them, forced on synthetic records."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import asc, col, desc, expr

from rosterline.batch import steps
from rosterline.catalog import discover_jobs
from rosterline.operators import sifting
from rosterline.operators.increments import keep_earliest_batch
from rosterline.operators.ranking import first_per_key
from rosterline.providers.columns import RECORD_KEY
from rosterline.session import materialize
from rosterline.sources.store import Store
from tests.comparison import assert_same_rows
from tests.samples import csv_text, day, make_df, record, values, write_folder

RECORD_COUNT = 600
WIDE_COLUMNS = {"address_line_1", "cells"}
KEY_COLUMNS = {RECORD_KEY, "_packed_key"}
JOBS_WITH_SQL = [
    "daily_batch",
    "gate_recovery",
    "store_reports",
    "runbook_commands",
    "stream_provider_history",
    "daily_batch_restart",
    "impacted_providers",
    "corrections_reload",
    "stream_bronze_ingest",
    "incremental_append",
]


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch, configure):
    monkeypatch.setattr(sifting, "LEAST_SIFTED_BYTES", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    months = [day(5).replace(year=2026, month=month) for month in (1, 2, 3)]
    feed = [
        record(
            number,
            npi=f"445566778{number % 7}",
            batch_at=months[3 * number // RECORD_COUNT],
        )
        for number in range(RECORD_COUNT)
    ]
    duplicate = feed[0]
    corrected = feed[1] | {"city": "Quayside"}
    tied = feed[-1] | {"source_system": "mirror"}
    null_type = record(900, provider_type=None)
    edge_cases = [duplicate, corrected, tied, null_type, feed[-2], record(None)]
    upload = csv_text(row | {"source_file_name": "second.csv"} for row in feed)
    return write_folder(
        tmp_path_factory.mktemp("feed"),
        raw_provider=feed + [row | {"batch_at": months[-1]} for row in edge_cases],
        feed_files=[{"delivery_id": 1, "file_name": "second.csv", "csv_text": upload}],
    )


@pytest.fixture
def moved(spark, monkeypatch):
    """Track the number of full-width rows shuffled by each write and checkpoint."""
    return track_shuffles(spark, monkeypatch, WIDE_COLUMNS)


def track_shuffles(spark, monkeypatch, columns) -> list[int]:
    counts = []

    def instrument(cls, method_name, get_df):
        def wrapper(self, *args, **kwargs):
            counts.append(count_shuffled_rows(get_df(self), columns))
            return original_method(self, *args, **kwargs)

        original_method = getattr(cls, method_name)
        monkeypatch.setattr(cls, method_name, wrapper)

    instrument(DataFrameWriter, "parquet", lambda writer: writer._df)
    instrument(type(spark.range(0)), "checkpoint", lambda df: df)
    return counts


def count_shuffled_wide_rows(df) -> int:
    return count_shuffled_rows(df, WIDE_COLUMNS)


def count_shuffled_rows(df, columns) -> int:
    def find_shuffles(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from find_shuffles(
                node.plan() if "Stage" in name else node.executedPlan()
            )
        elif name == "Exchange" and columns & set(node.schema().fieldNames()):
            yield node
        children = node.children()
        for index in range(children.size()):
            yield from find_shuffles(children.apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    if not list(find_shuffles(plan)):
        return 0
    df.collect()
    return sum(
        s.metrics().apply("shuffleRecordsWritten").value() for s in find_shuffles(plan)
    )


@pytest.mark.parametrize("most_broadcast", [0, 1000])
@pytest.mark.parametrize("copies", ["0", "explode(array(0, 1))"])
def test_split_by_keys_is_exact_even_when_rows_share_a_source_position(
    spark, monkeypatch, copies, most_broadcast
):
    monkeypatch.setattr(sifting, "MOST_BROADCAST_ROWS", most_broadcast)
    df = (
        materialize(spark.range(0, 600, 1, 3))
        .filter("id > 9")
        .withColumn("copy", expr(copies))
    )
    df = df.withColumn("key", expr("nullif((id + copy) % 7, 0)"))
    keys_df = spark.createDataFrame([(None,), (3,), (3,)], "key long")
    matched_df, unmatched_df = sifting.split_by_keys(df, keys_df, ["key"])
    assert_same_rows(
        matched_df.collect(), [row for row in df.collect() if row.key in (None, 3)]
    )
    assert_same_rows(matched_df.collect() + unmatched_df.collect(), df.collect())


def test_first_per_key_breaks_ties_on_remaining_sort_columns(spark):
    df = spark.range(0, 300, 1, 3).selectExpr(
        "nullif(id % 40, 0) key", "id % 6 lead", "id"
    )
    df = materialize(df.union(df.filter("id < 9")))
    order_by = [desc("lead"), asc("id")]
    expected = first_per_key(df, ["key"], order_by).collect()
    assert_same_rows(
        first_per_key(df, ["key"], order_by, leading=1).collect(), expected
    )


def test_files_to_dimension_avoids_full_shuffle(spark, feed_dir, moved):
    action_counts = (
        discover_jobs()["files_to_dimension"](spark, feed_dir).groupBy("action").count()
    )
    assert dict(action_counts.collect()) == {"updated": 7, "kept": 1}
    assert sum(moved) < RECORD_COUNT / 2


def test_csv_load_does_not_shuffle_accepted_records(spark, feed_dir, moved):
    assert discover_jobs()["feed_csv_load"](spark, feed_dir).count() == RECORD_COUNT
    assert sum(moved) == 0


def two_batches(spark):
    """Build two batches, each with a large new file. A small file spans both, repeating row 2."""
    large_file_rows = [
        record(number, source_file_name=f"{batch}.csv", batch_at=day(batch))
        for batch in (1, 2)
        for number in range(RECORD_COUNT)
    ]
    small_file_rows = [
        record(number, source_file_name="small.csv", batch_at=day(batch))
        for number, batch in [(1, 1), (2, 1), (2, 2), (3, 2)]
    ]
    return materialize(make_df(spark, large_file_rows + small_file_rows))


def assert_both_batches_logged(store):
    df = store["bronze"].read()
    actual = values(
        df.filter("source_file_name = 'small.csv'"), "source_record_number", "batch_at"
    )
    assert sorted(actual) == [(1, day(1)), (2, day(1)), (3, day(2))]
    assert df.count() == 2 * RECORD_COUNT + 3


@pytest.mark.parametrize("words", [1, 2**20])
def test_keep_earliest_batch_is_exact_despite_bitmap_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sifting, "BITMAP_WORDS", words)
    df = spark.range(0, 330, 1, 3).selectExpr(
        "nullif(id % 300, 0) key", "nullif(id % 7, 3) at"
    )
    df = materialize(df.withColumn("part", expr("key div 2")))
    expected = keep_earliest_batch(df, ["key"], "at").collect()
    assert len(expected) < 330
    assert_same_rows(keep_earliest_batch(df, ["key"], "at", "part").collect(), expected)


def test_initial_load_shuffles_only_late_arriving_keys(spark, monkeypatch):
    feed_df, store = two_batches(spark), Store(spark)
    shuffled_row_counts = track_shuffles(spark, monkeypatch, KEY_COLUMNS)
    steps.load_bronze(store, feed_df, col("batch_at"))
    assert_both_batches_logged(store)
    assert 0 < sum(shuffled_row_counts) < 20


def build_first_batch_store(feed_df, has_hashes):
    store = Store(feed_df.sparkSession)
    steps.load_bronze(store, feed_df.filter("day(batch_at) = 1"), col("batch_at"))
    if not has_hashes:
        store["bronze"].replace(store["bronze"].read().drop("file_hash"))
    return store


@pytest.mark.parametrize("has_hashes", [True, False])
def test_incremental_load_shuffles_only_potential_duplicate_keys(
    spark, monkeypatch, has_hashes
):
    feed_df = two_batches(spark)
    store = build_first_batch_store(feed_df, has_hashes)
    shuffled_row_counts = track_shuffles(spark, monkeypatch, KEY_COLUMNS)
    steps.load_bronze_increment(store, feed_df.filter("day(batch_at) = 2"), "second")
    assert_both_batches_logged(store)
    assert (sum(shuffled_row_counts) < 20) == has_hashes


@pytest.mark.parametrize("has_hashes", [True, False])
def test_append_shuffles_only_potential_duplicate_keys(spark, monkeypatch, has_hashes):
    feed_df = two_batches(spark)
    store = build_first_batch_store(feed_df, has_hashes)
    shuffled_row_counts = track_shuffles(spark, monkeypatch, KEY_COLUMNS)
    steps.load_bronze(store, feed_df.filter("day(batch_at) = 2"), col("batch_at"))
    assert_both_batches_logged(store)
    assert (sum(shuffled_row_counts) < 20) == has_hashes
