"""Tests for table storage and merge strategies."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rosterline.operators import merges
from rosterline.operators.increments import filter_after_watermark, high_water_mark
from rosterline.operators.schemas import compare_schemas, sync_columns
from rosterline.session import create_scratch_folder, get_shared_folder
from rosterline.sources.store import Store
from rosterline.sources.tables import read_repartitioned, read_table
from tests.samples import day, make_df, record, values


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, str(tmp_path))["numbers"]


def test_table_can_be_replaced_with_rows_derived_from_itself(spark, table):
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert values(table.read(), "id") == [0, 10, 11]
    assert values(original_df, "id") == [0, 1]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(spark.range(2))
    failing_df = spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        getattr(table, write)(failing_df)
    assert values(table.read(), "id") == [0, 1]
    table.append(spark.range(2, 3))
    assert values(table.read(), "id") == [0, 1, 2]


def test_reading_missing_table(spark, table):
    assert not table.exists()
    assert table.read_like(spark.range(5)).count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_labelled_write_is_idempotent(spark, table):
    for label in ("increment-11", "increment-1", "increment-1"):
        table.append(spark.range(1), label)
    assert table.read().count() == 2


def test_append_supports_schema_evolution(spark, table, tmp_path):
    table.append(spark.sql("SELECT 1 AS id, 'old' AS fax"))
    table.append(spark.sql("SELECT 2 AS id, 'old' AS fax, 'new' AS email"))
    assert table.superseded_paths() == []
    table.append(spark.sql("SELECT '3' AS id, 'new' AS email"))
    table.append(spark.sql("SELECT '4' AS id, 'new' AS email, 'again' AS fax"))
    reloaded_df = Store(spark, str(tmp_path))["numbers"].read()
    assert values(reloaded_df, "id", "email", "fax") == [
        ("1", None, None),
        ("2", "new", None),
        ("3", "new", None),
        ("4", "new", "again"),
    ]


def test_revise_writes_open_and_closed_rows_atomically(spark, table):
    is_open = col("id") >= 10
    table.revise(spark.range(9, 11), is_open)
    failing_df = spark.range(8, 12).filter("id >= 10 OR raise_error('lost') IS NULL")
    with pytest.raises(Exception, match="lost"):
        table.revise(failing_df, is_open, "retried")
    assert values(table.read(), "id") == [9, 10] and table.superseded_paths() == []
    table.revise(spark.range(2, 13, 10), is_open, "retried")
    assert values(table.read(), "id") == [2, 9, 12]


def test_compaction_preserves_rows_and_superseded_files(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 4))
    table.compact()
    assert values(table.read(), "id") == [0, 1, 2, 3]
    assert [Path(path).exists() for path in table.superseded_paths()] == [True, True]


def test_store_rejects_path_with_glob_characters(spark):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, "/lake/providers [old]")


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = create_scratch_folder(spark)
    second_path = create_scratch_folder(spark)
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))


def test_read_table_accepts_path_or_name(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "three"))
    spark.range(2).createOrReplaceTempView("two")
    assert [read_table(spark, n).count() for n in (str(tmp_path / "three"), "two")] == [
        3,
        2,
    ]


def test_only_tables_with_few_row_groups_are_repartitioned(spark, tmp_path):
    random_table = pa.table({"value": np.random.default_rng(0).random(400_000)})
    repartitioned = []
    for row_groups in (1, 40):
        path = str(tmp_path / f"{row_groups} groups.parquet")
        pq.write_table(
            random_table, path, row_group_size=len(random_table) // row_groups
        )
        df = read_repartitioned(spark, path)
        assert df.count() == len(random_table)
        repartitioned.append(not df.sameSemantics(spark.read.parquet(path)))
    assert repartitioned == [spark.sparkContext.defaultParallelism > 2, False]


def test_schema_sync_is_case_insensitive(spark):
    stored_df = spark.sql("SELECT 704 AS ZIP5, 'x' AS fax")
    target_schema = spark.sql("SELECT '' AS email, '' AS zip5").schema
    changes = compare_schemas(stored_df.schema, target_schema)
    assert (changes.added, changes.removed, changes.retyped) == (
        ["email"],
        ["fax"],
        ["zip5"],
    )
    assert sync_columns(stored_df, target_schema).first().asDict() == {
        "email": None,
        "zip5": "704",
    }


def test_upsert_updates_inserts_and_keeps_rows(spark):
    target = spark.sql(
        "FROM VALUES (1, 10, 'a'), (2, 20, 'b'), (NULL, 0, 'c') AS t(id, zip, fax)"
    )
    source = spark.sql(
        "FROM VALUES (2, NULL, 0), (3, '030', 0), (NULL, '1', 0) AS s(id, zip, x)"
    )
    merged = merges.merge_upsert(target, source, ["id"])
    assert values(merged, *merged.columns) == [
        (None, 0, "c", "kept"),
        (None, 1, None, "inserted"),
        (1, 10, "a", "kept"),
        (2, None, "b", "updated"),
        (3, 30, None, "inserted"),
    ]


def test_upsert_rejects_duplicate_source_keys(spark):
    with pytest.raises(merges.DuplicateKeyError, match="'id': 7"):
        merges.merge_upsert(
            spark.range(1), spark.range(2).selectExpr("7L AS id"), ["id"]
        )


def test_delete_insert_replaces_all_rows_for_matching_non_null_keys(spark):
    target = spark.sql(
        "FROM VALUES (1, 'old'), (1, 'old'), (2, 'old'), (NULL, 'old') AS t(id, v)"
    )
    batch = spark.sql("FROM VALUES (1, 'new'), (NULL, 'new') AS b(id, v)")
    assert values(merges.delete_insert(target, batch, ["id"]), "id", "v") == [
        (None, "new"),
        (None, "old"),
        (1, "new"),
        (2, "old"),
    ]


def test_watermark_filter_keeps_only_strictly_later_rows(spark):
    df = make_df(spark, [record(batch_at=day(1)), record(batch_at=day(2))])
    for stored_rows, expected in (([], [day(1), day(2)]), ([record()], [day(2)])):
        watermark = high_water_mark(make_df(spark, stored_rows), "batch_at")
        assert (
            values(filter_after_watermark(df, "batch_at", watermark), "batch_at")
            == expected
        )
