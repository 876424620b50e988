"""Check that jobs prune scans, push down filters and avoid recomputation."""

import re

import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from rosterline.batch import steps
from rosterline.batch.record_log import RecordLog
from rosterline.catalog import discover_jobs
from rosterline.functions import timestamp
from rosterline.operators.increments import filter_after_watermark
from rosterline.plans import history, inputs
from rosterline.providers import layers, records
from rosterline.sources.store import Store
from tests.comparison import get_executed_plan
from tests.samples import day, make_df, record


@pytest.fixture(autouse=True)
def whole_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


def pushed_filters(df) -> str:
    return " ".join(
        re.findall(r"PushedFilters: (.*?), ReadSchema", get_executed_plan(df))
    )


def count_scanned_rows(df, column: str) -> int:
    """Execute the query and return the total output rows of all scans that read `column`."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif (
            node.nodeName().startswith("Scan") and column in node.schema().fieldNames()
        ):
            total += node.metrics().apply("numOutputRows").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def test_validation_avoids_shuffle_and_evaluates_each_rule_once(spark, awkward_dir):
    plan = get_executed_plan(layers.rejects(inputs.validated(spark, awkward_dir)))
    assert "Exchange" not in plan
    assert plan.count("INVALID_EMAIL") == 1


def test_file_quality_prunes_address_and_title_case_columns(spark, awkward_dir):
    plan = get_executed_plan(layers.file_quality(inputs.validated(spark, awkward_dir)))
    assert "address_line_1" not in plan
    assert "initcap" not in plan


def test_as_of_filter_is_pushed_down(spark, awkward_dir):
    assert "LessThanOrEqual(valid_from" in pushed_filters(
        history.history_as_of(spark, awkward_dir)
    )


def test_watermark_filter_is_pushed_down(spark):
    bronze_df = Store(spark).publish(
        "bronze", records.to_bronze(make_df(spark, [record(1)]))
    )
    pending_df = filter_after_watermark(bronze_df, "batch_at", timestamp(day(9)))
    assert "GreaterThan(batch_at" in pushed_filters(pending_df)


def test_incremental_lookup_scans_only_matching_source_files(spark):
    def make_feed(prefix, num_files, records_per_file):
        numbers = explode(sequence(lit(1), lit(num_files * records_per_file)))
        numbered_df = make_df(spark, [record()]).withColumn("number", numbers)
        lineage = {
            "source_file_name": expr(
                f"concat('{prefix}', number % {num_files}, '.csv')"
            ),
            "source_record_number": col("number").cast("string"),
        }
        return numbered_df.withColumns(lineage)

    store = Store(spark)
    steps.load_bronze(store, make_feed("large", 10, 500), timestamp(day(1)))
    steps.load_bronze(store, make_feed("small", 1, 7), timestamp(day(2)))
    log = RecordLog(store, "bronze")
    new_files_df = make_feed("new", 25_000, 1)
    assert log.known_records(records.to_bronze(new_files_df)) is None
    known_df = log.known_records(
        records.to_bronze(new_files_df.union(make_feed("small", 1, 1)))
    )
    assert count_scanned_rows(known_df, "bronze_record_key") == 7


@pytest.mark.parametrize(
    "name",
    [
        "quality_gate",
        "gate_verdict",
        "record_lineage",
        "layer_reconciliation",
        "merge_activity",
        "blocked_updates",
        "reject_npi_suggestions",
        "file_quality_degradation",
    ],
)
def test_jobs_that_reuse_a_layer_do_not_recompute_validation(spark, awkward_dir, name):
    assert "INVALID_EMAIL" not in get_executed_plan(
        discover_jobs()[name](spark, awkward_dir)
    )
