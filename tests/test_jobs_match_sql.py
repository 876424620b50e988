"""Check that each job with a reference SQL statement returns the same rows as that statement."""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from rosterline.catalog import discover_jobs
from rosterline.statements import has_statement, load_statement
from tests.comparison import assert_matches_sql, connect, get_executed_plan

JOBS_WITH_SQL = [name for name in discover_jobs() if has_statement(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    odd_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir, "odd": odd_dir}

    def compare_with_sql(job_name: str, dataset: str) -> None:
        if not os.path.isdir(data_dirs[dataset]) and dataset == "odd":
            pytest.skip("the test data has no folder with nulls and repeated rows")
        df = discover_jobs()[job_name](spark, data_dirs[dataset])
        assert_matches_sql(df, load_statement(job_name), data_dirs[dataset])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(df)
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "sorted_by"),
    [
        ("provider_directory", ["npi"]),
        ("reject_drilldown", ["size_rank"]),
        ("provider_history_report", ["npi", "version_number"]),
        ("file_traceability", ["source_file_name"]),
        ("volume_drift", ["recency", "model_name"]),
        ("audit_report", ["audited_at"]),
        ("reject_summary_listing", ["recency"]),
    ],
)
@pytest.mark.usefixtures("like_a_cluster")
def test_report_sort_order_matches_sql(spark, awkward_dir, name, sorted_by):
    rows = discover_jobs()[name](spark, awkward_dir).collect()
    expected = connect(awkward_dir).sql(
        f"SELECT {', '.join(sorted_by)} FROM ({load_statement(name)})"
    )
    assert [
        tuple(row[column] for column in sorted_by) for row in rows
    ] == expected.fetchall()
