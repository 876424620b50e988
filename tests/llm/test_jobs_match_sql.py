"""Test that the deduplication jobs return exactly the same rows as their reference SQL."""

import os

import pytest

from rosterline.llm import jobs, statements
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_copies,
        jobs.common_lines,
        jobs.repeated_passages,
        jobs.similar_documents,
    ],
)
def test_job_matches_reference_sql(spark, job, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if folder == "odd" and not os.path.isdir(data_dir):
        pytest.skip("the test data has no folder with nulls and repeated rows")
    assert_matches_sql(
        job(spark, data_dir), getattr(statements, job.__name__.upper()), data_dir
    )
