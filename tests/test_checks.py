import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from rosterline.operators import checks
from rosterline.providers.suites import audit_checks, promotion_checks
from rosterline.reports.monitoring import FEED_FRESHNESS
from tests.samples import day, make_df, record


@pytest.fixture(scope="module")
def rows(spark):
    return spark.sql("""
        FROM VALUES ('ab', 0.0, true), ('ab', 1.0, false), ('ab', 1.0, true), ('c', 1.5, true),
            ('c', NULL, false), (' ', -0.1, true), (NULL, NULL, true), (NULL, NULL, true)
            AS t(code, rate, is_on)
        """)


def test_violations_match_failure_counts_for_all_check_types(rows):
    cases = [
        (checks.not_null("code"), 2),
        (checks.not_null("is_on"), 0),
        (checks.not_blank("code"), 3),
        (checks.has_format("code", "[a-z]{2}"), 3),
        (checks.has_format("code", "[a-z]{2}", required=True), 5),
        (checks.between("rate", 0, 1), 2),
        (checks.accepted_values("code", ["ab"]), 2),
        (checks.unique("code"), 2),
        (checks.unique_where("unique_on", "code", col("is_on")), 1),
        (checks.unique_combination("code", "rate"), 2),
    ]
    expected_counts = [count for _, count in cases]
    assert [check.violations(rows).count() for check, _ in cases] == expected_counts

    suite = {f"table {index}": [check] for index, (check, _) in enumerate(cases)}
    results = (
        checks.run_suite(suite, dict.fromkeys(suite, rows))
        .orderBy("table_name")
        .collect()
    )
    assert [(row.failures, row.status) for row in results] == [
        (count, "fail" if count else "pass") for count in expected_counts
    ]


def test_suites_have_expected_check_counts(spark):
    assert sum(map(len, promotion_checks().values())) == 36
    assert sum(map(len, audit_checks().values())) == 6


@pytest.mark.parametrize(
    ("columns", "subject", "body"),
    [
        (["is_on"], "Test run succeeded", "Test run succeeded. invocation_id=7"),
        (
            ["rate", "code"],
            "Test run failed",
            "Test failures: t.code.not_null (fail), t.rate.not_null (fail). invocation_id=7",
        ),
    ],
)
def test_verdict_includes_alert_payload(rows, columns, subject, body):
    results_df = checks.run_suite(
        {"t": [checks.not_null(name) for name in columns]}, {"t": rows}
    )
    (verdict,) = checks.verdict(
        results_df, lit("7"), "Test", ["team@alerts.example"]
    ).collect()
    expected_payload = {
        "subject": subject,
        "body": body,
        "recipients": ["team@alerts.example"],
    }
    assert json.loads(verdict.payload) == expected_payload


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (timedelta(hours=-5), "pass"),
        (timedelta(hours=24), "pass"),
        (timedelta(hours=24, microseconds=1), "warn"),
        (timedelta(hours=48), "warn"),
        (timedelta(hours=48, microseconds=1), "error"),
        (None, "error"),
    ],
)
def test_freshness_thresholds_use_exact_age(spark, age, status):
    landed_df = make_df(spark, [record(ingested_at=age and day(9) - age)])
    assert (
        FEED_FRESHNESS.of_table(landed_df, "ingested_at", day(9)).first().status
        == status
    )
