"""Data quality checks: return the violations of one check, or count failures for a whole suite."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from rosterline.functions import is_blank, matches_whole
from rosterline.operators.reshape import union_all


class FailureUnit(StrEnum):
    """What a check counts as one failure among the rows it selects."""

    ROWS = "rows"
    VALUES = "values"
    REPEATED_VALUES = "repeated_values"


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check on one or more columns. Create one with the factory functions below."""

    name: str
    columns: tuple[str, ...]
    selects: Column
    counts: FailureUnit = FailureUnit.ROWS

    @property
    def column_name(self) -> str:
        """Comma-separated names of the checked columns."""
        return ",".join(self.columns)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per failure: the failing row, or the failing value with ``n_records``."""
        selected_df = df.filter(self.selects)
        if self.counts is FailureUnit.ROWS:
            return selected_df
        counts_df = selected_df.groupBy(*self.columns).agg(
            count("*").alias("n_records")
        )
        return (
            counts_df
            if self.counts is FailureUnit.VALUES
            else counts_df.filter("n_records > 1")
        )

    @cached_property
    def evidence(self) -> Column:
        """String grouping key used to count failures; null for rows the check does not select."""
        if self.counts is FailureUnit.ROWS:
            return when(self.selects, "")
        if len(self.columns) > 1:
            return when(self.selects, to_json(struct(*self.columns)))
        return when(self.selects, col(self.columns[0]).cast("string"))


def not_null(column: str) -> Check:
    """Check that the column contains no nulls."""
    return Check("not_null", (column,), isnull(column))


def not_blank(column: str) -> Check:
    """Check that no value is null, empty or only spaces."""
    return Check("not_blank", (column,), is_blank(column))


def has_format(column: str, pattern: str, required: bool = False) -> Check:
    """Check that every value fully matches the regex. Nulls pass unless ``required`` is set."""
    is_invalid = coalesce(~matches_whole(column, pattern), lit(required))
    return Check("format", (column,), is_invalid)


def between(column: str, low: float, high: float) -> Check:
    """Check that every value is within the inclusive range. Nulls pass."""
    return Check("between", (column,), ~col(column).between(low, high))


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Check that every value is in ``values``. Nulls pass."""
    return Check(
        "accepted_values", (column,), ~col(column).isin(*values), FailureUnit.VALUES
    )


def unique(column: str) -> Check:
    """Check that the column has no duplicate values. Nulls are ignored."""
    return Check("unique", (column,), isnotnull(column), FailureUnit.REPEATED_VALUES)


def unique_where(name: str, column: str, condition: Column) -> Check:
    """Check that values are unique among rows matching ``condition``. Nulls are ignored."""
    return Check(
        name, (column,), condition & isnotnull(column), FailureUnit.REPEATED_VALUES
    )


def unique_combination(first_col: str, second_col: str, *other_cols: str) -> Check:
    """Check that the columns form a unique composite key. Null counts as a value."""
    return Check(
        "unique",
        (first_col, second_col, *other_cols),
        lit(True),
        FailureUnit.REPEATED_VALUES,
    )


Suite = Mapping[str, Sequence[Check]]


def run_suite(suite: Suite, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every check in ``suite``, a mapping of table names to checks.

    Returns ``table_name``, ``column_name``, ``check_name``, ``failures`` and ``status`` (pass or
    fail). Each table is scanned once for all of its checks, and all tables share one aggregation.
    """
    check_metadata, evidence_dfs = [], []
    for table_name, checks in suite.items():
        exploded_evidence = posexplode(array(*[check.evidence for check in checks]))
        evidence_dfs.append(
            tables[table_name]
            .select(exploded_evidence.alias("offset", "value"))
            .filter("value IS NOT NULL")
            .select(
                (col("offset") + len(check_metadata)).alias("check_id"),
                _pack_as_binary("value"),
            )
        )
        check_metadata += [
            (table_name, check.column_name, check.name, check.counts)
            for check in checks
        ]

    # Add a null-valued row per check so that checks with no failures still appear in the results.
    check_ids_df = (
        evidence_dfs[0]
        .sparkSession.range(len(check_metadata), numPartitions=1)
        .toDF("check_id")
    )
    grouped_values = union_all([check_ids_df, *evidence_dfs]).groupBy(
        "check_id", "value"
    )
    metadata_col = from_json(lit(json.dumps(check_metadata)), "array<array<string>>")[
        col("check_id")
    ]
    table_name, column_name, check_name, failure_unit = (
        metadata_col[index] for index in range(4)
    )
    row_count = col("rows")
    failure_count = (
        when(failure_unit == FailureUnit.ROWS, F.sum(row_count))
        .when(failure_unit == FailureUnit.VALUES, count_if(row_count > 0))
        .otherwise(count_if(row_count > 1))
    )
    return (
        grouped_values.agg(count("value").alias("rows"))
        .groupBy("check_id")
        .agg(failure_count.alias("failures"))
        .select(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            check_name.alias("check_name"),
            "failures",
            when(col("failures") == 0, "pass").otherwise("fail").alias("status"),
        )
    )


def failed_checks(results_df: DataFrame) -> list[str]:
    """Return the sorted ``table.column.check`` names of the checks that failed in ``run_suite``."""
    failed_df = results_df.filter("status <> 'pass'").select(_qualified_check_name())
    return sorted(row[0] for row in failed_df.collect())


def verdict(
    results_df: DataFrame, run_id: Column, topic: str, recipients: Sequence[str]
) -> DataFrame:
    """Summarize ``run_suite`` results in one row with a JSON alert ``payload``. Nothing is sent."""

    def collect_failed(value: Column) -> Column:
        return sort_array(collect_list(when(col("status") != "pass", value)))

    failed_names = collect_failed(_qualified_check_name())
    failure_messages = collect_failed(
        format_string("%s (%s)", _qualified_check_name(), "status")
    )
    summary_df = results_df.agg(
        when(size(failed_names) > 0, "failed").otherwise("succeeded").alias("status"),
        size(failed_names).cast("long").alias("failed_checks"),
        failed_names.alias("failed_names"),
        array_join(failure_messages, ", ").alias("failures"),
    ).select(coalesce(run_id, lit("")).alias("invocation_id"), "*")
    subject = concat(lit(f"{topic} run "), "status")
    outcome = when(col("failed_checks") == 0, subject).otherwise(
        concat(lit(f"{topic} failures: "), "failures")
    )
    body = concat(outcome, lit(". invocation_id="), "invocation_id")
    recipients_col = lit(list(recipients)).cast("array<string>").alias("recipients")
    return summary_df.withColumns({"subject": subject, "body": body}).withColumn(
        "payload", to_json(struct("subject", "body", recipients_col))
    )


def _pack_as_binary(column: str) -> Column:
    """Encode strings losslessly as binary, halving hex hash keys (the bulk of the values)."""
    encoded_hash = concat(lit(b"k"), unhex(column))
    encoded_text = concat(lit(b"t"), col(column).cast("binary"))
    return (
        when(matches_whole(column, "[0-9a-f]{32}"), encoded_hash)
        .otherwise(encoded_text)
        .alias(column)
    )


def _qualified_check_name() -> Column:
    return concat_ws(".", "table_name", "column_name", "check_name")
