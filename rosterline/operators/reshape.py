"""Helpers for unioning DataFrames and unpivoting columns into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer inlines projected expressions into downstream filters and analyzes their
    subexpressions, which repeats expensive work and slows query planning. Wrapping the expression
    in a generator prevents both.
    """
    return df.select("*", explode(array(value)).alias(output_col))


def explode_findings(
    df: DataFrame,
    passthrough_cols: Sequence[str | Column],
    cases: Sequence[tuple[Column, Mapping[str, Column]]],
) -> DataFrame:
    """Return one row per input row and matching case, using a single scan.

    Each case pairs a condition with the columns that describe the finding. All cases must define
    the same columns, which follow ``passthrough_cols`` in the result.
    """
    finding_structs = [
        when(condition, struct(*[value.alias(name) for name, value in fields.items()]))
        for condition, fields in cases
    ]
    return (
        df.filter(reduce(or_, [condition for condition, _ in cases]))
        .select(*passthrough_cols, explode(array(*finding_structs)).alias("_finding"))
        .filter(isnotnull("_finding"))
        .select("*", "_finding.*")
        .drop("_finding")
    )
