"""Feed schema declarations and validation of delivered data against them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit
from pyspark.sql.types import DataType, StringType, StructField, StructType

from rosterline.functions import parse_int
from rosterline.operators.reshape import explode_findings
from rosterline.operators.schemas import compare_schemas


class FeedError(ValueError):
    """Raised when delivered data does not conform to the feed declaration."""


@dataclass(frozen=True)
class FeedColumn:
    """A declared column. ``holds_integer`` marks strings that must parse as 32-bit integers."""

    name: str
    max_length: int | None = None
    data_type: DataType = StringType()
    holds_integer: bool = False

    def is_too_long(self, value: Column) -> Column:
        """Check whether a value exceeds ``max_length`` code points."""
        return length(value) > self.max_length

    def is_not_integer(self, value: Column) -> Column:
        """Check whether a value is non-null and cannot be parsed as an integer."""
        return value.isNotNull() & parse_int(value).isNull()


@dataclass(frozen=True)
class FeedDeclaration:
    """The columns of a feed, in the order they appear in delivered files."""

    columns: tuple[FeedColumn, ...]

    @property
    def names(self) -> list[str]:
        """The declared column names."""
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        """The declared Spark schema."""
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    def require_columns(self, df: DataFrame) -> None:
        """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
        schema_diff = compare_schemas(df.schema, self.schema)
        errors = [f"{name} is missing" for name in schema_diff.added] + [
            f"{name} is not {self.schema[name].dataType.simpleString()}"
            for name in schema_diff.retyped
        ]
        if errors:
            raise FeedError(
                "the input does not fit the declared feed: " + "; ".join(errors)
            )

    def violations(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Return one row per ``TOO_LONG`` or ``NOT_INTEGER`` violation, with ``keep`` columns."""
        self.require_columns(df)
        checks = [(c, "TOO_LONG", c.is_too_long) for c in self.columns if c.max_length]
        checks += [
            (c, "NOT_INTEGER", c.is_not_integer)
            for c in self.columns
            if c.holds_integer
        ]
        cases = [
            (
                predicate(col(column.name)),
                {
                    "column_name": lit(column.name),
                    "violation": lit(violation),
                    "value_length": length(column.name),
                },
            )
            for column, violation, predicate in checks
        ]
        return explode_findings(df, keep, cases)

    def enforce(self, df: DataFrame) -> None:
        """Validate in strict mode: raise on any violation and report one example."""
        example = self.violations(df, keep=[]).first()
        if example:
            raise FeedError(f"a value of {example.column_name} is {example.violation}")
