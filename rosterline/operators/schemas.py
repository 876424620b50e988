"""Schema evolution: compare schemas and align existing data with a target schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class SchemaChanges:
    """Column names grouped by type of schema change. Falsy when there are no changes."""

    added: list[str]
    removed: list[str]
    retyped: list[str]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has the named column (case-insensitive)."""
    return name.lower() in _fields_by_name(df.schema)


def compare_schemas(
    existing_schema: StructType, target_schema: StructType
) -> SchemaChanges:
    """Diff the existing and target schemas, ignoring column name case, order and nullability."""
    old_fields = _fields_by_name(existing_schema)
    new_fields = _fields_by_name(target_schema)
    return SchemaChanges(
        added=[
            field.name for name, field in new_fields.items() if name not in old_fields
        ],
        removed=[
            field.name for name, field in old_fields.items() if name not in new_fields
        ],
        retyped=[
            field.name
            for name, field in new_fields.items()
            if name in old_fields
            and old_fields[name].dataType.simpleString()
            != field.dataType.simpleString()
        ],
    )


def sync_columns(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Add new columns as nulls, drop removed ones and cast those whose type changed."""
    changes = compare_schemas(df.schema, target_schema)
    if not changes and df.columns == target_schema.names:
        return df

    def align_column(field: StructField) -> Column:
        value = lit(None) if field.name in changes.added else col(field.name)
        if field.name in changes.added + changes.retyped:
            value = value.cast(field.dataType.simpleString())
        return value.alias(field.name)

    return df.select([align_column(field) for field in target_schema])


def _fields_by_name(schema: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in schema}
