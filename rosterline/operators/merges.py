"""Merge strategies for applying a batch to a keyed table. Each returns the full updated table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, struct, when
from pyspark.sql.types import StructField

from rosterline.operators.joins import anti_join
from rosterline.operators.schemas import has_column
from rosterline.operators.sifting import (
    is_large_scan,
    filter_with_late_materialization,
    split_by_keys,
)
from rosterline.session import checkpoint, materialize


class DuplicateKeyError(ValueError):
    """Raised when duplicate keys in a merge source would make the result nondeterministic."""


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``. Both must have one complete row per key."""
    unmatched_df = filter_with_late_materialization(
        target, lambda df: df.join(batch.select(*keys), list(keys), "left_anti")
    )
    return batch.unionByName(unmatched_df)


def combine_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``batch``, using ``combine`` to reduce each key's existing and new rows to one.

    Unmatched target rows are left unchanged.
    """
    batch = materialize(batch)
    matched_df, unmatched_df = split_by_keys(target, batch, keys)
    candidates_df = matched_df.unionByName(batch)
    # For large batches, Parquet is far more compact than a shuffle and allows late materialization.
    return unmatched_df.unionByName(
        combine(materialize(candidates_df) if is_large_scan(batch) else candidates_df)
    )


def delete_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete all target rows whose key appears in ``batch``, then insert all batch rows.

    A key may have multiple rows. Rows with a null in any key column replace nothing and are never
    replaced.
    """
    return anti_join(target, batch, keys).unionByName(batch)


def merge_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matched rows and insert unmatched ones, like a SQL ``MERGE`` without deletes.

    The result has the target's schema, followed by ``action``: updated, inserted or kept. In
    matched rows, every column present in the source is overwritten, even with null, and the rest
    are preserved. Raises ``DuplicateKeyError`` if the source has duplicate keys.
    """
    shared_fields = [field for field in target.schema if has_column(source, field.name)]
    source = checkpoint(
        source.select([col(f.name).cast(f.dataType) for f in shared_fields])
    )
    _require_unique(source, keys)

    old_df = target.select(*keys, struct("*").alias("_old"))
    new_df = source.select(*keys, struct("*").alias("_new"))

    def merge_column(field: StructField) -> Column:
        value = col("_old")[field.name]
        if field in shared_fields:
            value = when(isnull("_new"), value).otherwise(col("_new")[field.name])
        return value.alias(field.name)

    action = (
        when(isnull("_new"), "kept")
        .when(isnull("_old"), "inserted")
        .otherwise("updated")
    )
    return old_df.join(new_df, list(keys), "full").select(
        *[merge_column(field) for field in target.schema], action.alias("action")
    )


def _require_unique(source: DataFrame, keys: Sequence[str]) -> None:
    counts_df = (
        source.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("_rows"))
    )
    duplicate_key = counts_df.filter("_rows > 1").drop("_rows").first()
    if duplicate_key:
        raise DuplicateKeyError(f"the source repeats the key {duplicate_key.asDict()}")
