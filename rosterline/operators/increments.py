"""Watermark filtering and cross-batch deduplication for incremental loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, raise_error, when

from rosterline.functions import timestamp
from rosterline.operators.joins import lookup_join
from rosterline.operators.sifting import (
    broadcast_if_small,
    filter_with_late_materialization,
)

# Default watermark for an empty table.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def high_water_mark(existing_df: DataFrame, column: str) -> Column:
    """Return the table's latest load timestamp as a scalar subquery."""
    return existing_df.agg(
        coalesce(F.max(column), timestamp(INITIAL_WATERMARK))
    ).scalar()


def filter_after_watermark(
    rows: DataFrame, column: str, watermark: Column
) -> DataFrame:
    """Return rows loaded strictly after the watermark. Parquet statistics prune older files."""
    return rows.filter(col(column) > watermark)


def fail_on_backdated(
    rows: DataFrame,
    existing_df: DataFrame,
    column: str,
    same_time_is_fine: bool = False,
) -> DataFrame:
    """Add a lazily evaluated assertion that each row was loaded after all of ``existing_df``.

    Downstream tables would never pick up a backdated row because it falls behind their watermarks.
    Set ``same_time_is_fine`` to allow equal load timestamps.
    """
    message = f"new rows must have a later {column} than the stored ones; use a later run time"
    load_ts = col(column)
    watermark = existing_df.agg(F.max(column)).scalar()
    is_backdated = load_ts < watermark if same_time_is_fine else load_ts <= watermark
    return rows.withColumn(
        column, when(is_backdated, raise_error(message)).otherwise(load_ts)
    )


def find_resent_keys(rows: DataFrame, keys: Sequence[str], batch_col: str) -> DataFrame:
    """Return keys found in multiple batches, with their ``first_batch_at`` and ``last_batch_at``.

    Only keys and batch timestamps are shuffled, and the result holds only the few resent keys.
    """
    batch_ranges_df = rows.groupBy(*keys).agg(
        F.min(batch_col).alias("first_batch_at"),
        F.max(batch_col).alias("last_batch_at"),
    )
    return batch_ranges_df.filter("first_batch_at < last_batch_at")


def flag_resends(rows: DataFrame, keys: Sequence[str], batch_col: str) -> DataFrame:
    """Add an ``is_resend`` flag that is true if the row's key appeared in an earlier batch."""
    is_resend = coalesce(col(batch_col) > col("first_batch_at"), lit(False))
    joined_df = lookup_join(rows, find_resent_keys(rows, keys, batch_col), keys)
    return joined_df.withColumn("is_resend", is_resend).drop(
        "first_batch_at", "last_batch_at"
    )


def keep_earliest_batch(
    rows: DataFrame, keys: Sequence[str], batch_col: str, group_col: str | None = None
) -> DataFrame:
    """Return all rows from each key's earliest batch.

    ``group_col`` optionally names a coarser column that is constant within each key. A resend
    always follows its group's first batch, so a large scan shuffles little more than the keys of
    those later rows.
    """

    def drop_resends(df: DataFrame) -> DataFrame:
        return (
            flag_resends(df, keys, batch_col).filter("NOT is_resend").drop("is_resend")
        )

    def find_candidate_keys() -> DataFrame:
        batch_ranges_df = broadcast_if_small(
            find_resent_keys(rows, [group_col], batch_col)
        )
        is_later_batch = col(batch_col) > col("first_batch_at")
        return lookup_join(
            rows, batch_ranges_df, [group_col], "left_semi", is_later_batch
        ).select(*keys)

    return filter_with_late_materialization(
        rows, drop_resends, among=find_candidate_keys if group_col else None
    )


def keep_latest_batch(
    rows: DataFrame, keys: Sequence[str], batch_col: str
) -> DataFrame:
    """Return all rows from each key's latest batch, plus all rows with a null in any key column."""
    resent_keys_df = find_resent_keys(rows.dropna(subset=list(keys)), keys, batch_col)
    is_latest = isnull("last_batch_at") | (col(batch_col) == col("last_batch_at"))
    return (
        lookup_join(rows, resent_keys_df, keys)
        .filter(is_latest)
        .drop("first_batch_at", "last_batch_at")
    )
