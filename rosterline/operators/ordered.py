"""Ordered window functions for skewed keys with too many rows for one task.

A standard window sends all rows of a key to one task. This module range-partitions a large table
into slices by key and sort order. Windows are evaluated within each slice, and a summary with one
row per slice propagates values across slice boundaries. Results are exact for any boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from rosterline.operators.joins import lookup_join
from rosterline.operators.reshape import with_column_evaluated_once

ROWS_PER_SLICE = 200_000
MAX_SLICES = 10_000

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def prepare_ordered_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_slice: int | None = None,
) -> OrderedRows:
    """Prepare ``df`` for windows partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within each key. The input is read more than once, so checkpoint it
    first if it is expensive to compute.
    """
    rows_per_slice = rows_per_slice or ROWS_PER_SLICE
    row_count = df.count()
    if row_count <= rows_per_slice:
        return OrderedRows(df, tuple(keys), tuple(order_by), is_sliced=False)
    sample_fraction = min(1 / rows_per_slice, MAX_SLICES / row_count)
    sliced_df = _with_slices(df, keys, order_by, sample_fraction)
    return OrderedRows(sliced_df, tuple(keys), tuple(order_by), is_sliced=True)


@dataclass(frozen=True)
class OrderedRows:
    """Chainable builder for adding window columns. Call ``result`` to get the DataFrame."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool

    def previous(self, output_col: str, *columns: str) -> OrderedRows:
        """Add a struct of the preceding row's columns (lag); null for each key's first row."""
        value = struct(*columns)
        last_value = max_by(value, struct(*self.order))
        return self._add(
            output_col, value, last_value, lambda v, w: lag(v).over(w), coalesce
        )

    def next(self, output_col: str, *columns: str) -> OrderedRows:
        """Add a struct of the following row's columns (lead); null for each key's last row."""
        value = struct(*columns)
        first_value = min_by(value, struct(*self.order))
        return self._add(
            output_col, value, first_value, lambda v, w: lead(v).over(w), coalesce
        )

    def max_before(self, output_col: str, value: Column) -> OrderedRows:
        """Add the running maximum of ``value``, excluding the current row and ignoring nulls."""
        frame = (Window.unboundedPreceding, -1)
        return self._add(
            output_col,
            value,
            F.max(value),
            _rows_between_aggregate(F.max, *frame),
            greatest,
        )

    def row_number(self, output_col: str) -> OrderedRows:
        """Add a 1-based row number within each key."""
        return self._count(output_col, Window.currentRow)

    def row_count(self, output_col: str) -> OrderedRows:
        """Add the total row count for each key."""
        return self._count(output_col, Window.unboundedFollowing)

    def result(self) -> DataFrame:
        """Return the DataFrame with the added window columns."""
        return self.rows.drop("_slice")

    def _count(self, output_col: str, frame_end: int) -> OrderedRows:
        one = lit(1).cast("long")
        window_sum = _rows_between_aggregate(
            F.sum, Window.unboundedPreceding, frame_end
        )
        return self._add(
            output_col,
            one,
            F.sum(one),
            window_sum,
            lambda local_count, offset: local_count + coalesce(offset, lit(0)),
            across=lambda slice_size, window: window_sum(slice_size, window)
            - slice_size,
        )

    def _add(
        self,
        output_col: str,
        value: Column,
        slice_agg: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
        across: Callable[[Column, WindowSpec], Column] | None = None,
    ) -> OrderedRows:
        """Apply ``window_fn`` to ``value`` within each slice and combine with the cross-slice result.

        The cross-slice result applies ``across`` (default: ``window_fn``) to the per-slice
        aggregate ``slice_agg``.
        """
        partition_cols = [*self.keys, "_slice"] if self.is_sliced else self.keys
        local_value = window_fn(
            value, Window.partitionBy(*partition_cols).orderBy(*self.order)
        )
        df = self.rows.withColumn(output_col, local_value)
        if self.is_sliced:
            cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
            cross_slice_df = (
                self.rows.filter(isnotnull("_slice"))
                .groupBy(*partition_cols)
                .agg(slice_agg.alias("_outside"))
                .withColumn(
                    "_outside",
                    (across or window_fn)(col("_outside"), cross_slice_window),
                )
            )
            # Safe to broadcast: at most two rows per boundary and about MAX_SLICES boundaries at most.
            df = lookup_join(df, broadcast(cross_slice_df), partition_cols)
            df = df.withColumn(
                output_col, combine(col(output_col), col("_outside"))
            ).drop("_outside")
        return replace(self, rows=df)


def _rows_between_aggregate(agg_fn: Callable[[Column], Column], start: int, end: int):
    return lambda value, window: agg_fn(value).over(window.rowsBetween(start, end))


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sample_fraction: float
) -> DataFrame:
    """Add a ``_slice`` ID using randomly sampled boundaries; null for keys with no boundary."""
    sort_key = struct(struct(*keys).alias("key"), struct(*order_by).alias("order"))
    sample_df = df.select(sort_key.alias("cut")).sample(sample_fraction, seed=0)
    # Embed the boundaries in the plan as a literal so that every task and retry sees the same ones.
    json_bounds = [
        row[0]
        for row in sample_df.select(
            to_json("cut", _MICROSECOND_FORMAT_OPTIONS)
        ).collect()
    ]
    sort_key_type = sample_df.schema["cut"].dataType.toNullable()
    bounds = sort_array(
        from_json(
            lit(f"[{','.join(json_bounds)}]"),
            ArrayType(sort_key_type),
            _MICROSECOND_FORMAT_OPTIONS,
        )
    )

    def advance_search(slice_index: Column, step: Column) -> Column:
        can_advance = try_element_at(bounds, slice_index + step) <= col("_position")
        return when(can_advance, slice_index + step).otherwise(slice_index)

    # Binary search for the number of boundaries at or before the row.
    steps = lit([2**power for power in range(len(json_bounds).bit_length(), -1, -1)])
    df = with_column_evaluated_once(df, "_position", sort_key.cast(sort_key_type))
    df = with_column_evaluated_once(
        df, "_passed", aggregate(steps, lit(0), advance_search)
    )
    slice_index = col("_passed")
    key_has_boundary = col("_position.key").isin(
        get(bounds, slice_index - 1)["key"], get(bounds, slice_index)["key"]
    )
    return with_column_evaluated_once(
        df, "_slice", when(key_has_boundary, slice_index)
    ).drop("_position", "_passed")
