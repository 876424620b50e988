"""Filter wide Parquet rows with a join or window without shuffling them (late materialization).

The filter is evaluated on only the columns it needs, plus each row's file and row index.
The selected positions are encoded as bitmasks and applied map-side during a second scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rosterline.operators.joins import lookup_join
from rosterline.session import materialize
from rosterline.sources.tables import scanned_bytes

# Below this size, shuffling the whole table is faster than running the extra jobs.
LEAST_SIFTED_BYTES = 4 * 2**20
# This many 64-bit masks cover 128 million rows. Above it, fall back to a shuffle join.
MOST_BROADCAST_ROWS = 2_000_000
# Maximum number of 64-bit words in a group bitmap. Only non-zero words are stored.
BITMAP_WORDS = 2**20


def is_large_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a direct Parquet scan large enough for late materialization."""
    return scanned_bytes(rows) >= LEAST_SIFTED_BYTES


def filter_with_late_materialization(
    rows: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    reused: bool = False,
    among: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Return ``filter_fn(rows)``, where ``filter_fn`` must only remove rows.

    With ``reused``, the filter is evaluated only once, even if the input is not a large scan.
    ``among`` is called only for large scans and returns the groups to restrict the filter to
    (see ``restrict_filter_to_groups``).
    """
    if is_large_scan(rows):
        return _split_by_filter(
            rows, restrict_filter_to_groups(filter_fn, among()) if among else filter_fn
        )[0]
    return materialize(filter_fn(rows)) if reused else filter_fn(rows)


def restrict_filter_to_groups(
    filter_fn: Callable[[DataFrame], DataFrame], groups: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Wrap ``filter_fn`` to apply only to rows that may match ``groups`` on all of its columns.

    Other rows pass through. The groups are broadcast as a bitmap of their hashes. A hash collision
    sends the entire colliding group to ``filter_fn`` too, so false positives cost time but do not
    affect the result.
    """
    group_hash = xxhash64(*groups.columns)
    word_index = pmod(shiftright(group_hash, 6), lit(BITMAP_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), group_hash.bitwiseAND(63).cast("int")
    )
    words = groups.groupBy(word_index.alias("_word")).agg(bit_or(bit).alias("_bits"))
    bitmap = broadcast(materialize(words))
    in_bitmap = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit) != 0)

    def restricted_filter(rows: DataFrame) -> DataFrame:
        candidates, passthrough = (
            rows.join(bitmap, in_bitmap, how) for how in ("left_semi", "left_anti")
        )
        return filter_fn(candidates).unionByName(passthrough)

    return restricted_filter


def split_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by a null-safe key lookup in ``table``.

    ``table`` is expected to have few rows per key.
    """

    def filter_by_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return lookup_join(df, table.select(*keys), keys, how)

    if is_large_scan(rows):
        return _split_by_filter(rows, filter_by_keys)
    return filter_by_keys(rows), filter_by_keys(rows, "left_anti")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the row limit."""
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= MOST_BROADCAST_ROWS else rows


def _split_by_filter(
    rows: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    metadata = rows.metadataColumn("_metadata")
    position_columns = {
        "_file": xxhash64(metadata["file_path"]),
        "_row": metadata["row_index"],
    }
    indexed = rows.withColumns(position_columns)
    file_hash = col("_file")
    word_index = shiftright("_row", 6)
    bit = expr("shiftleft(1L, int(_row % 64))")
    by_word = filter_fn(indexed).groupBy(
        file_hash.alias("_mask_file"), word_index.alias("_mask_stretch")
    )
    masks = broadcast_if_small(by_word.agg(bit_or(bit).alias("_mask")))
    is_selected = (
        (file_hash == col("_mask_file"))
        & (word_index == col("_mask_stretch"))
        & (col("_mask").bitwiseAND(bit) != 0)
    )
    selected, excluded = (
        indexed.join(masks, is_selected, how) for how in ("left_semi", "left_anti")
    )
    return selected.drop(*position_columns), excluded.drop(*position_columns)
