"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import equal_null


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join possibly skewed data to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle, and a table that was just grouped by the join keys would skip its shuffle. Null-safe
    equality hashes differently from grouping, so both sides are shuffled and a hot key's rows
    are spread over many tasks. Spark still broadcasts a table that is small enough.

    To prevent null keys from matching, filter them out of ``lookup_df``.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [equal_null(key, alias) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), reduce(and_, predicates), how
    )
    return joined_df.drop(*aliases.values())


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, excluding those with a null in any key column."""
    return df.select(*keys).dropna().distinct()


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a matching key in ``other_df``. Keys containing a null never match."""
    return lookup_join(df, distinct_keys(other_df, keys), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with no matching key in ``other_df``. Keys containing a null never match."""
    return lookup_join(df, distinct_keys(other_df, keys), keys, "left_anti")
