"""Point-in-time lookups against SCD Type 2 history.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). If corrupt history
has overlapping versions, the one with the latest ``valid_from`` takes precedence. Ties are resolved
by the highest values in the configured ``tie_break`` columns.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from rosterline.functions import microseconds, timestamp
from rosterline.operators.joins import lookup_join
from rosterline.operators.ordered import prepare_ordered_rows
from rosterline.operators.ranking import first_per_key
from rosterline.operators.reshape import union_all
from rosterline.operators.versions import Scd2Config
from rosterline.session import checkpoint

# Keys with up to this many versions are joined directly to requests.
MAX_DIRECT_JOIN_VERSIONS = 512

_MAX_BROADCAST_KEYS = 1_000_000
# Timestamps map to non-negative positions; open-ended versions end at the maximum position.
_EPOCH_POSITION = 2**61
_MAX_POSITION = 2**62 - 1


def is_valid_at(as_of_ts: Column, valid_from: Column, valid_to: Column) -> Column:
    """Return whether ``as_of_ts`` falls within the validity interval."""
    return (valid_from <= as_of_ts) & (valid_to.isNull() | (as_of_ts < valid_to))


def as_of(history: DataFrame, config: Scd2Config, as_of_ts: datetime) -> DataFrame:
    """Return each key's effective version at ``as_of_ts``, omitting keys that have none."""
    valid_df = history.filter(
        is_valid_at(timestamp(as_of_ts), col("valid_from"), col("valid_to"))
    )
    order_by = [desc(name) for name in ("valid_from", *config.tie_break)]
    return first_per_key(valid_df, config.keys, order_by)


class PointInTimeLookup:
    """Point-in-time join of requests, each with its own key and timestamp, to a history table.

    Keys with few versions use a direct range join. That join would be quadratic for a key with
    many versions and many requests, so keys with long histories use a sort-based search instead.
    """

    def __init__(
        self,
        history: DataFrame,
        config: Scd2Config,
        max_direct_versions: int | None = None,
    ):
        self._keys = list(config.keys)
        precedence_cols = ["valid_from", *config.tie_break]
        other_cols = [
            c for c in history.columns if c not in (*self._keys, *precedence_cols)
        ]
        # Precedence columns come first so that the maximum valid struct is the effective version.
        self._versions = history.select(
            *self._keys, struct(*precedence_cols, *other_cols).alias("version")
        )
        version_counts_df = history.groupBy(*self._keys).agg(
            count("*").alias("_versions")
        )
        has_long_history = col("_versions") > (
            max_direct_versions or MAX_DIRECT_JOIN_VERSIONS
        )
        self._long_keys = version_counts_df.filter(has_long_history).select(
            *self._keys, has_long_history.alias("_is_long")
        )
        self._long_key_count = self._long_keys.count()
        if self._long_key_count:
            self._long_keys = checkpoint(self._long_keys)

    def find(
        self, requests_df: DataFrame, request_id_col: str, as_of_col: str
    ) -> DataFrame:
        """Return one row per request ID, with ``is_known_key`` and the effective ``version``.

        ``version`` is a struct of the history's non-key columns, or null if no version is valid at
        the requested time.
        """
        if not self._long_key_count:
            return self._join_directly(
                requests_df, self._versions, request_id_col, as_of_col
            )
        short_requests_df, long_requests_df = _split_by_history_length(
            checkpoint(self._flag_long(requests_df))
        )
        short_history_df, long_history_df = _split_by_history_length(
            self._flag_long(self._versions)
        )

        join_results_df = self._join_directly(
            short_requests_df, short_history_df, request_id_col, as_of_col
        )
        deduplicated_df = long_requests_df.dropDuplicates([request_id_col])
        effective_df = self._search_sorted(deduplicated_df, long_history_df, as_of_col)
        search_results_df = lookup_join(
            deduplicated_df, effective_df, [*self._keys, as_of_col]
        ).withColumn("is_known_key", lit(True))
        return join_results_df.unionByName(search_results_df)

    def _flag_long(self, df: DataFrame) -> DataFrame:
        can_broadcast = self._long_key_count <= _MAX_BROADCAST_KEYS
        return lookup_join(
            df,
            broadcast(self._long_keys) if can_broadcast else self._long_keys,
            self._keys,
        )

    def _join_directly(
        self,
        requests_df: DataFrame,
        versions_df: DataFrame,
        request_id_col: str,
        as_of_col: str,
    ) -> DataFrame:
        # Add a null sentinel version per key that matches any timestamp and marks the key as known.
        candidates_df = union_all(
            [versions_df, versions_df.select(*self._keys).distinct()]
        )
        version = col("version")
        join_condition = version.isNull() | is_valid_at(
            col(as_of_col), version["valid_from"], version["valid_to"]
        )
        joined_df = lookup_join(
            requests_df,
            candidates_df.dropna(subset=self._keys).withColumn(
                "is_known_key", lit(True)
            ),
            self._keys,
            condition=join_condition,
        )
        effective_df = first_per_key(
            joined_df, [request_id_col], [version.desc_nulls_last()]
        )
        return effective_df.withColumn("is_known_key", isnotnull("is_known_key"))

    def _search_sorted(
        self, requests_df: DataFrame, versions_df: DataFrame, as_of_col: str
    ) -> DataFrame:
        """Find the effective version for each distinct key and timestamp using an interval tree.

        The time axis is bisected recursively, and each version is assigned to the level where its
        endpoints first fall into separate, adjacent blocks. The version covers a suffix of the
        left block and a prefix of the right one. When each block is scanned towards their shared
        boundary, the versions valid at a timestamp are exactly those whose endpoints have been
        seen, so the lookup reduces to a running maximum. Each timestamp is probed once per level
        its key uses, at most 62 times, regardless of how the versions overlap.
        """
        keys = self._keys
        version = col("version")
        start_pos = _position(version["valid_from"])
        end_pos = coalesce(_position(version["valid_to"]) - 1, lit(_MAX_POSITION))
        endpoints_df = (
            versions_df.filter(start_pos <= end_pos)
            .withColumn("level", length(F.bin(start_pos.bitwiseXOR(end_pos))) - 1)
            .withColumn("position", explode(array(start_pos, end_pos)))
            .groupBy(*keys, "level", "position")
            .agg(F.max("version").alias("version"))
        )
        endpoints_df = checkpoint(endpoints_df)
        levels_df = endpoints_df.groupBy(*keys).agg(
            collect_set("level").alias("levels")
        )
        request_times_df = lookup_join(
            requests_df.select(*keys, as_of_col).dropna().distinct(),
            levels_df,
            keys,
            "inner",
        )
        probes_df = request_times_df.select(
            *keys,
            as_of_col,
            explode("levels").alias("level"),
            _position(col(as_of_col)).alias("position"),
        )

        block = expr("shiftright(position, level)")
        is_left_block = block.bitwiseAND(1) == 0
        points_df = union_all([endpoints_df, probes_df]).withColumns(
            {
                "block": block,
                "step": when(is_left_block, col("position")).otherwise(
                    -col("position")
                ),
                "is_probe": version.isNull(),
            }
        )
        return (
            prepare_ordered_rows(
                checkpoint(points_df), [*keys, "level", "block"], ["step", "is_probe"]
            )
            .max_before("covering", version)
            .result()
            .filter("is_probe")
            .groupBy(*keys, as_of_col)
            .agg(F.max("covering").alias("version"))
        )


def _split_by_history_length(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by their key's history length, returning ``(short, long)``."""
    short_df = flagged_df.filter("_is_long IS NULL")
    long_df = flagged_df.filter("_is_long")
    return short_df.drop("_is_long"), long_df.drop("_is_long")


def _position(ts: Column) -> Column:
    return microseconds(ts) + _EPOCH_POSITION
