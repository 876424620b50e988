"""SCD Type 2 history: each key's versions, valid from ``valid_from`` up to ``valid_to``.

The start is inclusive and the end is exclusive. A null ``valid_to`` marks an open version.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    md5,
    nullif,
    struct,
    when,
)

from rosterline.functions import timestamp
from rosterline.operators.joins import lookup_join
from rosterline.operators.ranking import first_per_key
from rosterline.operators.reshape import union_all
from rosterline.operators.schemas import sync_columns
from rosterline.session import checkpoint


def is_open() -> Column:
    """Return a predicate that matches open versions (null ``valid_to``)."""
    return isnull("valid_to")


@dataclass(frozen=True)
class Scd2Config:
    """Configuration and operations for an SCD Type 2 history table.

    A change in a ``tracked`` column opens a new version; comparisons are exact and null-safe.
    If a key has several open versions, the one with the latest ``valid_from`` is current, with
    ties broken by the highest ``tie_break`` values.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    tie_break: Sequence[str] = ()

    def current_versions(self, history: DataFrame) -> DataFrame:
        """Return the current version of each key that has an open version."""
        newest_first = [desc(name) for name in ("valid_from", *self.tie_break)]
        return first_per_key(history.filter(is_open()), self.keys, newest_first)

    def changed_columns(self, old: Column, new: Column) -> Column:
        """Return the ``|``-delimited names of tracked columns that differ between two structs."""
        return concat_ws(
            "|",
            *[when(~old[name].eqNullSafe(new[name]), name) for name in self.tracked],
        )

    def detect_changes(self, history: DataFrame, source: DataFrame) -> DataFrame:
        """Classify each key as new, absent, changed, untracked_only or unchanged.

        Returns the keys, the current version's ``tie_break`` columns, ``change``, and the
        ``changed_columns`` of changed keys. Shared columns that are neither keys nor tracked
        count as untracked.
        """
        shared_columns = [
            c for c in history.columns if c in source.columns and c not in self.keys
        ]
        values = struct(*shared_columns)
        current = self.current_versions(history).select(
            *self.keys, *self.tie_break, values.alias("_old")
        )
        incoming = source.select(*self.keys, values.alias("_new"))
        old, new = col("_old"), col("_new")
        changed_names = when(
            old != new, nullif(self.changed_columns(old, new), lit(""))
        )
        change_type = (
            when(old.isNull(), "new")
            .when(new.isNull(), "absent")
            .when(isnotnull("changed_columns"), "changed")
            .when(old != new, "untracked_only")
            .otherwise("unchanged")
        )
        return (
            current.join(incoming, list(self.keys), "full")
            .withColumn("changed_columns", changed_names)
            .select(
                *self.keys,
                *self.tie_break,
                change_type.alias("change"),
                "changed_columns",
            )
        )

    def as_versions(self, source: DataFrame, valid_from: Column) -> DataFrame:
        """Convert rows to open versions starting at ``valid_from``, with a stable ``scd_id``."""
        version_key = concat_ws("|", *self.keys, valid_from.cast("string"))
        return source.withColumns(
            {
                "scd_id": md5(version_key),
                "updated_at": valid_from,
                "valid_from": valid_from,
                "valid_to": timestamp(None),
            }
        )

    def snapshot(
        self, history: DataFrame, source: DataFrame, at: datetime
    ) -> DataFrame:
        """Apply a snapshot of ``source`` (one row per key) taken at ``at`` to the history.

        A key without an open version gets a new one. A changed key has its open versions closed
        and a new one opened at the same timestamp. Unchanged and absent keys are not modified.
        """
        return self.close_and_open(
            history, checkpoint(self.changes(history, source, at))
        )

    def changes(self, history: DataFrame, source: DataFrame, at: datetime) -> DataFrame:
        """Return the versions that ``snapshot`` would insert, aligned to the history schema."""
        candidates = self._beside_current(
            history, self.as_versions(source, timestamp(at))
        )
        new_versions = candidates.filter(
            ~col("_current").eqNullSafe(struct(*self.tracked))
        )
        return sync_columns(new_versions, history.schema)

    def close_and_open(self, history: DataFrame, new_versions: DataFrame) -> DataFrame:
        """Insert new versions and close their keys' open ones, without shuffling closed ones."""
        end_times = new_versions.groupBy(*self.keys).agg(
            F.min("valid_from").alias("valid_to")
        )
        previously_open = lookup_join(
            history.filter(is_open()).drop("valid_to"), end_times, self.keys
        )
        return union_all([history.filter(~is_open()), previously_open, new_versions])

    def take_back(self, history: DataFrame, versions: DataFrame) -> DataFrame:
        """Roll back current versions by key and ``valid_from``, and reopen their predecessors."""
        rollback_keys = versions.select(*self.keys, col("valid_from").alias("_undone"))
        remaining = lookup_join(history, rollback_keys, self.keys).filter(
            "NOT valid_from <=> _undone"
        )
        return remaining.withColumn("valid_to", nullif("valid_to", "_undone")).drop(
            "_undone"
        )

    def chain(self, versions: DataFrame) -> DataFrame:
        """Build a new history from multiple snapshots in a single pass.

        ``versions`` comes from ``as_versions`` and holds at most one row per key and snapshot.
        """
        return self._link(versions, before_first=lit(None))

    def continuation(self, history: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the versions that multiple snapshots (see ``chain``) add to an existing history.

        Versions that don't start after their key's current version are ignored, so reapplying the
        same snapshots is idempotent.
        """
        newer_versions = self._beside_current(history, versions).filter(
            "_current_from IS NULL OR valid_from > _current_from"
        )
        return sync_columns(
            self._link(newer_versions, before_first=col("_current")), history.schema
        )

    def _link(self, versions: DataFrame, before_first: Column) -> DataFrame:
        """Drop consecutive duplicate versions and set ``valid_to`` to the next ``valid_from``."""
        tracked_values = struct(*self.tracked)
        window = Window.partitionBy(*self.keys).orderBy("valid_from")
        return (
            versions.withColumn(
                "_before", coalesce(lag(tracked_values).over(window), before_first)
            )
            .filter(~col("_before").eqNullSafe(tracked_values))
            .withColumn("valid_to", lead("valid_from").over(window))
            .drop("_before")
        )

    def _beside_current(self, history: DataFrame, versions: DataFrame) -> DataFrame:
        current = self.current_versions(history).select(
            *self.keys,
            struct(*self.tracked).alias("_current"),
            col("valid_from").alias("_current_from"),
        )
        return versions.join(current, list(self.keys), "left")
