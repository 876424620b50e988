"""Recover a store from a quality gate failure by quarantining the offending records.

The log is append-only, so a single record without lineage would otherwise fail every later run.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from rosterline.batch.run import (
    RunReport,
    mark_rebuild_pending,
    load_downstream_layers,
    run_gate,
)
from rosterline.functions import is_blank, surrogate_key, timestamp
from rosterline.operators.counts import count_by
from rosterline.operators.joins import lookup_join, semi_join
from rosterline.operators.merges import delete_insert
from rosterline.operators.ranking import first_per_key
from rosterline.operators.reshape import union_all
from rosterline.operators.sifting import filter_with_late_materialization, split_by_keys
from rosterline.providers import layers, records
from rosterline.providers.columns import (
    CLEAN_COLUMNS,
    FILE_COLUMNS,
    LINEAGE_COLUMNS,
    RECORD_KEY,
)
from rosterline.session import materialize
from rosterline.sources.store import Store


def recover(
    store: Store, run_id: str, run_at: datetime, alert_to: Sequence[str] = ()
) -> RunReport:
    """Quarantine records that fail the quality gate, rebuild the layers, and rerun the gate.

    The ``quarantine`` table stores each removed bronze record in full with its
    ``quarantine_reason``, and later runs treat its key as loaded. History and audits are left
    unchanged, as is a store with nothing to quarantine. Records are quarantined before they are
    removed from bronze, so an interrupted recovery loses no data and can be completed by rerunning.
    """
    bronze = store["bronze"]
    validated_df = records.validate(bronze.read().withColumn("record", struct("*")))
    row_id = monotonically_increasing_id().alias("row")
    remaining_df = materialize(
        validated_df.select(row_id, *CLEAN_COLUMNS, "is_valid_record", "record")
    )
    removed_dfs = []
    for reason, find_violations in _QUARANTINE_REASONS.items():
        violations = materialize(find_violations(remaining_df).select("row", "record"))
        removed_dfs.append(
            violations.select("record.*", lit(reason).alias("quarantine_reason"))
        )
        _, remaining_df = split_by_keys(remaining_df, violations, ["row"])

    quarantined_df = union_all(removed_dfs)
    if not quarantined_df.isEmpty():
        # Overwrite the rows of any earlier attempt that failed before replacing this bronze version.
        attempt_columns = {
            "taken_from": lit(bronze.parts()[0]),
            "quarantined_at": timestamp(run_at),
        }
        store["quarantine"].merge(
            quarantined_df.withColumns(attempt_columns), delete_insert, ["taken_from"]
        )
        mark_rebuild_pending(store, run_at)
        bronze.replace(remaining_df.select("record.*"))
    load_downstream_layers(store, run_at)
    return run_gate(store, run_id, alert_to)


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return filter_with_late_materialization(
        rows, lambda df: semi_join(df, keys_df, join_keys)
    )


def _null_lineage_records(rows: DataFrame) -> DataFrame:
    return rows.filter(greatest(*map(isnull, LINEAGE_COLUMNS)))


def _file_key_collision_records(rows: DataFrame) -> DataFrame:
    """Return records from files whose surrogate keys collide, except the largest file per key."""
    file_counts = count_by(rows, FILE_COLUMNS, "records")
    key_window = Window.partitionBy(surrogate_key(*FILE_COLUMNS)).orderBy(
        desc("records"), "source_system"
    )
    colliding_files = file_counts.withColumn(
        "place", row_number().over(key_window)
    ).filter("place > 1")
    return _filter_by_keys(rows, materialize(colliding_files), FILE_COLUMNS)


def _duplicate_key_records(rows: DataFrame) -> DataFrame:
    """Return records with a duplicate lineage key, except the top-ranked record per key."""
    duplicate_keys = materialize(
        count_by(rows, [RECORD_KEY], "records").filter("records > 1")
    )
    duplicates = _filter_by_keys(rows, duplicate_keys, [RECORD_KEY])
    order_by = [desc("is_valid_record"), *layers.survivor_order(), asc("row")]
    return duplicates.join(
        first_per_key(duplicates, [RECORD_KEY], order_by).select("row"),
        "row",
        "left_anti",
    )


def _survivors_missing_name(rows: DataFrame) -> DataFrame:
    """Return valid records with a blank name that outrank all named records for their provider."""
    valid_df = rows.filter("is_valid_record").withColumn(
        "precedence", layers.precedence()
    )
    is_name_blank = is_blank(layers.display_name())
    unnamed_df = materialize(
        valid_df.filter(is_name_blank).select("row", "record", "npi", "precedence")
    )
    named_df = _filter_by_keys(valid_df.filter(~is_name_blank), unnamed_df, ["npi"])
    max_precedence_df = named_df.groupBy("npi").agg(
        F.max("precedence").alias("best_named")
    )
    return lookup_join(unnamed_df, max_precedence_df, ["npi"]).filter(
        "best_named IS NULL OR precedence > best_named"
    )


# Order matters: each rule sees only the records that earlier rules did not quarantine.
_QUARANTINE_REASONS = {
    "null_lineage": _null_lineage_records,
    "file_key_collision": _file_key_collision_records,
    "repeated_key": _duplicate_key_records,
    "nameless": _survivors_missing_name,
}
