"""An append-only log of bronze records that accepts each lineage key from only one batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    lit,
    struct,
    to_json,
    xxhash64,
)

from rosterline.operators.joins import distinct_keys, lookup_join, anti_join
from rosterline.operators.schemas import has_column, sync_columns
from rosterline.operators.sifting import (
    broadcast_if_small,
    restrict_filter_to_groups,
    filter_with_late_materialization,
)
from rosterline.providers.columns import BRONZE_COLUMNS, RECORD_KEY
from rosterline.providers.records import find_overlapping_files
from rosterline.session import materialize
from rosterline.sources.store import Store


class RecordLog:
    """A stored log with an index table that maps source files to Parquet data files.

    The index enables file pruning: deduplication reads only the Parquet files that contain records
    from the incoming source files, and none for new source files, regardless of the log's size.
    """

    def __init__(self, store: Store, name: str):
        self._table = store[name]
        self._contents = store[f"{name}_contents"]

    def known_records(self, incoming_df: DataFrame) -> DataFrame | None:
        """Return logged records from the same source files as ``incoming_df``, or ``None``."""
        if not self._table.exists():
            return None
        self._list_new_parts()
        # Records that predate the file hash column have a null hash and may be from any file.
        hash_or_null = explode(array("file_hash", lit(None))).alias("file_hash")
        file_hashes = broadcast_if_small(incoming_df.select(hash_or_null).distinct())
        index_entries = lookup_join(
            self._contents.read(), file_hashes, ["file_hash"], "left_semi"
        )
        # Safe to collect: Spark already lists all of the table's files on the driver.
        data_files = [
            row.data_file
            for row in index_entries.select("data_file").distinct().collect()
        ]
        if not data_files:
            return None
        pruned_df = _with_null_file_hash(
            self._table.read().filter(_data_file_name().isin(data_files))
        )
        return lookup_join(pruned_df, file_hashes, ["file_hash"], "left_semi")

    def rest_of_batches(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming first-delivery records to append, allowing for partial batches.

        A key is skipped if another batch logged it. A partial batch is skipped as a replay if all
        of its records were already logged by the same batch with the same values. Records from
        previously unseen files are always new, so they are not compared.
        """
        existing_df = self.known_records(incoming_df)
        if existing_df is None:
            return incoming_df
        candidates = with_content_hash(incoming_df)
        dedup_keys = [RECORD_KEY, "batch_at", "content_hash"]
        schema = candidates.select(*dedup_keys, "file_hash").schema
        existing_df = materialize(sync_columns(with_content_hash(existing_df), schema))
        overlapping_files = find_overlapping_files(incoming_df, existing_df)
        logged_batches = existing_df.select(
            RECORD_KEY, col("batch_at").alias("logged_in")
        ).distinct()
        is_other_batch = ~equal_null("batch_at", "logged_in")
        candidates = filter_with_late_materialization(
            candidates,
            lambda df: lookup_join(
                df, logged_batches, [RECORD_KEY], "anti", is_other_batch
            ),
            reused=True,
            among=lambda: overlapping_files,
        )
        new_df = restrict_filter_to_groups(
            lambda df: anti_join(df, existing_df, dedup_keys), overlapping_files
        )(candidates)
        batches_to_load = broadcast_if_small(distinct_keys(new_df, ["batch_at"]))
        return lookup_join(candidates, batches_to_load, ["batch_at"], "left_semi").drop(
            "content_hash"
        )

    def _list_new_parts(self) -> None:
        for part in sorted(set(self._table.parts()) - self._contents.labels()):
            part_df = _with_null_file_hash(
                self._table.read(part).withColumn("data_file", _data_file_name())
            )
            self._contents.append(
                part_df.select("file_hash", "data_file").distinct(), label=part
            )


def with_content_hash(df: DataFrame) -> DataFrame:
    """Add a ``content_hash`` of all bronze columns, or return ``df`` as is if any are missing."""
    if all(has_column(df, name) for name in BRONZE_COLUMNS):
        return df.withColumn("content_hash", xxhash64(to_json(struct(*BRONZE_COLUMNS))))
    return df


def _data_file_name() -> Column:
    return col("_metadata.file_name")


def _with_null_file_hash(df: DataFrame) -> DataFrame:
    if has_column(df, "file_hash"):
        return df
    return df.withColumn("file_hash", lit(None).cast("long"))
