"""Versioned Parquet tables that stay readable and consistent if a job fails mid-write.

Spark cannot overwrite a folder it is reading, and a failed overwrite loses the old contents. Every
write therefore goes to a new versioned folder, committed once Spark adds its ``_SUCCESS`` marker::

    bronze/00000001.whole.5d0c91aa/    full snapshot of the table
    bronze/00000002.added.0e7b44f2/    rows appended since the snapshot

A table consists of its latest committed ``whole`` folder plus all later ``added`` folders. A write
may include an ``open`` folder of rows that can still change, which the next such write supersedes.
Folders are never modified or deleted, so a DataFrame keeps its snapshot of the table as of read
time. Concurrent writes to the same table are not supported.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterline.operators.schemas import compare_schemas, sync_columns
from rosterline.session import create_scratch_folder, materialize
from rosterline.sources.folders import Folder

_KIND_FULL = "whole"
_KIND_APPEND = "added"
_KIND_OPEN = "open"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_WILDCARDS = set("*?[]{}")


class Table:
    """A versioned Parquet table with atomic writes."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._newest_schema: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Check whether any write has been committed."""
        return bool(self.parts())

    def parts(self) -> list[str]:
        """Return the names of the folders in the current table version, oldest first."""
        return _current(self._writes())

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        split_names = (
            name.split(".", 3)
            for name in self._writes()
            if _parse_kind(name) != _KIND_OPEN
        )
        return {fields[3] for fields in split_names if len(fields) > 3}

    def read(self, part: str | None = None) -> DataFrame:
        """Read the current table version, or just one of its ``parts``."""
        current_parts = self.parts()
        if not current_parts:
            raise FileNotFoundError(f"no table has been written at {self._folder.path}")
        spark = self._folder.spark
        latest = current_parts[-1]
        if latest not in self._newest_schema:
            self._newest_schema = {
                latest: spark.read.parquet((self._folder / latest).path).schema
            }
        paths = [
            (self._folder / name).path for name in ([part] if part else current_parts)
        ]
        return spark.read.schema(self._newest_schema[latest]).parquet(*paths)

    def read_like(self, template: DataFrame) -> DataFrame:
        """Read the table with the schema of ``template``. Return no rows if it does not exist."""
        return (
            sync_columns(self.read(), template.schema)
            if self.exists()
            else template.limit(0)
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Atomically overwrite the table with ``rows``, which may derive from the table itself.

        ``label`` is an idempotency key: a write that reuses one is a no-op, so retries are safe.
        """
        self._write(rows, _KIND_FULL, label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Atomically append ``rows``, evolving the table's schema to match.

        Existing rows are rewritten only when a column is dropped or changes type.
        """
        if not self.exists():
            self._write(rows, _KIND_FULL, label)
            return
        schema_diff = compare_schemas(self.read().schema, rows.schema)
        if schema_diff.removed or schema_diff.retyped:
            self._write(self.read_like(rows).unionByName(rows), _KIND_FULL, label)
        else:
            self._write(rows, _KIND_APPEND, label)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[..., DataFrame],
        *args,
        label: str | None = None,
    ) -> None:
        """Overwrite the table with ``merge_fn(existing, rows, *args)``, in the schema of ``rows``.

        ``merge_fn`` is one of the merge operators. A missing table is created from ``rows`` as is.
        """
        self.replace(
            merge_fn(self.read_like(rows), rows, *args) if self.exists() else rows,
            label,
        )

    def revise(
        self, rows: DataFrame, is_open: Column, label: str | None = None
    ) -> None:
        """Atomically replace the existing rows that match ``is_open`` with ``rows``.

        Closed rows are written once. They are rewritten only on the table's first revision or
        when its schema changes.
        """
        rows = materialize(rows)
        closed_rows = rows.filter(~is_open)
        has_open_part = any(_parse_kind(name) == _KIND_OPEN for name in self.parts())
        if has_open_part and not compare_schemas(self.read().schema, rows.schema):
            self._write(closed_rows, _KIND_APPEND, label, rows.filter(is_open))
        else:
            closed_rows = self.read_like(rows).filter(~is_open).unionByName(closed_rows)
            self._write(closed_rows, _KIND_FULL, label, rows.filter(is_open))

    def compact(self) -> None:
        """Compact many small appends into appropriately sized files."""
        self.replace(self.read().hint("rebalance"))

    def superseded_paths(self) -> list[str]:
        """Return the paths of folders no longer in the table, for an external retention policy."""
        writes = self._writes()
        latest_version = max(map(_parse_number, _current(writes)), default=0)
        superseded = sorted(set(writes) - set(_current(writes)))
        return [
            (self._folder / name).path
            for name in superseded
            if _parse_number(name) < latest_version
        ]

    def _writes(self) -> list[str]:
        return self._folder.subfolders_holding("_SUCCESS")

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None,
        open_rows: DataFrame | None = None,
    ) -> None:
        if label and label in self.labels():
            return
        version = 1 + max(map(_parse_number, self._writes()), default=0)
        write_id = uuid.uuid4().hex[:8]
        # Write open rows first. They become visible only when this version's main folder commits.
        for part_kind, part_rows in ((_KIND_OPEN, open_rows), (kind, rows)):
            if part_rows is not None:
                name = ".".join(
                    filter(None, [f"{version:08d}", part_kind, write_id, label])
                )
                writer = part_rows.write.option(_SUCCESS_MARKER_OPTION, "true")
                writer.parquet((self._folder / name).path, compression="zstd")
                self._newest_schema = {name: rows.schema}


class Store:
    """Named tables under a root location, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or create_scratch_folder(spark)
        if _WILDCARDS & set(self.location):
            raise ValueError(
                f"Spark would read the location {self.location} as a pattern"
            )
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self.folder(name)))

    def folder(self, name: str) -> Folder:
        """Return a subfolder of the store's location."""
        return Folder(self.spark, self.location) / name

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self[name].replace(rows)
        return self[name].read()


def _current(writes: list[str]) -> list[str]:
    base_version = max(
        (_parse_number(name) for name in writes if _parse_kind(name) == _KIND_FULL),
        default=None,
    )
    if base_version is None:
        return []
    closed_parts = [
        name
        for name in writes
        if _parse_number(name) >= base_version and _parse_kind(name) != _KIND_OPEN
    ]
    versions = set(map(_parse_number, closed_parts))
    open_parts = [
        name
        for name in writes
        if _parse_kind(name) == _KIND_OPEN and _parse_number(name) in versions
    ]
    return sorted(open_parts[-1:] + closed_parts, key=_parse_number)


def _parse_number(name: str) -> int:
    return int(name.split(".")[0])


def _parse_kind(name: str) -> str:
    return name.split(".")[1]
