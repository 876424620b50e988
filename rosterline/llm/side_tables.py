"""Small side inputs that each task reads directly, to avoid shuffling the document texts."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rosterline.session import SCRATCH_OPTIONS, create_scratch_folder
from rosterline.sources.folders import Folder


@dataclass(frozen=True)
class SideTable:
    """A partitioned table on shared storage. Each task reads only the partitions it needs.

    No data passes through the driver and no executor holds the whole table, so it can scale with
    the corpus. Tasks read it with Arrow from a mounted folder, HDFS, S3, GCS or Azure storage.
    """

    uri: str
    key: str
    schema: pa.Schema

    def part(self, key_value: int, **equality_filters: int) -> pa.Table:
        """Read one partition from within a task, with optional filters on other columns."""
        file_system, root = pafs.FileSystem.from_uri(self.uri)
        path = f"{root}/{self.key}={key_value}"
        table_info, partition_info = file_system.get_file_info([root, path])
        if table_info.type == pafs.FileType.NotFound:
            raise FileNotFoundError(f"{self.uri} is not shared with this executor")
        if partition_info.type == pafs.FileType.NotFound:
            return self.schema.empty_table()
        filters = [
            (name, "=", value) for name, value in equality_filters.items()
        ] or None
        return pq.read_table(
            path, filesystem=file_system, filters=filters, use_threads=False
        )


def write_side_table(df: DataFrame, key: str, *sort_cols: str) -> SideTable:
    """Write ``df`` partitioned by the integer column ``key``, with one file per partition."""
    spark = df.sparkSession
    folder = Folder(spark, create_scratch_folder(spark)) / "parts"
    sorted_df = df.repartition(key).sortWithinPartitions(key, *sort_cols)
    sorted_df.write.options(**SCRATCH_OPTIONS).partitionBy(key).parquet(folder.path)
    return SideTable(folder.arrow_uri(), key, to_arrow_schema(df.drop(key).schema))
