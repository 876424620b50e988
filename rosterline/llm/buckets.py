"""Read and write bucketed Parquet data by path.

Spark supports bucketing only through the catalog, so the schema and bucket spec are stored next to
the data, and an external table is registered temporarily to write or open the files.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterline.sources.folders import Folder
from rosterline.sources.tables import create_literal_df

_LAYOUT_SCHEMA = "columns string, key string, buckets int"


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write ``df`` bucketed by ``key``, with one file per bucket. ``path`` must be a new directory."""
    spark = df.sparkSession
    schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    layout = {"columns": schema_ddl, "key": key, "buckets": num_buckets}
    create_literal_df(spark, [layout], _LAYOUT_SCHEMA).write.json(f"{path}/layout")
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    with _temp_external_table(spark) as name:
        writer.saveAsTable(
            name, "parquet", path=_qualified_path(spark, path), compression="zstd"
        )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read data written by ``write_bucketed``. Joining on the bucket key does not shuffle it."""
    schema_ddl, key, num_buckets = spark.read.json(
        f"{path}/layout", _LAYOUT_SCHEMA
    ).first()
    schema = StructType.fromDDL(schema_ddl)
    with _temp_external_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY (`{schema[key].name}`) INTO {num_buckets} BUCKETS"
            f" LOCATION {json.dumps(_qualified_path(spark, path))}"
        )
        return spark.table(name)


def _qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified data path, as the catalog resolves relative paths in its warehouse."""
    return unquote(Folder(spark, f"{path}/rows").uri())


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    name = f"rosterline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
