"""Utilities for reading input tables."""

import json
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from rosterline.sources.folders import Folder

_FILE_COUNT_THRESHOLD = 8
_MIN_BYTES_PER_TASK = 256 * 2**10


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read Parquet data by path, or a catalog table by name (anything without a slash)."""
    return (
        spark.read.parquet(name_or_path)
        if "/" in name_or_path
        else spark.table(name_or_path)
    )


def read_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data with enough parallelism for expensive per-row processing.

    Each row group is read by a single task, so a table with very few would leave most cores idle
    during text cleaning. Only such tables are repartitioned; large tables are never shuffled.
    """
    df = spark.read.parquet(path)
    file_uris = df.inputFiles()
    if len(file_uris) > _FILE_COUNT_THRESHOLD:
        return df
    files = [Folder(spark, unquote(uri)) for uri in file_uris]
    total_bytes = sum(file.size() for file in files)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    if num_tasks <= 2:
        return df
    num_row_groups = sum(file.row_groups() for file in files)
    return df.repartition(num_tasks) if num_tasks > 2 * num_row_groups else df


def scanned_bytes(df: DataFrame) -> int:
    """Return the size of the Parquet files backing ``df``, if each row maps to one source row.

    Supports deterministic projections, filters, repartitions and semi or anti joins. Returns 0
    for any other plan.
    """
    plan = df._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return 0
    while (node_name := plan.nodeName()) != "LogicalRelation":
        is_filtering_join = node_name == "Join" and plan.joinType().sql() in (
            "LEFT SEMI",
            "LEFT ANTI",
        )
        if not is_filtering_join and node_name not in (
            "Project",
            "Filter",
            "Repartition",
        ):
            return 0
        plan = plan.children().head()
    return (
        plan.relation().sizeInBytes() if plan.relation().toString() == "parquet" else 0
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the plan, to avoid starting a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
