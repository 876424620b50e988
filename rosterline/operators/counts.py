"""Row counts by group and by table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rosterline.operators.reshape import union_all
from rosterline.sources.tables import create_literal_df


def count_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the row count per key in ``output_col``. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table, even if empty, in one aggregation."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = create_literal_df(
        spark,
        [{"table_name": name, "row_count": 0} for name in tables],
        "table_name string, row_count long",
    )
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), lit(1).alias("row_count"))
        for name, df in tables.items()
    ]
    unioned_df = union_all([zero_counts_df, *tagged_dfs])
    return unioned_df.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
