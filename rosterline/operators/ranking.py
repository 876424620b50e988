"""Rank-based deduplication and row numbering without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from rosterline.operators.counts import count_by
from rosterline.operators.sifting import (
    is_large_scan,
    filter_with_late_materialization,
    split_by_keys,
)
from rosterline.session import checkpoint
from rosterline.sources.tables import create_literal_df


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    leading: int | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark applies the rank filter before and after the shuffle, so each input partition shuffles
    one row per key regardless of skew. Set ``leading`` to the number of leading sort expressions
    that usually determine the first row. A large stored table is then ranked by those first, and
    full rows are shuffled only to break ties.
    """

    def keep_top_ranked(
        input_df: DataFrame, rank_expr: Column, sort_exprs: Sequence[Column]
    ) -> DataFrame:
        rank = rank_expr.over(Window.partitionBy(*keys).orderBy(*sort_exprs))
        return input_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    if not leading or not is_large_scan(df):
        return keep_top_ranked(df, row_number(), order_by)
    candidates_df = filter_with_late_materialization(
        df, lambda input_df: keep_top_ranked(input_df, F.rank(), order_by[:leading])
    )
    tied_df, unique_df = split_by_keys(
        candidates_df, count_by(candidates_df, keys, "_rows").filter("_rows > 1"), keys
    )
    return unique_df.unionByName(keep_top_ranked(tied_df, row_number(), order_by))


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and add a global 1-based row number. The result stays sorted.

    Rows are numbered within each sorted partition. Only partition statistics are collected to the
    driver, to compute each partition's offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition")
        .agg(F.min("_id").alias("first_id"), count("*").alias("size"))
        .collect()
    )
    first_row_numbers = accumulate(
        (partition.size for partition in partition_stats), initial=1
    )
    offsets_df = create_literal_df(
        df.sparkSession,
        [
            {
                "_partition": partition["_partition"],
                "_shift": start - partition.first_id,
            }
            for partition, start in zip(partition_stats, first_row_numbers)
        ],
        "_partition int, _shift long",
    )
    return sorted_df.join(broadcast(offsets_df), "_partition").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )
