"""Skew-handling code paths, forced on small data and checked against brute-force results."""

import itertools
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id
from rosterline.operators import ordered
from rosterline.operators.components import connected_components
from rosterline.operators.joins import lookup_join
from rosterline.operators.ranking import first_per_key, number_rows
from tests.comparison import assert_same_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    sliced = ordered.prepare_ordered_rows(df, ["key"], ["id"], rows_per_slice=200)
    max_slice_rows = (
        sliced.rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 2_000
    hot_key_df = (
        sliced.row_number("n").previous("before", "id").result().filter("key IS NULL")
    )
    assert (
        hot_key_df.filter("n = id / 3 + 1 AND before.id <=> nullif(id - 3, -3)").count()
        == 10_000
    )


def test_lookup_join_on_aggregate_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 30_000, 1, 8)
    df = df.selectExpr("if(id % 3 = 0, 0, id) AS key", "md5(string(id))")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id")
    assert ", 1, Partial" in get_executed_plan(first_per_key(df, ["key"], [desc("id")]))


def test_number_rows_output_is_sorted_and_distributed(spark):
    numbered_df = number_rows(spark.range(0, 1_000, 1, 4), [desc("id")], "position")
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert [(row.id, row.position) for row in rows] == [
        (999 - n, n + 1) for n in range(1_000)
    ]
    assert max(Counter(row.task for row in rows).values()) < 250


@pytest.mark.parametrize("edges_in_memory", [2, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, edges_in_memory):
    nodes = Random(5).sample(range(10**6), 230)
    chain = nodes[:120]
    star = nodes[120:220]
    cycle = nodes[220:229]
    loop = nodes[229]
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*cycle, cycle[0]]),
        (loop, loop),
    ]
    edges += [(star[0], node) for node in star] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b", edges_in_memory
    )
    expected = [
        (n, min(group))
        for group in (chain, star, cycle)
        for n in group
        if n != min(group)
    ]
    assert_same_rows(components_df.collect(), expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
