"""Connected components for graphs with arbitrary diameter and node degree.

Alternating large-star and small-star operations (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) turn each component into a star rooted at its minimum node ID in a
polylogarithmic number of iterations. Each task also contracts its own partition between
iterations, which greatly reduces the number needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from rosterline.operators.joins import lookup_join
from rosterline.session import checkpoint

# Number of edges a task contracts in memory at a time.
MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str, edges_in_memory: int | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node ID in its component.

    Node IDs must be integers. Root nodes, including isolated nodes, are omitted from the result.
    """
    chunk_size = edges_in_memory or MAX_EDGES_IN_MEMORY
    oriented_df = edges_df.select(
        greatest(src_col, dst_col).cast("long").alias("node"),
        least(src_col, dst_col).cast("long").alias("root"),
    ).filter("node > root")
    contracted_df = checkpoint(
        _contract_within_partitions(oriented_df.distinct(), chunk_size)
    )
    while not _is_star_forest(contracted_df):
        contracted_df = _small_star(checkpoint(_large_star(contracted_df)))
        contracted_df = checkpoint(
            _contract_within_partitions(contracted_df, chunk_size)
        )
    return contracted_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges_df, min_neighbours_df, ["root"])
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the node's minimum neighbour."""
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), ["node"], "inner")
    larger_endpoint = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return joined_df.select(
        larger_endpoint.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether the larger endpoint of every edge has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, is_upper)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        count("*").alias("links"), F.max("is_upper").alias("is_upper")
    )
    return degrees_df.filter("is_upper AND links > 1").isEmpty()


def _contract_within_partitions(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of about ``chunk_size`` edges into stars, preserving connectivity."""

    # Nested so that Spark pickles these functions by value and executors don't need the package.
    def contract_chunk(batches):
        import numpy as np
        import pyarrow as pa

        table = pa.Table.from_batches(batches)
        endpoint_ids = np.concatenate([column.to_numpy() for column in table.columns])
        node_ids, endpoint_indices = np.unique(endpoint_ids, return_inverse=True)
        edges = endpoint_indices.reshape(2, -1)
        parent = np.arange(len(node_ids))
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        non_root_mask = node_ids != node_ids[parent]
        return pa.record_batch(
            {"node": node_ids[non_root_mask], "root": node_ids[parent][non_root_mask]}
        )

    def contract_partition(batches):
        chunk, edge_count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk.append(batch.slice(start, chunk_size))
                edge_count += chunk[-1].num_rows
                if edge_count >= chunk_size:
                    yield contract_chunk(chunk)
                    chunk, edge_count = [], 0
        if chunk:
            yield contract_chunk(chunk)

    return edges_df.mapInArrow(contract_partition, "node long, root long")
