"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

The number of iterations is logarithmic in the length of the longest path. Every step is a partial
aggregation or a join, so no task has to collect a whole component or all of a node's neighbours.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from fundloom.operators.joins import skew_safe_join
from fundloom.runtime import scratch_folder, register_pickle_by_value, write_and_read

register_pickle_by_value(__name__)


def components_by_shared_key(
    df: DataFrame, node_col: str, key_col: str, output_col: str
) -> DataFrame:
    """Find the connected components of integer nodes linked by a shared non-null `key_col` value.

    Returns each node that is connected to a lower one, with its component's minimum node ID in
    `output_col`. `df` is scanned twice.
    """
    df = df.dropna(subset=[node_col, key_col])
    min_nodes = df.groupBy(key_col).agg(F.min(node_col).alias("hub"))
    return connected_components(
        skew_safe_join(df, min_nodes, [key_col]).select(node_col, "hub")
    ).toDF(node_col, output_col)


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each `node` that is connected to a lower one, with the minimum node ID as its `component`.

    `edges` has two integer columns, in either order. Before every iteration, each task contracts
    about `edges_per_task` edges in memory, which eliminates most iterations.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).cast("bigint").alias("high"),
        least(*endpoint_cols).cast("bigint").alias("low"),
    )
    scratch_dir = scratch_folder(edges.sparkSession, "components")
    for iteration in count():
        edges = write_and_read(
            edges.filter("high > low").distinct(), f"{scratch_dir}/edges-{iteration}"
        )
        num_partitions = edges.count() // edges_per_task + 1
        contracted = edges.coalesce(num_partitions).mapInArrow(
            _contract_partition, "high bigint, low bigint"
        )
        edges = write_and_read(contracted, f"{scratch_dir}/stars-{iteration}")
        if num_partitions == 1 or _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def contract_to_stars(endpoints: np.ndarray) -> pa.RecordBatch:
    """Contract a 2 x N array of edge endpoints into `high` -> `low` stars with the same components."""
    nodes, indices = np.unique(endpoints, return_inverse=True)
    src, dst = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return skew_safe_join(edges, _min_neighbours(edges), ["high"]).select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), bool_or("points").alias("points")
    )
    return degrees.filter("points AND degree > 1").isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        yield contract_to_stars(np.hstack(endpoints))
