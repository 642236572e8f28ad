"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps need only each node's minimum neighbour, which Spark aggregates on the map side. Adjacency lists are never
collected, so there is no limit on component size or node degree.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.staging import with_join_hint, stage

_EDGES_PER_TASK = 100_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ids `a` and `b`, return each `node` and its `component`, the smallest reachable id.

    Omits the smallest node of each component, and nodes that have only self-loops or edges to null. The result carries
    a join hint based on its size.
    """
    edges = stage(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
        .distinct()
    )
    num_edges = edges.count()
    # Neither step adds edges, so the initial count can size the partitions for every iteration.
    num_partitions = max(1, math.ceil(num_edges / _EDGES_PER_TASK))
    edges = edges.coalesce(num_partitions)

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return with_join_hint(
            stage(
                df.groupBy("node")
                .agg(F.min("neighbour").alias("smallest"))
                .coalesce(num_partitions)
            ),
            num_edges,
        )

    while not _is_star_forest(edges, num_partitions):
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        min_neighbours = get_min_neighbours(edges).withColumnRenamed(
            "node", "neighbour"
        )
        edges = edges.join(min_neighbours, "neighbour", "left").selectExpr(
            "node", "coalesce(smallest, neighbour) AS neighbour"
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        edges = edges.join(get_min_neighbours(edges), "node").selectExpr(
            "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
        )
        edges = stage(edges.distinct().coalesce(num_partitions))
    return with_join_hint(edges.withColumnRenamed("neighbour", "component"), num_edges)


def with_component(
    df: DataFrame, components: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the component of the id in `id_col`, defaulting to the id itself."""
    joined = df.join(
        components.toDF("_node", "_component"), F.col(id_col) == F.col("_node"), "left"
    )
    return joined.withColumn(output_col, F.coalesce("_component", id_col)).drop(
        "_node", "_component"
    )


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (id, is_larger)"
    )
    degrees = endpoints.groupBy("id").agg(
        F.bool_or("is_larger").alias("is_leaf"), F.count("*").alias("degree")
    )
    return (
        degrees.filter("is_leaf AND degree > 1").coalesce(num_partitions).count() == 0
    )
