"""Connected components by iterative graph contraction (based on Łącki, Mirrokni and Włodarczyk, 2018)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.scratch import checkpoint, create_scratch_folder


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back to reset its plan statistics.

    A checkpoint would propagate the joins' size estimates, whose digit count multiplies with each iteration until
    query planning hangs.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    parent_lookup = parents.select(
        col("node").alias(column), col("component").alias("parent")
    )
    joined = join_splitting_hot_keys(df, parent_lookup, [column], "left")
    return joined.withColumn(column, coalesce("parent", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the checkpointed edges (``node``, ``other``) with a representative ``component`` node.

    Each iteration merges every node into the smallest of itself and its neighbours, so a clique converges in one
    iteration. Every third iteration orders the nodes by a reseeded hash, which halves a chain regardless of its
    node IDs, so the iteration count is logarithmic in the size of the largest component.
    """
    scratch_dir = create_scratch_folder(edges.sparkSession, "components")
    parent_mappings = []
    for iteration in count():
        neighbours = edges.selectExpr(
            "stack(4, node, other, other, node, node, node, other, other) AS (node, other)"
        )
        min_neighbour = (
            min_by("other", xxhash64(lit(iteration), "other"))
            if iteration % 3 == 2
            else F.min("other")
        )
        parents = checkpoint(
            neighbours.groupBy("node").agg(min_neighbour.alias("component"))
        )
        parent_mappings.append(parents)
        contracted_edges = _relabel(
            _relabel(edges, "node", parents), "other", parents
        ).filter("node != other")
        distinct_edges = contracted_edges.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS other"
        ).distinct()
        edges = _materialize(distinct_edges, f"{scratch_dir}/{iteration}")
        if edges.isEmpty():
            break
    components = parent_mappings.pop()
    while parent_mappings:
        components = _relabel(parent_mappings.pop(), "component", components)
    return components
