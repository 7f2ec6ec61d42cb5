"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_group_summary
from pitwall.operators.shaping import summarise
from pitwall.scratch import RollingCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between ``a`` and ``b``.

    A component is identified by one of its nodes. Each iteration merges every node into a nearby
    one, chosen by a reseeded hash, which shrinks the graph by a constant factor. The number of
    iterations is therefore logarithmic in the graph's size rather than linear in its diameter.
    """
    merge_history = []
    checkpoint = RollingCheckpoint(edges.sparkSession)
    remaining_edges = checkpoint.replace(_normalise_edges(edges))
    for seed in count():
        if remaining_edges.isEmpty():
            break
        merges = materialize(_find_merge_targets(remaining_edges, seed))
        merge_history.append(merges)
        for endpoint in ("a", "b"):
            remaining_edges = _relabel_nodes(remaining_edges, endpoint, merges)
        remaining_edges = checkpoint.replace(_normalise_edges(remaining_edges))

    labels = remaining_edges.selectExpr("a AS node", "b AS target")
    for merges in reversed(merge_history):
        labels = _relabel_nodes(merges, "target", labels)
    return labels.selectExpr("node", "target AS component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour, or to that node's min-hash neighbour if lower.

    The second hop contracts a star graph in a single iteration.
    """
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop = summarise(
        adjacency, ["node"], near=f"min_by(neighbour, xxhash64({seed}, neighbour))"
    )
    two_hops = join_group_summary(
        one_hop, one_hop.toDF("near", "far"), ["near"], "inner"
    )
    return two_hops.selectExpr(
        "node",
        f"if(xxhash64({seed}, far) < xxhash64({seed}, near), far, near) AS target",
    )


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = df.join(
        merges.selectExpr(f"node AS {column}", "target AS _moved"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_moved", column)).select(*df.columns)
