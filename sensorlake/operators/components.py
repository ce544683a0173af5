"""Connected components for graphs of any diameter."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node with its component, given undirected edges between integer ids ``a`` and ``b``.

    Returns ``node`` and ``component``, which is the id of an arbitrary node in the component.
    Nodes with no edge to another node are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node
    merges into the node with the lowest hash among itself and its neighbours. Each component shrinks
    by a constant factor on average, so the iteration count is logarithmic in the component size.
    """
    node_mappings = []
    edges = _to_symmetric_edges(input_edges)
    for salt in count():
        edges = materialize(edges, "edges")
        if node_mappings and edges.isEmpty():
            break
        node_mappings.append(_choose_targets(edges, salt))
        edges = _to_symmetric_edges(_contract_edges(edges, node_mappings[-1]))

    labels = node_mappings.pop()
    while node_mappings:
        final_labels = labels.toDF("component", "final")
        labels = (
            node_mappings.pop()
            .join(final_labels, "component", "left")
            .select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _to_symmetric_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("a", "b")
    reverse = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.inline(F.array(forward, reverse)))
        .distinct()
    )


def _choose_targets(edges: DataFrame, salt: int) -> DataFrame:
    node_hash, neighbour_hash = (
        F.xxhash64(endpoint, F.lit(salt)) for endpoint in ("a", "b")
    )
    target = F.when(node_hash <= F.min(neighbour_hash), F.col("a")).otherwise(
        F.min_by("b", neighbour_hash)
    )
    return (
        edges.groupBy("a").agg(target.alias("component")).withColumnRenamed("a", "node")
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        mapped_edges = edges.join(
            node_mapping.withColumnRenamed("node", endpoint), endpoint
        )
        edges = mapped_edges.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges
