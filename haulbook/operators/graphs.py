"""Join-based graph algorithms. Each iteration is materialized, and loops run to convergence."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from haulbook.operators.dedupe import keep_first
from haulbook.operators.joins import Dimension, shuffle_join
from haulbook.workspace import materialize, materialize_as_table


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` for each unique ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    labelled_nodes = shuffle_join(nodes, labels, [node_col], "left")
    return labelled_nodes.withColumn("component", coalesce("component", node_col))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected ``edges``, given as two columns.

    A component is identified by one of its nodes. Nodes that have only self-loops are omitted.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours,
    then drops the resulting self-loops. Rehashing shrinks the graph by a constant fraction each
    time, so even a long chain takes a logarithmic number of iterations (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The first
    iteration orders by node id instead, which contracts a star centred on its smallest node in a
    single pass.
    """
    contractions = []
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    for iteration in count():
        if edges.isEmpty():
            break
        contraction = Dimension(_label_by_min_neighbour(edges, iteration))
        contractions.append(contraction)
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = contraction.renamed(node=endpoint).join_to(
                relabelled, [endpoint], skewed_like=edges
            )
            relabelled = relabelled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        edges = _deduplicate_edges(relabelled)

    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions[0].rows
    for contraction in contractions[1:]:
        label_mapping = contraction.renamed(node="_merged", component="_into")
        labels = labels.withColumnRenamed("component", "_merged")
        labels = label_mapping.join_to(labels, ["_merged"], "left")
        labels = labels.select("node", coalesce("_into", "_merged").alias("component"))
        if not contraction.fits_broadcast:
            labels = materialize(labels)
    return labels


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the shortest distances from ``sources(node)`` over ``edges(node, next, length)``.

    Lengths must be non-negative. Returns ``(node, distance, hops)`` for every reachable node,
    breaking ties by fewest hops. Each iteration extends only the paths improved by the previous
    one. It also rereads ``edges``, so the caller should materialize them.
    """
    length_type = edges.schema["length"].dataType
    paths = materialize(
        sources.select(
            "node",
            lit(0).cast(length_type).alias("distance"),
            lit(0).alias("hops"),
            lit(True).alias("improved"),
        )
    )
    while (frontier := Dimension(paths.filter("improved"), stored=True)).n_rows:
        extended_paths = frontier.join_to(edges, ["node"]).select(
            col("next").alias("node"),
            (col("distance") + col("length")).cast(length_type).alias("distance"),
            (col("hops") + 1).alias("hops"),
            "improved",
        )
        candidates = paths.withColumn("improved", lit(False)).unionByName(
            extended_paths
        )
        paths = materialize(
            keep_first(candidates, ["node"], ["distance", "hops", "improved"])
        )
    return paths.drop("improved")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_as_table(canonical_edges.filter(col("a") != col("b")).distinct())


def _label_by_min_neighbour(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        node_hash = xxhash64(lit(iteration), endpoint) if iteration else lit(0)
        return struct(node_hash.alias("lot"), col(endpoint).alias("node"))

    min_endpoint = least(sort_key("a"), sort_key("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))
