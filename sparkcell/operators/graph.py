"""Connected components of large undirected graphs.

Every round each node adopts the smallest of itself and its neighbours in a
pseudo-random order drawn for that round, and the edge list is rewritten in
terms of the adopted nodes. A random order shrinks the graph by a constant
factor a round whatever its shape, so rounds grow with the logarithm of the
node count, not with the diameter. The smallest neighbour is a partially
aggregated minimum and the rewriting joins a unique side, so a node with very
many edges is pre-aggregated in the first step and split by the skew-join
handling in the second.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcell.functions.lineage import cut_lineage

# Far above what a shrinking graph needs; passing it means a fault, not a large input.
MAX_ROUNDS = 200


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _adopted(edges: DataFrame, seed: int) -> DataFrame:
    """(node, parent): the first of each node and its neighbours in the order of ``seed``."""
    both = edges.select(F.explode(F.array(F.struct("a", "b"),
                                          F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.*")

    def ranked(name):
        return F.struct(F.xxhash64(F.lit(seed), F.col(name)).alias("order"), F.col(name).alias("id"))

    return (both.groupBy("a").agg(F.min(ranked("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", ranked("a")).getField("id").alias("parent")))


def _renamed(names: DataFrame, step: DataFrame, column: str) -> DataFrame:
    """``column`` of ``names`` replaced by its parent in ``step``, where it has one."""
    step = step.select(F.col("node").alias(column), "parent")
    return (names.join(step, column, "left")
            .withColumn(column, F.coalesce("parent", column)).drop("parent"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    ``nodes`` has column ``node``; ``edges`` has (src, dst) and is taken as
    undirected. Nodes without edges name themselves. Repeated nodes and edges
    count once.
    """
    current = cut_lineage(_canonical(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))))
    steps = []
    while not current.isEmpty():
        if len(steps) == MAX_ROUNDS:
            raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
        step = cut_lineage(_adopted(current, len(steps)))
        steps.append(step)
        current = cut_lineage(_canonical(_renamed(_renamed(current, step, "a"), step, "b")))
    nodes = nodes.select("node").distinct()
    if not steps:
        return nodes.select("node", F.col("node").alias("component"))
    roots = reduce(lambda names, step: _renamed(names, step, "parent_"), steps[1:],
                   steps[0].select("node", F.col("parent").alias("parent_")))
    roots = cut_lineage(roots)
    smallest = roots.groupBy("parent_").agg(F.min("node").alias("component"))
    labels = roots.join(smallest, "parent_").select("node", "component")
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def components_within(nodes: DataFrame, edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(node, label, piece): connected pieces of each labelled group.

    Only edges with both ends in the same group count; a piece is named by
    its smallest node, so piece ids are unique across groups.
    """
    lab_src = labels.select(F.col("node").alias("src"), F.col("label").alias("_ls"))
    lab_dst = labels.select(F.col("node").alias("dst"), F.col("label").alias("_ld"))
    inner = (edges.select("src", "dst").join(lab_src, "src").join(lab_dst, "dst")
             .filter(F.col("_ls") == F.col("_ld")).select("src", "dst"))
    comps = connected_components(nodes, inner)
    return (comps.join(labels, "node")
            .select("node", "label", F.col("component").alias("piece")))
