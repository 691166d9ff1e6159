"""Leiden community detection on weighted undirected graphs, as Spark steps at every size.

Each level has three steps:

* Moving. Nodes are dealt to blocks of bounded size by region, a few hundred nodes that
  hang together, so that most edges of a large graph stay within a block. In its block a node
  moves to the neighbouring cluster with the best gain ``w(v, c) - lam * a_v * A_c``, one node
  after another; clusters of nodes in other blocks stand still for that sweep and arrive as one
  row per node and cluster. One sweep a level is enough at first, as the next levels go on
  merging; from the second iteration on, sweeps with new blocks follow until the objective
  stops rising.
* Refinement. Inside each cluster every node starts alone and joins a well-connected
  neighbour, so that what grows together is connected. A cluster too large for one block is
  refined in parts, which follow the regions.
* Aggregation. Sub-clusters become the nodes of the next level, and start it in the
  cluster that they were moved to.

An iteration ends when nothing moves any more; the next one starts from its
clusters. At the end clusters are split into their connected pieces, and any two that
would gain by becoming one are merged, until there are none.

Objectives (sums run over stored edges, both directions):

* ``rb`` (RB configuration) and the igraph flavour:
  Q = sum_c (I_c / W - resolution * (K_c / W)^2); a_v = strength, lam = resolution / W.
* ``modularity``: the same with resolution 1.
* ``cpm`` (Constant Potts Model): H = sum_c (I_c - resolution * n_c (n_c - 1) / 2);
  a_v = cell count, lam = resolution / 2 because I_c counts both stored directions.
"""

from __future__ import annotations

import math
import warnings
from collections import defaultdict, deque
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcell.functions.lineage import cut_lineage
from sparkcell.operators.graph import components_within
from sparkcell.session import ensure_package

OBJECTIVES = ("rb", "modularity", "cpm")
BLOCK_NODES = 20_000
BLOCK_EDGES = 1_000_000
# Far above what a shrinking graph needs; passing it means a fault, not a large input.
MAX_STEPS = 200
EPS = 1e-12
# Sweeps over several blocks end once one raises the objective by less than this share.
LEAST_RISE = 1e-4
# A region holds this share of a block's nodes on average, and never more than four times that.
REGION_SHARE = 1 / 32

NODE = ["node", "label", "a", "lam", "seed", "region"]
NODE_SCHEMA = "node long, label long, a double, lam double, seed long, region long, moved boolean"


def _slices(rows: pd.DataFrame, ids: pd.Index, to: np.ndarray) -> list[list[tuple[int, float]]]:
    """For each of ``ids`` its rows as (to, weight), in a fixed order."""
    at = ids.get_indexer(rows["node"])
    order = np.lexsort((to, at))
    pairs = list(zip(to[order].tolist(), rows["weight"].to_numpy()[order].tolist()))
    ends = np.cumsum(np.bincount(at, minlength=len(ids))).tolist()
    return [pairs[start:end] for start, end in zip([0, *ends], ends)]


def _move_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Move the nodes of one block until none gains; ``inside`` is each one's pull to its cluster before.

    Rows of kind 0 are nodes, of kind 1 edges within the block, and of kind 2 edges to a
    cluster outside it. Two nodes that are each alone, in different blocks, could swap
    places forever, so only the one with the larger label joins the other. After the first
    round only neighbours of nodes that moved are looked at again.
    """
    nodes = rows[rows["kind"] == 0].sort_values(["turn", "node"])
    known = rows[rows["kind"] != 1].drop_duplicates("label").sort_values("label")
    ids, clusters = pd.Index(nodes["node"]), pd.Index(known["label"])
    total, members = known["total"].tolist(), known["members"].tolist()
    start = clusters.get_indexer(nodes["label"])
    label = start.tolist()
    edges, far = rows[rows["kind"] == 1], rows[rows["kind"] == 2]
    inner = _slices(edges, ids, ids.get_indexer(edges["other"]))
    outer = _slices(far, ids, clusters.get_indexer(far["label"]))
    here = set(label)
    size, price = nodes["a"].tolist(), (nodes["a"] * nodes["lam"]).tolist()
    pulls = [sum(w for u, w in inner[v] if label[u] == own) + sum(w for c, w in outer[v] if c == own)
             - price[v] * (total[own] - size[v]) for v, own in enumerate(label)]
    queue, waiting = deque(range(len(ids))), [True] * len(ids)
    while queue:
        v = queue.popleft()
        waiting[v] = False
        own, cost = label[v], price[v]
        weights = {own: 0.0}
        for u, w in inner[v]:
            c = label[u]
            weights[c] = weights.get(c, 0.0) + w
        for c, w in outer[v]:
            if c == own or c in here or members[c] > 1 or members[own] > 1 or c < own:
                weights[c] = weights.get(c, 0.0) + w
        best, to = weights.pop(own) - cost * (total[own] - size[v]) + EPS, own
        for c, w in weights.items():
            gain = w - cost * total[c]
            if gain > best:
                best, to = gain, c
        if to != own:
            total[own] -= size[v]
            total[to] += size[v]
            members[own] -= 1
            members[to] += 1
            label[v] = to
            for u, _ in inner[v]:
                if not waiting[u] and label[u] != to:
                    waiting[u] = True
                    queue.append(u)
    return nodes[NODE].assign(label=clusters.to_numpy()[label], moved=start != np.array(label), inside=pulls)


def _refine_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Grow connected sub-clusters from single nodes; ``home`` names each node's.

    The block holds whole clusters, or parts of large ones, and at least the edges inside them. A
    node that is still alone and well connected to the rest of its cluster joins the
    sub-cluster with the best gain, if that is well connected too.
    """
    nodes = rows[rows["kind"] == 0].sort_values(["turn", "node"])
    ids, place = pd.Index(nodes["node"]), nodes["place"].to_numpy()
    edges = rows[rows["kind"] == 1]
    ends = ids.get_indexer(edges["other"])
    within = place[ids.get_indexer(edges["node"])] == place[ends]
    inner = _slices(edges[within], ids, ends[within])
    size = nodes["a"].tolist()
    whole = nodes.groupby("place")["a"].transform("sum").tolist()
    sub, alone = list(range(len(ids))), [True] * len(ids)
    # Weight from each sub-cluster to the rest of its cluster.
    out = [sum(w for _, w in near) for near in inner]
    for v, lam in enumerate(nodes["lam"].tolist()):
        total = whole[v]
        if not alone[v] or out[v] < lam * size[v] * (total - size[v]) - EPS:
            continue
        weights: dict[int, float] = defaultdict(float)
        for u, w in inner[v]:
            weights[sub[u]] += w
        best, to = -EPS, None
        for s, w in weights.items():
            gain = w - lam * size[v] * size[s]
            if gain > best and out[s] >= lam * size[s] * (total - size[s]) - EPS:
                best, to = gain, s
        if to is not None:
            out[to] += out[v] - 2 * weights[to]
            size[to] += size[v]
            sub[v] = to
            alone[v] = alone[to] = False
    return nodes[[*NODE, "moved"]].assign(home=ids.to_numpy()[sub])


def _turn(step: int) -> Column:
    """The place of a node in the order of its seed and step."""
    return F.xxhash64("seed", F.lit(step), "node")


def _kernel_rows(nodes: DataFrame, *edges: DataFrame) -> DataFrame:
    rows = nodes.withColumn("kind", F.lit(0))
    for kind, part in enumerate(edges, 1):
        rows = rows.unionByName(part.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return rows.fillna(0, [c for c in rows.columns if c != "block"])


def _moved(nodes: DataFrame, edges: DataFrame, step: int, n_blocks: int, settle: bool) -> DataFrame:
    """``nodes`` with the labels after one sweep, or with ``settle`` those at which the objective stops rising."""
    start, previous, reached = nodes, nodes, -math.inf
    for sweep in range(MAX_STEPS):
        totals = nodes.groupBy("label").agg(F.sum("a").alias("total"), F.count(F.lit(1)).alias("members"))
        known = nodes.select(*NODE).join(totals, "label")

        known = known.withColumn("block", F.pmod(F.xxhash64(F.lit(step), F.lit(sweep), "region"), F.lit(n_blocks)))
        pairs = edges.select(F.col("src").alias("node"), F.col("dst").alias("other"), "weight")
        if n_blocks == 1:
            parts = [pairs.withColumn("block", F.lit(0).cast("long"))]
        else:
            ends = known.select(F.col("node").alias("other"), "label", F.col("block").alias("there"))
            pairs = pairs.join(known.select("node", "block"), "node").join(ends, "other")
            away = (pairs.filter(F.col("block") != F.col("there")).groupBy("block", "node", "label")
                    .agg(F.sum("weight").alias("weight")))
            parts = [pairs.filter(F.col("block") == F.col("there")).select("node", "other", "weight", "block"),
                     away.join(totals, "label")]
        rows = _kernel_rows(known.withColumn("turn", _turn(step)), *parts)
        after = rows.groupBy("block").applyInPandas(_move_block, f"{NODE_SCHEMA}, inside double")
        if n_blocks == 1 or not settle:     # in one block all clusters could move, so nothing is left to do
            return after
        after = cut_lineage(after)
        # ``inside`` describes the labels that this sweep started from.
        value, moves = after.agg(F.sum("inside"), F.count_if("moved")).first()
        if not moves or value <= reached + LEAST_RISE * abs(value):
            best = nodes if value > reached else previous
            return best.withColumn("moved", F.lit(best is not start))
        previous, reached, nodes = nodes, value, after
    raise RuntimeError(f"clusters did not settle in {MAX_STEPS} sweeps")


def _refined(nodes: DataFrame, edges: DataFrame, step: int, n_blocks: int) -> DataFrame:
    """``nodes`` with ``home`` naming each one's connected sub-cluster of its cluster."""
    inner = edges.select(F.col("src").alias("node"), F.col("dst").alias("other"), "weight")
    if n_blocks == 1:
        placed = nodes.withColumn("place", F.xxhash64("label"))
        inner = inner.withColumn("place", F.lit(0).cast("long"))
    else:
        parts = nodes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).alias("parts"))
        part = F.xxhash64("label", F.pmod(F.xxhash64("region"), F.col("parts")))
        placed = nodes.join(parts, "label").withColumn("place", part)
        ends = placed.select(F.col("node").alias("other"), F.col("place").alias("to"))
        inner = (inner.join(placed.select("node", "place"), "node").join(ends, "other")
                 .filter(F.col("place") == F.col("to")).drop("to"))
    rows = _kernel_rows(placed.select(*NODE, "place", "moved").withColumn("turn", _turn(step)), inner)
    rows = rows.withColumn("block", F.pmod("place", F.lit(n_blocks)) if n_blocks > 1 else F.lit(0))
    return cut_lineage(rows.groupBy("block").applyInPandas(_refine_block, f"{NODE_SCHEMA}, home long"))


def _joined_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Edges between groups of nodes, from ``names`` (node, name); those inside a group go."""
    return cut_lineage(edges.join(names.select(F.col("node").alias("src"), F.col("name").alias("s")), "src")
                       .join(names.select(F.col("node").alias("dst"), F.col("name").alias("d")), "dst")
                       .filter(F.col("s") != F.col("d")).groupBy(F.col("s").alias("src"), F.col("d").alias("dst"))
                       .agg(F.sum("weight").alias("weight")))


def _joined_nodes(nodes: DataFrame, name: str) -> DataFrame:
    """One node for each group of ``name``."""
    first = [F.min(c).alias(c) for c in ("label", "lam", "seed", "region")]
    return (nodes.groupBy(F.col(name).alias("group")).agg(F.sum("a").alias("a"), *first)
            .select(F.col("group").alias("node"), "label", "a", "lam", "seed", "region"))


def _regions(nodes: DataFrame, edges: DataFrame, n_nodes: int) -> DataFrame:
    """(node, region): groups of nodes that hang together.

    Each round one name in eight is a centre and the others join the centre that they are
    linked to most closely for its size.
    """
    names, sizes, n_names = None, nodes.select("node", F.lit(1).alias("size")), n_nodes
    for turn in range(MAX_STEPS):
        def centre(name: str) -> Column:
            return F.pmod(F.xxhash64(F.lit(turn), F.col(name)), F.lit(8)) == 0

        near = edges.filter(~centre("src") & centre("dst")).join(sizes.withColumnRenamed("node", "dst"), "dst")
        best = near.groupBy(F.col("src").alias("node")).agg(F.max_by("dst", F.struct(F.col("weight") / F.col("size"), "dst")).alias("to"))
        step = cut_lineage(sizes.join(best, "node", "left").select("node", "size", F.coalesce("to", "node").alias("name")))
        names = cut_lineage(_renamed(names, step) if names else step.select("node", "name"))
        sizes = cut_lineage(step.groupBy(F.col("name").alias("node")).agg(F.sum("size").alias("size")))
        before, n_names = n_names, sizes.count()
        if n_names * BLOCK_NODES * REGION_SHARE <= n_nodes or n_names > 0.9 * before:
            break
        edges = _joined_edges(edges, step)
    parts = F.ceil(F.col("size") / F.lit(4 * BLOCK_NODES * REGION_SHARE))
    return (names.join(sizes.select(F.col("node").alias("name"), parts.alias("parts")), "name")
            .select("node", F.xxhash64("name", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("region")))


def _renamed(names: DataFrame, step: DataFrame) -> DataFrame:
    """(node, name) after each name is replaced by its own in ``step``."""
    step = step.select(F.col("node").alias("name"), F.col("name").alias("next"))
    return names.join(step, "name").select("node", F.col("next").alias("name"))


def _merged(nodes: DataFrame, edges: DataFrame, names: DataFrame) -> DataFrame:
    """``names`` after merging clusters, here the nodes, until no two would gain by it.

    Each round merges the pairs that are each other's best partner.
    """
    for _ in range(MAX_STEPS):
        ends = nodes.select("node", "a", "lam")
        gains = (edges.join(ends.select(F.col("node").alias("src"), F.col("a").alias("b"), "lam"), "src")
                 .join(ends.select(F.col("node").alias("dst"), "a"), "dst")
                 .withColumn("gain", F.col("weight") - F.col("lam") * F.col("a") * F.col("b"))
                 .filter(F.col("gain") > EPS))
        pair = F.struct("gain", F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
        best = gains.groupBy("src").agg(F.max(pair).alias("best"))
        pairs = cut_lineage(best.groupBy("best.low", "best.high").agg(F.count(F.lit(1)).alias("n")).filter("n = 2"))
        if pairs.isEmpty():
            return names
        step = (nodes.join(pairs.select(F.col("high").alias("node"), "low"), "node", "left")
                .withColumn("name", F.coalesce("low", "node")))
        names = cut_lineage(_renamed(names, step))
        edges = _joined_edges(edges, step)
        nodes = cut_lineage(_joined_nodes(step, "name"))
    raise RuntimeError(f"clusters still gained by merging after {MAX_STEPS} rounds")


def optimized(nodes: DataFrame, edges: DataFrame, n_iterations: int = 2) -> DataFrame:
    """(node, label) for nodes (node, a, lam, seed) and edges (src, dst, weight) in both directions.

    Sizes, resolution and seed belong to the node, so one call may hold many graphs that
    share no edge, each with its own.
    """
    ensure_package(nodes.sparkSession)
    base = cut_lineage(nodes.select("node", F.col("node").alias("label"), F.col("a").cast("double").alias("a"),
                                    F.col("lam").cast("double").alias("lam"), F.col("seed").cast("long").alias("seed"),
                                    F.col("node").alias("region")))
    base_edges = cut_lineage(edges.filter(F.col("weight").isNotNull() & (F.col("src") != F.col("dst")))
                             .select("src", "dst", F.col("weight").cast("double").alias("weight")))
    n_base, n_edges, step = base.count(), base_edges.count(), 0
    if n_base > BLOCK_NODES or n_edges > BLOCK_EDGES:
        base = cut_lineage(base.drop("region").join(_regions(base, base_edges, n_base), "node").select(*NODE))
    names = clusters = None
    for iteration in range(n_iterations):
        level, level_edges, n_nodes, steps = base, base_edges, n_base, []
        while True:
            step += 1
            n_blocks = max(1, math.ceil(level_edges.count() / BLOCK_EDGES), math.ceil(n_nodes / BLOCK_NODES))
            level = _moved(level, level_edges, step, n_blocks, iteration > 0)
            level = _refined(level if n_blocks == 1 else cut_lineage(level), level_edges, step, n_blocks)
            n_subs, n_moved = level.agg(F.count_if(F.col("node") == F.col("home")), F.count_if("moved")).first()
            if not steps:
                base = level.select(*NODE)
                if iteration and not n_moved:
                    break
            steps.append(level.select("node", F.col("home").alias("name")))
            if n_subs == n_nodes or (len(steps) > 1 and not n_moved):
                steps[-1] = level.select("node", F.col("node").alias("name"))
                break
            n_nodes = n_subs
            level_edges = _joined_edges(level_edges, steps[-1])
            level = _joined_nodes(level, "home")
        if not steps:                       # the clusters of the iteration before stand
            break
        names, clusters, cluster_edges = reduce(_renamed, steps), level, level_edges
        if iteration + 1 < n_iterations:
            labels = _renamed(names, level.select("node", F.col("label").alias("name")))
            base = cut_lineage(base.drop("label").join(labels.withColumnRenamed("name", "label"), "node").select(*NODE))
    pieces = cut_lineage(components_within(clusters.select("node"), cluster_edges, clusters.select("node", "label"))
                         .select("node", F.col("piece").alias("name")))
    merged = _merged(_joined_nodes(clusters.join(pieces, "node"), "name"), _joined_edges(cluster_edges, pieces),
                     _renamed(names, pieces))
    smallest = merged.groupBy("name").agg(F.min("node").alias("label"))
    return merged.join(smallest, "name").select("node", "label")


def leiden_runs(nodes: DataFrame, edges: DataFrame, runs: list[tuple[str, float, int]],
                n_iterations: int = 2) -> DataFrame:
    """(run, node, label) for several runs over one graph, all in the same Spark steps.

    ``runs`` holds an objective, resolution and seed each; ``run`` is its place in the
    list. ``nodes`` and ``edges`` are those of ``leiden``.
    """
    edges = cut_lineage(edges.filter(F.col("weight").isNotNull()).select("src", "dst", "weight"))
    weight = float(edges.agg(F.sum("weight")).first()[0] or 0.0)
    settings = []
    for run, (objective, resolution, seed) in enumerate(runs):
        if objective not in OBJECTIVES:
            raise ValueError(f"unknown objective {objective!r}; expected one of {OBJECTIVES}")
        if objective == "modularity" and resolution != 1.0:
            warnings.warn(f"the modularity objective has no resolution; ignoring resolution={resolution}", stacklevel=3)
            resolution = 1.0
        lam = resolution / 2 if objective == "cpm" else resolution / weight if weight else 0.0
        settings.append(F.struct(F.lit(run).cast("long").alias("run"), F.lit(float(lam)).alias("lam"),
                                 F.lit(seed).cast("long").alias("seed"), F.lit(objective == "cpm").alias("counts")))
    bits = (len(runs) - 1).bit_length()

    def own(name: str) -> Column:
        """The node's id in its run."""
        return F.col(name) * F.lit(2 ** bits) + F.col("run.run")

    strength = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength"))
    sized = (nodes.select("node").distinct().join(strength, "node", "left").withColumn("run", F.explode(F.array(*settings)))
             .select(own("node").alias("node"), "run.lam", "run.seed",
                     F.when(F.col("run.counts"), 1.0).otherwise(F.coalesce("strength", F.lit(0.0))).alias("a")))
    spread = (edges.withColumn("run", F.explode(F.array(*settings)))
              .select(own("src").alias("src"), own("dst").alias("dst"), "weight"))
    return optimized(sized, spread, n_iterations).select(
        F.col("node").bitwiseAND(F.lit(2 ** bits - 1)).cast("int").alias("run"),
        F.shiftright("node", bits).alias("node"), F.shiftright("label", bits).alias("label"))


def leiden(nodes: DataFrame, edges: DataFrame, objective: str = "rb",
           resolution: float = 1.0, seed: int = 0, n_iterations: int = 2) -> DataFrame:
    """Cluster the graph; returns (node, label) with connected clusters.

    ``nodes`` has column ``node`` (every graph cell, isolated ones included); ``edges`` (src,
    dst, weight) stores both directions. Labels are the smallest member's node id; use
    ``cluster_labels`` for the '0', '1', ... numbering.
    """
    return leiden_runs(nodes, edges, [(objective, resolution, seed)], n_iterations).select("node", "label")
