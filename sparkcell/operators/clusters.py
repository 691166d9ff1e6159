"""Cluster labels and descriptions of a clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkcell.functions.lineage import cut_lineage
from sparkcell.functions.ranking import add_positions
from sparkcell.operators.graph import components_within


def cluster_labels(membership: DataFrame, key: str = "cell_idx", group: str = "label") -> DataFrame:
    """Number groups '0', '1', ... by falling size, ties by smallest member key.

    ``membership`` holds one row per member: (key, group). Returns
    (key, cluster).
    """
    sizes = (membership.groupBy(group)
             .agg(F.count(F.lit(1)).alias("_size"), F.min(key).alias("_first")))
    ranked = add_positions(sizes, [F.desc("_size"), F.asc("_first")], name="_rank")
    return (membership.join(ranked.select(group, "_rank"), group)
            .select(key, F.col("_rank").cast("string").alias("cluster")))


def partition_quality(edges: DataFrame, labels: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Objective values of a clustering: modularity, rb and cpm.

    ``edges`` (src, dst, weight) stores both directions; ``labels``
    (node, cluster) lists every cell, cells without edges included (they
    count in n_c only). Returns (objective, resolution, value).
    """
    lab_s = labels.select(F.col("node").alias("src"), F.col("cluster").alias("_cs"))
    lab_d = labels.select(F.col("node").alias("dst"), F.col("cluster").alias("_cd"))
    e = edges.join(lab_s, "src").join(lab_d, "dst")
    internal = (e.filter(F.col("_cs") == F.col("_cd")).groupBy(F.col("_cs").alias("cluster"))
                .agg(F.sum("weight").alias("i")))
    strength = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("k"))
    per = (labels.join(strength, "node", "left").groupBy("cluster")
           .agg(F.coalesce(F.sum("k"), F.lit(0.0)).alias("k"), F.count(F.lit(1)).alias("n"))
           .join(internal, "cluster", "left")
           .withColumn("i", F.coalesce(F.col("i"), F.lit(0.0))))
    terms = per.select("i", "k", "n")
    totals = terms.agg(F.sum("k").alias("W"), F.sum("i").alias("I"),
                       F.sum(F.col("k") * F.col("k")).alias("K2"),
                       F.sum(F.col("n") * (F.col("n") - 1) / 2.0).alias("P"))
    res = F.lit(float(resolution))
    mod = F.col("I") / F.col("W") - F.col("K2") / (F.col("W") * F.col("W"))
    rb = F.col("I") / F.col("W") - res * F.col("K2") / (F.col("W") * F.col("W"))
    cpm = F.col("I") - res * F.col("P")
    return totals.select(F.explode(F.array(
        F.struct(F.lit("modularity").alias("objective"), res.alias("resolution"),
                 mod.alias("value")),
        F.struct(F.lit("rb").alias("objective"), res.alias("resolution"), rb.alias("value")),
        F.struct(F.lit("cpm").alias("objective"), res.alias("resolution"), cpm.alias("value")),
    )).alias("q")).select("q.*")


def cluster_connectivity(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(cluster, n_cells, n_pieces): connected pieces of each cluster."""
    lab = labels.select("node", F.col("cluster").alias("label"))
    pieces = components_within(labels.select("node"), edges, lab)
    return (pieces.groupBy(F.col("label").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.countDistinct("piece").alias("n_pieces")))


def sample_composition(clusters: DataFrame, cells: DataFrame) -> DataFrame:
    """(cluster, sample_id, n_cells, share_of_cluster, share_of_sample)."""
    joined = clusters.join(cells.select("cell_idx", "sample_id"), "cell_idx")
    counts = joined.groupBy("cluster", "sample_id").agg(F.count(F.lit(1)).alias("n_cells"))
    per_cluster = counts.groupBy("cluster").agg(F.sum("n_cells").alias("_cs"))
    per_sample = counts.groupBy("sample_id").agg(F.sum("n_cells").alias("_ss"))
    return (counts.join(per_cluster, "cluster").join(per_sample, "sample_id")
            .select("cluster", "sample_id", F.col("n_cells").cast("long"),
                    (F.col("n_cells") / F.col("_cs")).alias("share_of_cluster"),
                    (F.col("n_cells") / F.col("_ss")).alias("share_of_sample")))


def cluster_mean_scores(scores: DataFrame, clusters: DataFrame) -> DataFrame:
    """(cluster, pc, n_cells, mean_score) from long scores (cell_idx, pc, score)."""
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_cells"))
    means = (scores.join(clusters, "cell_idx").groupBy("cluster", "pc")
             .agg(F.avg("score").alias("mean_score")))
    return (means.join(sizes, "cluster")
            .select("cluster", "pc", F.col("n_cells").cast("long"), "mean_score"))


def cluster_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """How strongly each two linked clusters are joined against chance, and what merging them would gain.

    ``edges`` (src, dst, weight) stores both directions and ``labels`` (node, cluster) holds
    number labels. Returns (cluster_a, cluster_b, weight, expected, link_ratio, merge_gain)
    with the lower number first; ``merge_gain`` is the change of the modularity objective at
    resolution 1. Edges without a weight or with an unlabelled end don't count.
    """
    number = F.col("cluster").cast("long")
    linked = (edges.filter(F.col("weight").isNotNull())
              .join(labels.select(F.col("node").alias("src"), number.alias("a")), "src")
              .join(labels.select(F.col("node").alias("dst"), number.alias("b")), "dst")
              .groupBy("a", "b").agg(F.sum("weight").alias("weight")))
    linked = cut_lineage(linked)
    strengths = linked.groupBy("a").agg(F.sum("weight").alias("k"))
    total = linked.agg(F.sum("weight")).first()[0] or 0.0
    pairs = (linked.filter(F.col("a") != F.col("b"))
             .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("weight").alias("weight")))
    expected = 2 * F.col("k_a") * F.col("k_b") / F.lit(float(total))
    return (pairs.join(strengths.withColumnRenamed("k", "k_a"), "a")
            .join(strengths.select(F.col("a").alias("b"), F.col("k").alias("k_b")), "b")
            .withColumn("expected", expected)
            .select(F.col("a").cast("string").alias("cluster_a"), F.col("b").cast("string").alias("cluster_b"), "weight",
                    "expected", (F.col("weight") / F.col("expected")).alias("link_ratio"),
                    ((F.col("weight") - F.col("expected")) / F.lit(float(total))).alias("merge_gain")))


def voted_clusters(neighbors: DataFrame, clusters: DataFrame) -> DataFrame:
    """(cell_idx, cluster, share, nearest_distance): each source's most frequent cluster among its neighbours.

    ``neighbors`` has (src, dst, distance) and ``clusters`` (cell_idx, cluster) with number
    labels, one row per cell. Ties go to the lowest number; ``share`` is the winner's part of the votes.
    """
    votes = (neighbors.join(clusters.select(F.col("cell_idx").alias("dst"), "cluster"), "dst")
             .groupBy("src", "cluster").agg(F.count(F.lit(1)).alias("n"), F.min("distance").alias("distance")))
    winner = F.max(F.struct("n", (-F.col("cluster").cast("long")).alias("order"), "cluster"))
    return (votes.groupBy("src")
            .agg(winner.alias("won"), F.sum("n").alias("votes"), F.min("distance").alias("nearest_distance"))
            .select(F.col("src").alias("cell_idx"), "won.cluster", (F.col("won.n") / F.col("votes")).alias("share"),
                    "nearest_distance"))


def pseudobulk(entries: DataFrame, clusters: DataFrame, samples: DataFrame, genes: DataFrame) -> DataFrame:
    """Raw counts summed by cluster and library: one row per profile and gene with an entry in it.

    ``entries`` has (cell_idx, gene_idx, value), ``clusters`` (cell_idx, cluster) and ``samples``
    (cell_idx, sample_id), both with one row per cell, and ``genes`` (gene_idx, gene_id).
    ``n_cells`` also counts cells without entries. ``per_million`` is the gene's part of the profile's sum, null where that sum is zero.
    """
    profile = ["cluster", "sample_id"]
    cells = clusters.select("cell_idx", "cluster").join(samples.select("cell_idx", "sample_id"), "cell_idx")
    sizes = cells.groupBy(profile).agg(F.count(F.lit(1)).alias("n_cells"))
    sums = (entries.select("cell_idx", "gene_idx", "value").join(cells, "cell_idx").groupBy(*profile, "gene_idx")
            .agg(F.count(F.lit(1)).alias("n_expressing"), F.sum("value").cast("double").alias("total")))
    # A profile has at most one row per gene here, so the window stays small.
    whole = F.sum("total").over(Window.partitionBy(profile))
    return (sums.withColumn("per_million", F.try_divide(F.col("total") * 1e6, whole))
            .join(sizes, profile).join(genes.select("gene_idx", "gene_id"), "gene_idx")
            .select(*profile, "gene_idx", "gene_id", "n_cells", "n_expressing", "total", "per_million"))
