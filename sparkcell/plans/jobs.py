"""Ready-to-run jobs over a data folder, one function per result.

Every function takes a session and the folder holding the input Parquet
tables and returns a DataFrame. Jobs that write (stage outputs, round trips,
streams) write below the shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.functions.lineage import cut_lineage
from sparkcell.operators import features as feat
from sparkcell.operators.agreement import adjusted_rand_index
from sparkcell.operators.axes import axis_positions, cell_vectors, chosen_ids, feature_table, resolve_axis_ids
from sparkcell.operators.cell_lists import (cell_list_problems, kept_cells, read_cell_list,
                                            resolve_cell_list)
from sparkcell.operators.clusters import (cluster_connectivity, cluster_graph, cluster_mean_scores,
                                          partition_quality, pseudobulk, sample_composition, voted_clusters)
from sparkcell.operators.connectivities import (connectivities_gauss, connectivities_umap,
                                                 neighbor_graph)
from sparkcell.operators.embedding import (as_points, dense_points, embedding_entries,
                                           embedding_problems, valid_points)
from sparkcell.operators.graph import connected_components
from sparkcell.operators.graph_checks import check_graph
from sparkcell.operators.ingest import (count_entries, layered_entries, merge_counts,
                                        quarantine_counts, read_count_matrix, require_layer)
from sparkcell.operators.leiden import leiden_runs
from sparkcell.operators.markers import cluster_markers
from sparkcell.operators.neighbors import effective_k, knn_approx, knn_exact, knn_recall, nearest_known
from sparkcell.operators.normalize import normalize_log1p, normalize_total
from sparkcell.operators.pca import pca_scores, positioned_vectors, scores_long
from sparkcell.operators.qc import cell_list_reasons, cell_qc_metrics, gene_detection_stats, late_rows_by_sample
from sparkcell.operators.validate import exported_texts, pca_submission_summary, validate_pca_submissions
from sparkcell.plans import stages
from sparkcell.plans.chain import ChainParams, run_chain
from sparkcell.session import scratch_path, work_dir
from sparkcell.sources.cell_list_io import write_cell_list
from sparkcell.sources.csc import (csc_blocks_to_entries, matrix_to_csc_blocks, read_csc,
                                   write_csc)
from sparkcell.sources.fs import exists, fingerprint
from sparkcell.sources.graph_io import read_graph, write_graph
from sparkcell.sources.tables import Tables
from sparkcell.sources.tsv import read_matrix_texts, read_vectors_tsv, write_matrix_texts, write_vectors_tsv
from sparkcell.streaming.arrivals import hourly_arrivals, stream_arrival_partials
from sparkcell.streaming.ingest import (current_counts, daily_changes, running_cell_totals,
                                        running_gene_moments, stream_counts)
from sparkcell.streaming.pca_checks import stream_pca_violations, streamed_violations

K = 15
N_TOP = 2000
N_COMPONENTS = 50
SEED = 0
# Bumped whenever a stream state, sink or stage layout changes: a checkpoint only
# resumes the query that wrote it, and a run folder only the chain that wrote it.
RUN_LAYOUT = 5
CHAIN_TABLES = ["umi_counts", "cell_barcodes", "gene_annotations", "cell_lists"]


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _run_key(spark: SparkSession, base: str, tables: list[str], *parts) -> str:
    """Names a run by its folder, its input files as they are now, and its parameters."""
    t = _t(spark, base)
    text = "|".join([base.rstrip("/"), *(fingerprint(spark, t.path(name)) for name in tables), *map(str, parts)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


# --- ingest -----------------------------------------------------------------------

def merged_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current count table (latest valid delivery per key); written with its quarantine."""
    t = _t(spark, base)
    out = scratch_path(spark, "merged-counts")
    merge_counts(t.umi_counts, t.cell_barcodes, t.gene_annotations) \
        .write.mode("overwrite").parquet(f"{out}/current")
    quarantine_counts(t.umi_counts, t.cell_barcodes, t.gene_annotations) \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/current")


def quarantined_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count rows that cannot enter the matrix, with their first failing rule."""
    t = _t(spark, base)
    return quarantine_counts(t.umi_counts, t.cell_barcodes, t.gene_annotations)


def count_matrix(spark: SparkSession, base: str, layer: str = "counts") -> DataFrame:
    """One layer of the settled count matrix with both ids."""
    t = _t(spark, base)
    return read_count_matrix(t.umi_counts, t.cell_barcodes, t.gene_annotations, layer)


def axis_ids(spark: SparkSession, base: str) -> DataFrame:
    """Positions and string ids of both matrix axes."""
    t = _t(spark, base)
    return resolve_axis_ids(t.cell_barcodes, t.gene_annotations)


def stored_matrix_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids of three stored matrices over the same axes: with several id lists, with one, and with none."""
    t = _t(spark, base)
    genes = t.gene_annotations.select("gene_idx", F.col("gene_id").alias("feature_ids"), F.col("gene_name").alias("genes"))
    cells = t.cell_barcodes.select("cell_idx", F.col("cell_id").alias("barcodes"))
    matrices = {"both": (genes, cells), "genes": (genes.drop("feature_ids"), cells),
                "bare": (genes.select("gene_idx"), cells.select("cell_idx"))}
    axes = [chosen_ids(axis, key, lists, prefix).select(F.lit(matrix).alias("matrix"), F.lit(name).alias("axis"), "pos", "id")
            for matrix, pair in matrices.items()
            for axis, (name, key, lists, prefix) in zip(pair, (("gene", "gene_idx", ("feature_ids", "genes"), "gene_"),
                                                               ("cell", "cell_idx", ("barcodes",), "cell_")))]
    return reduce(DataFrame.unionByName, axes)


def gene_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature annotation written with a normalised matrix."""
    return feature_table(_t(spark, base).gene_annotations)


def sparse_cell_vectors(spark: SparkSession, base: str) -> DataFrame:
    """One sparse count vector per cell (empty arrays for cells without entries)."""
    t = _t(spark, base)
    entries = count_entries(t.umi_counts, t.cell_barcodes, t.gene_annotations)
    return cell_vectors(entries, t.cell_barcodes)


def cell_qc(spark: SparkSession, base: str) -> DataFrame:
    """Per-cell totals, detected genes and unspliced totals."""
    t = _t(spark, base)
    layers = ["counts", "unspliced"]
    for layer in layers:
        require_layer(t.umi_counts, layer)
    return cell_qc_metrics(layered_entries(t.umi_counts, t.cell_barcodes, t.gene_annotations, layers),
                           t.cell_barcodes)


def gene_detection(spark: SparkSession, base: str) -> DataFrame:
    """Per-gene detection counts, totals and means over all cells."""
    t = _t(spark, base)
    counts = count_entries(t.umi_counts, t.cell_barcodes, t.gene_annotations)
    return gene_detection_stats(counts, t.gene_annotations, t.cell_barcodes.count())


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per library: rows arriving more than seven days after sequencing."""
    return late_rows_by_sample(_t(spark, base).umi_counts)


# --- cell lists -------------------------------------------------------------------

def cell_list_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every kept-cell list as stripped ids in list order."""
    return read_cell_list(_t(spark, base).cell_lists)


def resolved_cell_lists(spark: SparkSession, base: str) -> DataFrame:
    """Lists resolved to cells; the problem lines are written alongside."""
    t = _t(spark, base)
    out = scratch_path(spark, "resolved-lists")
    cell_list_problems(t.cell_lists, t.cell_barcodes).write.mode("overwrite") \
        .parquet(f"{out}/problems")
    resolve_cell_list(t.cell_lists, t.cell_barcodes).write.mode("overwrite") \
        .parquet(f"{out}/resolved")
    return spark.read.parquet(f"{out}/resolved")


def cell_list_problem_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that name no cell, repeat an id, or name several cells."""
    t = _t(spark, base)
    return cell_list_problems(t.cell_lists, t.cell_barcodes)


def built_cell_list(spark: SparkSession, base: str) -> DataFrame:
    """Every cell with its reason to stay off the kept-cell list; the others' ids are written as one."""
    reasons = cell_list_reasons(cell_qc(spark, base), _t(spark, base).cell_barcodes)
    out = scratch_path(spark, "cell-list")
    reasons.write.parquet(f"{out}/reasons")
    reasons = spark.read.parquet(f"{out}/reasons")
    write_cell_list(reasons.filter("reason IS NULL"), f"{out}/list")
    return reasons


# --- normalisation and gene selection ---------------------------------------------

def scaled_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every cell scaled to sum to 10,000 (no log)."""
    t = _t(spark, base)
    entries = count_entries(t.umi_counts, t.cell_barcodes, t.gene_annotations)
    return normalize_total(entries, 1e4)


def _normalized(spark: SparkSession, base: str, out_dir: str | None = None, layer: str = "counts"):
    t = _t(spark, base)
    return stages.normalize_job(t.umi_counts, t.cell_barcodes, t.gene_annotations, t.cell_lists,
                                layer=layer, out_dir=out_dir)


def normalized_matrix(spark: SparkSession, base: str, layer: str = "counts") -> DataFrame:
    """Stage job: listed cells scaled to 10,000 and log1p-transformed (written)."""
    out = scratch_path(spark, "normalize")
    _normalized(spark, base, out, layer)
    m = spark.read.parquet(f"{out}/normalized/entries")
    cells = spark.read.parquet(f"{out}/normalized/cells")
    return (m.join(cells.select("cell_pos", "cell_idx"), "cell_idx")
            .select("cell_pos", "cell_idx", "gene_idx", "value"))


def normalized_unspliced(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: the unspliced layer normalised by itself (written)."""
    return normalized_matrix(spark, base, "unspliced")


def dispersion_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-gene binned-dispersion statistics of the normalised matrix."""
    res = _normalized(spark, base)
    return feat.gene_dispersion_stats(res.matrix.entries, res.matrix.genes,
                                      res.matrix.cells.count(), N_TOP)


def residual_variance_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-gene Pearson residual variance of the kept cells' raw counts."""
    res = _normalized(spark, base)
    return feat.pearson_residual_stats(res.counts, res.matrix.genes, res.matrix.cells.count(),
                                       N_TOP)


def _selected(spark: SparkSession, base: str, flavor: str, out_dir: str | None = None):
    res = _normalized(spark, base)
    return stages.select_features_job(res.matrix, res.counts, flavor, N_TOP, out_dir=out_dir)


def seurat_selected_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: normalised matrix cut to the top genes by binned dispersion (written)."""
    out = scratch_path(spark, "select-seurat")
    _selected(spark, base, "seurat", out)
    return spark.read.parquet(f"{out}/selected/entries").select("cell_idx", "gene_idx", "value")


def pearson_selected_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: normalised matrix cut to the top genes by residual variance (written)."""
    out = scratch_path(spark, "select-pearson")
    _selected(spark, base, "pearson_residuals", out)
    return spark.read.parquet(f"{out}/selected/entries").select("cell_idx", "gene_idx", "value")


def per_library_hvg(spark: SparkSession, base: str, n_top: int = 200) -> DataFrame:
    """Binned-dispersion gene selection within each library's kept cells."""
    res = _normalized(spark, base)
    t = _t(spark, base)
    kept = res.matrix.cells.join(t.cell_barcodes.select("cell_idx", "sample_id"), "cell_idx")
    return feat.seurat_per_group(res.matrix.entries, kept.select("cell_idx", "sample_id"),
                                 t.gene_annotations, n_top, group="sample_id")


# --- PCA --------------------------------------------------------------------------

def _pca(spark: SparkSession, base: str, solver: str = "arpack", out_dir: str | None = None):
    sel = _selected(spark, base, "pearson_residuals")
    return stages.pca_job(sel.matrix, N_COMPONENTS, solver, SEED, out_dir=out_dir)


def exact_pca_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: exact PCA scores (cell_idx, cell_id, pc, score); TSVs written."""
    out = scratch_path(spark, "pca-exact")
    return _pca(spark, base, "arpack", out).score_rows()


def randomized_pca_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: seeded randomized PCA scores; TSVs written."""
    out = scratch_path(spark, "pca-randomized")
    return _pca(spark, base, "randomized", out).score_rows()


def exact_pca_loadings(spark: SparkSession, base: str) -> DataFrame:
    """Unit-length gene loadings of the exact PCA."""
    return _pca(spark, base).loadings


def exact_pca_variance(spark: SparkSession, base: str) -> DataFrame:
    """Explained variance and ratio per component of the exact PCA."""
    return _pca(spark, base).spectrum


def randomized_pca_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per component: exact and randomized variance, relative error, loading cosine."""
    sel = _selected(spark, base, "pearson_residuals")
    exact = stages.pca_job(sel.matrix, N_COMPONENTS, "arpack", SEED)
    approx = stages.pca_job(sel.matrix, N_COMPONENTS, "randomized", SEED)
    ev, av = exact.model.variance, approx.model.variance
    cos = np.abs(np.sum(exact.model.loadings * approx.model.loadings, axis=0))
    pdf = pd.DataFrame({"pc": np.arange(1, len(ev) + 1, dtype=np.int32),
                        "exact_variance": ev, "approx_variance": av,
                        "rel_error": np.abs(av - ev) / ev, "cosine": cos})
    return spark.createDataFrame(pdf, "pc int, exact_variance double, approx_variance double, "
                                      "rel_error double, cosine double")


def projected_new_cells(spark: SparkSession, base: str) -> DataFrame:
    """Cells outside the kept list placed in the fitted PCA space."""
    return scores_long(_new_cell_scores(spark, base, _pca(spark, base)))


def _new_cell_scores(spark: SparkSession, base: str, fit: stages.PCAResult) -> DataFrame:
    """(cell_idx, scores) of every cell outside the kept list, those without counts included."""
    t = _t(spark, base)
    kept = kept_cells(t.cell_lists, t.cell_barcodes, "qc_pass").select("cell_idx")
    new_cells = t.cell_barcodes.select("cell_idx").join(kept, "cell_idx", "left_anti")
    counts = count_entries(t.umi_counts, t.cell_barcodes, t.gene_annotations)
    new_entries = normalize_log1p(counts.join(new_cells, "cell_idx", "left_semi"))
    genes = spark.createDataFrame(pd.DataFrame({"gene_idx": fit.model.gene_idx,
                                                "gene_id": fit.model.gene_id}),
                                  "gene_idx long, gene_id string")
    cut = new_entries.join(F.broadcast(genes.select("gene_idx")), "gene_idx", "left_semi")
    vectors = positioned_vectors(cut, new_cells, genes)
    return pca_scores(vectors, fit.model)


# --- neighbours -------------------------------------------------------------------

def _points(spark: SparkSession, base: str):
    t = _t(spark, base)
    valid = cut_lineage(valid_points(t.cell_embeddings, t.cell_barcodes))
    return valid, as_points(valid)


def exact_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Exact 15-nearest neighbours of every valid embedded cell."""
    _, pts = _points(spark, base)
    return knn_exact(pts, K).select("src", "rank", "dst", "distance")


def approximate_neighbors(spark: SparkSession, base: str) -> DataFrame:
    """Seeded approximate 15-nearest neighbours of every valid embedded cell."""
    _, pts = _points(spark, base)
    return knn_approx(pts, K, SEED).select("src", "dst", "rank", "distance")


def neighbor_recall(spark: SparkSession, base: str) -> DataFrame:
    """Per cell: exact neighbours found by the approximate search."""
    _, pts = _points(spark, base)
    n = pts.count()
    exact = cut_lineage(knn_exact(pts, K, n_points=n))
    approx = cut_lineage(knn_approx(pts, K, SEED, n_points=n))
    return knn_recall(approx, exact, pts, effective_k(K, n))


def umap_weights(spark: SparkSession, base: str) -> DataFrame:
    """Fuzzy-union weights of the exact neighbour graph."""
    _, pts = _points(spark, base)
    n = pts.count()
    nn = cut_lineage(knn_exact(pts, K, n_points=n))
    return connectivities_umap(nn, effective_k(K, n))


def gauss_weights(spark: SparkSession, base: str) -> DataFrame:
    """Adaptive Gaussian weights of the exact neighbour graph."""
    _, pts = _points(spark, base)
    nn = cut_lineage(knn_exact(pts, K))
    return connectivities_gauss(nn)


def _neighbors(spark: SparkSession, base: str, flavor: str, out_dir: str | None = None):
    t = _t(spark, base)
    return stages.neighbors_job(t.cell_embeddings, t.cell_barcodes, K, flavor, SEED,
                                out_dir=out_dir)


def umap_neighbor_graph(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: 15-NN graph with fuzzy-set weights (written with the id list)."""
    return _neighbors(spark, base, "umap", scratch_path(spark, "neighbors-umap")).graph


def gauss_neighbor_graph(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: 15-NN graph with adaptive Gaussian weights (written with the id list)."""
    return _neighbors(spark, base, "gauss", scratch_path(spark, "neighbors-gauss")).graph


def vector_neighbor_graph(spark: SparkSession, base: str) -> DataFrame:
    """Exact 15-NN graph of the dense vector table with fuzzy-set weights."""
    pts = cut_lineage(dense_points(_t(spark, base).embeddings))
    n = pts.count()
    nn = cut_lineage(knn_exact(pts, K, n_points=n))
    return neighbor_graph(nn, connectivities_umap(nn, effective_k(K, n)), keep_all=True)


def graph_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rule violations of the umap neighbour graph (no rows for a right graph)."""
    nb = _neighbors(spark, base, "umap")
    return check_graph(nb.graph, nb.k)


def neighbor_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the umap neighbour graph."""
    nb = _neighbors(spark, base, "umap")
    nodes = nb.cells.select(F.col("cell_idx").alias("node"))
    comps = connected_components(nodes, nb.graph.select("src", "dst"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("cell_idx"), "component", "component_size")


def embedding_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Embedding rows unusable as points, with their first failing rule."""
    t = _t(spark, base)
    return embedding_problems(t.cell_embeddings, t.cell_barcodes)


def sparse_embedding(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero coordinates of the valid embedding points."""
    valid, _ = _points(spark, base)
    return embedding_entries(valid)


# --- clustering -------------------------------------------------------------------

def _clusters(spark: SparkSession, base: str, flavor: str = "leidenalg",
              partition_type: str = "RBConfiguration", resolution: float = 1.0,
              seed: int = SEED, out_dir: str | None = None, nb=None):
    nb = nb or _neighbors(spark, base, "umap")
    return stages.cluster_job(nb.graph, nb.cells, resolution, seed, flavor, partition_type,
                              out_dir=out_dir), nb


def igraph_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: Leiden clusters, igraph flavour (modularity with resolution)."""
    res, _ = _clusters(spark, base, "igraph", out_dir=scratch_path(spark, "cluster-igraph"))
    return res.clusters


def rb_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: Leiden clusters under the RB configuration objective."""
    res, _ = _clusters(spark, base, out_dir=scratch_path(spark, "cluster-rb"))
    return res.clusters


def cpm_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: Leiden clusters under the Constant Potts Model."""
    res, _ = _clusters(spark, base, partition_type="CPM",
                       out_dir=scratch_path(spark, "cluster-cpm"))
    return res.clusters


def modularity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Stage job: Leiden clusters under plain modularity."""
    res, _ = _clusters(spark, base, partition_type="Modularity",
                       out_dir=scratch_path(spark, "cluster-modularity"))
    return res.clusters


def clustering_quality(spark: SparkSession, base: str) -> DataFrame:
    """Modularity, RB and CPM values of the RB clustering."""
    res, nb = _clusters(spark, base)
    labels = res.clusters.select(F.col("cell_idx").alias("node"), "cluster")
    return partition_quality(nb.graph.select("src", "dst", "weight"), labels, 1.0)


def cluster_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Connected pieces per RB cluster (1 for a right clustering)."""
    res, nb = _clusters(spark, base)
    labels = res.clusters.select(F.col("cell_idx").alias("node"), "cluster")
    return cluster_connectivity(nb.graph.select("src", "dst"), labels)


def cluster_composition(spark: SparkSession, base: str) -> DataFrame:
    """Cells per RB cluster and library, with shares."""
    res, _ = _clusters(spark, base)
    return sample_composition(res.clusters.select("cell_idx", "cluster"),
                              _t(spark, base).cell_barcodes)


def cluster_links(spark: SparkSession, base: str) -> DataFrame:
    """Links between the RB clusters against chance, and what merging any two would gain."""
    res, nb = _clusters(spark, base)
    labels = res.clusters.select(F.col("cell_idx").alias("node"), "cluster")
    return cluster_graph(nb.graph.select("src", "dst", "weight"), labels)


def _cluster_runs(spark: SparkSession, base: str, runs: list[tuple[str, float, int]]):
    """The umap graph's edges, and (run, node, cluster) of several clusterings made together."""
    nb = _neighbors(spark, base, "umap")
    edges = nb.graph.filter(F.col("weight").isNotNull()).select("src", "dst", "weight")
    found = leiden_runs(nb.cells.select(F.col("cell_idx").alias("node")), edges, runs)
    return edges, cut_lineage(found.select("run", "node", F.col("label").alias("cluster")))


def resolution_sweep(spark: SparkSession, base: str,
                     resolutions=(0.25, 0.5, 1.0, 2.0, 4.0)) -> DataFrame:
    """Cluster counts and objective values of RB clusterings at several resolutions."""
    edges, found = _cluster_runs(spark, base, [("rb", float(r), SEED) for r in resolutions])
    rows = []
    for run, resolution in enumerate(resolutions):
        labels = found.filter(F.col("run") == run).select("node", "cluster")
        quality = partition_quality(edges, labels, resolution).groupBy("resolution").pivot(
            "objective", ["modularity", "rb", "cpm"]).agg(F.first("value"))
        sizes = labels.groupBy("cluster").count().agg(F.count(F.lit(1)).alias("n_clusters"),
                                                      F.max("count").alias("largest_cluster"))
        rows.append(quality.join(sizes.withColumn("resolution", F.lit(float(resolution))), "resolution")
                    .select("resolution", "n_clusters", "largest_cluster", "modularity",
                            F.col("rb").alias("rb_quality"), F.col("cpm").alias("cpm_quality")))
    return reduce(DataFrame.unionByName, rows)


def seed_agreement(spark: SparkSession, base: str, seeds=(0, 1, 2)) -> DataFrame:
    """Pairwise agreement (adjusted Rand index) of RB clusterings with different seeds."""
    _, found = _cluster_runs(spark, base, [("rb", 1.0, seed) for seed in seeds])
    runs = [found.filter(F.col("run") == run).select(F.col("node").alias("cell_idx"), "cluster")
            for run in range(len(seeds))]
    rows = [adjusted_rand_index(runs[i], runs[j])
            .select(F.lit(seeds[i]).cast("long").alias("seed_a"), F.lit(seeds[j]).cast("long").alias("seed_b"), "*")
            for i in range(len(seeds)) for j in range(i + 1, len(seeds))]
    return reduce(DataFrame.unionByName, rows)


# --- the whole chain --------------------------------------------------------------

def chain_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Raw counts to cluster labels of the kept cells, every stage written."""
    t = _t(spark, base)
    res = run_chain(spark, t.umi_counts, t.cell_barcodes, t.gene_annotations, t.cell_lists,
                    scratch_path(spark, "chain"))
    return res.clusters.select("cell_idx", "cell_id", "cluster")


def resumed_chain_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The chain in a run folder named by its inputs, reusing stages completed earlier."""
    t = _t(spark, base)
    run_dir = (f"{work_dir(spark).rstrip('/')}/chain-"
               f"{_run_key(spark, base, CHAIN_TABLES, ChainParams(), RUN_LAYOUT)}")
    res = run_chain(spark, t.umi_counts, t.cell_barcodes, t.gene_annotations, t.cell_lists,
                    run_dir)
    return res.clusters.select("cell_idx", "cell_id", "cluster")


def cluster_score_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean PCA score of each chain cluster on each component."""
    t = _t(spark, base)
    res = run_chain(spark, t.umi_counts, t.cell_barcodes, t.gene_annotations, t.cell_lists,
                    scratch_path(spark, "chain"))
    scores = res.scores.select("cell_idx", F.posexplode("vector").alias("p", "score")).select(
        "cell_idx", (F.col("p") + 1).cast("int").alias("pc"), "score")
    return cluster_mean_scores(scores, res.clusters.select("cell_idx", "cluster"))


def chain_cluster_markers(spark: SparkSession, base: str) -> DataFrame:
    """The genes that set each cluster of the whole chain apart, ranked within the cluster."""
    t = _t(spark, base)
    run_dir = scratch_path(spark, "chain")
    res = run_chain(spark, t.umi_counts, t.cell_barcodes, t.gene_annotations, t.cell_lists, run_dir)
    values = spark.read.parquet(f"{run_dir}/normalize/normalized/entries")
    return cluster_markers(values, res.clusters.select("cell_idx", "cluster"), t.gene_annotations)


def cluster_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Raw counts of each chain cluster within each library, for comparing libraries population by population."""
    t = _t(spark, base)
    run_dir = scratch_path(spark, "chain")
    res = run_chain(spark, t.umi_counts, t.cell_barcodes, t.gene_annotations, t.cell_lists, run_dir)
    counts = spark.read.parquet(f"{run_dir}/normalize/kept_counts")
    return pseudobulk(counts, res.clusters, t.cell_barcodes, t.gene_annotations)


def assigned_new_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every cell outside the kept list with the cluster most common among its nearest kept cells.

    The kept cells are clustered as in the whole chain. New cells are placed in the same
    PCA space and only look up their neighbours there, so they change no label.
    """
    fit = _pca(spark, base)
    known = fit.embedding()
    points = known.select(F.col("cell_idx").alias("id"), "vector")
    nb = stages.neighbors_from_points(points, known.select("cell_idx", "cell_id"), K, "umap", SEED)
    clusters = stages.cluster_job(nb.graph, nb.cells, 1.0, SEED).clusters
    new = cut_lineage(_new_cell_scores(spark, base, fit).select(F.col("cell_idx").alias("id"), F.col("scores").alias("vector")))
    ids = (axis_positions(_t(spark, base).cell_barcodes, "cell_idx", "cell_id", "cell_")
           .select(F.col("idx").alias("cell_idx"), F.col("id").alias("cell_id")))
    return (voted_clusters(nearest_known(new, points, K), clusters).join(ids, "cell_idx")
            .select("cell_idx", "cell_id", "cluster", "share", "nearest_distance"))


# --- round trips ------------------------------------------------------------------

def csc_blocks(spark: SparkSession, base: str) -> DataFrame:
    """The counts layer packed as genes x cells compressed blocks of 1,024 cells."""
    t = _t(spark, base)
    entries = count_entries(t.umi_counts, t.cell_barcodes, t.gene_annotations)
    cells = axis_positions(t.cell_barcodes, "cell_idx", "cell_id", "cell_")
    genes = axis_positions(t.gene_annotations, "gene_idx", "gene_id", "gene_")
    return matrix_to_csc_blocks(entries, cells, genes)


def csc_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Blocks written with both id lists, read back and expanded to entries."""
    t = _t(spark, base)
    entries = count_entries(t.umi_counts, t.cell_barcodes, t.gene_annotations)
    cells = cut_lineage(axis_positions(t.cell_barcodes, "cell_idx", "cell_id", "cell_"))
    genes = cut_lineage(axis_positions(t.gene_annotations, "gene_idx", "gene_id", "gene_"))
    out = scratch_path(spark, "csc")
    write_csc(matrix_to_csc_blocks(entries, cells, genes), cells, genes, out)
    blocks, c2, g2 = read_csc(spark, out)
    return csc_blocks_to_entries(blocks, c2, g2)


def embedding_tsv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Valid points written as tab-separated text and read back."""
    valid, _ = _points(spark, base)
    out = scratch_path(spark, "embedding-tsv")
    write_vectors_tsv(valid, out, "cell_id", "coords", 16, prefix="dim_")
    return read_vectors_tsv(spark, out)


def graph_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Both umap graphs written as compressed rows with the id list and read back."""
    nb = _neighbors(spark, base, "umap")
    out = scratch_path(spark, "graph")
    write_graph(nb.graph, nb.cells, out)
    graph, _ = read_graph(spark, out)
    return graph


# --- PCA submissions --------------------------------------------------------------

def pca_violations(spark: SparkSession, base: str) -> DataFrame:
    """Format violations of every submitted PCA result."""
    t = _t(spark, base)
    return validate_pca_submissions(t.pca_submissions, t.pca_submission_rows)


def pca_summaries(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per submitted PCA result, with its validity."""
    t = _t(spark, base)
    return pca_submission_summary(t.pca_submissions, t.pca_submission_rows)


def exported_results(spark: SparkSession, base: str) -> DataFrame:
    """Every valid result written as text, scores as PC1 .. PCk and loadings as dim_1 .. dim_k, and read back."""
    t = _t(spark, base)
    components = F.transform(F.sequence(F.lit(1), F.col("k")), lambda i: F.concat(F.lit("PC"), i.cast("string")))
    rows, headers = exported_texts(t.pca_submissions, t.pca_submission_rows, {"embedding": components})
    out = scratch_path(spark, "pca-export")
    write_matrix_texts(rows, headers, out)
    return read_matrix_texts(spark, out)


# --- streams ----------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, base: str, name: str, tables: list[str]) -> tuple[str, str]:
    root = f"{work_dir(spark).rstrip('/')}/stream-{name}-{_run_key(spark, base, tables, RUN_LAYOUT)}"
    return f"{root}/sink", f"{root}/checkpoint"


def _run_count_stream(spark: SparkSession, base: str) -> str:
    t = _t(spark, base)
    sink, ckpt = _stream_dirs(spark, base, "counts", CHAIN_TABLES[:3])
    stream_counts(spark, t.path("umi_counts"), t.cell_barcodes, t.gene_annotations, sink, ckpt)
    return sink


def streamed_current_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current count table maintained by the restartable upsert stream."""
    return current_counts(spark, _run_count_stream(spark, base))


def streamed_cell_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-cell totals of the counts that the stream has settled."""
    return running_cell_totals(spark, _run_count_stream(spark, base))


def streamed_gene_moments(spark: SparkSession, base: str) -> DataFrame:
    """Per-gene sums and sums of squares of the counts that the stream has settled."""
    return running_gene_moments(spark, _run_count_stream(spark, base))


def streamed_daily_changes(spark: SparkSession, base: str) -> DataFrame:
    """What each day's delivery added, corrected, repeated or got rejected, from a stream."""
    return daily_changes(spark, _run_count_stream(spark, base))


def streamed_hourly_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Rows, cells and value sums per library and arrival hour, from a stream."""
    t = _t(spark, base)
    sink, ckpt = _stream_dirs(spark, base, "arrivals", ["umi_counts"])
    stream_arrival_partials(spark, t.path("umi_counts"), sink, ckpt)
    return hourly_arrivals(spark, sink)


def streamed_pca_violations(spark: SparkSession, base: str) -> DataFrame:
    """PCA violations emitted as submissions stream in."""
    t = _t(spark, base)
    sink, ckpt = _stream_dirs(spark, base, "pca", ["pca_submissions", "pca_submission_rows"])
    stream_pca_violations(spark, t.path("pca_submissions"), t.pca_submission_rows, sink, ckpt)
    if not exists(spark, f"{sink}/violations"):
        return spark.createDataFrame([], "result_id string, rule string, subject string")
    return streamed_violations(spark, sink)


