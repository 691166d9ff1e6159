"""The five stage jobs as functions from tables to DataFrames.

Each job takes the input tables (or the previous stage's output), returns
its result DataFrames, and when ``out_dir`` is given writes them there and
marks the folder complete only after every table is written.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkcell.functions.lineage import cut_lineage
from sparkcell.operators import features as feat
from sparkcell.operators.axes import feature_table
from sparkcell.operators.cell_lists import cell_list_problems, kept_cells
from sparkcell.operators.clusters import cluster_labels, partition_quality
from sparkcell.operators.connectivities import (connectivities_gauss, connectivities_umap,
                                                 neighbor_graph)
from sparkcell.operators.embedding import as_points, embedding_problems, valid_points
from sparkcell.operators.ingest import count_entries, quarantine_counts, require_layer
from sparkcell.operators.leiden import leiden
from sparkcell.operators.matrix import CellMatrix
from sparkcell.operators.neighbors import DEFAULT_K, EXACT_LIMIT, effective_k, knn
from sparkcell.operators.normalize import FLAVORS, normalize_log1p
from sparkcell.operators.pca import (PCAModel, loadings_frame, pca_fit, pca_scores,
                                     positioned_vectors, scores_long, spectrum_frame)
from sparkcell.sources.fs import mark_complete
from sparkcell.sources.graph_io import write_graph
from sparkcell.sources.matrix_io import write_matrix
from sparkcell.sources.tsv import write_table_tsv, write_vectors_tsv

SELECTION_FLAVORS = ("seurat", "pearson_residuals")
NEIGHBOR_FLAVORS = ("umap", "gauss")
CLUSTER_FLAVORS = ("igraph", "leidenalg")
PARTITION_TYPES = {"RBConfiguration": "rb", "CPM": "cpm", "Modularity": "modularity"}


@dataclass
class NormalizeResult:
    matrix: CellMatrix
    problems: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    features: DataFrame

    def rows(self) -> DataFrame:
        """(cell_pos, cell_idx, gene_idx, value) of the normalised matrix."""
        return (self.matrix.entries.join(self.matrix.cells.select("cell_pos", "cell_idx"),
                                         "cell_idx")
                .select("cell_pos", "cell_idx", "gene_idx", "value"))


def normalize_job(raw: DataFrame, cells: DataFrame, genes: DataFrame, lines: DataFrame,
                  list_name: str = "qc_pass", layer: str = "counts", target_sum: float = 1e4,
                  flavor: str = "log1pCP10k", out_dir: str | None = None) -> NormalizeResult:
    """Keep the listed cells, scale each to ``target_sum`` and take ln(1 + x).

    Kept cells keep their list positions; every gene stays on the gene axis.
    Rejected count rows and problem lines of the list are returned (and
    written) alongside the matrix.
    """
    if flavor not in FLAVORS:
        raise ValueError(f"unknown normalisation flavor {flavor!r}; expected one of {FLAVORS}")
    require_layer(raw, layer)
    spark = raw.sparkSession
    one_list = lines.filter(F.col("list_name") == list_name)
    kept = kept_cells(lines, cells, list_name)
    counts = count_entries(raw, cells, genes, layer, check_layer=False)
    kept_counts = counts.join(kept.select("cell_idx").distinct(), "cell_idx", "left_semi")
    gene_axis = genes.select("gene_idx", "gene_id")
    if out_dir:
        # written tables double as the lineage cut for the later stages
        base = out_dir.rstrip("/")
        kept.write.mode("overwrite").parquet(f"{base}/normalized/cells")
        kept = spark.read.parquet(f"{base}/normalized/cells")
        kept_counts.write.mode("overwrite").parquet(f"{base}/kept_counts")
        kept_counts = spark.read.parquet(f"{base}/kept_counts")
        entries = normalize_log1p(kept_counts, target_sum, flavor)
        entries.write.mode("overwrite").parquet(f"{base}/normalized/entries")
        entries = spark.read.parquet(f"{base}/normalized/entries")
    else:
        kept = cut_lineage(kept)
        kept_counts = cut_lineage(kept_counts)
        entries = normalize_log1p(kept_counts, target_sum, flavor)
    matrix = CellMatrix(entries, kept, gene_axis)
    result = NormalizeResult(matrix, cell_list_problems(one_list, cells),
                             quarantine_counts(raw, cells, genes), kept_counts,
                             feature_table(genes))
    if out_dir:
        gene_axis.write.mode("overwrite").parquet(f"{base}/normalized/genes")
        result.features.write.mode("overwrite").parquet(f"{base}/normalized/features")
        result.problems.write.mode("overwrite").parquet(f"{base}/cell_list_problems")
        result.quarantine.write.mode("overwrite").parquet(f"{base}/quarantine")
        mark_complete(spark, base)
    return result


@dataclass
class SelectionResult:
    matrix: CellMatrix
    stats: DataFrame


def select_features_job(normalized: CellMatrix, counts: DataFrame | None, flavor: str,
                        n_top: int = 2000, theta: float = 100.0,
                        out_dir: str | None = None) -> SelectionResult:
    """Pick ``n_top`` genes and cut the normalised matrix to them.

    ``seurat`` uses binned dispersion of the normalised values;
    ``pearson_residuals`` uses the raw ``counts`` entries of the same kept
    cells. The selected matrix is written gzip-compressed.
    """
    if flavor not in SELECTION_FLAVORS:
        raise ValueError(f"unknown selection flavor {flavor!r}; expected one of {SELECTION_FLAVORS}")
    n = normalized.cells.count()
    genes = normalized.genes
    if flavor == "seurat":
        stats = feat.gene_dispersion_stats(normalized.entries, genes, n, n_top)
        chosen = stats.filter("highly_variable").select("gene_idx")
    else:
        if counts is None:
            raise ValueError("the pearson_residuals flavor needs the counts layer")
        aligned = counts.join(normalized.cells.select("cell_idx").distinct(), "cell_idx",
                              "left_semi")
        stats = feat.pearson_residual_stats(aligned, genes, n, n_top, theta)
        chosen = stats.filter("selected").select("gene_idx")
    chosen = cut_lineage(chosen)
    sel_genes = genes.join(chosen, "gene_idx", "left_semi")
    entries = feat.subset_genes(normalized.entries, chosen)
    matrix = CellMatrix(entries, normalized.cells, sel_genes)
    if out_dir:
        base = out_dir.rstrip("/")
        write_matrix(matrix, f"{base}/selected", compression="gzip")
        stats.write.mode("overwrite").parquet(f"{base}/gene_stats")
        mark_complete(normalized.entries.sparkSession, base)
    return SelectionResult(matrix, stats)


@dataclass
class PCAResult:
    model: PCAModel
    scores: DataFrame          # (cell_idx, scores array<double>)
    cells: DataFrame           # (cell_pos, cell_idx, cell_id)
    loadings: DataFrame        # (gene_idx, gene_id, pc, loading)
    spectrum: DataFrame        # (pc, variance, variance_ratio)

    def score_rows(self) -> DataFrame:
        """(cell_idx, cell_id, pc, score)."""
        ids = self.cells.select("cell_idx", "cell_id").dropDuplicates(["cell_idx"])
        return (scores_long(self.scores).join(ids, "cell_idx")
                .select("cell_idx", "cell_id", "pc", "score"))

    def embedding(self) -> DataFrame:
        """(cell_idx, cell_id, vector) for neighbour search."""
        ids = self.cells.select("cell_idx", "cell_id").dropDuplicates(["cell_idx"])
        return self.scores.join(ids, "cell_idx").select(
            "cell_idx", "cell_id", F.col("scores").alias("vector"))


def pca_job(selected: CellMatrix, n_components: int = 50, solver: str = "arpack",
            random_seed: int = 0, out_dir: str | None = None) -> PCAResult:
    """Centred PCA of the selected matrix: scores, loadings and spectrum.

    Scores are written as tab-separated text with header cell_id, PC1..PCk
    and loadings keyed by gene_id.
    """
    spark = selected.entries.sparkSession
    vectors = positioned_vectors(selected.entries, selected.cells, selected.genes)
    vectors = cut_lineage(vectors)
    model = pca_fit(vectors, selected.genes, n_components, solver, random_seed)
    scores = cut_lineage(pca_scores(vectors, model))
    result = PCAResult(model, scores, selected.cells, loadings_frame(spark, model),
                       spectrum_frame(spark, model))
    if out_dir:
        base = out_dir.rstrip("/")
        k = model.loadings.shape[1]
        emb = result.embedding()
        write_vectors_tsv(emb, f"{base}/scores_tsv", "cell_id", "vector", k, prefix="PC")
        emb.write.mode("overwrite").parquet(f"{base}/scores")
        lod = (result.loadings.groupBy("gene_idx", "gene_id")
               .agg(F.sort_array(F.collect_list(F.struct("pc", "loading"))).alias("_l"))
               .select("gene_idx", "gene_id", F.col("_l.loading").alias("vector")))
        write_vectors_tsv(lod, f"{base}/loadings_tsv", "gene_id", "vector", k, prefix="PC")
        result.loadings.write.mode("overwrite").parquet(f"{base}/loadings")
        result.spectrum.write.mode("overwrite").parquet(f"{base}/spectrum")
        mark_complete(spark, base)
    return result


@dataclass
class NeighborsResult:
    graph: DataFrame           # (src, dst, distance, weight)
    knn: DataFrame             # (src, rank, dst, distance)
    cells: DataFrame           # (cell_idx, cell_id) of the valid points
    problems: DataFrame | None
    k: int


def neighbors_from_points(points: DataFrame, cells: DataFrame, n_neighbors: int = DEFAULT_K,
                          flavor: str = "umap", random_seed: int = 0,
                          exact_limit: int = EXACT_LIMIT,
                          problems: DataFrame | None = None,
                          out_dir: str | None = None) -> NeighborsResult:
    """kNN graph of (id, vector) points weighted by the ``flavor`` kernel."""
    if flavor not in NEIGHBOR_FLAVORS:
        raise ValueError(f"unknown neighbour flavor {flavor!r}; expected one of {NEIGHBOR_FLAVORS}")
    n = points.count()
    k = effective_k(n_neighbors, n)
    nn = cut_lineage(knn(points, n_neighbors, random_seed, exact_limit))
    weights = connectivities_umap(nn, k) if flavor == "umap" else connectivities_gauss(nn)
    graph = cut_lineage(neighbor_graph(nn, weights))
    result = NeighborsResult(graph, nn, cells, problems, k)
    if out_dir:
        base = out_dir.rstrip("/")
        write_graph(graph, cells, f"{base}/graph")
        if problems is not None:
            problems.write.mode("overwrite").parquet(f"{base}/embedding_problems")
        mark_complete(points.sparkSession, base)
    return result


def neighbors_job(embedding: DataFrame, cells: DataFrame, n_neighbors: int = DEFAULT_K,
                  flavor: str = "umap", random_seed: int = 0,
                  out_dir: str | None = None) -> NeighborsResult:
    """Neighbour graph of an upstream embedding (cell_idx, cell_id, coords).

    Invalid rows are dropped and reported; exact search below 8,192 valid
    cells, approximate from there.
    """
    valid = cut_lineage(valid_points(embedding, cells))
    return neighbors_from_points(as_points(valid), valid.select("cell_idx", "cell_id"),
                                 n_neighbors, flavor, random_seed,
                                 problems=embedding_problems(embedding, cells), out_dir=out_dir)


@dataclass
class ClusterResult:
    clusters: DataFrame        # (cell_idx, cell_id, cluster)
    quality: DataFrame         # (objective, resolution, value)


def cluster_job(graph: DataFrame, cells: DataFrame, resolution: float = 1.0,
                random_seed: int = 0, flavor: str = "leidenalg",
                partition_type: str = "RBConfiguration", n_iterations: int = 2,
                out_dir: str | None = None) -> ClusterResult:
    """Leiden clusters of a weighted graph (src, dst, weight), labelled by size.

    ``igraph`` optimises modularity with the resolution and ignores the
    partition type; ``leidenalg`` takes RBConfiguration (default), CPM or
    Modularity (which always uses resolution 1).
    """
    if flavor not in CLUSTER_FLAVORS:
        raise ValueError(f"unknown cluster flavor {flavor!r}; expected one of {CLUSTER_FLAVORS}")
    if flavor == "igraph":
        objective = "rb"
    else:
        if partition_type not in PARTITION_TYPES:
            raise ValueError(f"unknown partition type {partition_type!r}")
        objective = PARTITION_TYPES[partition_type]
        if objective == "modularity" and resolution != 1.0:
            warnings.warn("Modularity has no resolution parameter; "
                          f"ignoring resolution={resolution}", stacklevel=2)
            resolution = 1.0
    edges = graph.filter(F.col("weight").isNotNull()).select("src", "dst", "weight")
    nodes = cells.select(F.col("cell_idx").alias("node"))
    labels = cut_lineage(leiden(nodes, edges, objective, resolution, random_seed, n_iterations))
    numbered = cluster_labels(labels.select(F.col("node").alias("cell_idx"), "label"))
    clusters = cut_lineage(numbered.join(cells.select("cell_idx", "cell_id"), "cell_idx")
                           .select("cell_idx", "cell_id", "cluster"))
    quality = partition_quality(edges, clusters.select(F.col("cell_idx").alias("node"),
                                                       "cluster"), resolution)
    if out_dir:
        base = out_dir.rstrip("/")
        write_table_tsv(clusters.select("cell_id", "cluster"), f"{base}/clusters_tsv")
        clusters.write.mode("overwrite").parquet(f"{base}/clusters")
        quality.write.mode("overwrite").parquet(f"{base}/quality")
        mark_complete(graph.sparkSession, base)
    return ClusterResult(clusters, quality)


__all__ = ["normalize_job", "select_features_job", "pca_job", "neighbors_job",
           "neighbors_from_points", "cluster_job"]
