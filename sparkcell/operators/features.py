"""Highly variable gene selection: binned dispersion and Pearson residuals.

Both methods reduce the entries to per-gene sums with partial aggregation, so
the shuffle carries at most one row per gene and partition. Zeros are never
materialised: the binned method needs only sums of u and u^2, and the
residual method adds the contribution of the zeros from the distinct cell
totals (every zero of a gene in cells with the same total has the same
residual).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkcell.functions.lineage import cut_lineage
from sparkcell.functions.ranking import add_positions
from sparkcell.session import ensure_package

N_BINS = 20
SCORE_DECIMALS = 9
ZERO_MEAN = 1e-12


def _check_n_top(genes: DataFrame, n_top: int) -> int:
    n_genes = genes.count()
    if n_top > n_genes:
        raise ValueError(f"{n_top} genes requested but the matrix has only {n_genes}")
    if n_top < 1:
        raise ValueError("n_top must be at least 1")
    return n_genes


def gene_moments(entries: DataFrame, genes: DataFrame, n_cells: int,
                 undo_log: bool = True) -> DataFrame:
    """Per-gene mean and sample variance of expm1(value) over ``n_cells`` cells.

    Zeros count in both; genes without entries get mean 0 and variance 0.
    Returns (gene_idx, mean, var).
    """
    u = F.expm1("value") if undo_log else F.col("value")
    sums = (entries.select("gene_idx", u.alias("u"))
            .groupBy("gene_idx")
            .agg(F.sum("u").alias("s1"), F.sum(F.col("u") * F.col("u")).alias("s2")))
    n = float(n_cells)
    mean = F.coalesce(F.col("s1"), F.lit(0.0)) / F.lit(n)
    s2 = F.coalesce(F.col("s2"), F.lit(0.0))
    var = F.try_divide(s2 - F.lit(n) * F.col("mean") * F.col("mean"), F.lit(n - 1.0))
    return (genes.select("gene_idx").join(sums, "gene_idx", "left")
            .withColumn("mean", mean)
            .withColumn("var", F.coalesce(var, F.lit(0.0)))
            .select("gene_idx", "mean", "var"))


def binned_dispersion(moments: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Dispersion, mean bin and normalised dispersion score per gene.

    dispersion = ln(var / mean) with a zero mean replaced by 1e-12, null when
    var is 0. Genes are cut into ``n_bins`` equal-width right-closed bins of
    ln(1 + mean) and scored by the z-score of dispersion within the bin; a bin
    with a single defined dispersion scores 1. Scores are rounded to 9
    decimals so that ranking does not depend on summation order.
    """
    mean_r = F.when(F.col("mean") == 0, F.lit(ZERO_MEAN)).otherwise(F.col("mean"))
    stats = (moments
             .withColumn("_mean_r", mean_r)
             .withColumn("dispersion",
                         F.when(F.col("var") > 0, F.log(F.col("var") / F.col("_mean_r"))))
             .withColumn("_lm", F.log1p("_mean_r")))
    bounds = stats.agg(F.min("_lm").alias("lo"), F.max("_lm").alias("hi")).first()
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / n_bins
    if width > 0:
        bin_col = F.greatest(F.lit(1), F.least(F.lit(n_bins),
                             F.ceil((F.col("_lm") - F.lit(lo)) / F.lit(width)).cast("int")))
    else:
        bin_col = F.lit(1)
    stats = stats.withColumn("bin", bin_col.cast("int"))
    per_bin = (stats.filter(F.col("dispersion").isNotNull()).groupBy("bin")
               .agg(F.avg("dispersion").alias("_bmean"),
                    F.stddev_samp("dispersion").alias("_bstd"),
                    F.count(F.lit(1)).alias("_bn")))
    raw_score = (F.when(F.col("dispersion").isNull(), F.lit(None).cast("double"))
                 .when(F.col("_bn") == 1, F.lit(1.0))
                 .otherwise(F.try_divide(F.col("dispersion") - F.col("_bmean"), F.col("_bstd"))))
    scored = (stats.join(F.broadcast(per_bin), "bin", "left")
              .withColumn("score", F.round(raw_score, SCORE_DECIMALS)))
    scored = scored.withColumn(
        "score", F.when(F.isnan("score"), F.lit(None).cast("double")).otherwise(F.col("score")))
    return scored.select("gene_idx", "mean", "var", "dispersion", "bin", "score")


def seurat_flags(scored: DataFrame, n_top: int) -> DataFrame:
    """Add ``highly_variable``: the first ``n_top`` genes in gene order among those
    scoring at least the ``n_top``-th highest defined score.

    With a tie at the cutoff more than ``n_top`` genes qualify and the last by
    position are dropped; undefined scores never qualify.
    """
    top = (scored.filter(F.col("score").isNotNull())
           .orderBy(F.desc("score")).limit(n_top).agg(F.min("score").alias("cut")).first())
    cut = top["cut"]
    if cut is None:
        return scored.withColumn("highly_variable", F.lit(False))
    flagged = scored.filter(F.col("score") >= F.lit(cut))
    last = flagged.orderBy("gene_idx").limit(n_top).agg(F.max("gene_idx").alias("m")).first()["m"]
    hv = (F.col("score").isNotNull() & (F.col("score") >= F.lit(cut))
          & (F.col("gene_idx") <= F.lit(last)))
    return scored.withColumn("highly_variable", F.coalesce(hv, F.lit(False)))


def gene_dispersion_stats(entries: DataFrame, genes: DataFrame, n_cells: int,
                          n_top: int = 2000) -> DataFrame:
    """Per-gene binned-dispersion statistics with the selection flag.

    ``entries`` are log1p-normalised values of the ``n_cells`` kept cells.
    Returns (gene_idx, gene_id, mean, var, dispersion, bin, score,
    highly_variable), one row per gene.
    """
    _check_n_top(genes, n_top)
    # Bins, cutoff and flags each read the moments again; the entries are read once.
    scored = binned_dispersion(cut_lineage(gene_moments(entries, genes, n_cells)))
    flagged = seurat_flags(scored, n_top)
    return (flagged.join(genes.select("gene_idx", "gene_id"), "gene_idx")
            .select("gene_idx", "gene_id", "mean", "var", "dispersion", "bin", "score",
                    "highly_variable"))


# --- analytic Pearson residuals -------------------------------------------------

RESIDUAL_DECIMALS = 12
TOTALS_PER_BLOCK = 4096
GENES_PER_BLOCK = 1024


def _zero_residual_sums(t_c: DataFrame, t_g: DataFrame, grand: float, theta: float,
                        bound: float) -> DataFrame:
    """(gene_idx, z1, z2): sums of the clipped zero residual and its square.

    Genes with their totals and distinct cell totals (with their cell counts)
    are cut into bounded blocks; every (gene block, total block) pair meets
    in one cogroup that evaluates the residuals as a NumPy outer product.
    Rows are replicated once per block of the other side, never per pair.
    """
    spark = t_c.sparkSession
    ensure_package(spark)
    hist = (t_c.filter(F.col("t_c") > 0).groupBy("t_c").agg(F.count(F.lit(1)).alias("cnt")))
    gtot = t_g.select("gene_idx", "t_g")
    n_t = hist.count()
    n_g = gtot.count()
    tb = max(1, math.ceil(n_t / TOTALS_PER_BLOCK))
    gb = max(1, math.ceil(n_g / GENES_PER_BLOCK))
    left = (gtot.withColumn("gb", F.pmod(F.xxhash64("gene_idx"), F.lit(gb)))
            .withColumn("tb", F.explode(F.sequence(F.lit(0), F.lit(tb - 1)).cast("array<long>"))))
    right = (hist.withColumn("tb", F.pmod(F.xxhash64("t_c"), F.lit(tb)))
             .withColumn("gb", F.explode(F.sequence(F.lit(0), F.lit(gb - 1)).cast("array<long>"))))

    def pair(g: pd.DataFrame, h: pd.DataFrame) -> pd.DataFrame:
        tg = g["t_g"].to_numpy(np.float64)
        if len(h) == 0 or len(tg) == 0:
            return pd.DataFrame({"gene_idx": g["gene_idx"], "z1": np.zeros(len(tg)), "z2": np.zeros(len(tg))})
        h = h.sort_values("t_c")
        tc = h["t_c"].to_numpy(np.float64)
        cnt = h["cnt"].to_numpy(np.float64)
        mu = np.outer(tg, tc) / grand
        z0 = np.clip(-mu / np.sqrt(mu + mu * mu / theta), -bound, bound)
        return pd.DataFrame({"gene_idx": g["gene_idx"], "z1": z0 @ cnt, "z2": (z0 * z0) @ cnt})

    return (left.groupBy("gb", "tb").cogroup(right.groupBy("gb", "tb"))
            .applyInPandas(pair, "gene_idx long, z1 double, z2 double")
            .groupBy("gene_idx").agg(F.sum("z1").alias("z1"), F.sum("z2").alias("z2")))


def _clip(col: F.Column, bound: float) -> F.Column:
    return F.greatest(F.lit(-bound), F.least(F.lit(bound), col))


def _residual(x: F.Column, mu: F.Column, theta: float, bound: float) -> F.Column:
    return _clip((x - mu) / F.sqrt(mu + mu * mu / F.lit(theta)), bound)


def pearson_residual_variance(counts: DataFrame, genes: DataFrame, n_cells: int,
                              theta: float = 100.0, clip: float | None = None) -> DataFrame:
    """Per-gene population variance of clipped analytic Pearson residuals.

    ``counts`` are raw entries (cell_idx, gene_idx, value) of the ``n_cells``
    cells (cells without entries count in ``n_cells``). With cell totals t_c,
    gene totals t_g and grand total T, mu = t_c * t_g / T and
    z = (x - mu) / sqrt(mu + mu^2 / theta), clipped to [-clip, clip]
    (``clip=None`` means sqrt(n)). Cells with total 0 have z = 0; genes
    without counts score 0.

    Sum and sum of squares of z over all cells are the zero-residual sums
    over every cell total (counted once per distinct total) plus a
    correction over the stored entries; the distinct totals are cut into
    bounded blocks and replicated to genes by an equi-join on the block key.
    Returns (gene_idx, residual_variance).
    """
    n = float(n_cells)
    bound = math.sqrt(n) if clip is None else float(clip)
    spark = counts.sparkSession
    t_c = counts.groupBy("cell_idx").agg(F.sum("value").alias("t_c"))
    t_g = counts.groupBy("gene_idx").agg(F.sum("value").alias("t_g"))
    total_row = t_c.agg(F.sum("t_c").alias("T")).first()
    grand = float(total_row["T"] or 0.0)
    if grand <= 0:
        return genes.select("gene_idx", F.lit(0.0).alias("residual_variance"))
    t_g = t_g.filter(F.col("t_g") > 0)

    # Zero-residual part: every zero of gene g in a cell with total t has the
    # same residual, so sum over distinct (t_g, t) pairs weighted by counts.
    zero_part = _zero_residual_sums(t_c, t_g, grand, theta, bound)

    # Correction over stored entries: replace the zero residual by the real one.
    mu = F.col("t_c") * F.col("t_g") / F.lit(grand)
    z = _residual(F.col("value"), mu, theta, bound)
    z0 = _residual(F.lit(0.0), mu, theta, bound)
    correction = (counts.join(t_c, "cell_idx").join(t_g, "gene_idx")
                  .select("gene_idx", z.alias("z"), z0.alias("z0"))
                  .groupBy("gene_idx")
                  .agg(F.sum(F.col("z") - F.col("z0")).alias("c1"),
                       F.sum(F.col("z") * F.col("z") - F.col("z0") * F.col("z0")).alias("c2")))

    s1 = F.col("z1") + F.coalesce(F.col("c1"), F.lit(0.0))
    s2 = F.col("z2") + F.coalesce(F.col("c2"), F.lit(0.0))
    per_gene = (zero_part.join(correction, "gene_idx", "left")
                .select("gene_idx", (s2 / F.lit(n) - (s1 / F.lit(n)) * (s1 / F.lit(n)))
                        .alias("rv")))
    return (genes.select("gene_idx").join(per_gene, "gene_idx", "left")
            .select("gene_idx", F.coalesce(F.col("rv"), F.lit(0.0)).alias("residual_variance")))


def rank_residual_variance(scores: DataFrame, n_top: int) -> DataFrame:
    """Add ``rank`` (1 = highest, ties by smaller gene_idx) and ``selected``.

    Genes with equal count patterns have equal scores up to the noise of the
    summation order (about 1e-14). Ranking rounds only that away, so that the
    gene_idx tie-break decides between them.
    """
    key = F.round("residual_variance", RESIDUAL_DECIMALS).alias("_key")
    ranked = add_positions(scores.withColumn("_key", key), [F.desc("_key"), F.asc("gene_idx")],
                           name="_pos")
    return (ranked.withColumn("rank", F.col("_pos") + 1)
            .withColumn("selected", F.col("rank") <= F.lit(n_top)).drop("_pos", "_key"))


def pearson_residual_stats(counts: DataFrame, genes: DataFrame, n_cells: int,
                           n_top: int = 2000, theta: float = 100.0) -> DataFrame:
    """(gene_idx, gene_id, residual_variance, rank, selected), one row per gene."""
    _check_n_top(genes, n_top)
    ranked = rank_residual_variance(
        pearson_residual_variance(counts, genes, n_cells, theta), n_top)
    return (ranked.join(genes.select("gene_idx", "gene_id"), "gene_idx")
            .select("gene_idx", "gene_id", "residual_variance", "rank", "selected"))


def subset_genes(entries: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep the entries of the selected genes; values are not renormalised."""
    keys = selected.select("gene_idx").distinct()
    return entries.join(keys, "gene_idx", "left_semi")


def seurat_per_group(entries: DataFrame, members: DataFrame, genes: DataFrame, n_top: int,
                     group: str = "sample_id", n_bins: int = N_BINS) -> DataFrame:
    """Binned-dispersion selection run separately within each group of cells.

    ``entries`` are log1p-normalised values; ``members`` maps cell_idx to
    ``group``. Groups with fewer than 2 cells are skipped. Genes without
    counts in a group only pull that group's bin range down to
    ln(1 + 1e-12); their score is undefined, so they are handled
    analytically instead of materialising every (group, gene) pair.
    Returns (group, gene_idx, score) for the kept genes.
    """
    n_genes = genes.select("gene_idx").distinct().count()
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    sums = (entries.join(members, "cell_idx")
            .select(group, "gene_idx", F.expm1("value").alias("u"))
            .groupBy(group, "gene_idx")
            .agg(F.sum("u").alias("s1"), F.sum(F.col("u") * F.col("u")).alias("s2")))
    stats = (sums.join(sizes, group)
             .withColumn("mean", F.col("s1") / F.col("n"))
             .withColumn("var", (F.col("s2") - F.col("n") * F.col("mean") * F.col("mean"))
                         / (F.col("n") - 1))
             .withColumn("_mean_r", F.when(F.col("mean") == 0, F.lit(ZERO_MEAN))
                         .otherwise(F.col("mean")))
             .withColumn("dispersion",
                         F.when(F.col("var") > 0, F.log(F.col("var") / F.col("_mean_r"))))
             .withColumn("_lm", F.log1p("_mean_r")))
    zero_lm = float(np.log1p(ZERO_MEAN))
    ranges = (stats.groupBy(group)
              .agg(F.min("_lm").alias("_lo"), F.max("_lm").alias("_hi"),
                   F.count(F.lit(1)).alias("_expressed"))
              .withColumn("_lo", F.when(F.col("_expressed") < n_genes,
                                        F.least(F.col("_lo"), F.lit(zero_lm)))
                          .otherwise(F.col("_lo")))
              .withColumn("_width", (F.col("_hi") - F.col("_lo")) / n_bins))
    binned = (stats.join(ranges, group)
              .withColumn("bin", F.when(F.col("_width") > 0, F.greatest(
                  F.lit(1), F.least(F.lit(n_bins),
                                    F.ceil((F.col("_lm") - F.col("_lo")) / F.col("_width"))
                                    .cast("int")))).otherwise(F.lit(1))))
    per_bin = (binned.filter(F.col("dispersion").isNotNull()).groupBy(group, "bin")
               .agg(F.avg("dispersion").alias("_bmean"),
                    F.stddev_samp("dispersion").alias("_bstd"),
                    F.count(F.lit(1)).alias("_bn")))
    raw = (F.when(F.col("dispersion").isNull(), F.lit(None).cast("double"))
           .when(F.col("_bn") == 1, F.lit(1.0))
           .otherwise(F.try_divide(F.col("dispersion") - F.col("_bmean"), F.col("_bstd"))))
    scored = (binned.join(per_bin, [group, "bin"], "left")
              .withColumn("score", F.round(raw, SCORE_DECIMALS))
              .withColumn("score", F.when(F.isnan("score"), F.lit(None).cast("double"))
                          .otherwise(F.col("score")))
              .filter(F.col("score").isNotNull())
              .select(group, "gene_idx", "score"))
    by_score = Window.partitionBy(group).orderBy(F.desc("score"), F.asc("gene_idx"))
    cut = (scored.withColumn("_r", F.row_number().over(by_score))
           .filter(F.col("_r") <= n_top).groupBy(group).agg(F.min("score").alias("_cut")))
    flagged = scored.join(cut, group).filter(F.col("score") >= F.col("_cut"))
    by_gene = Window.partitionBy(group).orderBy("gene_idx")
    return (flagged.withColumn("_r", F.row_number().over(by_gene))
            .filter(F.col("_r") <= n_top).select(group, "gene_idx", "score"))
