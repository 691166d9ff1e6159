"""Operators on small inputs built here, against dense NumPy versions of the same formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkcell.functions.ranking import add_positions
from sparkcell.operators import features as feat
from sparkcell.operators.connectivities import connectivities_gauss, connectivities_umap
from sparkcell.operators.neighbors import knn_approx, knn_exact, knn_recall
from sparkcell.operators.normalize import normalize_log1p


def _entries(spark, dense: np.ndarray):
    rows = [(int(i), int(j), float(dense[i, j]))
            for i in range(dense.shape[0]) for j in range(dense.shape[1]) if dense[i, j] != 0]
    return spark.createDataFrame(rows, "cell_idx long, gene_idx long, value double")


def _axis(spark, n: int, name: str):
    return spark.createDataFrame([(i, f"{name}{i}") for i in range(n)],
                                 f"{name}_idx long, {name}_id string")


def test_normalise_hand_made_counts(spark):
    counts = np.array([[1, 1, 2, 0], [0, 0, 0, 0], [0, 5, 0, 0], [3, 0, 1, 0]], dtype=float)
    got = normalize_log1p(_entries(spark, counts)).toPandas()
    want = {(0, 0): 7.824446, (0, 1): 7.824446, (0, 2): 8.517393, (2, 1): 9.210440,
            (3, 0): 8.922792, (3, 2): 7.824446}
    assert len(got) == len(want)
    for r in got.itertuples():
        assert r.value == pytest.approx(want[(r.cell_idx, r.gene_idx)], abs=1e-6)


def test_positions_are_a_permutation_with_many_partitions(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"),
                                     (F.col("id") % 4).alias("g"))
    got = add_positions(df.repartition(7), ["k"], by=["g"], num_partitions=5).toPandas()
    for _, grp in got.groupby("g"):
        grp = grp.sort_values("k")
        assert grp["pos"].tolist() == list(range(len(grp)))


def _dense_pca(x: np.ndarray, k: int):
    n = x.shape[0]
    mu = x.mean(axis=0)
    c = (x.T @ x - n * np.outer(mu, mu)) / (n - 1)
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1][:k]
    v = vecs[:, order]
    for j in range(k):
        i = np.argmax(np.abs(v[:, j]))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    return vals[order], v, (x - mu) @ v, vals[order] / np.trace(c)


@pytest.fixture(scope="module")
def sparse_matrix():
    rng = np.random.RandomState(3)
    x = rng.poisson(0.6, size=(60, 12)).astype(float)
    x[5] = 0.0          # an all-zero cell
    x[:, 7] = 0.0       # an all-zero gene
    return x


def _points(spark, arr: np.ndarray):
    return spark.createDataFrame([(int(i), [float(v) for v in row]) for i, row in enumerate(arr)],
                                 "id long, vector array<double>")


def _brute_knn(arr: np.ndarray, k: int):
    d = np.sqrt(((arr[:, None, :] - arr[None, :, :]) ** 2).sum(-1))
    out = {}
    for i in range(len(arr)):
        cand = [(d[i, j], j) for j in range(len(arr)) if j != i]
        cand.sort()
        out[i] = cand[:k - 1]
    return out


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.RandomState(1)
    arr = rng.normal(size=(90, 4))
    arr[10] = arr[11]            # identical points: a zero distance, kept
    arr[20:24] = arr[19]         # more identical points than nothing special
    return arr


def test_exact_knn_matches_brute_force(spark, cloud):
    got = knn_exact(_points(spark, cloud), 6, block_rows=25).toPandas()
    want = _brute_knn(cloud, 6)
    for src, grp in got.groupby("src"):
        grp = grp.sort_values("rank")
        assert grp["dst"].tolist() == [j for _, j in want[src]]
        np.testing.assert_allclose(grp["distance"], [dd for dd, _ in want[src]], atol=1e-12)
    assert len(got) == 90 * 5


def test_k_above_n_uses_half(spark):
    arr = np.arange(10, dtype=float).reshape(5, 2)
    got = knn_exact(_points(spark, arr), 15).toPandas()
    assert got.groupby("src").size().tolist() == [1 + 5 // 2 - 1] * 5


def test_approximate_knn_recall(spark, cloud):
    pts = _points(spark, cloud)
    exact = knn_exact(pts, 6)
    approx = knn_approx(pts, 6, seed=0, chunk_rows=16)
    a = approx.toPandas()
    assert (a.groupby("src").size() == 5).all()
    assert (a["src"] != a["dst"]).all()
    rec = knn_recall(approx, exact, pts, 6).toPandas()
    assert rec["recall"].mean() >= 0.9


def test_approximate_knn_finds_neighbours_without_structure(spark):
    """Few cells are all searched where needed, so nothing is missed; copies and ties included."""
    arr = np.random.RandomState(4).normal(size=(1500, 24)) + 1e4
    arr[700:760] = arr[3]
    pts = _points(spark, arr)
    approx = knn_approx(pts, 15, seed=0, chunk_rows=64).toPandas().sort_values(["src", "rank"], ignore_index=True)
    want = _brute_knn(arr, 15)
    assert approx["dst"].tolist() == [j for i in range(len(arr)) for _, j in want[i]]


def test_exact_knn_across_blocks_of_default_size(spark):
    arr = np.random.RandomState(5).normal(size=(20_000, 3))
    got = knn_exact(spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(arr)], "id long, vector array<double>"), 4)
    some = got.filter("src % 1000 = 7").toPandas().sort_values(["src", "rank"])
    for src, near in some.groupby("src"):
        dist = np.sqrt(((arr - arr[src]) ** 2).sum(axis=1))
        dist[src] = np.inf
        assert near["dst"].tolist() == np.argsort(dist, kind="stable")[:3].tolist()


def _umap_dense(knn: dict, n: int, k: int):
    target = math.log2(k)
    all_d = [d for i in range(n) for d, _ in knn[i]]
    gmean = sum(all_d) / (n * k)
    a = np.zeros((n, n))
    for i in range(n):
        ds = np.array([d for d, _ in knn[i]])
        pos = ds[ds > 0]
        rho = pos.min() if len(pos) else 0.0
        lo, hi, mid = 0.0, np.inf, 1.0
        for _ in range(64):
            psum = np.sum(np.where(ds - rho > 0, np.exp(-(ds - rho) / mid), 1.0))
            if abs(psum - target) < 1e-5:
                break
            if psum > target:
                hi = mid
                mid = (lo + hi) / 2
            else:
                lo = mid
                mid = mid * 2 if hi == np.inf else (lo + hi) / 2
        floor = 1e-3 * (ds.sum() / k if rho > 0 else gmean)
        sigma = max(mid, floor)
        for d, j in knn[i]:
            a[i, j] = 1.0 if d - rho <= 0 else np.exp(-(d - rho) / sigma)
    return a + a.T - a * a.T


def test_umap_weights_match_dense(spark, cloud):
    nn = knn_exact(_points(spark, cloud), 6)
    got = connectivities_umap(nn, 6).toPandas()
    want = _umap_dense(_brute_knn(cloud, 6), len(cloud), 6)
    assert len(got) == int((want > 0).sum())
    for r in got.itertuples():
        assert r.weight == pytest.approx(want[r.src, r.dst], rel=1e-9)
        assert 0 < r.weight <= 1


def test_gauss_weights_symmetric(spark, cloud):
    nn = knn_exact(_points(spark, cloud), 6)
    got = connectivities_gauss(nn).toPandas().set_index(["src", "dst"])["weight"]
    for (s, d), w in got.items():
        assert got[(d, s)] == pytest.approx(w, rel=1e-12)
        assert 0 < w <= 1


def _dense_seurat(x_log: np.ndarray, n_top: int):
    n = x_log.shape[0]
    u = np.expm1(x_log)
    mean = u.sum(0) / n
    var = ((u ** 2).sum(0) - n * mean ** 2) / (n - 1)
    mr = np.where(mean == 0, 1e-12, mean)
    with np.errstate(divide="ignore", invalid="ignore"):
        disp = np.where(var > 0, np.log(var / mr), np.nan)
    lm = np.log1p(mr)
    width = (lm.max() - lm.min()) / 20
    b = np.clip(np.ceil((lm - lm.min()) / width), 1, 20) if width > 0 else np.ones_like(lm)
    score = np.full(len(lm), np.nan)
    for bb in np.unique(b):
        sel = (b == bb) & ~np.isnan(disp)
        if sel.sum() == 1:
            score[sel] = 1.0
        elif sel.sum() > 1:
            score[sel] = (disp[sel] - disp[sel].mean()) / disp[sel].std(ddof=1)
    score = np.round(score, 9)
    defined = np.sort(score[~np.isnan(score)])[::-1]
    cut = defined[min(n_top, len(defined)) - 1]
    flagged = [j for j in range(len(score)) if not np.isnan(score[j]) and score[j] >= cut]
    return score, set(flagged[:n_top])


def test_seurat_selection_matches_dense(spark):
    rng = np.random.RandomState(5)
    counts = rng.negative_binomial(2, 0.5, size=(40, 30)).astype(float)
    counts[:, 3] = 0.0
    counts[:, 4] = 2.0     # a constant gene: variance 0, no score
    tot = counts.sum(1, keepdims=True)
    x_log = np.log1p(1e4 * counts / np.where(tot == 0, 1, tot))
    genes = _axis(spark, 30, "gene")
    stats = feat.gene_dispersion_stats(_entries(spark, x_log), genes, 40, 8).toPandas()
    stats = stats.sort_values("gene_idx")
    score, chosen = _dense_seurat(x_log, 8)
    np.testing.assert_allclose(stats["score"].to_numpy(dtype=float), score, atol=1e-9)
    assert set(stats.loc[stats["highly_variable"], "gene_idx"]) == chosen


def test_pearson_residuals_match_dense(spark):
    rng = np.random.RandomState(9)
    counts = rng.poisson(1.2, size=(35, 25)).astype(float)
    counts[2] = 0.0        # a cell with total 0
    counts[:, 6] = 0.0     # a gene without counts
    n = counts.shape[0]
    genes = _axis(spark, 25, "gene")
    got = feat.pearson_residual_variance(_entries(spark, counts), genes, n).toPandas()
    got = got.sort_values("gene_idx")["residual_variance"].to_numpy()
    tc, tg, t = counts.sum(1), counts.sum(0), counts.sum()
    mu = np.outer(tc, tg) / t
    with np.errstate(divide="ignore", invalid="ignore"):
        z = (counts - mu) / np.sqrt(mu + mu ** 2 / 100)
    z = np.nan_to_num(np.clip(z, -math.sqrt(n), math.sqrt(n)))
    np.testing.assert_allclose(got, z.var(axis=0), atol=1e-12)


def test_too_many_genes_requested(spark):
    genes = _axis(spark, 5, "gene")
    with pytest.raises(ValueError):
        feat.gene_dispersion_stats(_entries(spark, np.ones((3, 5))), genes, 3, 6)


def test_gene_selection_reads_the_entries_once(spark):
    x = np.log1p(np.random.RandomState(3).poisson(2.0, size=(30, 12)).astype(float))
    genes = spark.createDataFrame([(g, f"g{g}") for g in range(12)], "gene_idx long, gene_id string")
    found = feat.gene_dispersion_stats(_entries(spark, x), genes, 30, 4)
    assert "expm1" not in found._jdf.queryExecution().analyzed().toString().lower()
