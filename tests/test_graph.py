"""Clustering, components and graph storage on small graphs built here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkcell.operators.clusters import cluster_connectivity, cluster_graph, cluster_labels, partition_quality
from sparkcell.operators.connectivities import connectivities_umap, umap_memberships
from sparkcell.operators.graph import connected_components
from sparkcell.operators.graph_checks import check_graph
from sparkcell.operators.leiden import leiden, leiden_runs
from sparkcell.operators.neighbors import knn_exact
from sparkcell.plans import stages
from sparkcell.session import scratch_path
from sparkcell.sources.graph_io import graph_to_csr, read_graph, write_graph, cell_positions


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.RandomState(0)
    a = rng.standard_normal((30, 5))
    b = rng.standard_normal((30, 5)) + 25
    arr = np.vstack([a, b])
    pts = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(arr)],
                                "id long, vector array<double>")
    nn = knn_exact(pts, 15)
    weights = connectivities_umap(nn, 15)
    cells = spark.createDataFrame([(i, f"c{i}") for i in range(60)], "cell_idx long, cell_id string")
    return weights, cells


def test_two_blobs_get_two_clusters(blobs):
    weights, cells = blobs
    graph = weights.select("src", "dst", F.lit(None).cast("double").alias("distance"), "weight")
    res = stages.cluster_job(graph, cells, 1.0, 0)
    pdf = res.clusters.toPandas().sort_values("cell_idx")
    first, second = pdf["cluster"][:30], pdf["cluster"][30:]
    assert first.nunique() == 1 and second.nunique() == 1
    assert first.iloc[0] != second.iloc[0]
    assert weights.count() == 1082
    q = res.quality.toPandas().set_index("objective")["value"]
    assert q["modularity"] == pytest.approx(0.499916, abs=1e-6)


def test_same_seed_same_labels(blobs):
    weights, cells = blobs
    graph = weights.withColumn("distance", F.lit(None).cast("double"))
    a = stages.cluster_job(graph, cells, 1.0, 42).clusters.toPandas().sort_values("cell_idx")
    b = stages.cluster_job(graph, cells, 1.0, 42).clusters.toPandas().sort_values("cell_idx")
    assert a["cluster"].tolist() == b["cluster"].tolist()


def _planted(spark, n_groups=6, size=5):
    rows = []
    for g in range(n_groups):
        nodes = range(g * size, (g + 1) * size)
        rows += [(i, j, 1.0) for i in nodes for j in nodes if i != j]
        if g + 1 < n_groups:
            rows += [(g * size, (g + 1) * size, 0.01), ((g + 1) * size, g * size, 0.01)]
    edges = spark.createDataFrame(rows, "src long, dst long, weight double")
    nodes = spark.createDataFrame([(i,) for i in range(n_groups * size + 1)], "node long")
    return nodes, edges


@pytest.mark.parametrize("objective", ["rb", "modularity", "cpm"])
def test_planted_groups_recovered(spark, objective):
    nodes, edges = _planted(spark)
    labels = leiden(nodes, edges, objective, 1.0, 0).toPandas().set_index("node")["label"]
    for g in range(6):
        assert labels[list(range(g * 5, g * 5 + 5))].nunique() == 1
    assert labels.nunique() == 7          # the isolated node is its own cluster


def test_clusters_do_not_depend_on_block_size(spark, monkeypatch):
    import sparkcell.operators.leiden as L
    monkeypatch.setattr(L, "BLOCK_NODES", 8)
    nodes, edges = _planted(spark, n_groups=4)
    labels = L.leiden(nodes, edges, "rb", 1.0, 0).toPandas().set_index("node")["label"]
    assert labels.to_dict() == {i: i // 5 * 5 for i in range(21)}


def test_levels_that_fit_one_block_are_not_cut(spark, monkeypatch):
    import sparkcell.operators.leiden as L
    blocks, moved = [], L._moved
    monkeypatch.setattr(L, "BLOCK_EDGES", 300)
    monkeypatch.setattr(L, "_moved", lambda nodes, edges, step, n_blocks, *rest:
                        blocks.append(n_blocks) or moved(nodes, edges, step, n_blocks, *rest))
    nodes, edges = _planted(spark, n_groups=6, size=10)
    labels = L.leiden(nodes, edges, "rb", 1.0, 0).toPandas().set_index("node")["label"]
    assert labels.to_dict() == {i: i // 10 * 10 for i in range(61)}
    assert blocks[0] == 2 and 1 in blocks


def test_large_graphs_move_once_a_level_and_keep_neighbours_together(spark, monkeypatch):
    import sparkcell.operators.leiden as L
    rows, kernel_rows = [], L._kernel_rows
    monkeypatch.setattr(L, "BLOCK_NODES", 200)
    monkeypatch.setattr(L, "_kernel_rows", lambda *parts: rows.append(kernel_rows(*parts)) or rows[-1])
    n = 1000
    pairs = [(i, (i + d) % n, 1.0) for i in range(n) for d in (-3, -2, -1, 1, 2, 3)]
    edges = spark.createDataFrame(pairs, "src long, dst long, weight double")
    labels = L.leiden(spark.range(n).toDF("node"), edges, "rb", 1.0, 0, n_iterations=1)
    assert labels.select("label").distinct().count() < 40
    assert "turn" in rows[0].columns and "place" not in rows[0].columns and "place" in rows[1].columns
    assert rows[0].filter("kind = 1").count() > 0.6 * len(pairs)      # a fifth, if nodes were dealt at random


def test_runs_over_one_graph_match_single_ones_and_leave_no_gain(spark):
    rng = np.random.default_rng(8)
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, 120, (500, 2)) if a < b and (a % 4 == b % 4 or a % 7 == 0)}
    weights = [(a, b, float(rng.random()) + 0.01) for a, b in sorted(pairs)]
    edges = spark.createDataFrame(weights + [(b, a, w) for a, b, w in weights], "src long, dst long, weight double")
    nodes = spark.createDataFrame([(i,) for i in range(120)], "node long")
    runs = leiden_runs(nodes, edges, [("rb", 1.0, 0), ("rb", 3.0, 5), ("cpm", 0.2, 0)]).toPandas()
    assert runs.groupby("run")["node"].nunique().tolist() == [120] * 3
    single = leiden(nodes, edges, "rb", 1.0, 0).toPandas()
    labels = spark.createDataFrame(single.astype("int64").assign(cluster=lambda d: d.label.astype(str))[["node", "cluster"]])
    links = cluster_graph(edges, labels).toPandas()
    assert len(links) and (links.merge_gain <= 1e-9).all()
    assert (links.cluster_a.astype(int) < links.cluster_b.astype(int)).all()
    a = np.zeros((120, 120))
    for s, d, w in weights:
        a[s, d] = a[d, s] = w
    k, label = a.sum(1), single.set_index("node")["label"].reindex(range(120)).to_numpy()
    row = links.iloc[0]
    in_a, in_b = label == int(row.cluster_a), label == int(row.cluster_b)
    np.testing.assert_allclose(row.weight, 2 * a[np.ix_(in_a, in_b)].sum())
    np.testing.assert_allclose(row.expected, 2 * k[in_a].sum() * k[in_b].sum() / a.sum())
    np.testing.assert_allclose(row.merge_gain, (row.weight - row.expected) / a.sum())
    assert (cluster_connectivity(edges, labels).toPandas().n_pieces == 1).all()


def test_modularity_ignores_a_resolution_with_a_warning(spark):
    nodes, edges = _planted(spark, n_groups=2)
    with pytest.warns(UserWarning, match="resolution"):
        leiden(nodes, edges, "modularity", 2.0)


def test_quality_independent_of_names(spark):
    nodes, edges = _planted(spark, n_groups=3)
    lab = spark.createDataFrame([(i, str(i // 5)) for i in range(16)], "node long, cluster string")
    ren = lab.withColumn("cluster", F.concat(F.lit("x"), "cluster"))
    a = partition_quality(edges, lab).toPandas().sort_values("objective")["value"].to_numpy()
    b = partition_quality(edges, ren).toPandas().sort_values("objective")["value"].to_numpy()
    np.testing.assert_allclose(a, b)


def test_cluster_labels_by_size_then_first_member(spark):
    m = spark.createDataFrame([(5, "b"), (1, "a"), (2, "b"), (9, "c"), (3, "a"), (4, "d"),
                               (7, "c")], "cell_idx long, label string")
    got = cluster_labels(m).toPandas().set_index("cell_idx")["cluster"].to_dict()
    assert got == {1: "0", 3: "0", 2: "1", 5: "1", 7: "2", 9: "2", 4: "3"}


def test_connected_components_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)],
                                  "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(41)] + [(100,), (101,), (200,)], "node long")
    got = connected_components(nodes, edges).toPandas().set_index("node")["component"]
    assert (got[list(range(41))] == 0).all()
    assert got[101] == 100 and got[200] == 200


def test_graph_round_trip_four_nodes(spark):
    cells = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c"), (3, "d")],
                                  "cell_idx long, cell_id string")
    pairs = [(0, 1, 1.0, 0.5), (0, 2, 2.0, 0.2), (1, 3, 3.0, 0.1), (2, 3, 4.0, 0.3)]
    rows = pairs + [(d, s, dist, w) for s, d, dist, w in pairs]
    graph = spark.createDataFrame(rows, "src long, dst long, distance double, weight double")
    ids = cell_positions(cells)
    csr = graph_to_csr(graph, ids, "distance").toPandas().sort_values("row")
    indptr = np.concatenate([[0], np.cumsum(csr["indices"].map(len))]).tolist()
    assert indptr == [0, 2, 4, 6, 8]
    assert [i for r in csr["indices"] for i in r] == [1, 2, 0, 3, 0, 3, 1, 2]
    assert [v for r in csr["values"] for v in r] == [1, 2, 1, 3, 2, 4, 3, 4]
    path = scratch_path(spark, "graph-test")
    write_graph(graph, cells, path)
    back, back_ids = read_graph(spark, path)
    got = back.toPandas().sort_values(["src", "dst"]).reset_index(drop=True)
    want = pd.DataFrame(rows, columns=["src", "dst", "distance", "weight"]) \
        .sort_values(["src", "dst"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
    assert back_ids.orderBy("pos").select("cell_id").toPandas()["cell_id"].tolist() == list("abcd")


def test_graph_checks_flag_each_rule(spark):
    # a made-up graph with one fault of each kind
    rows = [(1, 2, 1.0, 0.5), (2, 1, 1.0, 0.5), (1, 3, 2.0, 0.4), (3, 1, None, 0.3),
            (2, 2, 0.0, 0.9), (3, 4, 1.0, 1.5), (4, 3, None, 1.5)]
    graph = spark.createDataFrame(rows, "src long, dst long, distance double, weight double")
    got = {tuple(r) for r in check_graph(graph, 3).collect()}
    assert ("asymmetric", 1, 3) in got and ("asymmetric", 3, 1) in got
    assert ("self_edge", 2, 2) in got
    assert ("out_of_range", 3, 4) in got
    assert ("degree", 4, None) in got


def test_gauss_graph_of_coincident_points_has_only_positive_weights(spark):
    from sparkcell.operators.connectivities import connectivities_gauss, neighbor_graph
    from sparkcell.operators.neighbors import knn_exact
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 3))
    points[:10] = points[0]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    knn = knn_exact(df, 15)
    weights = connectivities_gauss(knn)
    graph = neighbor_graph(knn, weights).toPandas()
    assert len(graph) == weights.count()
    assert ((graph.weight > 0) & (graph.weight <= 1)).all()
    everything = neighbor_graph(knn, weights, keep_all=True).toPandas()
    assert len(everything) > len(graph) and everything.weight.notna().all()


def test_umap_memberships_need_one_shuffle_and_no_join(spark):
    rows = [(0, 1, 1.0), (1, 0, 1.0), (1, 2, 1.5), (1, 3, 4.0), (2, 1, 0.0), (2, 0, 0.0)]
    got = umap_memberships(spark.createDataFrame(rows, "src long, dst long, distance double"), 3)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    found = {(r.src, r.dst): r.a for r in got.collect()}
    assert found[0, 1] == found[1, 0] == found[2, 1] == found[2, 0] == 1.0
    assert abs(1.0 + found[1, 2] + found[1, 3] - np.log2(3)) < 1e-5
