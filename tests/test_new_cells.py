"""Search between two tables and the vote of neighbours, against plain NumPy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from sparkcell.operators.clusters import voted_clusters
from sparkcell.operators.neighbors import nearest_known
from sparkcell.plans import jobs

POINTS = "id long, vector array<double>"


@pytest.mark.parametrize("n_known, k", [(300, 15), (300, 1), (6, 15)])
def test_votes_match_numpy(spark, n_known, k):
    rng = np.random.default_rng(n_known + k)
    # Whole numbers make ties in distance common, and ids overlap between the tables.
    known, new = rng.integers(0, 4, (n_known, 3)).astype(float), rng.integers(0, 4, (90, 3)).astype(float)
    label = rng.integers(0, 12, n_known)
    frames = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], POINTS) for rows in (new, known)]
    clusters = spark.createDataFrame([(i, str(x)) for i, x in enumerate(label)], "cell_idx long, cluster string")
    found = nearest_known(*frames, k, block_rows=50)
    got = {r.cell_idx: (r.cluster, r.share, r.nearest_distance) for r in voted_clusters(found, clusters).collect()}
    want = {}
    for i, v in enumerate(new):
        distance = np.sqrt(((known - v) ** 2).sum(1))
        nearest = np.lexsort((np.arange(n_known), distance))[:k]
        votes = Counter(label[nearest].tolist())
        winner = min(votes, key=lambda c: (-votes[c], c))
        want[i] = str(winner), votes[winner] / len(nearest), distance[nearest[0]]
    assert got == want


def test_no_rows(spark):
    empty, one = spark.createDataFrame([], POINTS), spark.createDataFrame([(1, [0.0, 1.0])], POINTS)
    assert nearest_known(empty, one).count() == nearest_known(one, empty).count() == 0


def test_every_new_cell_gets_a_cluster(spark, sf01):
    rows = jobs.assigned_new_cells(spark, sf01).collect()
    cells = {r.cell_idx for r in spark.read.parquet(f"{sf01}/cell_barcodes.parquet").select("cell_idx").collect()}
    kept = {r.cell_idx for r in jobs.resolved_cell_lists(spark, sf01).filter("list_name = 'qc_pass'").collect()}
    assert sorted(r.cell_idx for r in rows) == sorted(cells - kept)
    assert all(0 < r.share <= 1 and r.nearest_distance >= 0 and r.cluster.isdigit() for r in rows)
