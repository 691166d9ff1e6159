"""Counts summed by cluster and library, against pandas and by the sums that must come out."""

from __future__ import annotations

import numpy as np
import pandas as pd

from sparkcell.operators.clusters import pseudobulk
from sparkcell.plans import jobs


def test_profiles_match_pandas(spark):
    rng = np.random.default_rng(8)
    cells = pd.DataFrame({"cell_idx": range(40), "cluster": rng.integers(0, 3, 40).astype(str),
                          "sample_id": rng.choice(["a", "b"], 40)})
    entries = pd.DataFrame([(c, g, float(rng.integers(1, 9)) / 4) for c in range(35) for g in range(6) if rng.random() < 0.4],
                           columns=["cell_idx", "gene_idx", "value"])
    genes = pd.DataFrame({"gene_idx": range(6), "gene_id": ["g0", "same", "same", "g3", "g4", "g5"]})
    got = pseudobulk(*map(spark.createDataFrame, (entries, cells[["cell_idx", "cluster"]], cells[["cell_idx", "sample_id"]], genes)))
    profile = ["cluster", "sample_id"]
    want = (entries.merge(cells, on="cell_idx").groupby([*profile, "gene_idx"], as_index=False)
            .agg(n_expressing=("value", "size"), total=("value", "sum"))
            .merge(cells.groupby(profile, as_index=False).agg(n_cells=("cell_idx", "size")), on=profile).merge(genes, on="gene_idx"))
    want["per_million"] = 1e6 * want.total / want.groupby(profile).total.transform("sum")
    key = [*profile, "gene_idx"]
    pd.testing.assert_frame_equal(got.toPandas().sort_values(key, ignore_index=True),
                                  want[got.columns].sort_values(key, ignore_index=True))


def test_chain_profiles_keep_every_count(spark, sf01):
    rows = jobs.cluster_profiles(spark, sf01).toPandas()
    kept = jobs.resolved_cell_lists(spark, sf01).filter("list_name = 'qc_pass'").select("cell_idx")
    counts = jobs.count_matrix(spark, sf01).join(kept, "cell_idx", "left_semi").toPandas()
    assert not rows.duplicated(["cluster", "sample_id", "gene_idx"]).any()
    np.testing.assert_allclose(rows.total.sum(), counts.value.sum())
    assert rows.n_expressing.sum() == len(counts)
    np.testing.assert_allclose(rows.groupby(["cluster", "sample_id"]).per_million.sum(), 1e6)
