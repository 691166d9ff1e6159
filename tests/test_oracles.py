"""Spark jobs against DuckDB statements of the same results on the shared tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import duck
from helpers import assert_same_rows
from sparkcell import sql as S
from sparkcell.plans import jobs

CASES = [
    ("merged", jobs.merged_counts, S.MERGED_COUNTS, ["cell_idx", "gene_idx", "layer"]),
    ("count_matrix", jobs.count_matrix, S.COUNT_MATRIX, ["cell_idx", "gene_idx"]),
    ("read_list", jobs.cell_list_ids, S.READ_CELL_LIST, ["list_name", "pos"]),
    ("resolve_list", jobs.resolved_cell_lists, S.RESOLVE_CELL_LIST, ["list_name", "cell_idx"]),
    ("problems", jobs.cell_list_problem_lines, S.CELL_LIST_PROBLEMS, ["list_name", "line_no"]),
    ("normalize_total", jobs.scaled_counts, S.NORMALIZE_TOTAL, ["cell_idx", "gene_idx"]),
    ("normalize_job", jobs.normalized_matrix, S.NORMALIZE_JOB, ["cell_idx", "gene_idx"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql, key):
    base = f"{data_root}/{folder}"
    got = job(spark, base).toPandas()
    want = duck(base).execute(sql).df()
    assert_same_rows(got, want, key)


def test_pearson_scores_and_ranks(spark, sf01):
    got = jobs.residual_variance_stats(spark, sf01).toPandas()
    want = duck(sf01).execute(S.PEARSON_RESIDUAL_VARIANCE).df()
    assert_same_rows(got.drop(columns="rank"), want.drop(columns="rank"), ["gene_idx"], decimals=9)
    # Both sum in another order, so only ranks of scores within that noise may be swapped.
    ranked = got.sort_values("rank").residual_variance.to_numpy()
    assert sorted(got["rank"]) == list(range(1, len(got) + 1))
    assert (np.diff(ranked) <= 1e-12).all()
    both = got.merge(want, on="gene_idx", suffixes=("", "_want"))
    moved = both[both["rank"] != both["rank_want"]]
    np.testing.assert_allclose(ranked[moved["rank"] - 1], ranked[moved["rank_want"] - 1], rtol=0, atol=2e-12)


MORE = [
    ("quarantine", jobs.quarantined_counts, S.QUARANTINED_COUNTS, None),
    ("axis_ids", jobs.axis_ids, S.AXIS_IDS, ["axis", "idx"]),
    ("features", jobs.gene_features, S.FEATURE_TABLE, ["gene_idx"]),
    ("gene_detection", jobs.gene_detection, S.GENE_DETECTION, ["gene_idx"]),
    ("cell_qc", jobs.cell_qc, S.CELL_QC, ["cell_idx"]),
    ("late_rows", jobs.late_arrivals, S.LATE_ROWS, ["sample_id"]),
    ("embedding_problems", jobs.embedding_rejects, S.EMBEDDING_PROBLEMS, None),
    ("embedding_entries", jobs.sparse_embedding, S.EMBEDDING_ENTRIES, ["cell_idx", "dim"]),
    ("knn_exact", jobs.exact_neighbors, S.KNN_EXACT, ["src", "rank"]),
    ("gauss", jobs.gauss_weights, S.GAUSS_WEIGHTS, ["src", "dst"]),
    ("pca_violations", jobs.pca_violations, S.PCA_VIOLATIONS, ["result_id", "rule", "subject"]),
    ("pca_summary", jobs.pca_summaries, S.PCA_SUMMARY, ["result_id"]),
    ("dispersion", jobs.dispersion_stats, S.GENE_DISPERSION_STATS, ["gene_idx"]),
    ("seurat_selected", jobs.seurat_selected_matrix, S.SEURAT_SELECTED, ["cell_idx", "gene_idx"]),
]


@pytest.mark.parametrize("name,job,sql,key", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_jobs_match_sql(spark, data_root, folder, name, job, sql, key):
    base = f"{data_root}/{folder}"
    got = job(spark, base).toPandas()
    want = duck(base).execute(sql).df()
    if key is None:
        key = list(want.columns)
    assert_same_rows(got, want, key)


STREAMS = [
    ("stream_upsert", jobs.streamed_current_counts, S.MERGED_COUNTS,
     ["cell_idx", "gene_idx", "layer"]),
    ("stream_cell_totals", jobs.streamed_cell_totals, S.STREAM_CELL_TOTALS, ["cell_idx"]),
    ("stream_gene_moments", jobs.streamed_gene_moments, S.STREAM_GENE_MOMENTS, ["gene_idx"]),
    ("hourly", jobs.streamed_hourly_arrivals, S.HOURLY_ARRIVALS, ["sample_id", "window_start"]),
    ("daily_changes", jobs.streamed_daily_changes, S.DAILY_CHANGES, ["delivery_day"]),
    ("stream_pca", jobs.streamed_pca_violations, S.PCA_VIOLATIONS,
     ["result_id", "rule", "subject"]),
    ("cell_vectors", jobs.sparse_cell_vectors, S.CELL_VECTORS, ["cell_idx"]),
    ("csc_round_trip", jobs.csc_round_trip, S.COUNT_MATRIX, ["cell_idx", "gene_idx"]),
    ("pearson_selected", jobs.pearson_selected_matrix, S.PEARSON_SELECTED,
     ["cell_idx", "gene_idx"]),
]


@pytest.mark.parametrize("name,job,sql,key", STREAMS, ids=[c[0] for c in STREAMS])
def test_streams_and_round_trips_match_sql(spark, odd, name, job, sql, key):
    got = job(spark, odd).toPandas()
    want = duck(odd).execute(sql).df()
    if name == "cell_vectors":
        got["genes"] = got["genes"].map(list)
        want["genes"] = want["genes"].map(list)
        got["vals"] = got["vals"].map(lambda v: [round(x, 9) for x in v])
        want["vals"] = want["vals"].map(lambda v: [round(x, 9) for x in v])
        got = got.sort_values("cell_idx").reset_index(drop=True)
        want = want.sort_values("cell_idx").reset_index(drop=True)
        assert got["genes"].tolist() == want["genes"].tolist()
        assert got["vals"].tolist() == want["vals"].tolist()
        return
    assert_same_rows(got, want, key)


def test_unspliced_layer_is_normalised_by_itself(spark, sf01):
    got = jobs.normalized_unspliced(spark, sf01).toPandas()
    entries = jobs.count_matrix(spark, sf01, "unspliced").toPandas()
    kept = entries[entries.cell_idx.isin(jobs.normalized_matrix(spark, sf01).select("cell_idx").distinct()
                                         .toPandas().cell_idx)]
    want = np.log1p(1e4 * kept.value / kept.groupby("cell_idx").value.transform("sum"))
    want.index = pd.MultiIndex.from_frame(kept[["cell_idx", "gene_idx"]])
    found = got.set_index(["cell_idx", "gene_idx"]).value
    assert found.index.is_unique and len(found) >= len(want) > 0
    np.testing.assert_allclose(found.loc[want.index], want, rtol=1e-9)


def test_per_library_selection_matches_dense_sql(spark, sf01):
    got = jobs.per_library_hvg(spark, sf01).toPandas()
    want = duck(sf01).execute(S.HVG_PER_LIBRARY).df()
    assert_same_rows(got, want, ["sample_id", "gene_idx"], decimals=9)
