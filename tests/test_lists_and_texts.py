"""Text exports, id lists of stored matrices, and the building of kept-cell lists."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pytest

from sparkcell.operators.axes import resolve_axis_ids
from sparkcell.operators.cell_lists import resolve_cell_list
from sparkcell.plans import jobs
from sparkcell.session import scratch_path
from sparkcell.sources.cell_list_io import read_cell_list_lines, write_cell_list
from sparkcell.sources.tables import Tables
from sparkcell.sources.tsv import read_vectors_tsv, write_vectors_tsv

# Made-up ids with every character that a text file could trip over.
ODD_IDS = ["a\tb", "a\nb", "a\r\nb", 'say "x"', "%09", "100%", "", " pad ", "\\t", "#x", None]


def bits(x):
    return None if x is None else struct.pack(">d", x)


def test_vector_text_keeps_odd_ids_and_null_values(spark):
    rows = [(i, [float(n), None, float("nan")] if n else [None] * 3) for n, i in enumerate(ODD_IDS)]
    path = scratch_path(spark, "odd-ids")
    df = spark.createDataFrame(rows, "cell_id string, v array<double>")
    write_vectors_tsv(df, path, "cell_id", "v", 3, names=["x", "x", "a\tb"])
    got = {r.cell_id: [bits(x) for x in r.vector] for r in read_vectors_tsv(spark, path).collect()}
    assert got == {i: [bits(x) for x in v] for i, v in rows}
    with pytest.raises(ValueError, match="2 column names"):
        write_vectors_tsv(df, path, "cell_id", "v", 3, names=["x", "y"])


def test_stored_matrix_ids_choose_one_list(spark, sf01):
    ids = jobs.stored_matrix_ids(spark, sf01).toPandas().set_index(["matrix", "axis", "pos"])["id"].sort_index()
    t = Tables(spark, sf01)
    usual = resolve_axis_ids(t.cell_barcodes, t.gene_annotations).toPandas().set_index(["axis", "pos"])["id"].sort_index()
    pd.testing.assert_series_equal(ids["both"], usual)
    names = t.gene_annotations.orderBy("gene_idx").toPandas()["gene_name"]
    assert names.isna().any()
    assert ids["genes", "gene"].tolist() == [f"gene_{i}" if x is None else x for i, x in enumerate(names)]
    assert ids["bare", "cell"].tolist() == [f"cell_{i}" for i in range(len(ids["bare", "cell"]))]


def test_cell_list_reasons_match_numpy_and_the_list_reads_back(spark, sf01):
    got = jobs.built_cell_list(spark, sf01)
    table = got.toPandas().sort_values("cell_idx")
    filled = table[table.n_genes > 0]
    far = pd.Series(False, index=table.index)
    for column in ("total_counts", "n_genes"):
        logs = np.log1p(filled[column].astype(float))
        away = (logs - logs.groupby(filled.sample_id).transform("median")).abs()
        far[away.index] |= away > 5 * away.groupby(filled.sample_id).transform("median") + 1e-9
    unlistable = (table.cell_id.str.strip() != table.cell_id) | table.duplicated("cell_id", keep=False)
    want = np.where(table.n_genes == 0, "empty", np.where(unlistable, "unlistable_id", np.where(far, "outlier", "")))
    assert table.reason.fillna("").tolist() == want.tolist() and len(set(want)) == 4
    path = scratch_path(spark, "cell-list-test")
    write_cell_list(got.filter("reason IS NULL"), path)
    back = resolve_cell_list(read_cell_list_lines(spark, path, "built"), Tables(spark, sf01).cell_barcodes)
    assert sorted(r.cell_idx for r in back.collect()) == table.cell_idx[want == ""].tolist()
