"""Lists, storage round trips, validation rules and restarts on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkcell.functions.text import strip_whitespace
from sparkcell.operators.axes import axis_positions
from sparkcell.operators.cell_lists import cell_list_problems, read_cell_list, resolve_cell_list
from sparkcell.session import scratch_path
from sparkcell.sources.csc import csc_blocks_to_entries, matrix_to_csc_blocks, read_csc, write_csc
from sparkcell.sources.fs import write_text
from sparkcell.sources.tsv import read_vectors_tsv, write_vectors_tsv


@pytest.fixture(scope="module")
def barcodes(spark):
    # made-up barcodes; 'SHARED-1' names two cells, '007' must stay a string
    return spark.createDataFrame(
        [(10, "AAA-1"), (11, "CCC-1"), (12, "SHARED-1"), (13, "SHARED-1"), (14, "007"),
         (15, "ÄÖÜ-2")], "cell_idx long, cell_id string")


@pytest.fixture(scope="module")
def raw_lines(spark):
    rows = [("keep", 1, "CCC-1\r"), ("keep", 2, "   "), ("keep", 3, "\tAAA-1 \t"),
            ("keep", 4, ""), ("keep", 5, "NOPE-9"), ("keep", 6, "CCC-1"), ("keep", 7, "SHARED-1"),
            ("keep", 8, "007"), ("keep", 9, "ÄÖÜ-2"), ("keep", 9, "ÄÖÜ-2"), ("other", 1, "aaa-1")]
    return spark.createDataFrame(rows, "list_name string, line_no long, line string")


def test_strip_removes_any_edge_whitespace(spark):
    df = spark.createDataFrame([(" \t a b\r\n",), (" x ",)], "s string")
    assert [r[0] for r in df.select(strip_whitespace("s")).collect()] == ["a b", "x"]


def test_read_list_keeps_order_and_repeats(raw_lines):
    got = read_cell_list(raw_lines).toPandas().sort_values(["list_name", "pos"])
    keep = got[got.list_name == "keep"]["cell_id"].tolist()
    assert keep == ["CCC-1", "AAA-1", "NOPE-9", "CCC-1", "SHARED-1", "007", "ÄÖÜ-2"]
    assert got[got.list_name == "keep"]["pos"].tolist() == list(range(7))


def test_resolve_list_first_position_and_shared_ids(raw_lines, barcodes):
    got = resolve_cell_list(raw_lines, barcodes).toPandas()
    keep = got[got.list_name == "keep"].set_index("cell_idx")["pos"].to_dict()
    assert keep == {11: 0, 10: 1, 12: 2, 13: 2, 14: 3, 15: 4}
    assert got[got.list_name == "other"].empty     # case matters


def test_list_problems(raw_lines, barcodes):
    got = {(r.line_no, r.problem) for r in cell_list_problems(raw_lines, barcodes)
           .filter(F.col("list_name") == "keep").collect()}
    assert got == {(5, "unknown"), (6, "repeated"), (7, "ambiguous")}


def test_axis_id_fallback(spark):
    axis = spark.createDataFrame([(5, None), (2, "007"), (9, "x")], "gene_idx long, gene_id string")
    got = axis_positions(axis, "gene_idx", "gene_id", "gene_").toPandas().set_index("idx")
    assert got.loc[2, "id"] == "007" and got.loc[5, "id"] == "gene_1" and got.loc[9, "pos"] == 2


def test_csc_round_trip_with_small_blocks(spark):
    rng = np.random.RandomState(2)
    dense = rng.poisson(0.3, size=(23, 9)).astype(float)
    dense[4] = 0.0
    dense[22] = 0.0                      # an empty last cell
    rows = [(int(i) * 3, int(j) * 2, float(dense[i, j]) + 0.25)
            for i in range(23) for j in range(9) if dense[i, j]]
    entries = spark.createDataFrame(rows, "cell_idx long, gene_idx long, value double")
    cells = spark.createDataFrame([(i * 3, f"c{i}") for i in range(23)], "cell_idx long, cell_id string")
    genes = spark.createDataFrame([(j * 2, f"g{j}") for j in range(9)], "gene_idx long, gene_id string")
    cax = axis_positions(cells, "cell_idx", "cell_id", "cell_")
    gax = axis_positions(genes, "gene_idx", "gene_id", "gene_")
    blocks = matrix_to_csc_blocks(entries, cax, gax, block_size=5)
    b = blocks.toPandas().sort_values("block")
    assert b["n_cells"].tolist() == [5, 5, 5, 5, 3]
    for r in b.itertuples():
        assert r.indptr[-1] == len(r.indices) == len(r.data)
        assert list(r.indptr) == sorted(r.indptr)
    path = scratch_path(spark, "csc-test")
    write_csc(blocks, cax, gax, path)
    back = csc_blocks_to_entries(*read_csc(spark, path)).toPandas()
    got = sorted((r.cell_idx, r.gene_idx, r.value) for r in back.itertuples())
    assert got == sorted(rows)


def test_csc_positions_outside_shape_fail(spark):
    blocks = spark.createDataFrame(
        [(0, 0, 2, [0, 1, 2], [0, 7], [1.0, 2.0], 3, 2)],
        "block long, first_cell long, n_cells long, indptr array<long>, indices array<long>, "
        "data array<double>, n_genes long, n_cells_total long")
    axis = spark.createDataFrame([(0, 0, "a"), (1, 1, "b"), (2, 2, "c")], "idx long, pos long, id string")
    with pytest.raises(ValueError):
        csc_blocks_to_entries(blocks, axis, axis)


def test_tsv_round_trip_bits_and_short_header(spark):
    vals = [[1 / 3, -0.0, 1e-300, 123456.789], [math.pi, 2.0 ** 60, -7.5, 0.1]]
    df = spark.createDataFrame([("007", vals[0]), ("b", vals[1])], "cell_id string, v array<double>")
    path = scratch_path(spark, "tsv-test")
    write_vectors_tsv(df, path, "cell_id", "v", 4, prefix="PC")
    # a second part whose header is one field short, as some writers produce
    write_text(spark, f"{path}/part-extra.csv", "PC1\tPC2\tPC3\tPC4\nz\t1.5\t2.5\t3.5\t4.5\n")
    got = {r.cell_id: list(r.vector) for r in read_vectors_tsv(spark, path).collect()}
    assert got["007"] == vals[0] and got["b"] == vals[1] and got["z"] == [1.5, 2.5, 3.5, 4.5]
    assert math.copysign(1.0, got["007"][1]) == -1.0


def test_tsv_keeps_ids_exactly_and_rejects_bad_lines(spark):
    rows = [(" padded ", [1.0, float("nan")]), ("", [2.0, 3.0]), ("\u00a0x", [4.0, 5.0])]
    path = scratch_path(spark, "tsv-exact")
    write_vectors_tsv(spark.createDataFrame(rows, "cell_id string, v array<double>"), path, "cell_id", "v", 2)
    got = {r.cell_id: str(r.vector) for r in read_vectors_tsv(spark, path).collect()}
    assert got == {i: str(v) for i, v in rows}
    write_text(spark, f"{path}/part-bad.csv", "cell_id\tdim_1\tdim_2\nq\t1.5\toops\n")
    with pytest.raises(Exception, match="not a number"):
        read_vectors_tsv(spark, path).collect()


def test_run_key_follows_the_input_files(spark, tmp_path):
    from sparkcell.plans.jobs import _run_key
    spark.range(3).write.parquet(str(tmp_path / "umi_counts.parquet"))
    first = _run_key(spark, str(tmp_path), ["umi_counts"])
    assert _run_key(spark, str(tmp_path), ["umi_counts"]) == first
    spark.range(4).write.mode("overwrite").parquet(str(tmp_path / "umi_counts.parquet"))
    assert _run_key(spark, str(tmp_path), ["umi_counts"]) != first


def test_session_time_zone_changes_no_result(spark, odd):
    from sparkcell.plans import jobs

    def results():
        arrivals = jobs.streamed_hourly_arrivals(spark, odd).withColumn("window_start", F.unix_micros("window_start"))
        current = jobs.streamed_current_counts(spark, odd).withColumn("loaded_at", F.unix_micros("loaded_at"))
        return [sorted(map(str, df.collect())) for df in (arrivals, current, jobs.streamed_daily_changes(spark, odd))]

    layout, zone, found = jobs.RUN_LAYOUT, spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            jobs.RUN_LAYOUT = f"{layout} {name}"
            found.append(results())
    finally:
        jobs.RUN_LAYOUT = layout
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]


def _submission(spark, overrides: dict, emb_rows=None, lod_rows=None):
    base = dict(result_id="r", format_version="1", tool="cellkit", tool_version="1.0",
                solver="arpack", n_components=2, random_seed=0, variance=[2.0, 1.0],
                variance_ratio=[0.5, 0.25])
    base.update(overrides)
    subs = spark.createDataFrame(
        [base], "result_id string, format_version string, tool string, tool_version string, "
                "solver string, n_components long, random_seed long, variance array<double>, "
                "variance_ratio array<double>")
    emb = emb_rows if emb_rows is not None else [("c0", [1.0, 2.0]), ("c1", [0.5, 0.1])]
    lod = lod_rows if lod_rows is not None else [("g0", [0.6, 0.8]), ("g1", [0.8, -0.6])]
    rows = ([("r", "embedding", i, rid, v) for i, (rid, v) in enumerate(emb)]
            + [("r", "loadings", i, rid, v) for i, (rid, v) in enumerate(lod)])
    mats = spark.createDataFrame(rows, "result_id string, matrix string, row_no long, "
                                       "row_id string, vals array<double>")
    return subs, mats


CORRUPTIONS = [
    ({}, None, None, set()),
    ({"tool_version": None}, None, None, {("missing_attribute", "tool_version")}),
    ({"format_version": "2"}, None, None, {("bad_format_version", "format_version")}),
    ({"tool": "cellkt"}, None, None, {("unknown_tool", "tool")}),
    ({"solver": "irlba"}, None, None, {("bad_solver", "solver")}),
    ({"variance": None}, None, None, {("missing_dataset", "variance")}),
    ({}, None, [], {("missing_dataset", "loadings")}),
    ({}, [("c0", [1.0, 2.0]), ("c1", [1.0])], None, {("ragged", "embedding")}),
    ({"n_components": 3}, None, None, {("shape_mismatch", "n_components")}),
    ({"variance": [1.0]}, None, None, {("shape_mismatch", "variance")}),
    ({}, [("c0", [1.0, 2.0]), (None, [0.5, 0.1])], None, {("shape_mismatch", "cell_ids")}),
    ({"variance_ratio": [1.2, -0.1]}, None, None,
     {("out_of_range", "variance_ratio"), ("sum_above_one", "variance_ratio")}),
    ({"variance": [-1.0, 1.0]}, None, None, {("negative", "variance")}),
    ({"variance": [float("nan"), 1.0]}, None, None, {("non_finite", "variance")}),
]




def test_text_list_file_keeps_line_order(spark):
    import gzip
    import os
    import tempfile
    folder = tempfile.mkdtemp(prefix="list-test-")
    path = os.path.join(folder, "kept.txt.gz")
    # made-up barcodes in reversed order, with blank and padded lines
    with gzip.open(path, "wt") as fh:
        fh.write("ZZZ-1\n\n  YYY-1\t\r\nXXX-1\n")
    from sparkcell.sources.cell_list_io import read_cell_list_lines
    got = read_cell_list(read_cell_list_lines(spark, path, "kept")).orderBy("pos").collect()
    assert [r.cell_id for r in got] == ["ZZZ-1", "YYY-1", "XXX-1"]


def test_dense_round_trip_and_gene_major_vectors(spark):
    from sparkcell.operators.matrix import dense_to_entries, to_vectors
    df = spark.createDataFrame([(1, [0.0, 2.0, 0.0]), (2, [3.0, 0.0, 4.0]), (3, [0.0, 0.0, 0.0])],
                               "id long, v array<double>")
    entries = dense_to_entries(df, "id", "v")
    genes = spark.createDataFrame([(0,), (1,), (2,), (5,)], "gene_idx long")
    got = {r.gene_idx: (list(r.keys), list(r.vals))
           for r in to_vectors(entries, genes, by="gene").collect()}
    assert got == {0: ([2], [3.0]), 1: ([1], [2.0]), 2: ([2], [4.0]), 5: ([], [])}
