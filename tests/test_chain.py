"""The whole chain with a restart, and restarts of the ingest stream."""

from __future__ import annotations
from sparkcell.session import scratch_path
from sparkcell.sources.tables import Tables
from sparkcell.streaming.ingest import current_counts, stream_counts


def _labels(df):
    return sorted((r.cell_idx, r.cluster) for r in df.collect())


def test_ingest_stream_restart_changes_nothing(spark, odd):
    t = Tables(spark, odd)
    root = scratch_path(spark, "stream-test")
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    stream_counts(spark, t.path("umi_counts"), t.cell_barcodes, t.gene_annotations,
                         sink, ckpt)
    first = sorted(current_counts(spark, sink).collect())
    stream_counts(spark, t.path("umi_counts"), t.cell_barcodes, t.gene_annotations,
                         sink, ckpt)
    assert sorted(current_counts(spark, sink).collect()) == first


def test_stream_over_many_deliveries_in_reverse_order_equals_merge(spark, odd, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from sparkcell.operators.ingest import merge_counts
    t = Tables(spark, odd)
    raw = t.umi_counts.withColumn(
        "_month", F.floor(F.unix_micros("loaded_at") / F.lit(30 * 86400 * 1_000_000)))
    pdf = raw.toPandas()
    for col in ("sequenced_at", "loaded_at"):
        pdf[col] = pdf[col].dt.tz_localize("UTC")
    folder = tmp_path / "deliveries"
    folder.mkdir()
    months = sorted(pdf["_month"].unique())
    # newest deliveries first, so corrections arrive before the rows they replace
    for k, month in enumerate(reversed(months)):
        part = pdf[pdf["_month"] == month].drop(columns="_month")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False),
                       str(folder / f"delivery-{k:03d}.parquet"), coerce_timestamps="us")
    root = scratch_path(spark, "stream-many")
    stream_counts(spark, str(folder), t.cell_barcodes, t.gene_annotations,
                         f"{root}/sink", f"{root}/ckpt", max_files_per_trigger=1)
    got = sorted(tuple(r) for r in current_counts(spark, f"{root}/sink").collect())
    want = sorted(tuple(r) for r in merge_counts(t.umi_counts, t.cell_barcodes,
                                                 t.gene_annotations).collect())
    assert len(months) > 3
    assert got == want

    from sparkcell.streaming.ingest import running_cell_totals
    merged = merge_counts(t.umi_counts, t.cell_barcodes, t.gene_annotations)
    expect = (merged.filter((F.col("layer") == "counts") & (F.col("value") > 0))
              .groupBy("cell_idx").agg(F.sum("value").alias("t"), F.count("*").alias("n"))
              .toPandas().set_index("cell_idx"))
    totals = running_cell_totals(spark, f"{root}/sink").toPandas().set_index("cell_idx")
    assert sorted(totals.index) == sorted(expect.index)
    diff = (totals["total_counts"] - expect.loc[totals.index, "t"]).abs().max()
    assert diff < 1e-9
    assert (totals["n_genes"] == expect.loc[totals.index, "n"]).all()


def test_small_deliveries_share_a_batch(spark, tmp_path):
    from sparkcell.sources.fs import exists
    counts = spark.range(60).selectExpr(
        "id % 5 AS cell_idx", "id % 7 AS gene_idx", "CAST(id AS double) AS value", "'counts' AS layer", "'s1' AS sample_id",
        "timestamp_seconds(0) AS sequenced_at", "timestamp_seconds(id * 3600) AS loaded_at")
    counts.repartition(12).write.parquet(str(tmp_path / "counts"))
    sink = str(tmp_path / "sink")
    stream_counts(spark, str(tmp_path / "counts"), spark.range(5).toDF("cell_idx"), spark.range(7).toDF("gene_idx"),
                  sink, str(tmp_path / "ckpt"))
    assert exists(spark, f"{sink}/winners/batch=0") and not exists(spark, f"{sink}/winners/batch=1")
    assert {r.value for r in current_counts(spark, sink).collect()} == set(range(25, 60))
