"""Streaming ingest of count deliveries, restartable and independent of arrival order.

Each micro-batch leaves three small tables under its batch id, overwriting those of an
earlier attempt: the batch's winner per entry and UTC day of loading, its rejected rows,
and its row counts per day. A winner is the row with the greatest ``loaded_at``, ties by
the greatest value, so winners of winners are the winners of the whole stream. The
current count table, running totals and the daily change report all follow from them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcell.operators.ingest import RAW_COLUMNS, latest_per_key, tag_counts
from sparkcell.streaming.source import parquet_stream

ENTRY = ["cell_idx", "gene_idx", "layer"]
DAY_MICROS = 86_400_000_000


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(DAY_MICROS)).cast("int"))


def stream_counts(spark: SparkSession, source_path: str, cells: DataFrame, genes: DataFrame, sink_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Take in everything that is available, then stop; a restart goes on after the last whole batch."""
    base = sink_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_counts(batch, cells, genes).withColumn("day", utc_day("loaded_at"))
        tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tables = {
                "winners": latest_per_key(tagged.filter("reason IS NULL"), [*ENTRY, "day"]),
                "quarantine": tagged.filter("reason IS NOT NULL").select(*RAW_COLUMNS, "reason"),
                "days": tagged.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"), F.count("reason").alias("n_rejected")),
            }
            for name, table in tables.items():
                table.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")
        finally:
            tagged.unpersist()

    query = (parquet_stream(spark, source_path, max_files_per_trigger).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def _table(spark: SparkSession, sink_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sink_dir.rstrip('/')}/{name}")


def current_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current count table: the latest valid row of each entry."""
    return (latest_per_key(_table(spark, sink_dir, "winners"))
            .select(*ENTRY, "value", "sample_id", "loaded_at"))


def _current_layer(spark: SparkSession, sink_dir: str, layer: str) -> DataFrame:
    return current_counts(spark, sink_dir).filter((F.col("layer") == layer) & (F.col("value") > 0))


def running_cell_totals(spark: SparkSession, sink_dir: str, layer: str = "counts") -> DataFrame:
    """(cell_idx, total_counts, n_genes) of the current entries of one layer."""
    return (_current_layer(spark, sink_dir, layer).groupBy("cell_idx")
            .agg(F.sum("value").alias("total_counts"), F.count(F.lit(1)).alias("n_genes")))


def running_gene_moments(spark: SparkSession, sink_dir: str, layer: str = "counts") -> DataFrame:
    """(gene_idx, n_cells, sum_value, sum_sq) of the current entries of one layer."""
    return (_current_layer(spark, sink_dir, layer).groupBy("gene_idx")
            .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("value").alias("sum_value"),
                 F.sum(F.col("value") * F.col("value")).alias("sum_sq")))


def daily_changes(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per UTC day of loading: rows, rejected rows, and the entries that the day added, changed or repeated."""
    winners = latest_per_key(_table(spark, sink_dir, "winners"), [*ENTRY, "day"])
    # An entry has at most one winner a day, so its window is bounded by the days.
    before = F.lag(F.struct("value")).over(Window.partitionBy(*ENTRY).orderBy("day"))
    seen = winners.withColumn("before", before)
    new, changed = F.col("before").isNull(), F.col("before.value") != F.col("value")
    entries = seen.groupBy("day").agg(
        F.count_if(new).alias("n_new"), F.count_if(changed).alias("n_changed"), F.count_if(~new & ~changed).alias("n_same"),
        F.count_distinct(F.when(new | changed, F.col("cell_idx"))).alias("n_cells"))
    days = _table(spark, sink_dir, "days").groupBy("day").agg(F.sum("n_rows").alias("n_rows"),
                                                             F.sum("n_rejected").alias("n_rejected"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_new", "n_changed", "n_same", "n_cells")]
    return days.join(entries, "day", "left").select(F.col("day").alias("delivery_day"), "n_rows", "n_rejected", *counts)
