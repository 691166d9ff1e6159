"""Streaming arrival counts per library and UTC hour of arrival.

Each micro-batch reduces its rows to one partial row per (library, hour,
cell) and writes them under its batch id (a re-run batch overwrites its own
output). The final figures sum the partials and count distinct cells, so
rows count in their window however late they arrive, and nothing is dropped
for lateness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcell.streaming.source import parquet_stream


HOUR_MICROS = 3_600_000_000


def utc_hour(time: str) -> Column:
    """The start of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / F.lit(HOUR_MICROS)).cast("long") * HOUR_MICROS)


def stream_arrival_partials(spark: SparkSession, source_path: str, sink_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    stream = parquet_stream(spark, source_path, max_files_per_trigger)
    base = sink_dir.rstrip("/")

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("sample_id", utc_hour("loaded_at").alias("window_start"),
                       "cell_idx")
         .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("value").alias("value_sum"))
         .write.mode("overwrite").parquet(f"{base}/partials/batch={batch_id}"))

    q = (stream.writeStream.foreachBatch(write_partials)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def hourly_arrivals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """(sample_id, window_start, n_rows, n_cells, value_sum) over all batches."""
    parts = spark.read.parquet(f"{sink_dir.rstrip('/')}/partials")
    return (parts.groupBy("sample_id", "window_start")
            .agg(F.sum("n_rows").alias("n_rows"), F.count_distinct("cell_idx").alias("n_cells"),
                 F.sum("value_sum").alias("value_sum"))
            .select("sample_id", "window_start", F.col("n_rows").cast("long"),
                    F.col("n_cells").cast("long"), "value_sum"))
