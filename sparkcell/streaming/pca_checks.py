"""Streaming validation of PCA submissions.

Submissions are read as a stream; each micro-batch validates its results
against their matrix rows and writes the violations under its batch id, so a
restart neither loses nor repeats violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkcell.operators.validate import validate_pca_submissions
from sparkcell.streaming.source import parquet_stream


def stream_pca_violations(spark: SparkSession, submissions_path: str, rows: DataFrame,
                          sink_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    stream = parquet_stream(spark, submissions_path, max_files_per_trigger)
    base = sink_dir.rstrip("/")

    def check(batch: DataFrame, batch_id: int) -> None:
        mine = rows.join(batch.select("result_id"), "result_id", "left_semi")
        (validate_pca_submissions(batch, mine).write.mode("overwrite")
         .parquet(f"{base}/violations/batch={batch_id}"))

    q = (stream.writeStream.foreachBatch(check).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def streamed_violations(spark: SparkSession, sink_dir: str) -> DataFrame:
    v = spark.read.parquet(f"{sink_dir.rstrip('/')}/violations")
    return v.select("result_id", "rule", "subject").distinct()
