"""Small file-system helpers over the Hadoop FileSystem API (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing any previous one."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def mark_complete(spark: SparkSession, folder: str, note: str = "") -> None:
    """Record that every table below ``folder`` is fully written."""
    write_text(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}", note)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/{COMPLETE_MARKER}")


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files at ``path``; any change to the table changes it."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return f"{path} absent"
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(found))
