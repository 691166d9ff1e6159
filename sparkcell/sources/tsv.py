"""Tab-separated text for embeddings, loadings and cluster tables.

A text is a folder of part files that make one text in name order: a header line, then
one line per row. Tabs, line breaks and the percent sign are written in ids and names as
``%09``, ``%0A``, ``%0D`` and ``%25``, a null id as ``%00`` and a null value as nothing, so that
reading gives back what was written. Doubles are in Java's shortest form that keeps all bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The percent sign comes first when writing and last when reading.
ESCAPES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}
NULL_ID = "%00"


def escaped(text: Column) -> Column:
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return F.coalesce(text, F.lit(NULL_ID))


def unescaped(text: Column) -> Column:
    raw = text
    for char, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(char))
    return F.when(raw != NULL_ID, text)


def joined_line(first: Column, fields: Column) -> Column:
    """One line from an id or name and an array of text fields; null fields are empty."""
    return F.array_join(F.concat(F.array(escaped(first)), fields), "\t", "")


def column_names(width: int, names: Sequence[str] = (), prefix: str = "dim_") -> list[str]:
    """``names``, which must be one per column, or prefix1 .. prefixW for an empty list."""
    if names and len(names) != width:
        raise ValueError(f"{len(names)} column names for {width} columns")
    return list(names) or [f"{prefix}{i + 1}" for i in range(width)]


def write_vectors_tsv(df: DataFrame, path: str, id_col: str, vec_col: str, width: int,
                      id_name: str | None = None, prefix: str = "dim_", names: Sequence[str] = ()) -> None:
    """Write (id, vector) rows as one line each below a header of ``column_names``."""
    header = [F.lit(name) for name in column_names(width, names, prefix)]
    first = df.sparkSession.range(1, numPartitions=1).select(
        joined_line(F.lit(id_name or id_col), F.transform(F.array(*header), escaped)).alias("value"))
    values = F.array(*(F.get(vec_col, F.lit(i)).cast("string") for i in range(width)))
    lines = df.select(joined_line(F.col(id_col).cast("string"), values).alias("value"))
    first.unionByName(lines).write.mode("overwrite").text(path)


def read_vectors_tsv(spark: SparkSession, path: str) -> DataFrame:
    """(cell_id, vector) from every part below ``path``, headers skipped.

    A header is a line with text but no number after its first field, which also covers
    one that is a field short. A line with some numbers and other text is an error.
    """
    fields = F.split(F.col("value"), "\t", -1)
    rest = F.slice(fields, 2, F.size(fields) - 1)
    lines = (spark.read.text(path).select(unescaped(fields.getItem(0)).alias("cell_id"), rest.alias("raw"))
             .withColumn("vector", F.transform("raw", lambda x: x.try_cast("double"))))
    wrong = F.exists(F.arrays_zip("raw", "vector"), lambda x: x["vector"].isNull() & (x["raw"] != ""))
    some = F.exists("vector", lambda x: x.isNotNull())
    bad = F.raise_error(F.concat(F.lit("a field is not a number in the line of "), F.col("cell_id")))
    return (lines.filter((F.size("raw") > 0) & (some | ~wrong))
            .select("cell_id", F.when(~wrong, F.col("vector")).otherwise(bad).cast("array<double>").alias("vector")))


def write_matrix_texts(rows: DataFrame, headers: DataFrame, path: str) -> None:
    """Write many texts at once, each in its own folder ``result_id=.../matrix=...``.

    ``rows`` has (result_id, matrix, row_no, row_id, vals), ``headers`` (result_id, matrix,
    id_name, names). Rows are dealt out by text and row number, so a large text spans
    several files instead of one task.
    """
    lines = rows.select("result_id", "matrix", F.col("row_no").cast("long").alias("row_no"),
                        joined_line(F.col("row_id"), F.transform("vals", lambda x: x.cast("string"))).alias("value"))
    first = headers.select("result_id", "matrix", F.lit(None).cast("long").alias("row_no"),
                           joined_line(F.col("id_name"), F.transform("names", escaped)).alias("value"))
    order = ["result_id", "matrix", "row_no"]
    (first.unionByName(lines).repartitionByRange(*order).sortWithinPartitions(*order)
     .select("result_id", "matrix", "value").write.partitionBy("result_id", "matrix").mode("overwrite").text(path))


def read_matrix_texts(spark: SparkSession, path: str) -> DataFrame:
    """(result_id, matrix, line_no, row_id, column_name, value) of every field, lines counted from 0."""
    files = (spark.read.schema("value string, result_id string, matrix string").text(path, wholetext=True)
             .select("result_id", "matrix", F.col("_metadata.file_name").alias("file"), "value"))
    lines = files.withColumn("lines", F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)).drop("value")
    before = Window.partitionBy("result_id", "matrix").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.select("result_id", "matrix", "file", F.coalesce(F.sum(F.size("lines")).over(before), F.lit(0)).alias("start"))
    placed = (lines.join(starts, ["result_id", "matrix", "file"])
              .select("result_id", "matrix", "start", F.posexplode("lines").alias("at", "line"))
              .select("result_id", "matrix", (F.col("start") + F.col("at") - 1).alias("line_no"), F.split("line", "\t", -1).alias("f")))
    header = placed.filter("line_no = -1").select("result_id", "matrix", F.col("f").alias("header"))
    return (placed.filter("line_no >= 0").join(header, ["result_id", "matrix"])
            .select("result_id", "matrix", "line_no", F.col("f")[0].alias("id"), "header", F.posexplode("f").alias("at", "field"))
            .filter("at > 0")
            .select("result_id", "matrix", "line_no", unescaped(F.col("id")).alias("row_id"),
                    unescaped(F.get("header", F.col("at"))).alias("column_name"), F.col("field").try_cast("double").alias("value")))


def write_table_tsv(df: DataFrame, path: str) -> None:
    """Write a flat table as tab-separated text with a header."""
    (df.write.mode("overwrite").option("sep", "\t").option("header", True).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
