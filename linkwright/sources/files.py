"""Delimited and line-per-record files: CSV tables and serialized entry lists.

CSV columns are read as text and typed with ``try_cast``, so a malformed
value becomes null instead of failing the read or silently re-typing the
whole column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.functions.cleaning import strip
from linkwright.operators.sampling import assign_record_ids


def read_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
             types: Mapping[str, str] | None = None, limit: int | None = None,
             multiline: bool = False) -> DataFrame:
    """A header CSV with an optional column subset, type overrides and row cap.

    Values are read as strings (no schema inference pass); ``types`` maps a
    column to a Spark SQL type applied with ``try_cast``.  ``limit`` is an
    explicit cap for previews and is off by default.
    """
    df = spark.read.option("header", True).option("escape", '"') \
        .option("multiLine", multiline).option("inferSchema", False).csv(path)
    cols = list(columns) if columns else df.columns
    typed = [F.col(c).try_cast(types[c]).alias(c) if types and c in types else F.col(c) for c in cols]
    out = df.select(*typed)
    return out.limit(limit) if limit is not None else out


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as header CSV files (no index column)."""
    df.write.option("header", True).option("escape", '"').csv(path)


def read_entry_text(spark: SparkSession, path: str) -> DataFrame:
    """One serialized entry per non-blank line, numbered by its position in the files.

    The number follows file path and position inside the file, assigned
    with the range-partitioned dense numbering, so it is stable across runs.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"))
    lines = lines.filter(F.length(strip(F.col("line"))) > 0)
    numbered = assign_record_ids(lines, ["_file", "_block", "_pos"], "entry_id")
    return numbered.select("entry_id", "line")
