"""Helpers that the corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 8_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_bytes(text: str | None) -> bytes:
    """UTF-8 of a text; null is empty.  ``bytes.split()`` then yields its words."""
    return b"" if text is None else text.encode("utf-8", "replace")


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``.

    A row is never cut, so one very long text makes a slice of its own.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.binary_length(batch.column(column))
        total = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def word_indices(column: pa.Array, fold: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a slice of texts: distinct words, the number of each word, ends of texts.

    ``fold`` turns A-Z into lower case.  Null texts have no words.
    """
    texts = pc.fill_null(column, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if fold else texts)
    words = lists.flatten()
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
    real = pc.greater(pc.binary_length(words), 0)
    if not pc.all(real, min_count=0).as_py():
        ends = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))[ends]
        words = words.filter(real)
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), ends


def shielded(docs: DataFrame, **roles: str) -> DataFrame:
    """``docs`` with columns named by role, and all others out of the way of new columns.

    ``toDF(*docs.columns)`` gives the names back.
    """
    role_of = {column: role for role, column in roles.items()}
    if missing := role_of.keys() - set(docs.columns):
        raise ValueError(f"no such column: {', '.join(sorted(missing))}")
    return docs.toDF(*[role_of.get(c, f"other{i}") for i, c in enumerate(docs.columns)])


def row_keys(*columns: Column, seed: int = 0) -> list[Column]:
    """Two hashes that tell rows with different values apart, nulls included."""
    values = [x for c in columns for x in (c, F.isnull(c))]
    return [F.xxhash64(F.lit(seed), *values), F.hash(F.lit(seed), *values)]


def held_out(doc_id: Column, parts: int, part: int = 2) -> Column:
    """True for the documents whose id falls into the evaluation part (null ids: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def join_small(left: DataFrame, right: DataFrame, on: list[str], how: str = "left",
               row_bytes: int = 200, limit: int = 32_000_000) -> DataFrame:
    """Join with a table that is usually small: broadcast below ``limit`` bytes, shuffle beyond.

    ``right`` must be materialized, so that counting it is cheap.
    """
    small = right.count() * row_bytes <= limit
    return left.join(F.broadcast(right) if small else right, on, how)


def running_totals(df: DataFrame, group: str, order: list[str], value: str, out: str,
                   rows_per_bucket: int = 5_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same group.

    ``order`` starts with a 64-bit hash.  Rows are dealt into hash ranges, each range is
    summed on its own and offset by the ranges before it, so a group of any size spreads
    over many tasks.  ``df`` must be materialized.
    """
    from pyspark.sql import Window

    buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    width = 2.0 ** 64 / buckets
    df = df.withColumn("_bucket", F.floor((F.col(order[0]).cast("double") + 2.0 ** 63) / width))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
               .withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
               .select(F.col(group).alias("_group"), F.col("_bucket").alias("_at"), "_offset"))
    inside = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
            .withColumn(out, F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_inside", "_group", "_at", "_offset"))


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with this package shipped to the workers."""
    from linkwright.session import ship_package

    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


__all__ = ["WORD", "held_out", "join_small", "map_arrow", "materialize",
           "read_table", "row_keys", "running_totals", "shielded", "slices", "text_bytes", "word_indices"]
