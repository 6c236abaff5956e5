"""Reading the input tables of a data folder.

Every table is one Parquet dataset named ``<table>.parquet`` under a folder.
Callers select only the columns they need, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Inputs up to this size are cheap to re-shuffle for parallelism.
SPREAD_MAX_BYTES = 1 << 30


def input_bytes(df: DataFrame) -> int:
    """Total size of the files a scan reads (file metadata only)."""
    sc = df.sparkSession.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def spread(df: DataFrame) -> DataFrame:
    """Give a small table read from few files at least one partition per core.

    A small input file is one scan split, and every narrow operator after it
    (a broadcast join's probe side, an explode) would run in that one task.
    Only inputs below ``SPREAD_MAX_BYTES`` are re-shuffled; large inputs are
    split by the scan itself and pass unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target and input_bytes(df) <= SPREAD_MAX_BYTES:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, name)))
