"""Session helpers: the shared checkpoint folder and lineage cuts.

Iterative jobs (greedy matching rounds, training-set generations, dense
record numbering) cut their lineage with ``DataFrame.checkpoint`` so that a
lost executor recomputes at most one step.  The folder comes from the
cluster's ``spark.checkpoint.dir``; only a local-mode session without one
gets a private temporary folder, because there the local disk *is* the
whole cluster.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_location(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="linkwright-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
        "that every executor can read"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` into the shared folder and return the cut plan."""
    checkpoint_location(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for written intermediate tables."""
    base = checkpoint_location(spark).rstrip("/")
    token = spark.range(1).selectExpr("uuid() AS u").first()["u"]
    return f"{base}/{name}-{token}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers by adding it as a zip.

    Operators that run Python on executors (pandas UDFs, grouped maps) call
    this first.  Whether workers could already import the package (installed,
    or passed with ``--py-files``) cannot be seen from the driver, so the zip
    is added once per Spark context.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_linkwright_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="linkwright-pkg-")
    archive = os.path.join(folder, "linkwright.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    sc._linkwright_shipped = True
