"""Session helpers: where jobs may write intermediate tables, and how to read named tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is created and registered,
    so tests and laptops work; on a cluster the setting must be given, because a
    machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="aerolith-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/aerolith/{name}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and return a scan of it.

    Used to cut lineage between fitted steps: the written table survives executor loss,
    unlike a cached or locally checkpointed one.
    """
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that Spark never gathers on the driver.

    For tables that grow with the data: Spark judges their size by their files or by compressed
    shuffle blocks, and the rows of a table that seems small enough to broadcast can take many times that.
    """
    return df.hint("merge")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs and ``applyInPandas``).

    Zips the installed package once per Spark context and registers it with ``addPyFile``,
    as ``--py-files`` would; Spark serves the file to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_aerolith_shipped", False):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="aerolith-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "aerolith"), "zip", os.path.dirname(pkg_dir),
                                  os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    sc._aerolith_shipped = True
