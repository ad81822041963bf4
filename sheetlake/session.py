"""Session helpers: reading the input tables and finding a place for output.

Jobs that write (stored files, outcome tables, stream progress) write under
the shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes
a fresh sub-folder, so a job never overwrites or removes what another run made.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "sheetlake"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Python functions run by Spark (pandas UDFs, data sources) refer to this
    package by name. When it is not installed on the executors, a zip of it
    is added to the job's Python files, once per Spark context.
    """
    sc = spark.sparkContext
    if getattr(sc, "_sheetlake_shipped", False):
        return
    here = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(here)
    target = os.path.join(tempfile.mkdtemp(prefix="sheetlake-py-"), "sheetlake.zip")
    with zipfile.ZipFile(target, "w") as z:
        for root, _, files in os.walk(here):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    sc._sheetlake_shipped = True


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream progress.

    Taken from ``spark.checkpoint.dir``. When it is unset and Spark runs in
    local mode, a fresh folder of this machine is taken and set; on a cluster
    an unset folder is an error, since a machine-local folder would not be
    seen by the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="sheetlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh checkpoint folder and read it back.

    Cuts the lineage (a lost executor never forces recomputing the inputs) and
    computes ``df`` once; later steps read the written columns.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
