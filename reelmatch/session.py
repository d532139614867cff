"""Session settings the jobs rely on, and where jobs keep the tables they write.

Jobs that materialise tables or run streams need a folder that every executor
can reach.  They take it from the session's ``spark.checkpoint.dir`` (or the
checkpoint folder set on the SparkContext), so on a cluster the operator of
the cluster decides where shared state lives.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

# Settings the operators are designed around: adaptive execution re-plans
# joins at runtime (broadcasting sides that turn out small, splitting skewed
# partitions) and timestamps are rendered in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings in :data:`RECOMMENDED_CONF` on ``spark``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and models written by jobs.

    It is ``spark.checkpoint.dir`` or the SparkContext's checkpoint folder.
    Only a local-mode session with neither set gets a fresh folder of its
    own (and uses it for checkpoints too); a cluster session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="reelmatch-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (see :func:`shared_root`)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/reelmatch/{name}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Operators that run Python functions call this first, so that clusters need
    no installation of their own.  Spark copies the archive to each executor.
    """
    package = Path(__file__).resolve().parent
    archive = f"{package.name}.zip"
    if not Path(SparkFiles.get(archive)).exists():
        base = Path(tempfile.mkdtemp()) / package.name
        spark.sparkContext.addPyFile(shutil.make_archive(str(base), "zip", package.parent, package.name))
