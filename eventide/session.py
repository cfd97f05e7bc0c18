"""Spark session settings and shared folders for eventide jobs.

Jobs never hard-code a scratch location: intermediate tables, stream
checkpoints and sink folders live under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a laptop or a
test) do we pick a fresh local folder and record it in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every eventide job relies on.  UTC keeps timestamp text stable;
# AQE coalesces small shuffles and splits skewed join partitions at runtime.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "eventide", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with eventide's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset, a new
    local folder is created and set, which is only right outside a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/eventide-runs/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``eventide`` importable in Python workers (pandas UDFs,
    ``mapInPandas``, stateful functions) by zipping it once per session into
    the shared checkpoint root and adding it with ``addPyFile``."""
    import zipfile

    if spark.conf.get("eventide.shipped", "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = run_folder(spark, "pyfiles")
    if not (folder.startswith("/") or folder.startswith("file:")):
        # A remote root: build the archive on the driver; addPyFile uploads it.
        folder = tempfile.mkdtemp(prefix="eventide-pyfiles-")
    archive = os.path.join(folder.replace("file:", "", 1), "eventide.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("eventide.shipped", "true")


def python_stage_tasks(spark: SparkSession) -> int:
    """Task count for a Python stage after a shuffle.  An explicit count is
    never coalesced by AQE, so Python work on small shuffled data still uses
    every core; it follows the configured shuffle width up to four tasks per
    core, which keeps large clusters at their configured width without
    starting hundreds of Python tasks for small inputs."""
    cores = max(1, spark.sparkContext.defaultParallelism)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(cores, min(configured, 4 * cores))
