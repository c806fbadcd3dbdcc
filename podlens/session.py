"""Session helpers: recommended settings and the shared work folder.

Jobs that persist tables (dimensions, histories, incremental facts, models)
write below the folder the cluster names in ``spark.checkpoint.dir``.  On a
local session without that setting a fresh folder is created once per
session; on a cluster the setting is required, because a machine-local folder
would not be visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "podlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for persisted tables, models and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode
    session without it gets a folder of its own (created here, once).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured.rstrip("/") + "/_rdd_checkpoints")
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster session")
    folder = tempfile.mkdtemp(prefix="podlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder + "/_rdd_checkpoints")
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, name: str, source_dir: str) -> str:
    """The lasting folder of a job's tables or models for one source folder.

    Later runs over the same source find what earlier ones stored there.
    """
    return f"{work_dir(spark)}/state/{name}/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
