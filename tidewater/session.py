"""Session settings and the shared work folder that jobs write to.

Jobs run in UTC: every calendar part, day boundary and timestamp text the jobs
produce is defined in UTC, so ``configure`` pins the session time zone.

Intermediate and output tables go under the folder named by
``spark.checkpoint.dir``. On a cluster that setting points at shared storage
(HDFS, S3, ABFS, ...); every executor can read what another wrote, so lost
executors never lose committed outputs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC session zone, adaptive execution)."""
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir``.

    When that setting is absent, a folder inside the SQL warehouse directory is used
    instead (the warehouse is the session's shared table storage), and it becomes the
    checkpoint folder of the session as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_tidewater_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Output folder of job ``name`` over the tables in ``source_dir`` in this application.

    The folder is stable within one application, so re-running a job replaces its
    own outputs and a restarted stream resumes from its checkpoint.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/tidewater/{app}/{tag}/{name}"


def model_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where model ``name`` over the tables in ``source_dir`` is stored, the same in every application."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tidewater/models/{tag}/{name}"


def kept_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where job ``name`` over the tables in ``source_dir`` keeps what later applications go on with."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tidewater/kept/{tag}/{name}"


def table_path(source_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
