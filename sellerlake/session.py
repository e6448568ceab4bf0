"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe casts are written with try_* functions,
# timestamps carry no zone, and AQE re-plans joins and coalesces shuffle output.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sellerlake",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, staged writes and stored results.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which all
    executors can reach.  A local session without one gets a fresh folder under
    the system temporary directory; a cluster session without one is an error,
    because a machine-local folder would lose data when an executor is lost.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    local = tempfile.mkdtemp(prefix="sellerlake-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built inside leave no shuffle files behind; others keep theirs until the driver collects garbage.

    For jobs of many stored steps, which would otherwise hold the shuffles of all of them on disk.
    A DataFrame that is built inside should be run once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_database(spark: SparkSession, name: str) -> str:
    """A new catalog database stored under the work root, for one run of one job.

    Managed tables of the database live in the shared folder, so stored results
    survive the loss of any executor.
    """
    db = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{db}` LOCATION '{work_root(spark)}/warehouse/{db}.db'")
    return db
