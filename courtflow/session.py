"""Spark session settings and the shared working folder.

The engine runs every job as plain DataFrame plans, so the settings that
matter are the ones that let Catalyst and adaptive execution do their work:
UTC timestamps (feeds land in UTC), adaptive query execution with skew-join
splitting, and an explicit broadcast threshold so a join side is only
broadcast once its measured size is under it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Sides smaller than this (measured at run time by adaptive execution) are
# broadcast; anything larger stays a sort-merge join.
BROADCAST_THRESHOLD = "32MB"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": BROADCAST_THRESHOLD,
    "spark.sql.autoBroadcastJoinThreshold": BROADCAST_THRESHOLD,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "courtflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's settings.

    On a cluster leave ``master`` unset so the launcher decides. Size
    ``shuffle_partitions`` so one partition of the events shuffle fits in an
    executor's memory (roughly input bytes / 128 MB); adaptive execution
    coalesces small partitions afterwards.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers of a local session import this package from its source folder.

    On a cluster this does nothing: install the package on the executors or
    pass it with ``--py-files`` instead.
    """
    import os

    import courtflow

    if not spark.sparkContext.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(courtflow.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    the setting gets a fresh temporary folder; a cluster session without it is
    an error, because a machine-local folder is not visible to executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="courtflow-")
    spark.sparkContext.setCheckpointDir(local_dir)
    spark.conf.set("spark.checkpoint.dir", local_dir)
    return local_dir


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
