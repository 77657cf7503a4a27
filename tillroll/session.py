"""Session settings and shared storage locations.

Jobs keep every intermediate and output on the shared storage the cluster
names in ``spark.checkpoint.dir``; they never fall back to a machine-local
temporary folder on a cluster.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("tillroll")

# Settings a job session should carry; sizes are per-cluster choices.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (for example 2-3 per executor core).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made and set; on a cluster an absent setting is an error, because a local
    folder would not be visible to other executors. Sessions without a
    SparkContext (Spark Connect) read the setting from the session.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage") from None
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root of the tables the jobs write.

    ``spark.tillroll.lake`` names it explicitly; otherwise it is a folder under
    the checkpoint root of this application.
    """
    explicit = spark.conf.get("spark.tillroll.lake", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/lake"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the lake root (not created yet)."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
