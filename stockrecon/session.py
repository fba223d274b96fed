"""Session settings and the shared work folder.

``recommended_conf`` lists the settings the jobs are tuned for: adaptive query
execution (runtime coalescing of shuffle partitions, skew-join splitting and
broadcast conversion from measured sizes), a broadcast threshold that only lets
genuinely small dimension tables be broadcast, and zone-less timestamps.

Intermediate tables are written under the folder named by
``spark.checkpoint.dir``, which on a cluster is shared storage; a job never
writes to a machine-local temporary folder unless that setting is unset
(local runs and tests), in which case ``work_dir`` creates one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only what is measured to be small (dimension tables).
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Needed to decode files written in the Korean Windows code page.
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str | None = None, app_name: str = "stockrecon",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset (a local run or a test), a fresh folder is
    created and registered as the checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="stockrecon-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's intermediate or output tables."""
    path = f"{checkpoint_root(spark)}/stockrecon-work/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
