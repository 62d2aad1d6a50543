"""Session helpers: building a session with sane defaults and locating shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that wrote them are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "skein", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC session time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, so every
    executor can reach it.  When the setting is absent and the session runs in
    local mode, a fresh folder is created and registered; on a cluster an absent
    setting is an error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _looks_like_context_subdir(current) else current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="skein-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def _looks_like_context_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the given root.
    tail = path.rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
    except ValueError:
        return False
    return True


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's working data."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"skein-{name}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root}/skein-{name}-{uuid.uuid4().hex[:12]}"
