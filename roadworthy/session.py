"""Spark session helpers and the shared working folder.

Jobs that write intermediate or output tables need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
library reads it from the running session and never invents a machine-local
path there. Only a session without that setting (a local test session) gets a
fresh scratch folder of its own, which is then also set as the checkpoint dir.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

PACKAGE_FOLDER = "roadworthy"


def build_session(
    master: str = "local[*]",
    app_name: str = "roadworthy",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Stream state (per vehicle in the registry upsert) grows with the data;
        # RocksDB keeps it off the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session: ``spark.checkpoint.dir``.

    When a session has none (only expected of local test sessions), a fresh
    scratch folder is made and set as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    master = spark.sparkContext.master
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="roadworthy-")
        log.warning("spark.checkpoint.dir is unset; using local scratch folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared root for this package; ``fresh`` adds a unique suffix."""
    segs = [checkpoint_root(spark), PACKAGE_FOLDER, *parts]
    if fresh:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)
