"""Session settings and the shared work folder.

The library relies on three session settings:

* ``spark.sql.session.timeZone=UTC``: feed times are zoneless and must never
  shift.
* ``spark.sql.ansi.enabled=true``: label parsing fails loudly on a bad name.
* adaptive execution, so shuffle partitions coalesce and skewed joins split.
* one JSON parse per station document (see ``SESSION_CONF``).
* small file parts, since a task sorts all properties of the documents in its part.

Jobs that write tables or cut lineage put their files under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never a machine-local
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keep one JSON parse per document: without this, Catalyst splits a
    # from_json whose fields are read separately into one parse per field.
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
    # Compressed documents take many times their size when sorted as property rows.
    "spark.sql.files.maxPartitionBytes": "16m",
}


def build_session(master: str | None = None, app: str = "dockline",
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Pin the SQL settings the library depends on in an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local-mode session without one gets a
    fresh folder of its own; a cluster session without the setting is an
    error, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder")
    root = tempfile.mkdtemp(prefix="dockline-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's tables under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/dockline-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None if it is remote."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" not in path:
        return path
    return None
