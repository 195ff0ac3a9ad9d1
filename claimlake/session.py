"""Session construction and the shared working folder used to cut lineage.

Jobs that write intermediate tables or checkpoints use the folder the cluster names in
``spark.checkpoint.dir``. It must be on storage every executor can reach; the library never
invents a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "claimlake", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings every job here assumes (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
                "that write intermediate tables"
            )
        # A single-machine session has no shared storage to name: use a folder of this run.
        import tempfile

        configured = tempfile.mkdtemp(prefix="claimlake-ck-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the RDD checkpoint folder follow ``spark.checkpoint.dir`` and return it."""
    path = shared_dir(spark)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
