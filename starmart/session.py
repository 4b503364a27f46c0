"""Session set-up and the shared storage folder jobs write to.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session, never invented. Only
a session without that setting (a laptop or a test run) gets a private
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session setting that names the folder of tables that outlive a session, apart from checkpoints.
TABLES_SETTING = "spark.starmart.tables.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "starmart") -> SparkSession:
    """A local session with adaptive execution on, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local["):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-ckpt-"))
    return sc.getCheckpointDir()


def shared_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path inside the session's shared folder, optionally made unique for this run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    name = "/".join(p.strip("/") for p in parts)
    path = f"{base}/starmart/{name}"
    if unique:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path


def tables_path(spark: SparkSession, name: str) -> str:
    """Where a table with builds of its own lives: in the folder named by ``TABLES_SETTING``, else in the shared folder."""
    base = spark.conf.get(TABLES_SETTING, None)
    return f"{base.rstrip('/')}/{name}" if base else shared_path(spark, name)


def lasting_path(spark: SparkSession, name: str) -> str:
    """Where a table lives that later sessions go on with.

    That is ``name`` in the folder named by the session's ``TABLES_SETTING``.
    Without that setting the table gets a new place for this run alone.
    """
    base = spark.conf.get(TABLES_SETTING, None)
    return f"{base.rstrip('/')}/{name}" if base else shared_path(spark, name, unique=True)
