"""Session helpers: building a session for the jobs and finding shared storage.

Iterative and stateful jobs (graph algorithms, streams, table merges) need a
folder that every executor can reach. On a cluster that is the folder named
by ``spark.checkpoint.dir``; the helpers here read it from the session and
only fall back to a fresh local folder when Spark runs in local mode, where
the driver's disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "fleetlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time,
    and splits skewed join partitions; the session time zone is pinned to UTC
    because every epoch value in the logs is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide scratch folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    When neither is set and Spark runs in local mode, a new folder is created
    and registered with ``setCheckpointDir``; on a real cluster an unset
    folder is an error, because a machine-local folder would not be shared.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: no SparkContext; the setting must be given.
        if not path:
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        return path.rstrip("/")
    path = path or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="fleetlens-")
    sc.setCheckpointDir(path)
    return path


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))
