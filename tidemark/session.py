"""Session set-up, table access and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC rendering of timestamps, adaptive query
# execution (partition coalescing and skew-join splitting at run time).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, side tables and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting (tests, a laptop) gets a fresh private folder, which
    is then recorded as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, job: str) -> str:
    """Stable folder for a job's published tables (side outputs, quarantine).

    ``tidemark.output.dir`` overrides the default location under the work root.
    """
    base = spark.conf.get("tidemark.output.dir", None) or f"{work_root(spark)}/tables"
    return f"{base.rstrip('/')}/{job}"


def new_output(spark: SparkSession, job: str, name: str) -> str:
    """A new folder for one table of one run of a job.  Names sort by time."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_folder(spark, job)}/{name}/{started}-{uuid.uuid4().hex[:8]}"


def newest_output(spark: SparkSession, job: str, name: str) -> str | None:
    """The folder of the last finished run that wrote this table of a job."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{output_folder(spark, job)}/{name}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)
