"""Session-level helpers: the shared working folder and one stamp per run.

Jobs that need scratch or intermediate tables write them under the folder the
cluster names in `spark.checkpoint.dir` (a shared file system), never on a
machine-local path, so a lost executor or a restarted driver can still read
them.
"""

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def workspace(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint directory.

    On a cluster it must be configured (`spark.checkpoint.dir`, or
    `SparkContext.setCheckpointDir`) to a folder every executor can reach, and
    an unset one is an error. Only a local-mode session, whose executors share
    the driver's disk, gets a fresh temporary folder when none is set.
    """
    sc = spark_context(spark)
    folder = sc.getCheckpointDir() if sc is not None else None
    if not folder:
        folder = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not folder and master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="spendlake-")
        if not folder:
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set: point it at a shared folder for job outputs"
            )
        if sc is not None:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the workspace for one run of job `label`."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace(spark)}/spendlake/{label}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_time() -> dt.datetime:
    """One timestamp for every row a run stamps (UTC, naive, microseconds)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

