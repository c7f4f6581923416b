"""Session helpers: building a session and locating shared storage.

Everything that a job writes for later stages (the stored warehouse, stream
checkpoints, staging and quarantine tables) lives below one shared folder.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; it must be
visible to every executor, so a machine-local temporary folder is only used when
the session runs in local mode and nothing was configured.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Session option that overrides where the stored warehouse and job tables go.
STORAGE_CONF = "velostar.storage.dir"

_lock = threading.Lock()


def build_session(master: str | None = None, app_name: str = "velostar",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that joins switch to broadcast when a side
    turns out small at run time, shuffle partitions are coalesced, and skewed
    join partitions (a hot product or customer) are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Taken from ``velostar.storage.dir`` if set, else from the cluster's
    ``spark.checkpoint.dir``.  Only a local-mode session with neither setting
    gets a fresh temporary folder, which is then also registered as its
    checkpoint directory.
    """
    with _lock:
        conf = spark.conf.get(STORAGE_CONF, None)
        if conf:
            return conf.rstrip("/")
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
            "spark.checkpoint.dir", None)
        if not ckpt:
            if not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir (or velostar.storage.dir) to a folder shared "
                    "by all executors")
            ckpt = tempfile.mkdtemp(prefix="velostar-")
            spark.sparkContext.setCheckpointDir(ckpt)
        root = ckpt.rstrip("/") + "/velostar"
        spark.conf.set(STORAGE_CONF, root)
        return root


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The table that ``read`` opens, or None if its path doesn't exist; other errors rise."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def prepare_checkpoints(spark: SparkSession) -> None:
    """Make sure that a checkpoint folder is set: the cluster's, or a local session's own."""
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(folder or shared_dir(spark) + "/checkpoints")


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``storage_path(spark, "warehouse")``."""
    return "/".join([shared_dir(spark), *[p.strip("/") for p in parts]])


def location_key(text: str) -> str:
    """A short stable folder name derived from a source location."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]
