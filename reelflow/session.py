"""Session helpers: recommended settings and the shared work folder.

Jobs that write (batch files, model sets, quarantine tables, stream
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent *and* Spark runs in
local mode do we create a private temporary folder, because a machine-local
folder is meaningless on a cluster.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Message de-duplication keeps one key per message seen; RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LOCAL_ROOTS: dict[str, str] = {}
_APPLICATIONS_WITH_CODE: set[str] = set()


def build_session(master: str | None = None, app_name: str = "reelflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's job output.

    Read from ``spark.checkpoint.dir``. In local mode without that setting a
    temporary folder is created once per session and also registered as the
    checkpoint folder, so ``DataFrame.checkpoint()`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[key]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job output (a machine-local folder cannot be used on a cluster)")
    root = tempfile.mkdtemp(prefix="reelflow-")
    sc.setCheckpointDir(root + "/checkpoints")
    _LOCAL_ROOTS[key] = root
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{work_root(spark)}/reelflow/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (see :func:`work_root`)."""
    work_root(spark)


def parallelism(spark: SparkSession) -> int:
    """Number of task slots, used to size bucketing of ordered numbering."""
    return max(1, spark.sparkContext.defaultParallelism)


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors' Python, once for each application, in case it isn't installed there."""
    context = spark.sparkContext
    if context.applicationId not in _APPLICATIONS_WITH_CODE:
        package = Path(__file__).resolve().parent
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))
        _APPLICATIONS_WITH_CODE.add(context.applicationId)
