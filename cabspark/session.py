"""Session settings, jobs run at once, and the shared work folder tables and checkpoints live in.

On a cluster the work folder is the shared folder named by
``spark.checkpoint.dir``; it is read from the session, never invented. Only a
local session without that setting (tests, a laptop) gets a fresh folder of
its own.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable

from pyspark import InheritableThread
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Folders made for local sessions that had no checkpoint folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "cabspark",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for these jobs: UTC, ANSI, adaptive execution with skew handling.

    ``extra`` adds settings, for example ``spark.eventLog.enabled`` and
    ``spark.eventLog.dir`` so runs can later be timed from the event log.
    """
    builder = SparkSession.builder
    if shuffle_partitions is not None:  # else Spark's own number
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.scheduler.mode", "FAIR")  # loads that run side by side share the executors
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, staging areas and stream checkpoints.

    Taken from ``spark.checkpoint.dir``. When unset, a local-mode session gets
    a fresh temporary folder (and it becomes the checkpoint folder); a cluster
    session without the setting is an error, since a machine-local folder is
    invisible to executors on other hosts.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    if (chosen := sc.getCheckpointDir()) is not None:  # set with setCheckpointDir
        return chosen.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cabspark-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def side_by_side(spark: SparkSession, jobs: dict[str, Callable[[], object]]) -> dict:
    """Run jobs at once, each in a thread and scheduler pool of its own, and return their results by name.

    All are waited for; the first error is raised afterwards.
    """
    results, errors = {}, []

    def run(name: str, job: Callable[[], object]) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        try:
            results[name] = job()
        except BaseException as error:  # raised again in the caller's thread
            errors.append(error)

    threads = [InheritableThread(run, args=(name, job)) for name, job in jobs.items()]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]
    return {name: results[name] for name in jobs}


# Bumped whenever a stored table's layout changes, so no job reuses a table of another layout.
WAREHOUSE_LAYOUT = "v2"


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables derived from one input folder (stable, so reruns replace them)."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/cabspark-warehouse/{WAREHOUSE_LAYOUT}/{digest}"
