"""Session construction and shared storage locations."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Settings every lendwise job relies on.  AQE re-plans joins and coalesces
#: shuffle partitions at runtime; the skew-join rule splits oversized join
#: partitions; timestamps are interpreted in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (for example the keys seen by de-duplication) lives in
    # RocksDB on local disk with checkpointed changes, not in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def settings_for_input(input_bytes: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Partition settings sized to the input.

    Scan splits and shuffle partitions target ``partition_bytes`` each so a
    task's data fits an executor's memory share; AQE starts from that many
    shuffle partitions and merges the small ones at runtime.  For 100 TB of
    input this gives about 400,000 initial partitions.
    """
    partitions = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(
    app_name: str = "lendwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of a shuffle before AQE coalesces them (200 when unset or not numeric).

    With AQE the initial partition number, when set, is what a hot key is
    measured against.
    """
    for key in ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.shuffle.partitions"):
        value = spark.conf.get(key, None)
        if value:
            try:
                return max(1, int(value))
            except ValueError:
                continue
    return 200


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not need each other's results at the same time; returns their results in order.

    While the last tasks of one step run, tasks of the others take the free
    cores.  If a step fails, its error is raised once the others have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in started]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


#: Session setting naming the folder for lendwise outputs.  When unset, the
#: shared folder of ``spark.checkpoint.dir`` is used.  Unlike that core
#: setting it can be changed at runtime, for example to give one run its own
#: subfolder of the shared folder.
STORAGE_ROOT_KEY = "lendwise.storage.root"


def shared_root(spark: SparkSession) -> str:
    """The shared folder that jobs keep their files in.

    ``lendwise.storage.root`` when set, else the folder named by
    ``spark.checkpoint.dir``.  Jobs keep their landed snapshots, models,
    stream checkpoints and warehouse files below it, so every executor sees
    the same storage.  When neither is set on a local session (tests,
    notebooks) a fresh temporary folder is taken and registered; on a cluster
    the setting is required, because a machine-local folder would not be
    shared.
    """
    root = spark.conf.get(STORAGE_ROOT_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            root = os.path.dirname(found.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="lendwise-")
        spark.conf.set(STORAGE_ROOT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Layout version of stored job outputs.  Stream checkpoints and saved models
#: are only resumed by code that wrote them; a change to a stream's plan or to
#: the model's stages bumps this, so old state is never read by new code.
STORAGE_LAYOUT = "v3"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared root for one job's outputs."""
    return "/".join([shared_root(spark), "lendwise", STORAGE_LAYOUT, *parts])
