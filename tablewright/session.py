"""Session construction and the shared folder that jobs write into."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins and
# aggregations from runtime sizes (broadcast only what proves small, split
# skewed partitions, coalesce tiny ones); Spark removes the checkpoint files
# of DataFrames that are no longer referenced; the UI stays off.  Streams keep
# their state in RocksDB, as it may outgrow an executor's memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "tablewright",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's default settings.

    On a cluster, leave ``master`` unset so the launcher decides.  Size
    ``shuffle_partitions`` to the data: roughly total shuffle bytes / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write snapshots, stream checkpoints and lineage cuts below it.  The
    setting is read from the session.  Only a local-mode session without the
    setting gets a private folder of its own; a cluster session without it is
    an error, because a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tablewright-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later steps that use it several times, or lose an executor, don't repeat its work.
    """
    shared_dir(df.sparkSession)  # makes sure that a checkpoint folder is set
    return df.checkpoint()


# Bumped whenever the layout of stored job state changes, so a new version
# never resumes from a checkpoint written by an older one.
STATE_LAYOUT = "v2"


def output_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job``'s output under the shared folder.

    The folder name carries a digest of the input paths, so runs over different
    inputs never overwrite each other while a rerun over the same inputs
    replaces its own earlier output.
    """
    names = [p if "://" in p else os.path.abspath(p) for p in inputs]
    digest = hashlib.sha1("\n".join(names).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tablewright/{STATE_LAYOUT}/{job}/{digest}"
