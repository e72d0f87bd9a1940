"""Spark session settings and the shared work folder that jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins at run time and splits skewed join
# partitions: one print key or parcel can hold a large share of the address points or changes.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Stream de-duplication keeps one key per change or feature id; RocksDB keeps that state
    # on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "parcelforge",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings; `extra` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_SETTINGS)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by `spark.checkpoint.dir`.

    Jobs cut lineage and keep run state there.  When the setting is missing on a local
    session (tests, a laptop), a fresh folder is created and registered as the checkpoint
    folder; on a cluster a missing setting is an error, because a machine-local folder is
    not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="parcelforge-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


# Folder that keeps what one run leaves for the next: the accounts issued so far.
STATE_SETTING = "spark.parcelforge.state.dir"


def state_dir(spark: SparkSession, purpose: str) -> str:
    """The lasting folder for `purpose` below the one that `STATE_SETTING` names.

    Without the setting it is a new folder, so that every run starts from the input tables.
    """
    lasting = spark.conf.get(STATE_SETTING, None)
    return f"{lasting.rstrip('/')}/{purpose}" if lasting else fresh_dir(spark, purpose)


def stage(df, purpose: str = "stage"):
    """Write `df` to a new folder below the shared folder and return it read back.

    This cuts the lineage: later steps (and retries) read the stored rows instead of
    recomputing the plan.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
