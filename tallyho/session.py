"""Session helpers: a tuned SparkSession and the shared folder for written results."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Streaming state (per word, per voter, per distinct row) grows with the data;
# RocksDB keeps it on local disk instead of the executor heap.
STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)

# Settings that matter for the jobs in this package at any scale.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    STATE_STORE[0]: STATE_STORE[1],
}


def create_session(
    master: str | None = None,
    app_name: str = "tallyho",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a SparkSession with this package's recommended settings.

    ``shuffle_partitions`` should be sized so one shuffle partition holds roughly
    100-200 MB at the target data size; AQE then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Select the RocksDB state store for streams started from now on, in any
    session. A stream keeps the store its checkpoint began with."""
    spark.conf.set(*STATE_STORE)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate and result files.

    This is the folder named by ``spark.checkpoint.dir`` (the application's
    checkpoint folder once the context has started). It must be set by whoever
    launches the application; nothing here falls back to a machine-local folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
