"""Session settings the jobs rely on, and where jobs keep their tables.

Every job calls :func:`configure` first: buckets are UTC minutes, payloads
may repeat a JSON key (the last one wins), and adaptive execution coalesces
small shuffle partitions and splits skewed ones.

Tables a job writes go under :func:`work_dir`, which lives in the shared
folder named by ``spark.checkpoint.dir``. A session without that setting
on one machine (a local test, say) gets a fresh folder of its own; on a
cluster it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Streaming defaults: state in RocksDB (off-heap, spills to disk) unless the session chose a store.

    The maintained views keep state without a watermark, so it grows with
    the data; the provider is recorded in each new checkpoint.
    """
    configure(spark)
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set up if missing."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="servoscope-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "servoscope", job, f"run-{uuid.uuid4().hex}")
