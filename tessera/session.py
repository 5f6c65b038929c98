"""Session construction and the shared folder where jobs write their tables."""

from __future__ import annotations

import logging
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC timestamps, adaptive execution (runtime broadcast
# of small shuffle outputs, partition coalescing, skew-join splitting) and Arrow for
# the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Arrow batch limit for UDFs whose rows are whole image slices (up to ~0.5 MB each): the
# row-count default (10,000 rows) alone would make one batch gigabytes large. A resized
# slice can be forty times as large as the one it is made from, so batches are small.
SLICE_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def limit_slice_batches(spark: SparkSession) -> None:
    """Apply ``SLICE_BATCH_CONF`` to settings the session leaves unset."""
    for key, value in SLICE_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def spread(df, *keys: str, least: int = 0):
    """``df`` dealt out by ``keys`` over all shuffle partitions of the session, or ``least``
    if that is more.

    Masks and empty borders of images are written in next to no space. Left to itself, Spark
    joins partitions by their written size, and one task then unpacks most of a cohort."""
    return df.repartition(max(least, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only when the session names none (a
    local test session) is a fresh local folder made and registered, so that
    ``DataFrame.checkpoint`` and job outputs still have a home.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="tessera-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", folder)
        spark.sparkContext.setCheckpointDir(folder)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    return f"{shared_folder(spark)}/tessera/{job}/{stamp}"


def checkpointed(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    The copy is reliable (it survives the loss of executors, unlike a local
    checkpoint) and keeps the frame's partitioning. The frame is persisted while the
    checkpoint is written, so its plan runs once rather than once for the count and
    again for the checkpoint files.
    """
    from pyspark import StorageLevel

    shared_folder(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = df.checkpoint(eager=True)
    df.unpersist()
    return written
