"""Session settings the library relies on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# All source times are wall-clock values without a zone.  Calendar logic is
# written zone-free, but pinning UTC keeps any zoned intermediate stable.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
#: Bytes of a batch of texts that goes to a Python worker.
BATCH_BYTES = 4 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes to a running session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def limit_batches(spark: SparkSession) -> SparkSession:
    """Let Spark hand texts to Python workers in batches of ``BATCH_BYTES``, however long they are.

    By default a batch has 10,000 rows; of long texts, every task would hold several copies of that many.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, shuffle files go as soon as the query that wrote them ends, not when the driver next collects garbage.

    Jobs of many queries would otherwise keep the shuffles of all of them on disk.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "carestar") -> SparkSession:
    """A session for local runs and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that Spark and every other reader take it for the same place.

    A path without one lies in the cluster's default file system, not on the machine that happens to run the code.
    """
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    full = place.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local session may fall back to a fresh folder of its
    own; on a cluster an unset directory is an error, because a machine-local
    folder is invisible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return qualified(spark, root)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
    root = tempfile.mkdtemp(prefix="carestar-ckpt-")
    sc.setCheckpointDir(root)
    return qualified(spark, root)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
