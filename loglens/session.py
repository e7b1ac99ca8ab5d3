"""Session helpers: the shared work folder and a session builder for the CLI."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints go there, never to a
    machine-local temporary folder. Raises when the setting is absent.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/loglens/{purpose}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself, wherever Spark keeps it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def with_settings(spark: SparkSession, settings: dict[str, str | int]) -> SparkSession:
    """A new session with the settings of ``spark``, but for those given. ``spark`` stays as it is."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_small_batches(spark: SparkSession, most_bytes: int = 8 << 20) -> SparkSession:
    """A session like ``spark`` that hands rows to Python in batches of about ``most_bytes``.

    Spark fills a batch with rows up to 64 MB by default, and each running task
    holds its batch several times. Rows of some megabytes need less.
    """
    return with_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": most_bytes})


#: Keeps what streams remember outside the heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Session settings the jobs rely on at scale, applied only where the cluster
# configuration leaves them unset. The initial shuffle width is generous so
# that the line-id shuffle of a large corpus starts in partitions of a few
# hundred megabytes; adaptive execution then merges the small ones and splits
# skewed join partitions.
SCALE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4096",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Line ids that streams remember outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
}


def build_session(app_name: str = "loglens", master: str | None = None) -> SparkSession:
    """Session for the command-line jobs; cluster settings take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    given = spark.sparkContext.getConf()
    for key, value in SCALE_DEFAULTS.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    return spark
