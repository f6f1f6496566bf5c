"""Session helpers: a tuned local session for tests and tools, and the shared
work folder that checkpoints and streaming state live in."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidings.sources.paths import make_folder


def build_session(app_name: str = "tidings", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the operators expect.

    UTC session time zone (publish days and arrival instants are UTC), adaptive
    execution with partition coalescing and skew-join splitting, RocksDB for
    streaming state, and the web UI off. On a cluster pass ``master=None`` and let the submitter decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               # Streaming state (the resend filter's seen lines) lives in
               # RocksDB on the executors rather than in JVM heap maps.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by whoever submits the job (a folder every
    executor can reach). In local mode, when it is unset, a fresh folder is
    made and registered so checkpoints and streaming state have a home.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    conf_dir = tempfile.mkdtemp(prefix="tidings-work-")
    spark.sparkContext.setCheckpointDir(conf_dir)  # which getCheckpointDir tells the next call
    return conf_dir


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the shared work folder for one run."""
    root = work_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    It cuts the lineage: what is built on the result survives lost executors
    without repeating the work behind it. ``checkpoint()`` would compute ``df`` twice.
    """
    path = fresh_work_dir(df.sparkSession, label) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
