"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event times, adaptive execution (partition
# coalescing and skew-join splitting), and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming state (dedup ids, running counts, open windows) on local disk in RocksDB
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "corpusflow", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and staged jobs need a shared folder "
            "for checkpoints and intermediate outputs"
        )
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/corpusflow/{name}-{uuid.uuid4().hex[:12]}"


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself in this run."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def materialize(df, name: str):
    """Write ``df`` once as Parquet in a fresh run folder and read it back.

    Used for intermediate tables that a plan reads several times (an edge table
    joined with itself and anti-joined again), so they are computed once.
    """
    path = work_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
