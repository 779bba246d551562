"""Session settings the engine relies on, and the shared folder jobs write their state to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every query assumes: UTC times, adaptive execution for runtime broadcast decisions,
# partition coalescing and skewed-join splitting. A task that writes few partitions keeps a file open for each
# instead of sorting all its rows by partition first.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(app_name: str = "bagtrail", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the engine's settings.

    On a cluster leave ``master`` unset and size ``spark.sql.shuffle.partitions`` to the data; the
    caller passes such settings through ``extra_conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings the queries rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Streaming checkpoints and the tables jobs write live under it, so that they survive the loss of
    any executor. It must be set by the deployment (or by a test harness); there is no local
    fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system Spark knows."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def append_table(rows: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table and return what it holds."""
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/bagtrail/{job}/{uuid.uuid4().hex}"
