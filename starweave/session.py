"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starweave", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the loads rely on (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_load_settings(spark: SparkSession) -> None:
    """Set the session options the loads need on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a batch write there, never to a
    machine-local temporary folder.  The setting must be present.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return path.rstrip("/")


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return f"{shared_work_dir(spark)}/starweave/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/Dataset checkpoints at the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_work_dir(spark)}/checkpoints")


def write_parquet(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write to a new folder, compressed with zstd: order lines take about two thirds of the default's size."""
    df.write.mode("errorifexists").option("compression", "zstd").partitionBy(*partition_cols).parquet(path)


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    Cuts lineage and fixes the rows before anything the plan reads is replaced.
    Unlike a checkpoint, the result carries no conditions that the optimizer has
    inferred from its plan; in loops these would multiply.
    """
    path = fresh_work_path(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (from the file system, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return int(total)


#: Rows in memory take about this many times the bytes of their Parquet files.
ROW_BYTES_PER_FILE_BYTE = 16


def row_bytes(spark: SparkSession, paths: list[str]) -> int:
    """About how much memory the rows of the Parquet files under ``paths`` take."""
    return ROW_BYTES_PER_FILE_BYTE * input_bytes(spark, paths)


def ensure_partitions(spark: SparkSession, total_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Raise the number of shuffle partitions to one for every ``target_bytes``, if it is lower; returns the number."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(total_bytes) // int(target_bytes)))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


def tune_for_input(spark: SparkSession, total_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Size shuffle partitions and scan splits so each task handles about ``target_bytes``.

    AQE then coalesces partitions that turn out small and splits skewed ones;
    the initial count only has to be large enough that no partition spills.
    Returns the shuffle partition count set.
    """
    parallelism = spark.sparkContext.defaultParallelism
    partitions = max(parallelism, -(-int(total_bytes) // int(target_bytes)))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes // 2))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes // 2))
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return partitions
