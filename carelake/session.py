"""Session settings and the shared output location.

All timestamps in the hospital tables are UTC, and calendar parts (year,
month, date) are taken in the session time zone, so every job pins the
session to UTC before building a plan.

Jobs that write take an explicit ``out_dir``.  Without one they write below
the cluster's shared folder named by ``spark.checkpoint.dir`` (or
``spark.carelake.output.dir`` when a deployment sets it), never into a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.carelake.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (a per-session SQL setting)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key)
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    value = _conf(spark, CHECKPOINT_DIR_CONF)
    if not value:
        raise ValueError(
            f"{CHECKPOINT_DIR_CONF} is not set; set it to a shared folder or pass out_dir"
        )
    return value.rstrip("/")


def output_root(spark: SparkSession, out_dir: str | None = None, source_dir: str | None = None) -> str:
    """Where a job writes its tables when the caller gives no ``out_dir``: a folder of its own for every source."""
    if out_dir:
        return out_dir.rstrip("/")
    configured = _conf(spark, OUTPUT_DIR_CONF)
    root = configured.rstrip("/") if configured else f"{checkpoint_dir(spark)}/carelake-output"
    return f"{root}/{hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:12]}" if source_dir else root


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    before adaptive execution coalesces small ones; scans split files at the
    same size; skewed join partitions are split at runtime.  Apply with
    ``spark.conf.set`` before building the jobs.
    """
    partitions = max(8, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
