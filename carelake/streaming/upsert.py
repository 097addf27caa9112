"""Merge batches of cleaned claims into a stored claims table by id.

A batch row replaces the stored row with the same id when its billing date is
not earlier (a missing date counts as earliest; ties go to the batch).  Keeping
that maximum is associative, so all pending batches merge in one pass, and
merging a batch again changes nothing.

The table is a folder of versions.  A merge writes a new version, then the list
of batches it holds; a version counts once that list is complete.  A job that
stops halfway leaves the version before it in force, and a reader of an older
version isn't disturbed.  Old versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.paths import folder_names, path_exists


def merge_claims(current: DataFrame | None, batch: DataFrame, key: str = "Id", order_col: str = "LASTBILLEDDATE1") -> DataFrame:
    """The claims table after merging ``batch`` into ``current``."""
    both = batch.withColumn("_new", F.lit(1))
    if current is not None:
        both = current.select(*batch.columns).withColumn("_new", F.lit(0)).unionByName(both)
    # The row itself comes last, so that equal ranks always give the same row.
    rank = F.struct(F.col(order_col).isNotNull(), F.col(order_col), F.col("_new"), F.struct(*batch.columns).alias("row"))
    return both.groupBy(key).agg(F.max(rank).alias("_best")).select("_best.row.*")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version of the table below ``root``."""
    done = [v for v in folder_names(spark, root) if path_exists(spark, f"{root}/{v}/batches/_SUCCESS")]
    return max(done, default=None)


def merge_pending(spark: SparkSession, root: str, rows: DataFrame, batch: Column) -> DataFrame:
    """Merge the batches that the table doesn't hold yet, and return the table.

    ``batch`` names each row's batch.  A batch is known by its name and a digest of
    its rows, so one that has changed since merges again.
    """
    named = rows.withColumn("_batch", batch)
    batches = named.groupBy("_batch").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("digest"))
    version = latest_version(spark, root)
    current = None
    if version:
        current, applied = (spark.read.parquet(f"{root}/{version}/{part}") for part in ("claims", "batches"))
        same = [batches[c].eqNullSafe(applied[c]) for c in batches.columns]
        pending = batches.join(applied, same, "left_anti").select(F.col("_batch").alias("_pending"))
        if pending.isEmpty():
            return current
        named = named.join(pending, F.col("_batch").eqNullSafe(F.col("_pending")), "left_semi")
    new = f"{root}/{int(version.split('-')[0]) + 1 if version else 1:09d}-{uuid.uuid4().hex}"
    merge_claims(current, named.drop("_batch")).write.parquet(f"{new}/claims")
    batches.write.parquet(f"{new}/batches")
    return spark.read.parquet(f"{new}/claims")
