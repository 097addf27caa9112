"""Intermediate tables and global row numbers for the corpus operators.

Intermediate results are written as Parquet below the shared folder that the
cluster names in ``spark.checkpoint.dir``, so later steps neither repeat the work
nor depend on the executors that did it.  Every call writes to a new folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.session import checkpoint_dir

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder."""
    return f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}/{name}"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove a job's shuffle files when it ends instead of when the driver collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back."""
    return _written(df, stage_path(df.sparkSession, name))


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The same for a result that is needed only for a while: its files go at the end."""
    path = stage_path(df.sparkSession, name)
    try:
        yield _written(df, path)
    finally:
        store, folder = fs.FileSystem.from_uri(path)
        if store.get_file_info(folder).type == fs.FileType.Directory:
            store.delete_dir(folder)


def number_rows(df: DataFrame, order: list[str], name: str, sums: dict[str, str] | None = None) -> DataFrame:
    """Add ``position``, each row's place from 0 in the global order, and running totals before the row.

    ``sums`` maps new column names to the columns they total.  Rows are range-partitioned
    and numbered within partitions; only per-partition totals are combined, so no task sees
    more than its share however many rows share a key.
    """
    sums = sums or {}
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stage(ranged.withColumn("_id", F.monotonically_increasing_id()), name)
    # The id's upper bits are the partition, the lower 33 the row in it; blocks of rows bound each window.
    block = F.shiftright("_id", 12)
    within = Window.partitionBy("_block").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.groupBy(block.alias("_block")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    parts = blocks.groupBy(F.shiftright("_block", 21).alias("_part")).agg(
        F.sum("_rows").alias("_part_rows"), *[F.sum(f"_{n}").alias(f"_part_{n}") for n in sums])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in parts.columns[1:]])
    earlier = Window.partitionBy("_part").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_part", F.shiftright("_block", 21)).join(parts, "_part").select(
        "_block", *[(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)) + F.col(f"_part_{n}")).alias(f"_{n}")
                    for n in ["rows", *sums]])
    own = {"position": F.lit(1), **{n: F.col(c) for n, c in sums.items()}}
    return numbered.withColumn("_block", block).join(offsets, "_block").select(
        *df.columns, *[(F.coalesce(F.sum(c).over(within), F.lit(0)) + F.col("_rows" if n == "position" else f"_{n}"))
                       .cast("long").alias(n) for n, c in own.items()])
