"""Build small raw-table folders for tests from the shared sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.raw import RAW_TABLES


def copy_tables(spark: SparkSession, source: str, target: str, changes: dict[str, callable] | None = None) -> str:
    """Copy the raw tables to ``target``, passing some through a change function first."""
    changes = changes or {}
    for name in RAW_TABLES:
        df: DataFrame = spark.read.parquet(f"{source}/{name}.parquet")
        if name in changes:
            df = changes[name](df)
        df.coalesce(1).write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return target
