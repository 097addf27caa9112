"""Reports from small stored summaries, which answer new questions without reading the facts again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.operators import shared_patients as sharing
from carelake.plans.common import cleaned
from carelake.session import ensure_utc, output_root
from carelake.sources.sinks import write_table

PERIODS = [(dt.date(2020, 1, 1), dt.date(2022, 12, 31)), (dt.date(2021, 3, 15), dt.date(2021, 9, 10)), (dt.date(2022, 2, 1), dt.date(2022, 2, 28))]


def store_daily_patients(spark: SparkSession, source_dir: str, out_dir: str | None = None, config: PipelineConfig = DEFAULT_CONFIG) -> str:
    """Write the patients of every department and day as sketches, and return their folder."""
    path = f"{output_root(spark, out_dir, source_dir)}/daily_patients"
    write_table(sharing.daily_summaries(cleaned(spark, source_dir, "encounters", config)), path)
    return path


def shared_patients(spark: SparkSession, source_dir: str, out_dir: str | None = None, config: PipelineConfig = DEFAULT_CONFIG,
                    periods: list[tuple[dt.date, dt.date]] | None = None, summaries: str | None = None) -> DataFrame:
    """How many patients each two departments have in common in some periods.

    Reads the summaries in a folder that ``store_daily_patients`` returned, or without one stores them first.
    """
    ensure_utc(spark)
    stored = spark.read.parquet(summaries or store_daily_patients(spark, source_dir, out_dir, config))
    return sharing.shared_patients(stored, periods or PERIODS)
