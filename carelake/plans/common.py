"""Building blocks shared by the named jobs: raw reads, cleaned and windowed tables.

All of these are lazy DataFrames.  A job composes them and Catalyst prunes
each scan to the columns the job reads, so a report over two columns never
reads a whole raw table.

A job's ``source_dir`` is a folder of raw exports, which are cleaned on the fly,
or with ``PipelineConfig(typed_lake=True)`` a typed lake that
``clean_raw_tables(fmt="parquet")`` wrote (``<name>_clean.parquet``, facts
partitioned by ``event_year``).  Reading the typed lake skips the text parsing, and the window becomes a partition filter
plus a range filter pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.operators.cleaning import CLEANERS
from carelake.operators.windowing import EVENT_YEAR, apply_window
from carelake.session import ensure_utc
from carelake.sources.raw import read_raw_table


def typed_path(source_dir: str, name: str) -> str:
    """Where the typed lake keeps a cleaned table."""
    return f"{source_dir.rstrip('/')}/{name}_clean.parquet"


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_raw_table(spark, source_dir, name)


def _typed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(typed_path(source_dir, name))


def cleaned(spark: SparkSession, source_dir: str, name: str,
            config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned table over full history (lazy; gates not evaluated)."""
    if config.typed_lake:
        return _typed(spark, source_dir, name).drop(EVENT_YEAR)
    return CLEANERS[name](raw(spark, source_dir, name), config)


def windowed(spark: SparkSession, source_dir: str, name: str,
             config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned fact cut to the reporting window."""
    if config.typed_lake:
        typed = _typed(spark, source_dir, name)
        years = F.col(EVENT_YEAR).between(config.window_start.year, config.window_end.year)
        return apply_window(typed.filter(years).drop(EVENT_YEAR), name, config)
    return apply_window(cleaned(spark, source_dir, name, config), name, config)
