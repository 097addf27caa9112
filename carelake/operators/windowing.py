"""Cut facts to the reporting window.

The window is a plain range predicate on the fact's window column, so on a
typed Parquet copy Catalyst pushes it into the scan (and prunes year
partitions when the table is partitioned by year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.functions.calendar import in_window
from carelake.operators.cleaning import WINDOW_COLUMNS
from carelake.operators.quality import retention


def window_predicate(table: str, config: PipelineConfig = DEFAULT_CONFIG):
    return in_window(WINDOW_COLUMNS[table], config.window_start, config.window_end)


def apply_window(df: DataFrame, table: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep rows whose window column lies in the window, both ends included.

    Null times drop; windowing a windowed table changes nothing.
    """
    return df.filter(window_predicate(table, config))


def window_retention(df: DataFrame, table: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows full, kept and dropped by the window, with percent kept."""
    return retention(df, window_predicate(table, config), table)


def windowed_name(table: str, config: PipelineConfig = DEFAULT_CONFIG) -> str:
    return f"{table}_{config.window_label}"


EVENT_YEAR = "event_year"


def year_partition(df: DataFrame, table: str) -> DataFrame:
    """Add an ``event_year`` column from the window column for partitioned layouts.

    Rows are sorted by it within each task, so a task writes one file per
    year instead of keeping a writer open per year.
    """
    return df.withColumn(EVENT_YEAR, F.year(WINDOW_COLUMNS[table])).sortWithinPartitions(EVENT_YEAR)
