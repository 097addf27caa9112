"""Exchange with other systems: headed CSV files out and back in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import MISSING_TOKENS
from carelake.plans.common import raw
from carelake.session import output_root
from carelake.sources.raw import RAW_TABLES, SIDE_TABLES, has_raw_table, read_csv_cells
from carelake.sources.sinks import write_tables

RECORDS_PER_FILE = 250_000


def column_contents(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: records, cells that aren't missing, and the characters and line feeds in those."""
    def counts(name: str):
        cell = F.col(f"`{name}`")
        filled = cell.isNotNull() & ~cell.isin(*MISSING_TOKENS)
        breaks = F.char_length(cell) - F.char_length(F.replace(cell, F.lit("\n"), F.lit("")))
        return F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count_if(filled).alias("filled"),
                        *[F.coalesce(F.sum(F.when(filled, size)), F.lit(0)).cast("bigint").alias(label)
                          for label, size in (("characters", F.char_length(cell)), ("line_breaks", breaks))])

    return df.agg(F.array(*[counts(c) for c in df.columns]).alias("columns")) \
        .select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def import_csv_exports(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every table of a folder as headed CSV, import those files into stored tables, and report what arrived.

    Text comes back as it left: white space, quotes, backslashes and line breaks included.  Files
    hold at most 250,000 records, as each is read by one task.
    """
    root = f"{output_root(spark, out_dir, source_dir)}/import_csv_exports"
    names = [n for n in (*RAW_TABLES, *SIDE_TABLES) if has_raw_table(spark, source_dir, n)]
    write_tables([(raw(spark, source_dir, n), f"{root}/csv/{n}", "csv", None) for n in names], max_records=RECORDS_PER_FILE)
    write_tables([(read_csv_cells(spark, f"{root}/csv/{n}", "\n"), f"{root}/tables/{n}", "parquet", None) for n in names])
    return reduce(DataFrame.unionByName, [column_contents(spark.read.parquet(f"{root}/tables/{n}"), n) for n in names])
