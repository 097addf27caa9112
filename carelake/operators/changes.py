"""Apply changed rows to stored tables, and compare two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "_change"
STAMP = "LoadedAt"


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` after the changes, whose ``_change`` is 1 for an added and -1 for a withdrawn row.

    A corrected row is withdrawn in its old form and added in its new one.  Rows are equal when all
    columns but the load stamp are, so tables without a key and with repeated rows work as well: every
    withdrawal takes one copy.  Rows that stay keep their stamp.  Withdrawing what isn't there does nothing.
    """
    same = [c for c in rows.columns if c != STAMP]
    signed = rows.withColumn(CHANGE, F.lit(1)).unionByName(changes.select(*rows.columns, CHANGE))
    return signed.groupBy(*same).agg(F.sum(CHANGE).alias("_copies"), F.min(STAMP).alias(STAMP)).filter("_copies > 0") \
        .select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")).drop("_copy")


def compare_states(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows whose key only one state has, and keys of both states whose rows differ in anything but the load stamp.

    Nulls equal each other, in keys too.
    """
    same = [c for c in after.columns if c != STAMP]
    states = [df.select(*same, F.lit(b).alias("_before"), F.lit(a).alias("_after")) for df, b, a in ((before, 1, 0), (after, 0, 1))]
    rows = states[0].unionByName(states[1]).groupBy(*same).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    by_key = rows.groupBy(*keys).agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"), F.max(F.col("_before") != F.col("_after")).alias("differs"))
    return by_key.agg(F.coalesce(F.sum(F.when(F.col("b") == 0, F.col("a"))), F.lit(0)).alias("rows_added"),
                      F.coalesce(F.sum(F.when(F.col("a") == 0, F.col("b"))), F.lit(0)).alias("rows_removed"),
                      F.count_if((F.col("a") > 0) & (F.col("b") > 0) & F.col("differs")).alias("rows_changed"))
