"""Data-quality rules: cleaning gates, table profiles and retention figures.

A *gate* demands that every row satisfies its predicate, so a null predicate
fails it and a failed gate stops the job before anything is written.  An
*audit* counts rows that match a violation, so a null passes.  Both are one
rule type with a null policy, evaluated in a single aggregation per table.

Key uniqueness is counted with one ``groupBy(key)`` whose partial aggregation
runs map-side, so even a key repeated in a third of the rows collapses before
the shuffle; the other rules ride along as per-key partial counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import MISSING_TOKENS


@dataclass(eq=False)
class Rule:
    """A row predicate; ``null_passes`` decides what a null predicate means."""

    name: str
    predicate: Column
    null_passes: bool = False

    def violation(self) -> Column:
        return ~F.coalesce(self.predicate, F.lit(self.null_passes))


@dataclass(eq=False)
class GateSpec:
    """The gates of one cleaned table: an optional unique key and row rules."""

    table_name: str
    key: str | None = None
    rules: list[Rule] = field(default_factory=list)

    def gate_names(self) -> list[str]:
        return (["unique_id"] if self.key else []) + [r.name for r in self.rules]


class GateError(RuntimeError):
    """Raised when a cleaning gate fails; nothing has been written."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        detail = ", ".join(f"{t}.{g}={v}" for t, g, v in failures)
        super().__init__(f"cleaning gate failed: {detail}")


def rule_counts(df: DataFrame, spec: GateSpec) -> DataFrame:
    """One row with a violation count per gate of ``spec``.

    ``unique_id`` counts rows beyond the first per key value, a null key
    counting as one value (so a single null passes).
    """
    if spec.key:
        per_key = df.groupBy(F.col(spec.key).alias("_key")).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(r.violation()).alias(r.name) for r in spec.rules],
        )
        aggs = [F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("unique_id")]
        aggs += [F.coalesce(F.sum(r.name), F.lit(0)).cast("bigint").alias(r.name) for r in spec.rules]
        return per_key.agg(*aggs)
    if not spec.rules:
        raise ValueError(f"{spec.table_name} has no gates")
    return df.agg(*[F.count_if(r.violation()).cast("bigint").alias(r.name) for r in spec.rules])


def gate_report(df: DataFrame, spec: GateSpec) -> DataFrame:
    """Rows of ``table_name, gate, violations, passed`` for one table."""
    counts = rule_counts(df, spec)
    names = spec.gate_names()
    long = counts.unpivot([], names, "gate", "violations")
    return long.select(
        F.lit(spec.table_name).alias("table_name"),
        F.col("gate"),
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def gate_reports(checked: list[tuple[DataFrame, GateSpec]]) -> DataFrame:
    reports = [gate_report(df, spec) for df, spec in checked]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def enforce_gates(checked: list[tuple[DataFrame, GateSpec]]) -> None:
    """Evaluate every gate in one Spark job; raise ``GateError`` listing all failures.

    Only the rows of failed gates (one per gate at most) reach the driver.
    """
    failed = gate_reports(checked).filter(~F.col("passed")).collect()
    if failed:
        raise GateError([(r.table_name, r.gate, int(r.violations)) for r in failed])


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns, repeated rows and missing cells of a raw table.

    A cell is missing when null or one of the reader's missing-value tokens;
    missing cells compare equal, other text byte for byte.  Repeated rows are
    those beyond the first in each group of equal rows.

    Equal rows are counted by a 128-bit digest of their values, so one pass shuffles
    a digest and two counts per distinct row.
    """
    refs = [f"`{c}`" for c in df.columns]
    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    cells = df.selectExpr(*[f"CASE WHEN {r} IN ({tokens}) THEN NULL ELSE {r} END AS {r}" for r in refs])
    # xxhash64 skips nulls, so their places are hashed too.
    gaps = "concat(" + ", ".join(f"if({r} IS NULL, '1', '0')" for r in refs) + ")"
    per_row = cells.selectExpr(f"{gaps} AS _gaps", *refs).selectExpr(
        *[f"xxhash64({seed}, _gaps, {', '.join(refs)}) AS _d{seed}" for seed in (0, 1)],
        "CAST(length(_gaps) - length(replace(_gaps, '1', '')) AS BIGINT) AS _missing") \
        .groupBy("_d0", "_d1").agg(F.count(F.lit(1)).alias("_n"), F.sum("_missing").alias("_missing"))
    return per_row.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(refs)).cast("bigint").alias("columns"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing_values"),
    )


def retention(df: DataFrame, keep: Column, table_name: str) -> DataFrame:
    """Rows before, kept and dropped by ``keep`` (null drops), and percent kept."""
    kept = F.count_if(F.coalesce(keep, F.lit(False)))
    full = F.count(F.lit(1))
    return df.agg(
        F.lit(table_name).alias("table_name"),
        full.cast("bigint").alias("rows_full"),
        kept.cast("bigint").alias("rows_kept"),
        (full - kept).cast("bigint").alias("rows_dropped"),
        F.coalesce(F.try_divide(kept * F.lit(100.0), full), F.lit(0.0)).alias("pct_kept"),
    )


def share(cond: Column) -> Column:
    """Fraction of rows matching ``cond``; null with no rows."""
    return F.try_divide(F.count_if(F.coalesce(cond, F.lit(False))), F.count(F.lit(1)))
