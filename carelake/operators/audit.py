"""Post-load audit: row counts, key uniqueness, orphans, time order and money signs.

Audits count violations and report them; a null passes a temporal or money
test.  Per table, all counts that need only that table come from one
aggregation; each foreign-key check aggregates the child by key first, so
only distinct keys meet the parent in the anti-join, however hot a key is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.calendar import ts_literal

CHECK_NAMES = {
    1: "Row Counts",
    2: "PK Uniqueness",
    3: "FK Integrity",
    4: "Temporal Logic",
    5: "Financial Boundaries",
}


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct non-null keys (each null key adds one), as one row ``n``."""
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    excess = F.when(F.col("_k").isNull(), F.col("_n")).otherwise(F.col("_n") - 1)
    return per_key.agg(F.coalesce(F.sum(excess), F.lit(0)).cast("bigint").alias("n"))


def orphan_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str = "Id",
                  skip_null: bool = False) -> DataFrame:
    """Child rows per key value with no equal parent key, as ``(value, rows)``.

    A null child key never matches, so it counts unless ``skip_null``.  The
    child is reduced to distinct keys with their row counts before the
    anti-join.
    """
    keys = child.groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    if skip_null:
        keys = keys.filter(F.col("value").isNotNull())
    parents = parent.select(F.col(parent_key).alias("value")).filter(F.col("value").isNotNull())
    return keys.join(parents, "value", "left_anti")


def orphan_total(child: DataFrame, key: str, parent: DataFrame, parent_key: str = "Id",
                 skip_null: bool = False) -> DataFrame:
    return orphan_counts(child, key, parent, parent_key, skip_null).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n"))


def _table_counts(df: DataFrame, key: str | None, tests: dict[str, object]) -> DataFrame:
    """One row for a table: ``rows``, ``pk`` (when keyed) and a count per named test.

    Keyed tables are grouped by key first, so row, key and rule counts come
    from one pass whose partial aggregation runs map-side.
    """
    flags = {name: F.count_if(F.coalesce(test, F.lit(False))) for name, test in tests.items()}
    if key is None:
        return df.agg(F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in flags.items()])
    per_key = df.groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), *[c.alias(n) for n, c in flags.items()])
    excess = F.when(F.col("_k").isNull(), F.col("_n")).otherwise(F.col("_n") - 1)
    return per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                       F.coalesce(F.sum(excess), F.lit(0)).alias("pk"),
                       *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in flags])


def _rows(counts: DataFrame, checks: list[tuple[int, str, str]]) -> DataFrame:
    """Turn one row of named counts into check rows ``(number, table, n)``."""
    items = [F.struct(F.lit(num).alias("CheckNumber"), F.lit(table).alias("TableName"),
                      F.col(col).cast("bigint").alias("n")) for num, table, col in checks]
    return counts.select(F.inline(F.array(*items)))


def audit(tables: dict[str, DataFrame], checked_at: dt.datetime) -> DataFrame:
    """The 18 warehouse checks as rows of check number, name, table, status, details, time.

    Each table is read once for its row, key, time-order and money checks;
    each foreign-key check reads only the child's patient ids.
    """
    p, e, c, pr, cl = (tables[t] for t in ["Patients", "Encounters", "Conditions", "Procedures", "Claims"])
    reversed_times = F.col("STOP") < F.col("START")
    parts = [
        _rows(_table_counts(p, "Id", {}), [(1, "Patients", "rows"), (2, "Patients", "pk")]),
        _rows(_table_counts(e, "Id", {
            "temporal": reversed_times,
            "money": (F.col("TOTAL_CLAIM_COST") < 0) | (F.col("PAYER_COVERAGE") < 0)}),
            [(1, "Encounters", "rows"), (2, "Encounters", "pk"), (4, "Encounters", "temporal"),
             (5, "Encounters", "money")]),
        _rows(_table_counts(c, None, {"temporal": reversed_times}),
              [(1, "Conditions", "rows"), (4, "Conditions", "temporal")]),
        _rows(_table_counts(pr, None, {"temporal": reversed_times, "money": F.col("BASE_COST") < 0}),
              [(1, "Procedures", "rows"), (4, "Procedures", "temporal"), (5, "Procedures", "money")]),
        _rows(_table_counts(cl, "Id", {"money": F.col("TOTAL_OUTSTANDING") < 0}),
              [(1, "Claims", "rows"), (2, "Claims", "pk"), (5, "Claims", "money")]),
    ]
    for child, name in [(e, "Encounters"), (c, "Conditions"), (pr, "Procedures"), (cl, "Claims")]:
        parts.append(orphan_total(child, "PATIENT_ID", p).select(
            F.lit(3).alias("CheckNumber"), F.lit(f"{name}→Patients").alias("TableName"), "n"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    names = F.create_map(*[x for k, v in CHECK_NAMES.items() for x in (F.lit(k), F.lit(v))])
    passes = F.when(F.col("CheckNumber") == 1, F.col("n") > 0).otherwise(F.col("n") == 0)
    return out.select(
        F.col("CheckNumber").cast("int").alias("CheckNumber"),
        names[F.col("CheckNumber")].alias("CheckName"),
        "TableName",
        F.when(passes, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("Status"),
        F.col("n").cast("string").alias("Details"),
        ts_literal(checked_at).alias("CheckedAt"),
    )


def audit_summary(report: DataFrame) -> DataFrame:
    """Passed, failed and total checks and one verdict; a failure is reported, not raised."""
    passed = F.count_if(F.col("Status") == "PASS")
    failed = F.count_if(F.col("Status") == "FAIL")
    return report.agg(
        passed.cast("bigint").alias("passed"),
        failed.cast("bigint").alias("failed"),
        (passed + failed).cast("bigint").alias("total"),
        F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("verdict"),
    )


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Null primary keys and unresolved foreign keys of the warehouse tables."""
    p, e, c, pr, cl = (tables[t] for t in ["Patients", "Encounters", "Conditions", "Procedures", "Claims"])

    def nulls(df, table):
        return df.agg(F.count_if(F.col("Id").isNull()).cast("bigint").alias("n")).select(
            F.lit(table).alias("table_name"), F.lit("Id").alias("column_name"),
            F.lit(None).cast("string").alias("referenced_table"), "n")

    def fk(child, table, column, parent, parent_name, skip_null):
        return orphan_total(child, column, parent, "Id", skip_null).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(parent_name).alias("referenced_table"), "n")

    parts = [
        nulls(p, "Patients"), nulls(e, "Encounters"), nulls(cl, "Claims"),
        fk(e, "Encounters", "PATIENT_ID", p, "Patients", False),
        fk(c, "Conditions", "PATIENT_ID", p, "Patients", False),
        fk(pr, "Procedures", "PATIENT_ID", p, "Patients", False),
        fk(cl, "Claims", "PATIENT_ID", p, "Patients", False),
        fk(c, "Conditions", "ENCOUNTER_ID", e, "Encounters", True),
        fk(pr, "Procedures", "ENCOUNTER_ID", e, "Encounters", True),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "column_name", "referenced_table",
                      F.col("n").alias("violations"), (F.col("n") == 0).alias("passed"))


def orphan_rows(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Missing parent keys referenced by fact rows, with how many rows refer to each."""
    patients, encounters = cleaned["patients"], cleaned["encounters"]
    refs = [
        ("encounters", "PATIENT_ID", patients, False),
        ("conditions", "PATIENT_ID", patients, False),
        ("procedures", "PATIENT_ID", patients, False),
        ("claims", "PATIENT_ID", patients, False),
        ("conditions", "ENCOUNTER_ID", encounters, True),
        ("procedures", "ENCOUNTER_ID", encounters, True),
    ]
    parts = [
        orphan_counts(cleaned[t], col, parent, "Id", skip).select(
            F.lit(t).alias("table_name"), F.lit(col).alias("column_name"),
            F.col("value").alias("missing_value"), F.col("rows").cast("bigint").alias("rows"))
        for t, col, parent, skip in refs
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
