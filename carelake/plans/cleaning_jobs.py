"""Cleaning jobs: one per raw table, the whole-pipeline run and its reports.

Each job takes the folder of raw tables, builds the cleaned table lazily,
evaluates every gate (only the per-gate totals reach the driver), and only
then writes.  A failed gate raises ``GateError`` and nothing is written.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG, V2_CONFIG, PipelineConfig
from carelake.functions.clinical import UNCLASSIFIED, clinical_category
from carelake.functions.parsing import amount_text_state, parse_lenient_amount, parse_time, time_text_state
from carelake.operators.cleaning import (
    LEDGER_AMOUNT_COLUMNS,
    gates_for,
    keep_procedure,
    procedure_hours,
)
from carelake.operators.quality import enforce_gates, gate_reports, profile
from carelake.operators.windowing import EVENT_YEAR, window_predicate, windowed_name, year_partition
from carelake.plans.common import cleaned, raw
from carelake.session import output_root
from carelake.sources.raw import FACTS, RAW_TABLES
from carelake.sources.sinks import observe, write_table, write_tables

log = logging.getLogger("carelake")


def _write_clean(spark: SparkSession, source_dir: str, name: str, job: str,
                 out_dir: str | None, config: PipelineConfig, fmt: str = "parquet") -> DataFrame:
    """Gate one cleaned table, write it, and return the written table."""
    table = cleaned(spark, source_dir, name, config)
    spec = gates_for(name, config)
    if spec is not None:
        enforce_gates([(table, spec)])
    metrics = {}
    if name == "conditions":
        metrics["unclassified"] = F.count_if(F.col("CLINICAL_CATEGORY") == UNCLASSIFIED)
    if name == "procedures":
        before = procedure_hours(raw(spark, source_dir, name), config)
        before, seen = observe(before, {"rows_before": F.count(F.lit(1))})
        table = before.filter(keep_procedure())
    path = f"{output_root(spark, out_dir, source_dir)}/{job}/{name}_clean"
    written = write_table(table, path, fmt, metrics=metrics)
    if name == "conditions":
        rows = written["rows"]
        log.info("unclassified share of conditions: %s", (written["unclassified"] / rows) if rows else None)
    if name == "procedures":
        dropped = seen.get["rows_before"] - written["rows"]
        log.info("procedures dropped for negative or unknown duration: %d", dropped)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return table


def clean_patients(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                   config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed patients with deceased flag, age at the reference date and age group."""
    return _write_clean(spark, source_dir, "patients", "clean_patients", out_dir, config)


def clean_providers(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Providers with numeric coordinates; gates on unique ids and valid locations."""
    return _write_clean(spark, source_dir, "providers", "clean_providers", out_dir, config)


def clean_organizations(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Organizations with typed revenue and utilization; gates on non-negative figures."""
    return _write_clean(spark, source_dir, "organizations", "clean_organizations", out_dir, config)


def clean_payers(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payers with typed amounts; gates on non-negative amounts."""
    return _write_clean(spark, source_dir, "payers", "clean_payers", out_dir, config)


def clean_encounters(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Encounters with duration, calendar parts, category, patient share and coverage rate."""
    return _write_clean(spark, source_dir, "encounters", "clean_encounters", out_dir, config)


def clean_conditions(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Conditions with the qualifier stripped and a v1 clinical category."""
    return _write_clean(spark, source_dir, "conditions", "clean_conditions", out_dir, config)


def clean_conditions_v2(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conditions categorized with the smaller v2 keyword set."""
    return _write_clean(spark, source_dir, "conditions", "clean_conditions_v2", out_dir,
                        PipelineConfig(rule_set="v2"))


def clean_procedures(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Procedures with unrounded hours; negative and unknown durations dropped."""
    return _write_clean(spark, source_dir, "procedures", "clean_procedures", out_dir, config)


def clean_procedures_v2(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Procedures with hours rounded to two places before the negative filter."""
    return _write_clean(spark, source_dir, "procedures", "clean_procedures_v2", out_dir, V2_CONFIG)


def clean_claims(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Claims with typed dates and balances, normalized statuses and a balance flag."""
    return _write_clean(spark, source_dir, "claims", "clean_claims", out_dir, config)


def clean_claims_transactions(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                              config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger lines with typed dates, normalized type and leniently parsed amounts."""
    return _write_clean(spark, source_dir, "claims_transactions", "clean_claims_transactions",
                        out_dir, config)


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def clean_raw_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                     config: PipelineConfig = DEFAULT_CONFIG, fmt: str = "csv") -> DataFrame:
    """Clean all nine tables, gate them, write cleaned and windowed copies.

    Every gate of every cleaner is evaluated before the first write; a failure
    raises ``GateError`` and writes nothing.  Outputs are headed CSV files
    (``<name>_clean`` and ``<name>_<first>_<last>``) that replace earlier ones
    on rerun.  With ``fmt="parquet"`` they are typed Parquet folders
    (``<name>_clean.parquet``, facts partitioned by event year), a lake every
    other job can read in place of the raw folder.  Returns one row per written output with its row count, taken
    from the write itself.
    """
    tables = {n: cleaned(spark, source_dir, n, config) for n in RAW_TABLES}
    enforce_gates([(tables[n], gates_for(n, config)) for n in RAW_TABLES if gates_for(n, config)])
    root = f"{output_root(spark, out_dir, source_dir)}/clean_raw_tables"
    suffix = ".parquet" if fmt == "parquet" else ""
    tasks, labels = [], []
    for n in RAW_TABLES:
        table, parts = tables[n], None
        if fmt == "parquet" and n in FACTS:
            table, parts = year_partition(table, n), [EVENT_YEAR]
        tasks.append((table, f"{root}/{n}_clean{suffix}", fmt, parts))
        labels.append((f"{n}_clean", "full"))
    for n in FACTS:
        name = windowed_name(n, config)
        tasks.append((tables[n].filter(window_predicate(n, config)), f"{root}/{name}{suffix}", fmt, None))
        labels.append((name, "windowed"))
    # Each fact is written twice; its text is parsed once.
    for n in FACTS:
        tables[n].persist(StorageLevel.DISK_ONLY)
    try:
        written = write_tables(tasks)
    finally:
        for n in FACTS:
            tables[n].unpersist()
    report = [(label, int(w["rows"]), scope) for (label, scope), w in zip(labels, written)]
    return _report(spark, report, "table string, rows bigint, scope string")


def window_facts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cut the five cleaned facts to the reporting window and report rows kept.

    Rows full and kept are observed during the write of each windowed table,
    so each fact is scanned once.
    """
    tables = {n: cleaned(spark, source_dir, n, config) for n in FACTS}
    enforce_gates([(tables[n], gates_for(n, config)) for n in FACTS if gates_for(n, config)])
    root = f"{output_root(spark, out_dir, source_dir)}/window_facts"
    tasks, seen = [], []
    for n in FACTS:
        full, obs = observe(tables[n], {"rows_full": F.count(F.lit(1))})
        seen.append(obs)
        tasks.append((full.filter(window_predicate(n, config)), f"{root}/{windowed_name(n, config)}",
                      "parquet", None))
    report = []
    for n, obs, written in zip(FACTS, seen, write_tables(tasks)):
        total, kept = int(obs.get["rows_full"]), int(written["rows"])
        pct = 100.0 * kept / total if total else 0.0
        report.append((n, total, kept, total - kept, pct))
    return _report(spark, report,
                   "table_name string, rows_full bigint, rows_kept bigint, rows_dropped bigint, "
                   "pct_kept double")


def profile_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns, repeated rows and missing cells of each raw table."""
    parts = [profile(raw(spark, source_dir, n), n) for n in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_gates(spark: SparkSession, source_dir: str,
                   config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every cleaning gate's violation count, evaluated without stopping."""
    checks = [(cleaned(spark, source_dir, n, config), gates_for(n, config))
              for n in RAW_TABLES if gates_for(n, config) is not None]
    return gate_reports(checks)


def column_stats(spark: SparkSession, source_dir: str,
                 config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients with an age, distinct encounter categories, mean coverage rate.

    Both tables feed one aggregation through a union of their few needed
    columns, so the figures come from a single job without a join.
    """
    patients = cleaned(spark, source_dir, "patients", config).select(
        F.col("AGE"), F.lit(None).cast("string").alias("cat"), F.lit(None).cast("double").alias("rate"))
    encounters = cleaned(spark, source_dir, "encounters", config).select(
        F.lit(None).cast("int").alias("AGE"), F.col("ENCOUNTER_CATEGORY").alias("cat"),
        F.col("PAYER_COVERAGE_RATE").alias("rate"))
    both = patients.unionByName(encounters)
    return both.agg(
        F.count("AGE").cast("bigint").alias("patients_with_age"),
        F.count_distinct("cat").cast("bigint").alias("encounter_categories"),
        F.avg("rate").alias("mean_coverage_rate"),
    )


def unclassified_share(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of condition rows each keyword rule set leaves ``Unclassified``."""
    named = cleaned(spark, source_dir, "conditions", config)
    per_set = named.agg(
        F.count(F.lit(1)).alias("conditions"),
        F.count_if(clinical_category("CONDITION_NAME", "v1") == UNCLASSIFIED).alias("v1"),
        F.count_if(clinical_category("CONDITION_NAME", "v2") == UNCLASSIFIED).alias("v2"),
    )
    long = per_set.unpivot(["conditions"], ["v1", "v2"], "rule_set", "unclassified")
    return long.select(
        "rule_set",
        F.col("conditions").cast("bigint").alias("conditions"),
        F.col("unclassified").cast("bigint").alias("unclassified"),
        F.try_divide(F.col("unclassified").cast("double"), F.col("conditions")).alias("share"),
    )


def outstanding_balance_share(spark: SparkSession, source_dir: str,
                              config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of claims that still carry a balance, and the total outstanding."""
    claims = cleaned(spark, source_dir, "claims", config)
    n = F.count(F.lit(1))
    with_balance = F.count_if(F.col("HAS_OUTSTANDING_BALANCE"))
    return claims.agg(
        n.cast("bigint").alias("claims"),
        with_balance.cast("bigint").alias("with_balance"),
        F.try_divide(with_balance.cast("double"), n).alias("share"),
        F.sum("TOTAL_OUTSTANDING").alias("total_outstanding"),
    )


# Raw time columns checked by the date report, per table.
TIME_COLUMNS: dict[str, list[str]] = {
    "patients": ["BIRTHDATE", "DEATHDATE"],
    "encounters": ["START", "STOP"],
    "conditions": ["START", "STOP"],
    "procedures": ["START", "STOP"],
    "claims": ["CURRENTILLNESSDATE", "SERVICEDATE", "LASTBILLEDDATE1", "LASTBILLEDDATE2",
               "LASTBILLEDDATEP"],
    "claims_transactions": ["FROMDATE", "TODATE"],
}


def _per_column_report(df: DataFrame, columns: list[str], metrics) -> DataFrame:
    """One aggregation over ``df`` producing one struct per column, then one row per column."""
    structs = [F.struct(F.lit(c).alias("column_name"), *metrics(c)) for c in columns]
    return df.agg(F.array(*structs).alias("r")).select(F.inline("r"))


def date_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unparseable date text per raw time column, with parsed range."""
    def metrics(c):
        state = time_text_state(c)
        t = parse_time(c)
        n = F.count(F.lit(1))
        missing = F.count_if(state == "missing")
        bad = F.count_if(state == "unparseable")
        return [n.cast("bigint").alias("rows"), missing.cast("bigint").alias("missing"),
                bad.cast("bigint").alias("unparseable"), (n - missing - bad).cast("bigint").alias("parsed"),
                F.min(t).alias("min_time"), F.max(t).alias("max_time")]

    parts = []
    for table, cols in TIME_COLUMNS.items():
        rep = _per_column_report(raw(spark, source_dir, table), cols, metrics)
        parts.append(rep.select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def amount_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger amounts the lenient parse turns into zero, per amount column."""
    def metrics(c):
        state = amount_text_state(c)
        n = F.count(F.lit(1))
        missing = F.count_if(state == "missing")
        bad = F.count_if(state == "unreadable")
        return [n.cast("bigint").alias("rows"), missing.cast("bigint").alias("missing"),
                bad.cast("bigint").alias("unreadable"), (n - missing - bad).cast("bigint").alias("readable"),
                F.sum(parse_lenient_amount(c)).cast("decimal(25,2)").alias("parsed_sum")]

    return _per_column_report(raw(spark, source_dir, "claims_transactions"), LEDGER_AMOUNT_COLUMNS, metrics)

