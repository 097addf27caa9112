"""Reporting jobs over the warehouse: the three views and the reports built on them.

Each reads the stored tables of ``warehouse_dir``.  Without one, views that show the load
stamp read the source's own warehouse, which is loaded first if it never was; the others
compute the rows that a load would store.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.operators import views
from carelake.plans.cleaning_jobs import clean_raw_tables
from carelake.plans.warehouse_jobs import (
    audit_warehouse,
    load_tables,
    stored_warehouse,
    warehouse_path,
    warehouse_sources,
    warehouse_tables,
)
from carelake.session import output_root


def claims_summary(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                   warehouse_dir: str | None = None) -> DataFrame:
    """One row per loaded claim with demographics, status and aging at ``as_of``."""
    w = stored_warehouse(spark, source_dir, config, warehouse_dir)
    return views.claims_summary(w["Claims"], w["Patients"], config.as_of)


def patient_overview(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                     warehouse_dir: str | None = None) -> DataFrame:
    """One row per loaded patient; each source row counted once."""
    w = stored_warehouse(spark, source_dir, config, warehouse_dir)
    return views.patient_overview(w["Patients"], w["Encounters"], w["Conditions"], config.as_of)


def patient_overview_fanout(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                            warehouse_dir: str | None = None) -> DataFrame:
    """Patient overview with costs multiplied by the patient's condition rows, as a join-first report gives them."""
    w = stored_warehouse(spark, source_dir, config, warehouse_dir)
    return views.patient_overview(w["Patients"], w["Encounters"], w["Conditions"], config.as_of,
                                  fanout=True)


def department_performance(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Monthly department figures; each source row counted once."""
    w = warehouse_tables(spark, source_dir, config, warehouse_dir=warehouse_dir)
    return views.department_performance(w["Encounters"], w["Claims"])


def department_performance_fanout(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                                  warehouse_dir: str | None = None) -> DataFrame:
    """Monthly department figures as a join of every encounter with every same-month claim gives them."""
    w = warehouse_tables(spark, source_dir, config, warehouse_dir=warehouse_dir)
    return views.department_performance(w["Encounters"], w["Claims"], fanout=True)


def receivables_aging(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                      warehouse_dir: str | None = None) -> DataFrame:
    """How much is unpaid and how old it is, by claim status and aging bucket."""
    return views.receivables_aging(views.aged_claims(warehouse_tables(spark, source_dir, config, warehouse_dir=warehouse_dir)["Claims"], config.as_of))


def high_risk_patients(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Living patients with many condition categories and recent encounters."""
    return views.high_risk(patient_overview(spark, source_dir, config, warehouse_dir),
                           config.high_risk_min_categories, config.high_risk_min_recent)


# Names under which ``register_views`` publishes the three views for SQL users.
VIEW_NAMES = {
    "vw_ClaimsSummary": claims_summary,
    "vw_PatientOverview": patient_overview,
    "vw_DepartmentalPerformance": department_performance,
}
# The amount of each view that its control total adds up.
CONTROL_AMOUNTS = {"vw_ClaimsSummary": "TOTAL_OUTSTANDING", "vw_PatientOverview": "TotalClaimCost", "vw_DepartmentalPerformance": "TotalClaims"}


def register_views(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                   warehouse_dir: str | None = None) -> list[str]:
    """Create or replace the three views as temporary views, queryable with ``spark.sql``.

    The views stay lazy: each query against them plans from the source tables.
    """
    for name, build in VIEW_NAMES.items():
        build(spark, source_dir, config, warehouse_dir).createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def refresh_dashboard(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """From raw tables to published views: clean, load, audit what was stored, publish three views over it.

    A failed gate raises before anything is written.  A failed audit check is only
    reported.  One row per view with its row count, a control total of its main
    amount, and the number of failed checks.
    """
    clean_raw_tables(spark, source_dir, out_dir, config, fmt="parquet")
    lake = f"{output_root(spark, out_dir, source_dir)}/clean_raw_tables"
    root = warehouse_path(spark, source_dir, out_dir)
    # The lake's tables have passed their gates.
    load_tables(spark, warehouse_sources(spark, lake, replace(config, typed_lake=True)), root)
    failed = audit_warehouse(spark, source_dir, config, root).filter("Status = 'FAIL'").count()
    register_views(spark, source_dir, config, root)
    parts = [spark.table(view).agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).cast("decimal(25,2)").alias("control_total"))
             .select(F.lit(view).alias("view_name"), "rows", "control_total", F.lit(failed).cast("long").alias("failed_checks"))
             for view, amount in CONTROL_AMOUNTS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
