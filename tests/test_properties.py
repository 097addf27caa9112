"""Properties that must hold whatever the data: reconciliation, idempotence, partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG
from carelake.operators import views
from carelake.operators.windowing import apply_window
from carelake.plans import report_jobs, warehouse_jobs
from carelake.plans.common import cleaned


def test_loaded_plus_rejected_equals_read(spark, data_dir, out_dir):
    rows = warehouse_jobs.reconcile_load(spark, f"{data_dir}/odd", out_dir=out_dir).collect()
    assert len(rows) == 5 and all(r.reconciled and r.unexplained == 0 for r in rows)


def test_windowing_is_idempotent(spark, data_dir):
    enc = cleaned(spark, f"{data_dir}/sf0.001", "encounters")
    once = apply_window(enc, "encounters")
    twice = apply_window(once, "encounters")
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


def test_default_views_keep_the_encounter_cost_total(spark, data_dir):
    w = warehouse_jobs.warehouse_tables(spark, f"{data_dir}/sf0.01")
    total = w["Encounters"].agg(F.sum("TOTAL_CLAIM_COST")).first()[0]
    overview = views.patient_overview(w["Patients"], w["Encounters"], w["Conditions"], DEFAULT_CONFIG.as_of)
    dept = views.department_performance(w["Encounters"], w["Claims"])
    orphan_cost = (w["Encounters"].join(w["Patients"], w["Encounters"]["PATIENT_ID"] == w["Patients"]["Id"],
                                        "left_anti").agg(F.sum("TOTAL_CLAIM_COST")).first()[0]) or 0
    assert overview.agg(F.sum("TotalClaimCost")).first()[0] + orphan_cost == total
    assert dept.agg(F.sum("TotalClaims")).first()[0] == total


def test_repartitioning_changes_nothing(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    before = report_jobs.department_revenue(spark, src).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = report_jobs.department_revenue(spark, src).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(str, before)) == sorted(map(str, after))
