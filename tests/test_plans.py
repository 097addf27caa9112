"""Plan checks: no Python evaluation or Cartesian products, and window filters reach the scan."""

from __future__ import annotations

import pytest

from carelake.operators.windowing import apply_window
from carelake.plans import cleaning_jobs, report_jobs, view_jobs, warehouse_jobs

BATCH_REPORTS = [
    cleaning_jobs.profile_raw_tables, cleaning_jobs.cleaning_gates, cleaning_jobs.date_parse_report,
    warehouse_jobs.audit_warehouse, warehouse_jobs.check_keys, view_jobs.patient_overview_fanout,
    view_jobs.department_performance_fanout, view_jobs.receivables_aging, report_jobs.demographic_mix,
    report_jobs.readmissions_by_category, report_jobs.stay_episodes, report_jobs.organization_scorecard,
    report_jobs.claim_ledger_reconciliation, report_jobs.inpatient_census, report_jobs.collection_rate,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_REPORTS, ids=lambda j: j.__name__)
def test_jobs_stay_in_the_jvm(job, spark, data_dir):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("job, scans", [(report_jobs.readmissions_30d, 1), (report_jobs.readmissions_by_payer, 2),
                                        (view_jobs.receivables_aging, 1), (report_jobs.approx_unique_patients, 1)],
                         ids=lambda x: getattr(x, "__name__", x))
def test_every_table_is_scanned_once(job, scans, spark, data_dir):
    assert _plan(job(spark, f"{data_dir}/sf0.001")).count("FileScan parquet") == scans


def test_window_filter_is_pushed_into_the_parquet_scan(spark, data_dir, out_dir):
    enc = cleaning_jobs.clean_encounters(spark, f"{data_dir}/sf0.001", out_dir=out_dir)
    plan = _plan(apply_window(enc, "encounters"))
    assert "PushedFilters" in plan and "START" in plan.split("PushedFilters")[1][:400]


def test_report_reads_only_needed_columns(spark, data_dir):
    plan = _plan(report_jobs.mortality_by_cohort(spark, f"{data_dir}/sf0.001"))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "BIRTHDATE" in schema and "GENDER" in schema and "ADDRESS" not in schema and "INCOME" not in schema
