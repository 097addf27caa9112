"""Jobs read a typed lake written by the cleaning pipeline exactly as they read raw exports."""

from __future__ import annotations

import pytest

from carelake.config import PipelineConfig
from carelake.plans import cleaning_jobs, report_jobs, view_jobs, warehouse_jobs

LAKE = PipelineConfig(typed_lake=True)
JOBS = [
    view_jobs.receivables_aging, view_jobs.department_performance, view_jobs.patient_overview_fanout,
    warehouse_jobs.audit_summary, warehouse_jobs.check_keys, report_jobs.readmissions_by_category,
    report_jobs.collection_rate, report_jobs.inpatient_census, report_jobs.condition_burden,
    report_jobs.claim_ledger_reconciliation, cleaning_jobs.unclassified_share, cleaning_jobs.column_stats,
]


@pytest.fixture(scope="module")
def lake(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("lake"))
    cleaning_jobs.clean_raw_tables(spark, f"{data_dir}/sf0.001", out_dir=out, fmt="parquet")
    return f"{out}/clean_raw_tables"


def _rows(df):
    drop = [c for c in df.columns if c in ("LoadedAt", "CheckedAt")]
    return sorted(map(str, df.drop(*drop).collect()))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_lake_and_raw_give_the_same_rows(job, spark, data_dir, lake):
    assert _rows(job(spark, lake, config=LAKE)) == _rows(job(spark, f"{data_dir}/sf0.001"))


def test_window_prunes_year_partitions(spark, lake):
    plan = report_jobs.length_of_stay(spark, lake, config=LAKE)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "(event_year" in scan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    assert "GreaterThanOrEqual(START" in scan.split("PushedFilters:")[1]
