"""Every named job, for the command line and for tests that run jobs by name."""

from __future__ import annotations

from carelake.plans import (
    cleaning_jobs,
    exchange_jobs,
    model_jobs,
    report_jobs,
    star_jobs,
    stream_jobs,
    summary_jobs,
    view_jobs,
    warehouse_jobs,
)

JOBS = {
    "clean_patients": cleaning_jobs.clean_patients,
    "clean_providers": cleaning_jobs.clean_providers,
    "clean_organizations": cleaning_jobs.clean_organizations,
    "clean_payers": cleaning_jobs.clean_payers,
    "clean_encounters": cleaning_jobs.clean_encounters,
    "clean_conditions": cleaning_jobs.clean_conditions,
    "clean_conditions_v2": cleaning_jobs.clean_conditions_v2,
    "clean_procedures": cleaning_jobs.clean_procedures,
    "clean_procedures_v2": cleaning_jobs.clean_procedures_v2,
    "clean_claims": cleaning_jobs.clean_claims,
    "clean_claims_transactions": cleaning_jobs.clean_claims_transactions,
    "clean_raw_tables": cleaning_jobs.clean_raw_tables,
    "window_facts": cleaning_jobs.window_facts,
    "profile_raw_tables": cleaning_jobs.profile_raw_tables,
    "cleaning_gates": cleaning_jobs.cleaning_gates,
    "column_stats": cleaning_jobs.column_stats,
    "unclassified_share": cleaning_jobs.unclassified_share,
    "outstanding_balance_share": cleaning_jobs.outstanding_balance_share,
    "date_parse_report": cleaning_jobs.date_parse_report,
    "amount_parse_report": cleaning_jobs.amount_parse_report,
    "load_warehouse": warehouse_jobs.load_warehouse,
    "load_rejects": warehouse_jobs.load_rejects,
    "reconcile_load": warehouse_jobs.reconcile_load,
    "audit_warehouse": warehouse_jobs.audit_warehouse,
    "audit_summary": warehouse_jobs.audit_summary,
    "check_keys": warehouse_jobs.check_keys,
    "orphan_rows": warehouse_jobs.orphan_rows,
    "claims_summary": view_jobs.claims_summary,
    "patient_overview": view_jobs.patient_overview,
    "patient_overview_fanout": view_jobs.patient_overview_fanout,
    "department_performance": view_jobs.department_performance,
    "department_performance_fanout": view_jobs.department_performance_fanout,
    "receivables_aging": view_jobs.receivables_aging,
    "high_risk_patients": view_jobs.high_risk_patients,
    "admission_trend": report_jobs.admission_trend,
    "admission_forecast": report_jobs.admission_forecast,
    "demographic_mix": report_jobs.demographic_mix,
    "readmissions_30d": report_jobs.readmissions_30d,
    "readmissions_by_category": report_jobs.readmissions_by_category,
    "stay_episodes": report_jobs.stay_episodes,
    "mortality_by_cohort": report_jobs.mortality_by_cohort,
    "length_of_stay": report_jobs.length_of_stay,
    "payer_mix": report_jobs.payer_mix,
    "collection_rate": report_jobs.collection_rate,
    "department_revenue": report_jobs.department_revenue,
    "department_procedures": report_jobs.department_procedures,
    "inpatient_census": report_jobs.inpatient_census,
    "provider_scorecard": report_jobs.provider_scorecard,
    "organization_scorecard": report_jobs.organization_scorecard,
    "utilization_cost": report_jobs.utilization_cost,
    "condition_burden": report_jobs.condition_burden,
    "classify_with_overrides": report_jobs.classify_with_overrides,
    "claim_ledger_reconciliation": report_jobs.claim_ledger_reconciliation,
    "transaction_type_summary": report_jobs.transaction_type_summary,
    "claim_status_mix": report_jobs.claim_status_mix,
    "approx_unique_patients": report_jobs.approx_unique_patients,
    "approx_cost_percentiles": report_jobs.approx_cost_percentiles,
    "revenue_leakage": report_jobs.revenue_leakage,
    "shared_patients": summary_jobs.shared_patients,
    "payer_aging": report_jobs.payer_aging,
    "readmissions_by_payer": report_jobs.readmissions_by_payer,
    "collection_curve": report_jobs.collection_curve,
    "condition_pairs": report_jobs.condition_pairs,
    "load_conversion_errors": warehouse_jobs.load_conversion_errors,
    "refresh_dashboard": view_jobs.refresh_dashboard,
    "import_csv_exports": exchange_jobs.import_csv_exports,
    "build_star": star_jobs.build_star,
    "admissions_by_date_role": star_jobs.admissions_by_date_role,
    "build_layers": star_jobs.build_layers,
    "stream_encounter_ingest": stream_jobs.stream_encounter_ingest,
    "stream_daily_admissions": stream_jobs.stream_daily_admissions,
    "stream_readmission_alerts": stream_jobs.stream_readmission_alerts,
    "stream_claim_balances": stream_jobs.stream_claim_balances,
    "claims_upsert": stream_jobs.claims_upsert,
    "readmission_risk_model": model_jobs.readmission_risk_model,
    "condition_category_model": model_jobs.condition_category_model,
    "categorize_diagnosis_catalog": model_jobs.categorize_diagnosis_catalog,
    "claim_nonpayment_model": model_jobs.claim_nonpayment_model,
}
