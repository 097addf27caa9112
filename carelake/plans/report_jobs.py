"""Indicator jobs: admissions, populations, readmissions, departments, money and ledgers.

Each job reads the raw tables, cleans and windows what it needs lazily and
returns a DataFrame; no job writes.  Windowed inputs cover the reporting
period; readmission and episode questions read full history so that the
window edge hides no follow-up stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.operators import episodes, forecast, kpis, ledger
from carelake.plans.common import cleaned, windowed

# Overrides used by the default classification report: exact condition names
# that the keyword rules misfile, with the category they belong to.
DEFAULT_CONDITION_OVERRIDES = (
    ("Accidental fall", "Musculoskeletal / Injury"),
    ("Respiratory distress", "Respiratory"),
    ("Chronic low back pain", "Musculoskeletal / Injury"),
)


def admission_trend(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly inpatient admissions over the window with change on the month before."""
    return kpis.admission_trend(windowed(spark, source_dir, "encounters", config),
                                config.window_start, config.window_end)


def admission_forecast(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected inpatient admissions per department and month of the year after the reporting window."""
    return forecast.admission_forecast(cleaned(spark, source_dir, "encounters", config), config.window_end.year + 1)


def demographic_mix(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct patients seen and their share by age group, gender and race."""
    return kpis.demographic_mix(windowed(spark, source_dir, "encounters", config),
                                cleaned(spark, source_dir, "patients", config))


def readmissions_30d(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of admissions followed by another admission within the readmission gap."""
    flags = episodes.readmission_flags(cleaned(spark, source_dir, "encounters", config),
                                       config.readmission_days)
    return episodes.readmission_rate(flags)


def readmissions_by_category(spark: SparkSession, source_dir: str,
                             config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readmission rate by the clinical categories of the index admission's conditions."""
    flags = episodes.readmission_flags(cleaned(spark, source_dir, "encounters", config),
                                       config.readmission_days)
    return episodes.readmissions_by_category(flags, cleaned(spark, source_dir, "conditions", config))


def stay_episodes(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Inpatient stays chained into episodes of care per patient."""
    return episodes.stay_episodes(cleaned(spark, source_dir, "encounters", config), config.readmission_days)


def mortality_by_cohort(spark: SparkSession, source_dir: str,
                        config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of patients deceased per age group and gender."""
    return kpis.mortality_by_cohort(cleaned(spark, source_dir, "patients", config))


def length_of_stay(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean and longest inpatient stay in days per department and year."""
    return kpis.length_of_stay(windowed(spark, source_dir, "encounters", config))


def payer_mix(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billed and covered amounts and shares per payer."""
    return kpis.payer_mix(windowed(spark, source_dir, "encounters", config),
                          cleaned(spark, source_dir, "payers", config))


def collection_rate(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payments collected as a share of charges per payer."""
    return kpis.collection_rate(windowed(spark, source_dir, "claims_transactions", config),
                                cleaned(spark, source_dir, "claims", config))


def collection_curve(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each payer's monthly charges collected within 30, 60 and 90 days of service."""
    return kpis.collection_curve(windowed(spark, source_dir, "claims_transactions", config),
                                 cleaned(spark, source_dir, "claims", config))


def condition_pairs(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Conditions that occur in the same patients, and how much more often than by chance."""
    return kpis.condition_pairs(cleaned(spark, source_dir, "conditions", config))


def department_revenue(spark: SparkSession, source_dir: str,
                       config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Encounter cost and matched claims per department."""
    return kpis.department_revenue(windowed(spark, source_dir, "encounters", config),
                                   windowed(spark, source_dir, "claims", config))


def department_procedures(spark: SparkSession, source_dir: str,
                          config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Procedure count, base cost and mean hours per department."""
    return kpis.department_procedures(windowed(spark, source_dir, "procedures", config),
                                      windowed(spark, source_dir, "encounters", config))


def inpatient_census(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily inpatient stays present per department."""
    return kpis.inpatient_census(windowed(spark, source_dir, "encounters", config))


def provider_scorecard(spark: SparkSession, source_dir: str,
                       config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Encounters, patients, hours and cost per provider."""
    return kpis.scorecard(windowed(spark, source_dir, "encounters", config),
                          cleaned(spark, source_dir, "providers", config), "PROVIDER_ID", "provider_id")


def organization_scorecard(spark: SparkSession, source_dir: str,
                           config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Encounters, patients, hours and cost per organization."""
    return kpis.scorecard(windowed(spark, source_dir, "encounters", config),
                          cleaned(spark, source_dir, "organizations", config), "ORGANIZATION_ID",
                          "organization_id")


def utilization_cost(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Encounter volume and cost split by category and year."""
    return kpis.utilization_cost(windowed(spark, source_dir, "encounters", config))


def condition_burden(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Condition records and distinct patients per clinical category and year."""
    return kpis.condition_burden(cleaned(spark, source_dir, "conditions", config))


def classify_with_overrides(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                            overrides: tuple[tuple[str, str], ...] = DEFAULT_CONDITION_OVERRIDES) -> DataFrame:
    """Keyword category of each distinct condition name, exact-name overrides winning."""
    table = spark.createDataFrame(list(overrides), "name string, category string") if overrides else None
    return kpis.classify_with_overrides(cleaned(spark, source_dir, "conditions", config), table,
                                        config.rule_set)


def claim_ledger_reconciliation(spark: SparkSession, source_dir: str,
                                config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each claim's outstanding total against its ledger lines."""
    return ledger.claim_ledger_reconciliation(cleaned(spark, source_dir, "claims", config),
                                              cleaned(spark, source_dir, "claims_transactions", config))


def transaction_type_summary(spark: SparkSession, source_dir: str,
                             config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ledger lines and amounts per line type and service year."""
    return ledger.transaction_type_summary(cleaned(spark, source_dir, "claims_transactions", config))


def claim_status_mix(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Claims and balances by billing party and status."""
    return ledger.claim_status_mix(cleaned(spark, source_dir, "claims", config))


def approx_unique_patients(spark: SparkSession, source_dir: str,
                           config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct patients per department and month from fixed-size sketches."""
    return kpis.approx_unique_patients(windowed(spark, source_dir, "encounters", config))


def approx_cost_percentiles(spark: SparkSession, source_dir: str,
                            config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median, 90th and 99th percentile of encounter cost per category."""
    return kpis.approx_cost_percentiles(windowed(spark, source_dir, "encounters", config))


def payer_aging(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windowed claims and unpaid balance by primary payer and aging bucket at ``as_of``."""
    return kpis.payer_aging(windowed(spark, source_dir, "claims", config),
                            cleaned(spark, source_dir, "payers", config), config.as_of)


def readmissions_by_payer(spark: SparkSession, source_dir: str,
                          config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Thirty-day readmission rate by the payer of the index admission (full history)."""
    flags = episodes.readmission_flags(cleaned(spark, source_dir, "encounters", config), config.readmission_days, ("PAYER_ID",))
    return kpis.readmissions_by_payer(flags, cleaned(spark, source_dir, "payers", config))


def revenue_leakage(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visits never billed, amounts adjusted and balances left open, per department and payer."""
    return kpis.revenue_leakage(windowed(spark, source_dir, "encounters", config), cleaned(spark, source_dir, "claims", config),
                                cleaned(spark, source_dir, "claims_transactions", config))
