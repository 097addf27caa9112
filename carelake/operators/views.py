"""The three analytical views: claims summary, patient overview, department performance.

Joining one-to-many children before summing multiplies money totals.  Here
every child is aggregated to its join key first, so each join is one-to-one
and the default figures count each source row once.  ``fanout=True`` gives the
join-first figures (which dashboards built on such joins report) by weighting
those aggregates with the number of rows the join would have produced, without
ever building the product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.calendar import (
    aging_bucket,
    claim_status,
    days_since,
    one_year_before,
    ts_literal,
    year_gap,
)

SUM_TYPE = "decimal(25,2)"


def aged_claims(claims: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Claims with their age in days, status and aging bucket at ``as_of``."""
    days = days_since(F.col("SERVICEDATE"), as_of)
    return claims.withColumns({"DaysOutstanding": days, "ClaimStatus": claim_status("TOTAL_OUTSTANDING"),
                               "AgingBucket": aging_bucket(days)})


def claims_summary(claims: DataFrame, patients: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per claim with patient demographics, status and aging at ``as_of``."""
    demo = patients.select(F.col("Id").alias("_pid"), "GENDER", "AGE", "AGE_GROUP")
    aged = aged_claims(claims, as_of)
    return aged.join(demo, aged["PATIENT_ID"] == demo["_pid"], "left").select(
        F.col("Id").alias("ClaimId"),
        "PATIENT_ID", "GENDER", "AGE", "AGE_GROUP", "SERVICEDATE",
        F.year("SERVICEDATE").alias("ServiceYear"),
        F.month("SERVICEDATE").alias("ServiceMonth"),
        "DaysOutstanding", "STATUS1", "STATUS2", "STATUSP", "TOTAL_OUTSTANDING", "ClaimStatus", "AgingBucket", "LoadedAt",
    )


def _weighted(total: Column, weight: Column) -> Column:
    return (total * weight).cast(SUM_TYPE)


def patient_overview(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                     as_of: dt.datetime, fanout: bool = False) -> DataFrame:
    """One row per patient with encounter counts, condition categories, stay and costs.

    Patients without activity keep their row: counts 0, sums, mean and list
    null.  With ``fanout`` the two cost sums are multiplied by the patient's
    number of condition rows (at least 1), as joining both children first
    would give; every other column is the same in both modes.
    """
    since = ts_literal(one_year_before(as_of))
    enc = encounters.groupBy(F.col("PATIENT_ID").alias("_pid")).agg(
        F.count(F.lit(1)).alias("_enc"),
        F.count_if(F.col("START") >= since).alias("_recent"),
        F.sum("ENCOUNTER_DURATION_HOURS").alias("_hours"),
        F.count("ENCOUNTER_DURATION_HOURS").alias("_hours_n"),
        F.sum("TOTAL_CLAIM_COST").alias("_cost"),
        F.sum("PATIENT_RESPONSIBILITY").alias("_resp"),
    )
    # A patient's distinct categories are bounded by the rule set, so the set stays small.
    cond = conditions.groupBy(F.col("PATIENT_ID").alias("_pid")).agg(
        F.count(F.lit(1)).alias("_cond_rows"),
        F.array_sort(F.collect_set("CLINICAL_CATEGORY")).alias("_cats"),
    )
    joined = (patients.join(enc, patients["Id"] == enc["_pid"], "left").drop("_pid")
              .join(cond, patients["Id"] == cond["_pid"], "left").drop("_pid"))
    w = F.greatest(F.lit(1), F.coalesce(F.col("_cond_rows"), F.lit(0)))
    cost = _weighted(F.col("_cost"), w) if fanout else F.col("_cost").cast(SUM_TYPE)
    resp = _weighted(F.col("_resp"), w) if fanout else F.col("_resp").cast(SUM_TYPE)
    # The size of a null array depends on the session's ANSI setting.
    n_cats = F.when(F.col("_cats").isNull(), 0).otherwise(F.size("_cats"))
    return joined.select(
        F.col("Id").alias("PATIENT_ID"),
        "GENDER", "RACE", "ETHNICITY", "AGE", "AGE_GROUP", "CITY", "STATE", "ZIP",
        (F.lit(as_of.year) - F.year("BIRTHDATE")).cast("int").alias("CurrentAge"),
        "IS_DECEASED",
        year_gap(F.col("BIRTHDATE"), F.col("DEATHDATE")).cast("int").alias("AgeAtDeath"),
        F.coalesce(F.col("_enc"), F.lit(0)).cast("bigint").alias("TotalEncounters"),
        F.coalesce(F.col("_recent"), F.lit(0)).cast("bigint").alias("EncountersLastYear"),
        n_cats.cast("bigint").alias("ActiveConditionCount"),
        F.when(n_cats > 0, F.array_join("_cats", "; ")).alias("ConditionList"),
        F.try_divide(F.col("_hours").cast("double"), F.col("_hours_n")).alias("AvgLengthOfStay"),
        cost.alias("TotalClaimCost"),
        resp.alias("TotalPatientResponsibility"),
        "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME", "LoadedAt",
    )


def _exact_mean_2dp(total: Column, count: Column) -> Column:
    """A two-place decimal sum over a count, rounded once, half away from zero, in whole cents.

    1447.05 / 6 = 241.175 gives 241.18 and 150.00 / 30001 gives 0.00; dividing in
    doubles, or to a few places first, would miss one or the other.
    """
    cents, n = F.abs(total.cast("decimal(28,2)") * 100).cast("decimal(28,0)"), count.cast("decimal(18,0)")
    twice = (cents * 2 + n).cast("decimal(30,0)")
    whole = (twice - twice % (n * 2)).cast("decimal(30,0)") / (n * 2)
    return F.when(count > 0, F.signum(total.cast("double")) * F.round(whole, 0).cast("double") / 100)


def _claims_per_patient_month(claims: DataFrame) -> DataFrame:
    """Claims per patient, year and month of service: count, balance, unpaid count."""
    return claims.groupBy(
        F.col("PATIENT_ID").alias("_pid"),
        F.year("SERVICEDATE").alias("_y"),
        F.month("SERVICEDATE").alias("_m"),
    ).agg(
        F.count(F.lit(1)).alias("_claims"),
        F.sum("TOTAL_OUTSTANDING").alias("_balance"),
        F.count_if(F.col("HAS_OUTSTANDING_BALANCE")).alias("_unpaid"),
    )


def department_performance(encounters: DataFrame, claims: DataFrame, fanout: bool = False) -> DataFrame:
    """Monthly department figures: volumes, patients, stay, cost and unpaid claims.

    A claim matches a row when its patient has an encounter in that
    department and month and its service date falls in the same month; it
    counts once per row, and may count in several departments.  Encounters
    are aggregated per department, patient and month and claims per patient
    and month before the join, so the join is one-to-one on
    ``(patient, year, month)``.
    """
    e = encounters.select(
        F.col("DEPARTMENT_ID").alias("_dept"), F.year("START").alias("_y"), F.month("START").alias("_m"),
        F.col("PATIENT_ID").alias("_pid"), "TOTAL_CLAIM_COST", "ENCOUNTER_DURATION_HOURS",
        "ENCOUNTER_CATEGORY",
    )
    per_patient = e.groupBy("_dept", "_y", "_m", "_pid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("TOTAL_CLAIM_COST").alias("_cost"),
        F.count("TOTAL_CLAIM_COST").alias("_cost_n"),
        F.sum("ENCOUNTER_DURATION_HOURS").alias("_hours"),
        F.count("ENCOUNTER_DURATION_HOURS").alias("_hours_n"),
        F.count_if(F.col("ENCOUNTER_CATEGORY") == "Emergency").alias("_emergency"),
        F.count_if(F.col("ENCOUNTER_CATEGORY") == "Inpatient").alias("_inpatient"),
        F.count_if(F.col("ENCOUNTER_CATEGORY") == "Outpatient").alias("_outpatient"),
    )
    matched = per_patient.join(_claims_per_patient_month(claims), ["_pid", "_y", "_m"], "left")
    w = F.greatest(F.lit(1), F.coalesce(F.col("_claims"), F.lit(0))) if fanout else F.lit(1)
    balance = F.col("_balance") * F.col("_n") if fanout else F.col("_balance")
    g = matched.groupBy("_dept", "_y", "_m").agg(
        F.sum("_n").alias("_n"),
        F.count("_pid").alias("_patients"),
        F.sum("_emergency").alias("_emergency"),
        F.sum("_inpatient").alias("_inpatient"),
        F.sum("_outpatient").alias("_outpatient"),
        F.sum(F.col("_cost") * w).alias("_cost"),
        F.sum(F.col("_cost_n") * w).alias("_cost_n"),
        F.sum(F.col("_hours") * w).alias("_hours"),
        F.sum(F.col("_hours_n") * w).alias("_hours_n"),
        F.sum(balance).alias("_balance"),
        F.sum("_claims").alias("_claims"),
        F.sum("_unpaid").alias("_unpaid"),
    )
    unpaid = F.coalesce(F.col("_unpaid"), F.lit(0))
    return g.select(
        F.col("_dept").alias("DEPARTMENT_ID"),
        F.col("_y").alias("ServiceYear"),
        F.col("_m").alias("ServiceMonth"),
        F.make_date("_y", "_m", F.lit(1)).alias("YearMonth"),
        F.col("_n").cast("bigint").alias("MonthlyEncounters"),
        F.col("_patients").cast("bigint").alias("UniquePatients"),
        F.col("_emergency").cast("bigint").alias("EmergencyEncounters"),
        F.col("_inpatient").cast("bigint").alias("InpatientEncounters"),
        F.col("_outpatient").cast("bigint").alias("OutpatientEncounters"),
        F.col("_cost").cast(SUM_TYPE).alias("TotalClaims"),
        _exact_mean_2dp(F.col("_hours"), F.col("_hours_n")).alias("AvgLengthOfStay"),
        _exact_mean_2dp(F.col("_cost"), F.col("_cost_n")).alias("AvgCostPerEncounter"),
        F.col("_balance").cast(SUM_TYPE).alias("CumulativeUnpaid"),
        unpaid.cast("bigint").alias("ClaimsWithUnpaidBalance"),
        F.round(F.try_divide(unpaid.cast("double"), F.col("_claims")) * 100, 2).alias("UnpaidPercentage"),
    )


def receivables_aging(summary: DataFrame) -> DataFrame:
    """Claims, balance, balance share and mean age by claim status and aging bucket.

    The share divides by the grand total, computed over the grouped result,
    which holds at most eight rows (two statuses by four buckets).
    """
    g = summary.groupBy(F.col("ClaimStatus").alias("claim_status"),
                        F.col("AgingBucket").alias("aging_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.sum("TOTAL_OUTSTANDING").cast(SUM_TYPE).alias("balance"),
        F.avg("DaysOutstanding").alias("mean_days"),
    )
    total = F.sum("balance").over(Window.partitionBy())
    return g.select(
        "claim_status", "aging_bucket", "claims", "balance",
        F.when(total != 0, F.col("balance").cast("double") / total.cast("double")).alias("balance_share"),
        "mean_days",
    )


def high_risk(overview: DataFrame, min_categories: int = 3, min_recent: int = 2) -> DataFrame:
    """Living patients with many condition categories and recent encounters."""
    return overview.filter(
        ~F.coalesce(F.col("IS_DECEASED"), F.lit(False))
        & (F.col("ActiveConditionCount") >= min_categories)
        & (F.col("EncountersLastYear") >= min_recent)
    ).select(
        F.col("PATIENT_ID").alias("patient_id"),
        F.col("AGE_GROUP").alias("age_group"),
        F.col("ActiveConditionCount").alias("active_condition_count"),
        F.col("EncountersLastYear").alias("encounters_last_year"),
        F.col("ConditionList").alias("condition_list"),
    )
