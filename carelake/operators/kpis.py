"""Operational and financial indicators built from the cleaned tables.

Every indicator is a ``groupBy`` with map-side partial aggregation.  Distinct
patient counts are computed in two levels (first per group and patient, then
per group), so a hot key such as one large hospital only ever shuffles its
distinct patients, never its raw rows.  Dimension names are joined after
aggregation, when both sides hold one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.calendar import aging_bucket, days_since, month_start
from carelake.functions.clinical import clinical_category, is_admission

SUM_TYPE = "decimal(25,2)"


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when ``den`` is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _grand_share(col: str) -> Column:
    """Share of the grand total, over a result that holds one row per dimension member."""
    total = F.sum(col).over(Window.partitionBy())
    return _ratio(F.col(col), total)


def admission_trend(encounters: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Monthly admissions over the window, empty months as zero, with change on the month before.

    The month calendar is generated from the window bounds (one row per
    month), so the ``lag`` runs over a few dozen rows.
    """
    spark = encounters.sparkSession
    months = spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(start.year), F.lit(start.month), F.lit(1)),
        F.make_date(F.lit(end.year), F.lit(end.month), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    counts = encounters.filter(is_admission(F.col("ENCOUNTER_CATEGORY"))).groupBy(
        month_start("START").alias("month_start")).agg(F.count(F.lit(1)).alias("admissions"))
    joined = months.join(counts, "month_start", "left").withColumn(
        "admissions", F.coalesce(F.col("admissions"), F.lit(0)).cast("bigint"))
    prev = F.lag("admissions").over(Window.orderBy("month_start"))
    return joined.select(
        "month_start", "admissions",
        (F.col("admissions") - prev).cast("bigint").alias("change"),
        F.when(prev != 0, (F.col("admissions") - prev) * 100.0 / prev).alias("pct_change"),
    )


def demographic_mix(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct patients seen and their share by age group, gender and race.

    Rows for scope ``overall`` and per department.  Encounters without a
    patient are left out.  Each patient has one value per dimension, so the
    shares within one dimension and scope add to 1.
    """
    seen = encounters.select(F.col("DEPARTMENT_ID").alias("department_id"),
                             F.col("PATIENT_ID").alias("_pid")).distinct()
    attrs = patients.select(F.col("Id").alias("_pid"), F.col("AGE_GROUP").alias("age_group"),
                            F.col("GENDER").alias("gender"), F.col("RACE").alias("race"))
    joined = seen.join(attrs, "_pid", "inner")
    overall = joined.select(F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("department_id"),
                            "_pid", "age_group", "gender", "race").distinct()
    per_dept = joined.select(F.lit("department").alias("scope"), "department_id", "_pid",
                             "age_group", "gender", "race")
    long = overall.unionByName(per_dept).unpivot(
        ["scope", "department_id", "_pid"], ["age_group", "gender", "race"], "dimension", "value")
    g = long.groupBy("scope", "department_id", "dimension", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("patients"))
    in_scope = F.sum("patients").over(Window.partitionBy("scope", "department_id", "dimension"))
    return g.select("scope", "department_id", "dimension", "value", "patients",
                    (F.col("patients") / in_scope).alias("share"))


def mortality_by_cohort(patients: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    dead = F.count_if(F.col("IS_DECEASED"))
    return patients.groupBy(F.col("AGE_GROUP").alias("age_group"), F.col("GENDER").alias("gender")).agg(
        n.cast("bigint").alias("patients"), dead.cast("bigint").alias("deceased"),
        _ratio(dead, n).alias("mortality_rate"))


def length_of_stay(encounters: DataFrame) -> DataFrame:
    """Mean and longest admission in days per department and year."""
    adm = encounters.filter(is_admission(F.col("ENCOUNTER_CATEGORY")))
    return adm.groupBy(F.col("DEPARTMENT_ID").alias("department_id"),
                       F.col("ENCOUNTER_YEAR").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("admissions"),
        (F.avg("ENCOUNTER_DURATION_HOURS") / 24.0).alias("mean_los_days"),
        (F.max("ENCOUNTER_DURATION_HOURS") / 24.0).alias("max_los_days"))


def payer_mix(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Billed and covered amounts, coverage ratio and share of billing per payer."""
    g = encounters.groupBy(F.col("PAYER_ID").alias("payer_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"),
        F.sum("TOTAL_CLAIM_COST").cast(SUM_TYPE).alias("billed"),
        F.sum("PAYER_COVERAGE").cast(SUM_TYPE).alias("covered"))
    names = payers.select(F.col("Id").alias("payer_id"), F.col("NAME").alias("payer_name"))
    joined = g.join(names, "payer_id", "left")
    return joined.select("payer_id", "payer_name", "encounters", "billed", "covered",
                         _ratio(F.col("covered"), F.col("billed")).alias("coverage_ratio"),
                         _grand_share("billed").alias("billed_share"))


def collection_rate(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """Payments as a share of charges per payer, ledger lines linked to claims by id.

    Lines are summed per claim first, so the claim lookup is one-to-one.
    """
    per_claim = transactions.groupBy(F.col("CLAIM_ID").alias("_cid")).agg(
        F.sum(F.when(F.col("TYPE") == "CHARGE", F.col("AMOUNT")).otherwise(F.lit(0))).alias("_charges"),
        F.sum("PAYMENTS").alias("_payments"))
    payer = claims.select(F.col("Id").alias("_cid"), F.col("PAYER_ID").alias("payer_id"))
    joined = per_claim.join(payer, "_cid", "left")
    g = joined.groupBy("payer_id").agg(
        F.count("_cid").cast("bigint").alias("claims"),
        F.sum("_charges").cast(SUM_TYPE).alias("charges"),
        F.sum("_payments").cast(SUM_TYPE).alias("payments"))
    return g.select("payer_id", "claims", "charges", "payments",
                    _ratio(F.col("payments"), F.col("charges")).alias("collection_rate"))


COLLECTION_BUCKETS = ["0-30 Days", "31-60 Days", "61-90 Days", "90+ Days"]


def collection_curve(transactions: DataFrame, claims: DataFrame) -> DataFrame:
    """How much of a service month's charges each payer has paid after 30, 60 and 90 days.

    Lines are summed per claim first, so the claim lookup is one-to-one.
    """
    days = F.datediff("TODATE", "FROMDATE")
    slot = F.when(days <= 30, 0).when(days <= 60, 1).when(days <= 90, 2).otherwise(3)
    paid = [f"_paid{i}" for i in range(len(COLLECTION_BUCKETS))]
    per_claim = transactions.groupBy(F.col("CLAIM_ID").alias("_cid"), F.trunc("FROMDATE", "month").alias("service_month")).agg(
        F.sum(F.when(F.col("TYPE") == "CHARGE", F.col("AMOUNT")).otherwise(F.lit(0))).alias("_charges"),
        *[F.sum(F.when(slot == i, F.col("PAYMENTS")).otherwise(F.lit(0))).alias(c) for i, c in enumerate(paid)])
    payer = claims.select(F.col("Id").alias("_cid"), F.col("PAYER_ID").alias("payer_id"))
    months = per_claim.join(payer, "_cid", "left").groupBy("payer_id", "service_month").agg(
        F.sum("_charges").cast(SUM_TYPE).alias("charges"), *[F.sum(c).cast(SUM_TYPE).alias(c) for c in paid])
    rows = [F.struct(F.lit(bucket).alias("bucket"), F.col(paid[i]).alias("payments"),
                     F.expr(" + ".join(paid[:i + 1])).cast(SUM_TYPE).alias("cumulative_payments"))
            for i, bucket in enumerate(COLLECTION_BUCKETS)]
    return months.select("payer_id", "service_month", "charges", F.inline(F.array(*rows))).select(
        "payer_id", "service_month", "bucket", "charges", "payments", "cumulative_payments",
        _ratio(F.col("cumulative_payments"), F.col("charges")).alias("collected_share"))


def department_revenue(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Encounter cost and matched claims per department, claims matched by patient and month."""
    e = encounters.groupBy(
        F.col("DEPARTMENT_ID").alias("department_id"), F.col("PATIENT_ID").alias("_pid"),
        F.year("START").alias("_y"), F.month("START").alias("_m"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("TOTAL_CLAIM_COST").alias("_cost"))
    c = claims.groupBy(F.col("PATIENT_ID").alias("_pid"), F.year("SERVICEDATE").alias("_y"),
                       F.month("SERVICEDATE").alias("_m")).agg(
        F.count(F.lit(1)).alias("_claims"),
        F.count_if(F.col("HAS_OUTSTANDING_BALANCE")).alias("_unpaid"),
        F.sum(F.when(F.col("HAS_OUTSTANDING_BALANCE"), F.col("TOTAL_OUTSTANDING"))).alias("_balance"))
    joined = e.join(c, ["_pid", "_y", "_m"], "left")
    return joined.groupBy("department_id").agg(
        F.sum("_n").cast("bigint").alias("encounters"),
        F.sum("_cost").cast(SUM_TYPE).alias("encounter_cost"),
        F.coalesce(F.sum("_claims"), F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce(F.sum("_unpaid"), F.lit(0)).cast("bigint").alias("unpaid_claims"),
        F.sum("_balance").cast(SUM_TYPE).alias("unpaid_balance"))


def department_procedures(procedures: DataFrame, encounters: DataFrame) -> DataFrame:
    """Procedure count, base cost and mean hours per department of the owning encounter."""
    per_enc = procedures.groupBy(F.col("ENCOUNTER_ID").alias("_eid")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("BASE_COST").alias("_cost"),
        F.sum("PROCEDURE_DURATION_HOURS").alias("_hours"),
        F.count("PROCEDURE_DURATION_HOURS").alias("_hours_n"))
    dept = encounters.select(F.col("Id").alias("_eid"), F.col("DEPARTMENT_ID").alias("department_id"))
    joined = per_enc.join(dept, "_eid", "left")
    return joined.groupBy("department_id").agg(
        F.sum("_n").cast("bigint").alias("procedures"),
        F.sum("_cost").cast(SUM_TYPE).alias("base_cost"),
        (F.sum("_hours") / F.sum("_hours_n")).alias("mean_hours"))


def inpatient_census(encounters: DataFrame, beds: DataFrame | None = None) -> DataFrame:
    """Stays present per department and UTC date, from admission date to discharge date.

    Arrivals and departures are counted per day and added up in order, so the rows
    shuffled don't depend on how long stays are.  Given ``beds`` (``department_id, beds``),
    an ``occupancy`` column adds census ÷ beds; without it no utilization is
    reported.
    """
    counts = _census_counts(encounters)
    if beds is None:
        return counts
    capacity = beds.select("department_id", F.col("beds").cast("double").alias("_beds"))
    return counts.join(capacity, counts["department_id"].eqNullSafe(capacity["department_id"]), "left") \
        .select(counts["department_id"], "census_date", "census", "admissions",
                _ratio(F.col("census"), F.col("_beds")).alias("occupancy"))


def _census_counts(encounters: DataFrame) -> DataFrame:
    adm = encounters.filter(is_admission(F.col("ENCOUNTER_CATEGORY")) & F.col("START").isNotNull() & F.col("STOP").isNotNull())
    first, last = F.to_date("START"), F.to_date("STOP")
    changes = adm.select(F.col("DEPARTMENT_ID").alias("department_id"), F.inline(F.array(
        F.struct(first.alias("census_date"), F.lit(1).alias("_change")), F.struct(F.date_add(last, 1).alias("census_date"), F.lit(-1).alias("_change")))))
    # One row per department and day with a change, so its window holds no more rows than the calendar has days.
    daily = changes.groupBy("department_id", "census_date").agg(
        F.sum("_change").alias("_change"), F.count_if(F.col("_change") > 0).cast("bigint").alias("_arrived"))
    by_day = Window.partitionBy("department_id").orderBy("census_date")
    present = daily.select("department_id", "census_date", "_arrived", F.sum("_change").over(by_day).cast("bigint").alias("census"),
                           F.lead("census_date").over(by_day).alias("_next")).filter("census > 0")
    return present.select("department_id", F.col("census_date").alias("_first"), "census", "_arrived",
                          F.explode(F.sequence("census_date", F.date_sub("_next", 1))).alias("census_date")) \
        .select("department_id", "census_date", "census",
                F.when(F.col("census_date") == F.col("_first"), F.col("_arrived")).otherwise(0).cast("bigint").alias("admissions"))


def scorecard(encounters: DataFrame, dimension: DataFrame, key: str, id_name: str) -> DataFrame:
    """Encounters, distinct patients, mean hours and cost per provider or organization."""
    per_patient = encounters.groupBy(F.col(key).alias(id_name), F.col("PATIENT_ID").alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("ENCOUNTER_DURATION_HOURS").alias("_hours"),
        F.count("ENCOUNTER_DURATION_HOURS").alias("_hours_n"),
        F.sum("TOTAL_CLAIM_COST").alias("_cost"),
        F.count("TOTAL_CLAIM_COST").alias("_cost_n"))
    g = per_patient.groupBy(id_name).agg(
        F.sum("_n").cast("bigint").alias("encounters"),
        F.count("_pid").cast("bigint").alias("patients"),
        (F.sum("_hours") / F.sum("_hours_n")).alias("mean_hours"),
        F.sum("_cost").cast(SUM_TYPE).alias("total_cost"),
        _ratio(F.sum("_cost"), F.sum("_cost_n")).alias("mean_cost"))
    names = dimension.select(F.col("Id").alias(id_name), F.col("NAME").alias("name"))
    return g.join(names, id_name, "left").select(id_name, "name", "encounters", "patients",
                                                  "mean_hours", "total_cost", "mean_cost")


def utilization_cost(encounters: DataFrame) -> DataFrame:
    """Volume, patients, cost, payer part and patient part by category and year."""
    per_patient = encounters.groupBy(
        F.col("ENCOUNTER_CATEGORY").alias("encounter_category"), F.col("ENCOUNTER_YEAR").alias("year"),
        F.col("PATIENT_ID").alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TOTAL_CLAIM_COST").alias("_cost"),
        F.sum("PAYER_COVERAGE").alias("_payer"), F.sum("PATIENT_RESPONSIBILITY").alias("_patient"))
    return per_patient.groupBy("encounter_category", "year").agg(
        F.sum("_n").cast("bigint").alias("encounters"),
        F.count("_pid").cast("bigint").alias("patients"),
        F.sum("_cost").cast(SUM_TYPE).alias("total_cost"),
        F.sum("_payer").cast(SUM_TYPE).alias("payer_part"),
        F.sum("_patient").cast(SUM_TYPE).alias("patient_part"))


def condition_burden(conditions: DataFrame) -> DataFrame:
    """Condition records, distinct patients and active records per category and start year."""
    per_patient = conditions.groupBy(
        F.col("CLINICAL_CATEGORY").alias("clinical_category"), F.year("START").alias("start_year"),
        F.col("PATIENT_ID").alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("STOP").isNull()).alias("_active"))
    return per_patient.groupBy("clinical_category", "start_year").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.count("_pid").cast("bigint").alias("patients"),
        F.sum("_active").cast("bigint").alias("active_records"))


def condition_pairs(conditions: DataFrame) -> DataFrame:
    """Pairs of conditions that occur in the same patients, and their lift over chance.

    A patient's set of distinct names is bounded by the vocabulary, whatever the number
    of rows.  Every name is also paired with itself, which counts its patients.
    """
    sets = conditions.filter(F.col("CONDITION_NAME").isNotNull()).groupBy("PATIENT_ID").agg(
        F.array_sort(F.collect_set("CONDITION_NAME")).alias("names"))
    pairs = sets.select("names", F.posexplode("names").alias("at", "condition_a")).select(
        "condition_a", F.explode(F.expr("slice(names, at + 1, size(names))")).alias("condition_b")) \
        .groupBy("condition_a", "condition_b").agg(F.count(F.lit(1)).alias("patients"))
    alone = pairs.filter("condition_a = condition_b")
    everyone = sets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return pairs.filter("condition_a != condition_b") \
        .join(alone.select("condition_a", F.col("patients").alias("patients_a")), "condition_a") \
        .join(alone.select("condition_b", F.col("patients").alias("patients_b")), "condition_b") \
        .select("condition_a", "condition_b", "patients", "patients_a", "patients_b",
                (F.col("patients") * everyone / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift"))


def classify_with_overrides(conditions: DataFrame, overrides: DataFrame | None,
                            rule_set: str = "v1") -> DataFrame:
    """Keyword category per distinct condition name, with exact-name overrides winning.

    Names are reduced to distinct values (with their row counts) before the
    keyword rules run, so each rule evaluates once per name.
    """
    names = conditions.filter(F.col("CONDITION_NAME").isNotNull()).groupBy(
        F.col("CONDITION_NAME").alias("condition_name")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    named = names.withColumn("keyword_category", clinical_category("condition_name", rule_set))
    if overrides is None:
        joined = named.withColumn("_override", F.lit(None).cast("string"))
    else:
        ov = overrides.select(F.col("name").alias("condition_name"), F.col("category").alias("_override")) \
            .dropDuplicates(["condition_name"])
        joined = named.join(ov, "condition_name", "left")
    return joined.select(
        "condition_name", "keyword_category",
        F.coalesce(F.col("_override"), F.col("keyword_category")).alias("category"),
        F.col("_override").isNotNull().alias("overridden"),
        "rows")


def approx_unique_patients(encounters: DataFrame, log_size: int = 12) -> DataFrame:
    """Estimated distinct patients per department and month.

    Every group keeps a theta sketch of up to ``2 ** log_size`` patient hashes, so one pass
    suffices and the shuffle carries sketches of bounded size.  A sketch that isn't full is
    exact; beyond that the relative standard error is about ``2 ** (-log_size / 2)``.
    """
    return encounters.groupBy(F.col("DEPARTMENT_ID").alias("department_id"), month_start("START").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"),
        F.theta_sketch_estimate(F.theta_sketch_agg("PATIENT_ID", log_size)).cast("bigint").alias("est_patients"))


def approx_cost_percentiles(encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cost per category.

    Each value is an actual cost whose rank is within ``n / accuracy`` of the
    exact rank; the per-group sketch has a fixed size.
    """
    q = F.percentile_approx(F.col("TOTAL_CLAIM_COST").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = encounters.groupBy(F.col("ENCOUNTER_CATEGORY").alias("encounter_category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"), q.alias("_q"))
    return g.select("encounter_category", "encounters", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))



def payer_aging(claims: DataFrame, payers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Claims and unpaid balance by primary payer and aging bucket at ``as_of``.

    Shows whose balances are oldest.  Claims are aggregated per payer and
    bucket before the payer names are joined, one row per payer on each side.
    """
    days = days_since(F.to_date("SERVICEDATE"), as_of)
    g = claims.groupBy(F.col("PAYER_ID").alias("payer_id"), aging_bucket(days).alias("aging_bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.count_if(F.col("HAS_OUTSTANDING_BALANCE")).cast("bigint").alias("claims_with_balance"),
        F.sum("TOTAL_OUTSTANDING").cast(SUM_TYPE).alias("balance"))
    names = payers.select(F.col("Id").alias("payer_id"), F.col("NAME").alias("payer_name"))
    return g.join(names, "payer_id", "left").select(
        "payer_id", "payer_name", "aging_bucket", "claims", "claims_with_balance", "balance")


def readmissions_by_payer(flags: DataFrame, payers: DataFrame) -> DataFrame:
    """Thirty-day readmission rate by the payer of the index admission, which ``flags`` carries."""
    n = F.count(F.lit(1))
    r = F.count_if(F.col("readmitted"))
    g = flags.groupBy(F.col("PAYER_ID").alias("payer_id")).agg(n.cast("bigint").alias("admissions"), r.cast("bigint").alias("readmitted"),
                                       _ratio(r, n).alias("rate"))
    names = payers.select(F.col("Id").alias("payer_id"), F.col("NAME").alias("payer_name"))
    return g.join(names, "payer_id", "left").select("payer_id", "payer_name", "admissions", "readmitted", "rate")


def revenue_leakage(encounters: DataFrame, claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Where money is lost between visit and payment, per department and payer of the visit.

    Ledger lines are summed per claim and claims per visit before they meet it, so every visit, claim
    and line counts once.  Claims and lines that lead to no visit are left out.
    """
    money = ["charges", "payments", "adjustments", "open_balance"]
    lines = ledger.groupBy(F.col("CLAIM_ID").alias("_claim")).agg(
        F.sum(F.when(F.col("TYPE") == "CHARGE", F.col("AMOUNT"))).alias("charges"), F.sum("PAYMENTS").alias("payments"), F.sum("ADJUSTMENTS").alias("adjustments"))
    billed = claims.filter(F.col("APPOINTMENTID").isNotNull()).select(
        F.col("Id").alias("_claim"), F.col("APPOINTMENTID").alias("_visit"), F.col("TOTAL_OUTSTANDING").alias("open_balance"))
    bills = billed.join(lines, "_claim", "left").groupBy("_visit").agg(*[F.sum(c).alias(c) for c in money])
    visits = encounters.select(F.col("Id").alias("_id"), F.col("DEPARTMENT_ID").alias("department_id"), F.col("PAYER_ID").alias("payer_id"), "TOTAL_CLAIM_COST")
    unbilled = F.col("_visit").isNull()
    totals = {"cost": F.sum("TOTAL_CLAIM_COST"), "unbilled_cost": F.sum(F.when(unbilled, F.col("TOTAL_CLAIM_COST"))), **{c: F.sum(c) for c in money}}
    g = visits.join(bills, visits["_id"] == bills["_visit"], "left").groupBy("department_id", "payer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"), F.count_if(unbilled).cast("bigint").alias("unbilled_encounters"),
        *[F.coalesce(total, F.lit(0)).cast(SUM_TYPE).alias(name) for name, total in totals.items()])
    return g.select("department_id", "payer_id", "encounters", "cost", "unbilled_encounters", "unbilled_cost", *money,
                    _ratio(F.col("payments"), F.col("cost")).alias("collected_share"))
