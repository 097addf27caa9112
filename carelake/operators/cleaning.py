"""The nine table cleaners: ``raw DataFrame -> clean DataFrame``.

Each cleaner is one lazy projection (plus a filter for procedures) built from
built-in expressions, so Catalyst prunes the columns a later step does not
need and pushes window filters towards the scan.  Each has a ``GateSpec``
that the pipeline evaluates before writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.functions.calendar import hours_between, month_name
from carelake.functions.clinical import age_at, age_group, clinical_category, encounter_category
from carelake.functions.parsing import (
    MONEY_TYPE,
    half_even,
    normalize_code,
    parse_double,
    parse_lenient_amount,
    parse_money,
    parse_time,
    parse_whole_number,
    strip_qualifier,
)
from carelake.operators.quality import GateSpec, Rule

# The 17 patient columns kept for analysis, in order.
PATIENT_COLUMNS = [
    "Id", "BIRTHDATE", "DEATHDATE", "MARITAL", "RACE", "ETHNICITY", "GENDER", "CITY", "STATE",
    "COUNTY", "FIPS", "ZIP", "LAT", "LON", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME",
]

CLAIM_TIME_COLUMNS = ["CURRENTILLNESSDATE", "SERVICEDATE", "LASTBILLEDDATE1", "LASTBILLEDDATE2",
                      "LASTBILLEDDATEP"]
CLAIM_STATUS_COLUMNS = ["STATUS1", "STATUS2", "STATUSP"]
CLAIM_BALANCE_COLUMNS = ["OUTSTANDING1", "OUTSTANDING2", "OUTSTANDINGP"]
LEDGER_AMOUNT_COLUMNS = ["AMOUNT", "PAYMENTS", "ADJUSTMENTS", "TRANSFERS", "OUTSTANDING"]

# The column each fact is windowed on.
WINDOW_COLUMNS = {
    "encounters": "START",
    "conditions": "START",
    "procedures": "START",
    "claims": "SERVICEDATE",
    "claims_transactions": "FROMDATE",
}


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """Replace named columns in place (keeping column order) and append new ones."""
    return df.withColumns(exprs)


def clean_patients(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the 17 analysis columns; add ``IS_DECEASED``, ``AGE`` and ``AGE_GROUP``."""
    parsed = raw.select("*", parse_time("BIRTHDATE").alias("_birth"), parse_time("DEATHDATE").alias("_death"))
    aged = parsed.withColumn("_age", age_at(F.col("_birth"), config.reference_date))
    return aged.select(
        F.col("Id"),
        F.to_date("_birth").alias("BIRTHDATE"),
        F.to_date("_death").alias("DEATHDATE"),
        F.coalesce(F.col("MARITAL"), F.lit("Unknown")).alias("MARITAL"),
        *[F.col(c) for c in ["RACE", "ETHNICITY", "GENDER", "CITY", "STATE", "COUNTY", "FIPS", "ZIP"]],
        parse_double("LAT").alias("LAT"),
        parse_double("LON").alias("LON"),
        parse_money("HEALTHCARE_EXPENSES").alias("HEALTHCARE_EXPENSES"),
        parse_money("HEALTHCARE_COVERAGE").alias("HEALTHCARE_COVERAGE"),
        parse_money("INCOME").alias("INCOME"),
        F.col("_death").isNotNull().alias("IS_DECEASED"),
        F.col("_age").alias("AGE"),
        age_group(F.col("_age")).alias("AGE_GROUP"),
    )


def patient_gates(clean: DataFrame | None = None) -> GateSpec:
    return GateSpec("patients", "Id", [Rule("age_non_negative", F.col("AGE") >= 0, null_passes=True)])


def clean_providers(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type the coordinates; every other column stays text."""
    return _replace(raw, {"LAT": parse_double("LAT"), "LON": parse_double("LON")})


def provider_gates(clean: DataFrame | None = None) -> GateSpec:
    in_range = F.col("LAT").between(-90, 90) & F.col("LON").between(-180, 180)
    return GateSpec("providers", "Id", [Rule("lat_lon_in_range", in_range)])


def clean_organizations(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type revenue as money and utilization as a whole number."""
    return _replace(raw, {"REVENUE": parse_money("REVENUE"),
                          "UTILIZATION": parse_whole_number("UTILIZATION")})


def organization_gates(clean: DataFrame | None = None) -> GateSpec:
    return GateSpec("organizations", "Id", [
        Rule("revenue_non_negative", F.col("REVENUE") >= 0),
        Rule("utilization_non_negative", F.col("UTILIZATION") >= 0),
    ])


def clean_payers(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type the covered and uncovered amounts as money."""
    return _replace(raw, {"AMOUNT_COVERED": parse_money("AMOUNT_COVERED"),
                          "AMOUNT_UNCOVERED": parse_money("AMOUNT_UNCOVERED")})


def payer_gates(clean: DataFrame | None = None) -> GateSpec:
    return GateSpec("payers", "Id", [
        Rule("amount_covered_non_negative", F.col("AMOUNT_COVERED") >= 0),
        Rule("amount_uncovered_non_negative", F.col("AMOUNT_UNCOVERED") >= 0),
    ])


def clean_encounters(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type times and money; add duration, calendar parts, category and cost split."""
    typed = _replace(raw, {
        "START": parse_time("START"),
        "STOP": parse_time("STOP"),
        "TOTAL_CLAIM_COST": parse_money("TOTAL_CLAIM_COST"),
        "PAYER_COVERAGE": parse_money("PAYER_COVERAGE"),
    })
    cost = F.col("TOTAL_CLAIM_COST")
    coverage = F.col("PAYER_COVERAGE")
    rate = F.when(cost != 0, coverage.cast("double") / cost.cast("double"))
    return typed.withColumns({
        "ENCOUNTER_DURATION_HOURS": half_even(hours_between("START", "STOP"), 2),
        "ENCOUNTER_YEAR": F.year("START"),
        "ENCOUNTER_MONTH": F.month("START"),
        "ENCOUNTER_MONTH_NAME": month_name("START"),
        "ENCOUNTER_CATEGORY": encounter_category("ENCOUNTERCLASS"),
        "PATIENT_RESPONSIBILITY": (cost - coverage).cast(MONEY_TYPE),
        "PAYER_COVERAGE_RATE": half_even(rate, 4),
    })


def encounter_rules() -> list[Rule]:
    return [
        Rule("stop_after_start", F.col("STOP") >= F.col("START")),
        Rule("category_mapped", F.col("ENCOUNTER_CATEGORY").isNotNull()),
        Rule("cost_non_negative", F.col("TOTAL_CLAIM_COST") >= 0),
        Rule("coverage_non_negative", F.col("PAYER_COVERAGE") >= 0),
    ]


def encounter_gates(clean: DataFrame | None = None) -> GateSpec:
    return GateSpec("encounters", "Id", encounter_rules())


def condition_names(raw: DataFrame) -> DataFrame:
    return _replace(raw, {"START": parse_time("START"), "STOP": parse_time("STOP")}).withColumn(
        "CONDITION_NAME", strip_qualifier("DESCRIPTION")
    )


def clean_conditions(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type dates, strip the trailing qualifier and assign a clinical category.

    Repeated rows are kept; the category comes from the configured overrides of
    exact names, else from the keyword rule set (``v1`` by default).
    """
    named = condition_names(raw)
    category = clinical_category("CONDITION_NAME", config.rule_set)
    if config.condition_overrides:
        chosen = F.create_map(*[F.lit(x) for pair in dict(config.condition_overrides).items() for x in pair])
        category = F.coalesce(F.try_element_at(chosen, F.col("CONDITION_NAME")), category)
    return named.withColumn("CLINICAL_CATEGORY", category)


def procedure_hours(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed procedures with their duration, before the negative filter."""
    typed = _replace(raw, {
        "START": parse_time("START"),
        "STOP": parse_time("STOP"),
        "BASE_COST": parse_money("BASE_COST"),
    })
    hours = hours_between("START", "STOP")
    if config.procedure_round_to is not None:
        hours = half_even(hours, config.procedure_round_to)
    return typed.withColumn("PROCEDURE_DURATION_HOURS", hours)


def keep_procedure(c: str = "PROCEDURE_DURATION_HOURS"):
    """Durations of zero or more are kept; negative and unknown ones drop."""
    return F.col(c) >= 0


def clean_procedures(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type procedures, add the duration in hours and drop negative or unknown ones."""
    return procedure_hours(raw, config).filter(keep_procedure())


def procedure_gates(clean: DataFrame | None = None, config: PipelineConfig = DEFAULT_CONFIG) -> GateSpec:
    rules = [Rule("duration_non_negative", F.col("PROCEDURE_DURATION_HOURS") >= 0)]
    if config.gate_base_cost:
        rules.append(Rule("base_cost_non_negative", F.col("BASE_COST") >= 0))
    return GateSpec("procedures", None, rules)


def clean_claims(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type dates and balances, normalize statuses, add the total and a balance flag."""
    exprs = {c: parse_time(c) for c in CLAIM_TIME_COLUMNS}
    exprs.update({c: normalize_code(c) for c in CLAIM_STATUS_COLUMNS})
    exprs.update({c: parse_money(c) for c in CLAIM_BALANCE_COLUMNS})
    typed = _replace(raw, exprs)
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in CLAIM_BALANCE_COLUMNS[1:]),
                F.coalesce(F.col(CLAIM_BALANCE_COLUMNS[0]), F.lit(0)))
    return typed.withColumn("TOTAL_OUTSTANDING", total.cast(MONEY_TYPE)).withColumn(
        "HAS_OUTSTANDING_BALANCE", F.col("TOTAL_OUTSTANDING") > 0
    )


def claim_gates(clean: DataFrame | None = None) -> GateSpec:
    return GateSpec("claims", "Id", [
        Rule("total_outstanding_non_negative", F.col("TOTAL_OUTSTANDING") >= 0),
    ])


def clean_claims_transactions(raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type ledger dates, normalize the line type and parse amounts leniently."""
    exprs = {"FROMDATE": parse_time("FROMDATE"), "TODATE": parse_time("TODATE"),
             "TYPE": normalize_code("TYPE")}
    exprs.update({c: parse_lenient_amount(c) for c in LEDGER_AMOUNT_COLUMNS})
    return _replace(raw, exprs)


def transaction_gates(clean: DataFrame | None = None) -> GateSpec:
    return GateSpec("claims_transactions", "ID", [Rule("amount_non_negative", F.col("AMOUNT") >= 0)])


CLEANERS = {
    "patients": clean_patients,
    "providers": clean_providers,
    "organizations": clean_organizations,
    "payers": clean_payers,
    "encounters": clean_encounters,
    "conditions": clean_conditions,
    "procedures": clean_procedures,
    "claims": clean_claims,
    "claims_transactions": clean_claims_transactions,
}


def gates_for(name: str, config: PipelineConfig = DEFAULT_CONFIG) -> GateSpec | None:
    """The gate spec of a cleaned table (conditions have none)."""
    return {
        "patients": patient_gates,
        "providers": provider_gates,
        "organizations": organization_gates,
        "payers": payer_gates,
        "encounters": encounter_gates,
        "conditions": lambda: None,
        "procedures": lambda: procedure_gates(config=config),
        "claims": claim_gates,
        "claims_transactions": transaction_gates,
    }[name]()


def clean_table(name: str, raw: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return CLEANERS[name](raw, config)

