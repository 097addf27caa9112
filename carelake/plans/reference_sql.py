"""Reference SQL (DuckDB dialect) stating what each job returns, over the raw tables.

Each constant is a complete query over views named after the raw tables
(``patients``, ``encounters``, ...).  They restate the cleaning rules and
reports in plain SQL, independently of the DataFrame code, and the tests
compare every job with its query.  The fan-out views are written with the
literal one-to-many joins so that the weighted rewrite in the library is
checked against the product it avoids.
"""

from __future__ import annotations

from carelake.functions.clinical import AGE_GROUPS, ENCOUNTER_CATEGORY_MAP, KEYWORDS_V1, KEYWORDS_V2


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _ts(col: str) -> str:
    """Lenient UTC time parse of a text column."""
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z') "
            f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') "
            f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d') END)")


def _money(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)') "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL(15,2)) END)")


def _num(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _amount(col: str) -> str:
    s = _strip(col)
    return (f"COALESCE(CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN CAST(round_even(TRY_CAST({s} AS DOUBLE) * 100, 0) / 100 AS DECIMAL(15,2)) END, "
            f"CAST(0 AS DECIMAL(15,2)))")


def _category_case(rules: dict[str, list[str]], name: str) -> str:
    parts = []
    for category, words in rules.items():
        test = " OR ".join(f"contains(lower({name}), {_q(w)})" for w in words)
        parts.append(f"WHEN {test} THEN {_q(category)}")
    return f"(CASE {' '.join(parts)} ELSE 'Unclassified' END)"


def _encounter_category(col: str) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in ENCOUNTER_CATEGORY_MAP.items())
    return f"(CASE {col} {whens} END)"


def _age_group(col: str) -> str:
    whens = " ".join(f"WHEN {col} BETWEEN {lo} AND {hi} THEN {_q(label)}" for lo, hi, label in AGE_GROUPS)
    return f"(CASE {whens} END)"


def _mean2(col: str) -> str:
    """Mean of a non-negative two-place column, rounded half away from zero in exact integer cents."""
    cents = f"CAST(round(sum({col}) * 100) AS HUGEINT)"
    n = f"count({col})"
    return f"(CAST((2 * {cents} + {n}) // (2 * {n}) AS DOUBLE) / 100)"


# Cleaned tables over full history, as named subqueries.
CLEAN_PATIENTS_CTE = f"""
p_parsed AS (
  SELECT *, {_ts('BIRTHDATE')} AS _birth, {_ts('DEATHDATE')} AS _death FROM patients
),
p_aged AS (
  SELECT *, CASE WHEN trunc(date_diff('day', _birth, TIMESTAMP '2022-12-31 00:00:00') / 365.25) >= 0
                 THEN CAST(trunc(date_diff('day', _birth, TIMESTAMP '2022-12-31 00:00:00') / 365.25) AS INTEGER)
            END AS _age
  FROM p_parsed
),
patients_clean AS (
  SELECT Id, CAST(_birth AS DATE) AS BIRTHDATE, CAST(_death AS DATE) AS DEATHDATE,
         COALESCE(MARITAL, 'Unknown') AS MARITAL, RACE, ETHNICITY, GENDER, CITY, STATE, COUNTY, FIPS, ZIP,
         {_num('LAT')} AS LAT, {_num('LON')} AS LON,
         {_money('HEALTHCARE_EXPENSES')} AS HEALTHCARE_EXPENSES,
         {_money('HEALTHCARE_COVERAGE')} AS HEALTHCARE_COVERAGE,
         {_money('INCOME')} AS INCOME,
         _death IS NOT NULL AS IS_DECEASED, _age AS AGE, {_age_group('_age')} AS AGE_GROUP
  FROM p_aged
)"""

CLEAN_PROVIDERS_CTE = f"""
providers_clean AS (
  SELECT Id, ORGANIZATION_ID, NAME, GENDER, SPECIALITY, ZIP, {_num('LAT')} AS LAT, {_num('LON')} AS LON,
         ENCOUNTERS, PROCEDURES
  FROM providers
)"""

CLEAN_ORGANIZATIONS_CTE = f"""
organizations_clean AS (
  SELECT Id, NAME, ADDRESS, CITY, STATE, ZIP, LAT, LON, PHONE, {_money('REVENUE')} AS REVENUE,
         CASE WHEN regexp_full_match(trim(UTILIZATION), '[+-]?\\d+') THEN TRY_CAST(trim(UTILIZATION) AS BIGINT) END
           AS UTILIZATION
  FROM organizations
)"""

CLEAN_PAYERS_CTE = f"""
payers_clean AS (
  SELECT Id, NAME, OWNERSHIP, {_money('AMOUNT_COVERED')} AS AMOUNT_COVERED,
         {_money('AMOUNT_UNCOVERED')} AS AMOUNT_UNCOVERED, STATE_HEADQUARTERED
  FROM payers
)"""

CLEAN_ENCOUNTERS_CTE = f"""
e_typed AS (
  SELECT Id, {_ts('START')} AS START, {_ts('STOP')} AS STOP, PATIENT_ID, ORGANIZATION_ID, PROVIDER_ID,
         PAYER_ID, DEPARTMENT_ID, ENCOUNTERCLASS, CODE, DESCRIPTION, BASE_ENCOUNTER_COST,
         {_money('TOTAL_CLAIM_COST')} AS TOTAL_CLAIM_COST, {_money('PAYER_COVERAGE')} AS PAYER_COVERAGE,
         REASONDESCRIPTION
  FROM encounters
),
encounters_clean AS (
  SELECT *,
         round_even((epoch(STOP) - epoch(START)) / 3600.0 * 100, 0) / 100 AS ENCOUNTER_DURATION_HOURS,
         CAST(year(START) AS INTEGER) AS ENCOUNTER_YEAR, CAST(month(START) AS INTEGER) AS ENCOUNTER_MONTH,
         monthname(START) AS ENCOUNTER_MONTH_NAME,
         {_encounter_category('ENCOUNTERCLASS')} AS ENCOUNTER_CATEGORY,
         CAST(TOTAL_CLAIM_COST - PAYER_COVERAGE AS DECIMAL(15,2)) AS PATIENT_RESPONSIBILITY,
         CASE WHEN TOTAL_CLAIM_COST <> 0
              THEN round_even(CAST(PAYER_COVERAGE AS DOUBLE) / CAST(TOTAL_CLAIM_COST AS DOUBLE) * 10000, 0) / 10000
         END AS PAYER_COVERAGE_RATE
  FROM e_typed
)"""


def _conditions_cte(name: str, rules: dict[str, list[str]]) -> str:
    return f"""
{name}_named AS (
  SELECT {_ts('START')} AS START, {_ts('STOP')} AS STOP, PATIENT_ID, ENCOUNTER_ID, CODE, DESCRIPTION,
         {_strip("regexp_replace(DESCRIPTION, '\\s*\\([^)]*\\)$', '')")} AS CONDITION_NAME
  FROM conditions
),
{name} AS (
  SELECT *, COALESCE({_category_case(rules, 'CONDITION_NAME')}, 'Unclassified') AS CLINICAL_CATEGORY
  FROM {name}_named
)"""


CLEAN_CONDITIONS_CTE = _conditions_cte("conditions_clean", KEYWORDS_V1)
CLEAN_CONDITIONS_V2_CTE = _conditions_cte("conditions_clean_v2", KEYWORDS_V2)


def _procedures_cte(name: str, rounded: bool) -> str:
    hours = "(epoch(STOP) - epoch(START)) / 3600.0"
    if rounded:
        hours = f"(round_even({hours} * 100, 0) / 100 + 0.0)"
    return f"""
{name}_typed AS (
  SELECT {_ts('START')} AS START, {_ts('STOP')} AS STOP, PATIENT_ID, ENCOUNTER_ID, CODE, DESCRIPTION,
         {_money('BASE_COST')} AS BASE_COST, REASONDESCRIPTION
  FROM procedures
),
{name} AS (
  SELECT *, {hours} AS PROCEDURE_DURATION_HOURS FROM {name}_typed WHERE {hours} >= 0
)"""


CLEAN_PROCEDURES_CTE = _procedures_cte("procedures_clean", False)
CLEAN_PROCEDURES_V2_CTE = _procedures_cte("procedures_clean_v2", True)

CLEAN_CLAIMS_CTE = f"""
c_typed AS (
  SELECT Id, PATIENT_ID, PROVIDER_ID, PAYER_ID, APPOINTMENTID, DEPARTMENT_ID,
         {_ts('CURRENTILLNESSDATE')} AS CURRENTILLNESSDATE, {_ts('SERVICEDATE')} AS SERVICEDATE,
         {_ts('LASTBILLEDDATE1')} AS LASTBILLEDDATE1, {_ts('LASTBILLEDDATE2')} AS LASTBILLEDDATE2,
         {_ts('LASTBILLEDDATEP')} AS LASTBILLEDDATEP,
         upper({_strip('STATUS1')}) AS STATUS1, upper({_strip('STATUS2')}) AS STATUS2,
         upper({_strip('STATUSP')}) AS STATUSP,
         {_money('OUTSTANDING1')} AS OUTSTANDING1, {_money('OUTSTANDING2')} AS OUTSTANDING2,
         {_money('OUTSTANDINGP')} AS OUTSTANDINGP
  FROM claims
),
claims_clean AS (
  SELECT *, CAST(COALESCE(OUTSTANDING1, 0) + COALESCE(OUTSTANDING2, 0) + COALESCE(OUTSTANDINGP, 0)
                 AS DECIMAL(15,2)) AS TOTAL_OUTSTANDING,
         COALESCE(OUTSTANDING1, 0) + COALESCE(OUTSTANDING2, 0) + COALESCE(OUTSTANDINGP, 0) > 0
           AS HAS_OUTSTANDING_BALANCE
  FROM c_typed
)"""

CLEAN_TRANSACTIONS_CTE = f"""
claims_transactions_clean AS (
  SELECT ID, CLAIM_ID, CHARGEID, PATIENT_ID, upper({_strip('TYPE')}) AS TYPE, {_amount('AMOUNT')} AS AMOUNT,
         METHOD, {_ts('FROMDATE')} AS FROMDATE, {_ts('TODATE')} AS TODATE, PLACEOFSERVICE, PROCEDURECODE,
         DEPARTMENT_ID, NOTES, UNITS, {_amount('PAYMENTS')} AS PAYMENTS, {_amount('ADJUSTMENTS')} AS ADJUSTMENTS,
         {_amount('TRANSFERS')} AS TRANSFERS, {_amount('OUTSTANDING')} AS OUTSTANDING, PROVIDER_ID
  FROM claims_transactions
)"""

WINDOW = "BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2022-12-31 23:59:59'"

WINDOWED_CTE = f"""
encounters_w AS (SELECT * FROM encounters_clean WHERE START {WINDOW}),
conditions_w AS (SELECT * FROM conditions_clean WHERE START {WINDOW}),
procedures_w AS (SELECT * FROM procedures_clean WHERE START {WINDOW}),
claims_w AS (SELECT * FROM claims_clean WHERE SERVICEDATE {WINDOW}),
claims_transactions_w AS (SELECT * FROM claims_transactions_clean WHERE FROMDATE {WINDOW})"""

ALL_CLEAN = ",".join([
    CLEAN_PATIENTS_CTE, CLEAN_PROVIDERS_CTE, CLEAN_ORGANIZATIONS_CTE, CLEAN_PAYERS_CTE, CLEAN_ENCOUNTERS_CTE,
    CLEAN_CONDITIONS_CTE, CLEAN_PROCEDURES_CTE, CLEAN_CLAIMS_CTE, CLEAN_TRANSACTIONS_CTE, WINDOWED_CTE,
])


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# Warehouse rows: conformed, defaulted and filtered by the not-null and length rules.
WAREHOUSE_CTE = """
wh_patients_all AS (
  SELECT Id, BIRTHDATE, DEATHDATE, MARITAL, RACE, ETHNICITY, GENDER, CITY, STATE, COUNTY, FIPS, ZIP, LAT, LON,
         COALESCE(HEALTHCARE_EXPENSES, 0) AS HEALTHCARE_EXPENSES, COALESCE(HEALTHCARE_COVERAGE, 0) AS HEALTHCARE_COVERAGE,
         COALESCE(INCOME, 0) AS INCOME, COALESCE(IS_DECEASED, false) AS IS_DECEASED, AGE, AGE_GROUP,
         COALESCE((Id IS NULL OR BIRTHDATE IS NULL OR GENDER IS NULL OR length(Id) > 36 OR length(MARITAL) > 50
          OR length(RACE) > 100 OR length(ETHNICITY) > 100 OR length(GENDER) > 10 OR length(CITY) > 100
          OR length(STATE) > 50 OR length(COUNTY) > 100 OR length(FIPS) > 10 OR length(ZIP) > 10
          OR length(AGE_GROUP) > 20), false) AS _bad
  FROM patients_clean
),
wh_encounters_all AS (
  SELECT Id, PATIENT_ID, START, STOP, ENCOUNTERCLASS AS ENCOUNTER_CLASS, ENCOUNTER_CATEGORY,
         CAST(ENCOUNTER_DURATION_HOURS AS DECIMAL(10,2)) AS ENCOUNTER_DURATION_HOURS, ENCOUNTER_YEAR,
         ENCOUNTER_MONTH, ENCOUNTER_MONTH_NAME, COALESCE(TOTAL_CLAIM_COST, 0) AS TOTAL_CLAIM_COST,
         COALESCE(PAYER_COVERAGE, 0) AS PAYER_COVERAGE, COALESCE(PATIENT_RESPONSIBILITY, 0) AS PATIENT_RESPONSIBILITY,
         COALESCE(TRY_CAST(PAYER_COVERAGE_RATE AS DECIMAL(5,4)), 0) AS PAYER_COVERAGE_RATE,
         PROVIDER_ID, ORGANIZATION_ID, DEPARTMENT_ID,
         COALESCE((Id IS NULL OR PATIENT_ID IS NULL OR START IS NULL OR STOP IS NULL OR length(Id) > 36
          OR length(PATIENT_ID) > 36 OR length(ENCOUNTERCLASS) > 50 OR length(ENCOUNTER_CATEGORY) > 50
          OR length(ENCOUNTER_MONTH_NAME) > 20 OR length(PROVIDER_ID) > 36 OR length(ORGANIZATION_ID) > 36
          OR length(DEPARTMENT_ID) > 50), false) AS _bad
  FROM encounters_w
),
wh_conditions_all AS (
  SELECT PATIENT_ID, ENCOUNTER_ID, DESCRIPTION, CONDITION_NAME, CLINICAL_CATEGORY, START, STOP,
         COALESCE((PATIENT_ID IS NULL OR DESCRIPTION IS NULL OR START IS NULL OR length(PATIENT_ID) > 36
          OR length(ENCOUNTER_ID) > 36 OR length(DESCRIPTION) > 500 OR length(CONDITION_NAME) > 500
          OR length(CLINICAL_CATEGORY) > 100), false) AS _bad
  FROM conditions_w
),
wh_procedures_all AS (
  SELECT PATIENT_ID, ENCOUNTER_ID, DESCRIPTION, COALESCE(BASE_COST, 0) AS BASE_COST, START, STOP,
         CAST(PROCEDURE_DURATION_HOURS AS DECIMAL(10,2)) AS PROCEDURE_DURATION_HOURS,
         COALESCE((PATIENT_ID IS NULL OR DESCRIPTION IS NULL OR START IS NULL OR length(PATIENT_ID) > 36
          OR length(ENCOUNTER_ID) > 36 OR length(DESCRIPTION) > 500), false) AS _bad
  FROM procedures_w
),
wh_claims_all AS (
  SELECT Id, PATIENT_ID, CAST(CURRENTILLNESSDATE AS DATE) AS CURRENTILLNESSDATE, CAST(SERVICEDATE AS DATE) AS SERVICEDATE,
         CAST(LASTBILLEDDATE1 AS DATE) AS LASTBILLEDDATE1, CAST(LASTBILLEDDATE2 AS DATE) AS LASTBILLEDDATE2,
         CAST(LASTBILLEDDATEP AS DATE) AS LASTBILLEDDATEP, STATUS1, STATUS2, STATUSP,
         COALESCE(OUTSTANDING1, 0) AS OUTSTANDING1, COALESCE(OUTSTANDING2, 0) AS OUTSTANDING2,
         COALESCE(OUTSTANDINGP, 0) AS OUTSTANDINGP, COALESCE(TOTAL_OUTSTANDING, 0) AS TOTAL_OUTSTANDING,
         COALESCE(HAS_OUTSTANDING_BALANCE, false) AS HAS_OUTSTANDING_BALANCE, CAST(NULL AS VARCHAR) AS STATUS,
         COALESCE((Id IS NULL OR PATIENT_ID IS NULL OR SERVICEDATE IS NULL OR length(Id) > 36 OR length(PATIENT_ID) > 36
          OR length(STATUS1) > 50 OR length(STATUS2) > 50 OR length(STATUSP) > 50), false) AS _bad
  FROM claims_w
),
wh_patients AS (SELECT * EXCLUDE (_bad) FROM wh_patients_all WHERE NOT _bad),
wh_encounters AS (SELECT * EXCLUDE (_bad) FROM wh_encounters_all WHERE NOT _bad),
wh_conditions AS (SELECT * EXCLUDE (_bad) FROM wh_conditions_all WHERE NOT _bad),
wh_procedures AS (SELECT * EXCLUDE (_bad) FROM wh_procedures_all WHERE NOT _bad),
wh_claims AS (SELECT * EXCLUDE (_bad) FROM wh_claims_all WHERE NOT _bad)"""

BASE = _with(ALL_CLEAN, WAREHOUSE_CTE)

CLEAN_PATIENTS = BASE + " SELECT * FROM patients_clean"
CLEAN_PROVIDERS = BASE + " SELECT * FROM providers_clean"
CLEAN_ORGANIZATIONS = BASE + " SELECT * FROM organizations_clean"
CLEAN_PAYERS = BASE + " SELECT * FROM payers_clean"
CLEAN_ENCOUNTERS = BASE + " SELECT * FROM encounters_clean"
CLEAN_CONDITIONS = BASE + " SELECT * FROM conditions_clean"
CLEAN_CONDITIONS_V2 = _with(CLEAN_CONDITIONS_V2_CTE) + " SELECT * FROM conditions_clean_v2"
CLEAN_PROCEDURES = BASE + " SELECT * FROM procedures_clean"
CLEAN_PROCEDURES_V2 = _with(CLEAN_PROCEDURES_V2_CTE) + " SELECT * FROM procedures_clean_v2"
CLEAN_CLAIMS = BASE + " SELECT * FROM claims_clean"
CLEAN_CLAIMS_TRANSACTIONS = BASE + " SELECT * FROM claims_transactions_clean"

ROWS_PER_OUTPUT = BASE + """
SELECT 'patients_clean' AS "table", count(*) AS rows, 'full' AS scope FROM patients_clean
UNION ALL SELECT 'providers_clean', count(*), 'full' FROM providers_clean
UNION ALL SELECT 'organizations_clean', count(*), 'full' FROM organizations_clean
UNION ALL SELECT 'payers_clean', count(*), 'full' FROM payers_clean
UNION ALL SELECT 'encounters_clean', count(*), 'full' FROM encounters_clean
UNION ALL SELECT 'conditions_clean', count(*), 'full' FROM conditions_clean
UNION ALL SELECT 'procedures_clean', count(*), 'full' FROM procedures_clean
UNION ALL SELECT 'claims_clean', count(*), 'full' FROM claims_clean
UNION ALL SELECT 'claims_transactions_clean', count(*), 'full' FROM claims_transactions_clean
UNION ALL SELECT 'encounters_2020_2022', count(*), 'windowed' FROM encounters_w
UNION ALL SELECT 'conditions_2020_2022', count(*), 'windowed' FROM conditions_w
UNION ALL SELECT 'procedures_2020_2022', count(*), 'windowed' FROM procedures_w
UNION ALL SELECT 'claims_2020_2022', count(*), 'windowed' FROM claims_w
UNION ALL SELECT 'claims_transactions_2020_2022', count(*), 'windowed' FROM claims_transactions_w
"""


def _kept(table: str, full: str, windowed: str) -> str:
    return (f"SELECT {_q(table)} AS table_name, (SELECT count(*) FROM {full}) AS rows_full, "
            f"(SELECT count(*) FROM {windowed}) AS rows_kept")


WINDOW_RETENTION = BASE + """, kept AS (
""" + "\nUNION ALL ".join([
    _kept("encounters", "encounters_clean", "encounters_w"),
    _kept("conditions", "conditions_clean", "conditions_w"),
    _kept("procedures", "procedures_clean", "procedures_w"),
    _kept("claims", "claims_clean", "claims_w"),
    _kept("claims_transactions", "claims_transactions_clean", "claims_transactions_w"),
]) + """)
SELECT table_name, rows_full, rows_kept, rows_full - rows_kept AS rows_dropped,
       CASE WHEN rows_full = 0 THEN 0.0 ELSE 100.0 * rows_kept / rows_full END AS pct_kept
FROM kept"""

_MISSING = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '#N/A', '<NA>')"

_RAW_COLUMNS = {
    "patients": ["Id", "BIRTHDATE", "DEATHDATE", "FIRST", "LAST", "MARITAL", "RACE", "ETHNICITY", "GENDER",
                 "ADDRESS", "CITY", "STATE", "COUNTY", "FIPS", "ZIP", "LAT", "LON", "HEALTHCARE_EXPENSES",
                 "HEALTHCARE_COVERAGE", "INCOME"],
    "providers": ["Id", "ORGANIZATION_ID", "NAME", "GENDER", "SPECIALITY", "ZIP", "LAT", "LON", "ENCOUNTERS",
                  "PROCEDURES"],
    "organizations": ["Id", "NAME", "ADDRESS", "CITY", "STATE", "ZIP", "LAT", "LON", "PHONE", "REVENUE",
                      "UTILIZATION"],
    "payers": ["Id", "NAME", "OWNERSHIP", "AMOUNT_COVERED", "AMOUNT_UNCOVERED", "STATE_HEADQUARTERED"],
    "encounters": ["Id", "START", "STOP", "PATIENT_ID", "ORGANIZATION_ID", "PROVIDER_ID", "PAYER_ID",
                   "DEPARTMENT_ID", "ENCOUNTERCLASS", "CODE", "DESCRIPTION", "BASE_ENCOUNTER_COST",
                   "TOTAL_CLAIM_COST", "PAYER_COVERAGE", "REASONDESCRIPTION"],
    "conditions": ["START", "STOP", "PATIENT_ID", "ENCOUNTER_ID", "CODE", "DESCRIPTION"],
    "procedures": ["START", "STOP", "PATIENT_ID", "ENCOUNTER_ID", "CODE", "DESCRIPTION", "BASE_COST",
                   "REASONDESCRIPTION"],
    "claims": ["Id", "PATIENT_ID", "PROVIDER_ID", "PAYER_ID", "APPOINTMENTID", "DEPARTMENT_ID",
               "CURRENTILLNESSDATE", "SERVICEDATE", "LASTBILLEDDATE1", "LASTBILLEDDATE2", "LASTBILLEDDATEP",
               "STATUS1", "STATUS2", "STATUSP", "OUTSTANDING1", "OUTSTANDING2", "OUTSTANDINGP"],
    "claims_transactions": ["ID", "CLAIM_ID", "CHARGEID", "PATIENT_ID", "TYPE", "AMOUNT", "METHOD", "FROMDATE",
                            "TODATE", "PLACEOFSERVICE", "PROCEDURECODE", "DEPARTMENT_ID", "NOTES", "UNITS",
                            "PAYMENTS", "ADJUSTMENTS", "TRANSFERS", "OUTSTANDING", "PROVIDER_ID"],
}


def _profile(table: str) -> str:
    cols = _RAW_COLUMNS[table]
    norm = ", ".join(f"CASE WHEN {c} IS NULL OR {c} IN {_MISSING} THEN NULL ELSE {c} END AS {c}" for c in cols)
    missing = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in cols)
    return (f"SELECT {_q(table)} AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST({len(cols)} AS BIGINT) AS columns, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM (SELECT {norm} FROM {table}))) AS BIGINT) "
            f"AS duplicate_rows, CAST(sum({missing}) AS BIGINT) AS missing_values "
            f"FROM (SELECT {norm} FROM {table})")


RAW_TABLE_PROFILES = "\nUNION ALL\n".join(_profile(t) for t in _RAW_COLUMNS)


def _gate(table: str, gate: str, violations: str) -> str:
    return (f"SELECT {_q(table)} AS table_name, {_q(gate)} AS gate, CAST({violations} AS BIGINT) AS violations, "
            f"CAST({violations} AS BIGINT) = 0 AS passed")


def _unique(source: str, key: str) -> str:
    return f"(SELECT count(*) - count(DISTINCT COALESCE({key}, '<null>')) FROM {source})"


def _fails(source: str, test: str) -> str:
    return f"(SELECT count(*) FILTER (WHERE NOT COALESCE({test}, false)) FROM {source})"


GATE_VIOLATIONS = BASE + " " + "\nUNION ALL ".join([
    _gate("patients", "unique_id", _unique("patients_clean", "Id")),
    _gate("patients", "age_non_negative", "(SELECT count(*) FILTER (WHERE AGE < 0) FROM patients_clean)"),
    _gate("providers", "unique_id", _unique("providers_clean", "Id")),
    _gate("providers", "lat_lon_in_range", _fails("providers_clean", "LAT BETWEEN -90 AND 90 AND LON BETWEEN -180 AND 180")),
    _gate("organizations", "unique_id", _unique("organizations_clean", "Id")),
    _gate("organizations", "revenue_non_negative", _fails("organizations_clean", "REVENUE >= 0")),
    _gate("organizations", "utilization_non_negative", _fails("organizations_clean", "UTILIZATION >= 0")),
    _gate("payers", "unique_id", _unique("payers_clean", "Id")),
    _gate("payers", "amount_covered_non_negative", _fails("payers_clean", "AMOUNT_COVERED >= 0")),
    _gate("payers", "amount_uncovered_non_negative", _fails("payers_clean", "AMOUNT_UNCOVERED >= 0")),
    _gate("encounters", "unique_id", _unique("encounters_clean", "Id")),
    _gate("encounters", "stop_after_start", _fails("encounters_clean", "STOP >= START")),
    _gate("encounters", "category_mapped", _fails("encounters_clean", "ENCOUNTER_CATEGORY IS NOT NULL")),
    _gate("encounters", "cost_non_negative", _fails("encounters_clean", "TOTAL_CLAIM_COST >= 0")),
    _gate("encounters", "coverage_non_negative", _fails("encounters_clean", "PAYER_COVERAGE >= 0")),
    _gate("procedures", "duration_non_negative", _fails("procedures_clean", "PROCEDURE_DURATION_HOURS >= 0")),
    _gate("procedures", "base_cost_non_negative", _fails("procedures_clean", "BASE_COST >= 0")),
    _gate("claims", "unique_id", _unique("claims_clean", "Id")),
    _gate("claims", "total_outstanding_non_negative", _fails("claims_clean", "TOTAL_OUTSTANDING >= 0")),
    _gate("claims_transactions", "unique_id", _unique("claims_transactions_clean", "ID")),
    _gate("claims_transactions", "amount_non_negative", _fails("claims_transactions_clean", "AMOUNT >= 0")),
])

CLEANING_COLUMN_STATS = BASE + """
SELECT (SELECT count(AGE) FROM patients_clean) AS patients_with_age,
       (SELECT count(DISTINCT ENCOUNTER_CATEGORY) FROM encounters_clean) AS encounter_categories,
       (SELECT avg(PAYER_COVERAGE_RATE) FROM encounters_clean) AS mean_coverage_rate"""

UNCLASSIFIED_SHARE_BY_RULE_SET = _with(CLEAN_CONDITIONS_CTE, CLEAN_CONDITIONS_V2_CTE) + """
SELECT 'v1' AS rule_set, count(*) AS conditions, count(*) FILTER (WHERE CLINICAL_CATEGORY = 'Unclassified') AS unclassified,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE CLINICAL_CATEGORY = 'Unclassified') / count(*) END AS share
FROM conditions_clean
UNION ALL
SELECT 'v2', count(*), count(*) FILTER (WHERE CLINICAL_CATEGORY = 'Unclassified'),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE CLINICAL_CATEGORY = 'Unclassified') / count(*) END
FROM conditions_clean_v2"""

CLAIMS_WITH_BALANCE_SHARE = BASE + """
SELECT count(*) AS claims, count(*) FILTER (WHERE HAS_OUTSTANDING_BALANCE) AS with_balance,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE HAS_OUTSTANDING_BALANCE) / count(*) END AS share,
       CAST(sum(TOTAL_OUTSTANDING) AS DECIMAL(25,2)) AS total_outstanding
FROM claims_clean"""

_TIME_COLUMNS = [
    ("patients", "BIRTHDATE"), ("patients", "DEATHDATE"), ("encounters", "START"), ("encounters", "STOP"),
    ("conditions", "START"), ("conditions", "STOP"), ("procedures", "START"), ("procedures", "STOP"),
    ("claims", "CURRENTILLNESSDATE"), ("claims", "SERVICEDATE"), ("claims", "LASTBILLEDDATE1"),
    ("claims", "LASTBILLEDDATE2"), ("claims", "LASTBILLEDDATEP"), ("claims_transactions", "FROMDATE"),
    ("claims_transactions", "TODATE"),
]


def _date_report(table: str, col: str) -> str:
    missing = f"({col} IS NULL OR {col} = '')"
    return (f"SELECT {_q(table)} AS table_name, {_q(col)} AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {missing}) AS missing, "
            f"count(*) FILTER (WHERE NOT {missing} AND {_ts(col)} IS NULL) AS unparseable, "
            f"count(*) FILTER (WHERE {_ts(col)} IS NOT NULL) AS parsed, "
            f"min({_ts(col)}) AS min_time, max({_ts(col)}) AS max_time FROM {table}")


DATE_TEXT_REPORT = "\nUNION ALL\n".join(_date_report(t, c) for t, c in _TIME_COLUMNS)


def _amount_report(col: str) -> str:
    s = _strip(col)
    readable = f"regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')"
    missing = f"({col} IS NULL OR {col} = '')"
    return (f"SELECT {_q(col)} AS column_name, count(*) AS rows, count(*) FILTER (WHERE {missing}) AS missing, "
            f"count(*) FILTER (WHERE NOT {missing} AND NOT {readable}) AS unreadable, "
            f"count(*) FILTER (WHERE NOT {missing} AND {readable}) AS readable, "
            f"CAST(sum({_amount(col)}) AS DECIMAL(25,2)) AS parsed_sum FROM claims_transactions")


AMOUNT_TEXT_REPORT = "\nUNION ALL\n".join(
    _amount_report(c) for c in ["AMOUNT", "PAYMENTS", "ADJUSTMENTS", "TRANSFERS", "OUTSTANDING"])

WAREHOUSE_LOAD_COUNTS = BASE + """
SELECT 'Patients' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT _bad) AS rows_loaded,
       count(*) FILTER (WHERE _bad) AS rows_rejected FROM wh_patients_all
UNION ALL SELECT 'Encounters', count(*), count(*) FILTER (WHERE NOT _bad), count(*) FILTER (WHERE _bad) FROM wh_encounters_all
UNION ALL SELECT 'Conditions', count(*), count(*) FILTER (WHERE NOT _bad), count(*) FILTER (WHERE _bad) FROM wh_conditions_all
UNION ALL SELECT 'Procedures', count(*), count(*) FILTER (WHERE NOT _bad), count(*) FILTER (WHERE _bad) FROM wh_procedures_all
UNION ALL SELECT 'Claims', count(*), count(*) FILTER (WHERE NOT _bad), count(*) FILTER (WHERE _bad) FROM wh_claims_all"""


def _reject_rows(table: str, source: str, id_col: str | None, not_null: list[str], limits: dict[str, int]) -> str:
    rid = id_col if id_col else "CAST(NULL AS VARCHAR)"
    parts = [f"SELECT {_q(table)} AS table_name, {rid} AS record_id, 'not_null:{c}' AS reason FROM {source} "
             f"WHERE {c} IS NULL" for c in not_null]
    parts += [f"SELECT {_q(table)}, {rid}, 'too_long:{c}' FROM {source} WHERE length({c}) > {n}"
              for c, n in limits.items()]
    return "\nUNION ALL ".join(parts)


WAREHOUSE_REJECT_REASONS = BASE + " " + "\nUNION ALL ".join([
    _reject_rows("Patients", "patients_clean", "Id", ["Id", "BIRTHDATE", "GENDER"],
                 {"Id": 36, "MARITAL": 50, "RACE": 100, "ETHNICITY": 100, "GENDER": 10, "CITY": 100, "STATE": 50,
                  "COUNTY": 100, "FIPS": 10, "ZIP": 10, "AGE_GROUP": 20}),
    _reject_rows("Encounters", "encounters_w", "Id", ["Id", "PATIENT_ID", "START", "STOP"],
                 {"Id": 36, "PATIENT_ID": 36, "ENCOUNTERCLASS": 50, "ENCOUNTER_CATEGORY": 50,
                  "ENCOUNTER_MONTH_NAME": 20, "PROVIDER_ID": 36, "ORGANIZATION_ID": 36, "DEPARTMENT_ID": 50}),
    _reject_rows("Conditions", "conditions_w", None, ["PATIENT_ID", "DESCRIPTION", "START"],
                 {"PATIENT_ID": 36, "ENCOUNTER_ID": 36, "DESCRIPTION": 500, "CONDITION_NAME": 500,
                  "CLINICAL_CATEGORY": 100}),
    _reject_rows("Procedures", "procedures_w", None, ["PATIENT_ID", "DESCRIPTION", "START"],
                 {"PATIENT_ID": 36, "ENCOUNTER_ID": 36, "DESCRIPTION": 500}),
    _reject_rows("Claims", "claims_w", "Id", ["Id", "PATIENT_ID", "SERVICEDATE"],
                 {"Id": 36, "PATIENT_ID": 36, "STATUS1": 50, "STATUS2": 50, "STATUSP": 50}),
])

LOAD_RECONCILIATION = BASE + """, counts AS (""" + WAREHOUSE_LOAD_COUNTS[len(BASE):] + """)
SELECT table_name, rows_read AS source_rows, rows_loaded AS loaded_rows, rows_rejected AS rejected_rows,
       rows_read - rows_loaded - rows_rejected AS unexplained, rows_read - rows_loaded - rows_rejected = 0 AS reconciled
FROM counts"""


def _orphans(child: str, col: str) -> str:
    return (f"(SELECT count(*) FROM {child} c WHERE NOT EXISTS "
            f"(SELECT 1 FROM wh_patients p WHERE p.Id = c.{col}))")


AUDIT_CHECK_TOTALS = BASE + """, checks AS (
  SELECT 1 AS n, (SELECT count(*) FROM wh_patients) AS v, true AS positive
  UNION ALL SELECT 1, (SELECT count(*) FROM wh_encounters), true
  UNION ALL SELECT 1, (SELECT count(*) FROM wh_conditions), true
  UNION ALL SELECT 1, (SELECT count(*) FROM wh_procedures), true
  UNION ALL SELECT 1, (SELECT count(*) FROM wh_claims), true
  UNION ALL SELECT 2, (SELECT count(*) - count(DISTINCT Id) FROM wh_patients), false
  UNION ALL SELECT 2, (SELECT count(*) - count(DISTINCT Id) FROM wh_encounters), false
  UNION ALL SELECT 2, (SELECT count(*) - count(DISTINCT Id) FROM wh_claims), false
  UNION ALL SELECT 3, """ + _orphans("wh_encounters", "PATIENT_ID") + """, false
  UNION ALL SELECT 3, """ + _orphans("wh_conditions", "PATIENT_ID") + """, false
  UNION ALL SELECT 3, """ + _orphans("wh_procedures", "PATIENT_ID") + """, false
  UNION ALL SELECT 3, """ + _orphans("wh_claims", "PATIENT_ID") + """, false
  UNION ALL SELECT 4, (SELECT count(*) FROM wh_encounters WHERE STOP < START), false
  UNION ALL SELECT 4, (SELECT count(*) FROM wh_conditions WHERE STOP < START), false
  UNION ALL SELECT 4, (SELECT count(*) FROM wh_procedures WHERE STOP < START), false
  UNION ALL SELECT 5, (SELECT count(*) FROM wh_encounters WHERE TOTAL_CLAIM_COST < 0 OR PAYER_COVERAGE < 0), false
  UNION ALL SELECT 5, (SELECT count(*) FROM wh_procedures WHERE BASE_COST < 0), false
  UNION ALL SELECT 5, (SELECT count(*) FROM wh_claims WHERE TOTAL_OUTSTANDING < 0), false
), status AS (
  SELECT CASE WHEN (positive AND v > 0) OR (NOT positive AND v = 0) THEN 'PASS' ELSE 'FAIL' END AS s FROM checks
)
SELECT count(*) FILTER (WHERE s = 'PASS') AS passed, count(*) FILTER (WHERE s = 'FAIL') AS failed,
       count(*) AS total, CASE WHEN count(*) FILTER (WHERE s = 'FAIL') = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM status"""


def _fk(child: str, table: str, col: str, parent: str, parent_name: str, skip_null: bool) -> str:
    cond = f"c.{col} IS NOT NULL AND " if skip_null else ""
    v = (f"(SELECT count(*) FROM {child} c WHERE {cond}NOT EXISTS "
         f"(SELECT 1 FROM {parent} p WHERE p.Id = c.{col}))")
    return (f"SELECT {_q(table)} AS table_name, {_q(col)} AS column_name, {_q(parent_name)} AS referenced_table, "
            f"{v} AS violations, {v} = 0 AS passed")


def _nullkey(source: str, table: str) -> str:
    v = f"(SELECT count(*) FROM {source} WHERE Id IS NULL)"
    return (f"SELECT {_q(table)} AS table_name, 'Id' AS column_name, CAST(NULL AS VARCHAR) AS referenced_table, "
            f"{v} AS violations, {v} = 0 AS passed")


WAREHOUSE_KEY_CHECKS = BASE + " " + "\nUNION ALL ".join([
    _nullkey("wh_patients", "Patients"), _nullkey("wh_encounters", "Encounters"), _nullkey("wh_claims", "Claims"),
    _fk("wh_encounters", "Encounters", "PATIENT_ID", "wh_patients", "Patients", False),
    _fk("wh_conditions", "Conditions", "PATIENT_ID", "wh_patients", "Patients", False),
    _fk("wh_procedures", "Procedures", "PATIENT_ID", "wh_patients", "Patients", False),
    _fk("wh_claims", "Claims", "PATIENT_ID", "wh_patients", "Patients", False),
    _fk("wh_conditions", "Conditions", "ENCOUNTER_ID", "wh_encounters", "Encounters", True),
    _fk("wh_procedures", "Procedures", "ENCOUNTER_ID", "wh_encounters", "Encounters", True),
])


def _missing_parent(child: str, table: str, col: str, parent: str, skip_null: bool) -> str:
    cond = f"WHERE c.{col} IS NOT NULL" if skip_null else "WHERE true"
    return (f"SELECT {_q(table)} AS table_name, {_q(col)} AS column_name, c.{col} AS missing_value, count(*) AS rows "
            f"FROM {child} c {cond} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.Id = c.{col}) "
            f"GROUP BY c.{col}")


MISSING_PARENT_KEYS = BASE + " " + "\nUNION ALL ".join([
    _missing_parent("encounters_clean", "encounters", "PATIENT_ID", "patients_clean", False),
    _missing_parent("conditions_clean", "conditions", "PATIENT_ID", "patients_clean", False),
    _missing_parent("procedures_clean", "procedures", "PATIENT_ID", "patients_clean", False),
    _missing_parent("claims_clean", "claims", "PATIENT_ID", "patients_clean", False),
    _missing_parent("conditions_clean", "conditions", "ENCOUNTER_ID", "encounters_clean", True),
    _missing_parent("procedures_clean", "procedures", "ENCOUNTER_ID", "encounters_clean", True),
])

def _department_months(weight: str, visits: str) -> str:
    """Department months from one row per department, patient and month.

    ``weight`` is how often each visit's cost and hours count, ``visits`` how often a patient's balance does.
    """
    def mean(total: str, n: str) -> str:
        cents, times = f"CAST(round(sum({total} * {weight}) * 100) AS HUGEINT)", f"CAST(sum({n} * {weight}) AS HUGEINT)"
        return f"CASE WHEN {times} > 0 THEN CAST((2 * {cents} + {times}) // (2 * {times}) AS DOUBLE) / 100 END"

    kinds = ", ".join(f"CAST(sum({k}) AS BIGINT) AS {k.capitalize()}Encounters" for k in ("emergency", "inpatient", "outpatient"))
    return BASE + f""", bills AS (
  SELECT PATIENT_ID AS who, date_trunc('month', SERVICEDATE) AS month, count(*) AS bills,
         sum(TOTAL_OUTSTANDING) AS owed, count(*) FILTER (HAS_OUTSTANDING_BALANCE) AS open_bills
  FROM wh_claims GROUP BY ALL
), stays AS (
  SELECT DEPARTMENT_ID AS dept, PATIENT_ID AS who, date_trunc('month', START) AS month, count(*) AS visits,
         sum(TOTAL_CLAIM_COST) AS cost, count(TOTAL_CLAIM_COST) AS costed,
         sum(ENCOUNTER_DURATION_HOURS) AS hours, count(ENCOUNTER_DURATION_HOURS) AS timed,
         count(*) FILTER (ENCOUNTER_CATEGORY = 'Emergency') AS emergency,
         count(*) FILTER (ENCOUNTER_CATEGORY = 'Inpatient') AS inpatient,
         count(*) FILTER (ENCOUNTER_CATEGORY = 'Outpatient') AS outpatient
  FROM wh_encounters GROUP BY ALL
)
SELECT dept AS DEPARTMENT_ID, CAST(year(month) AS INTEGER) AS ServiceYear, CAST(month(month) AS INTEGER) AS ServiceMonth,
       CAST(month AS DATE) AS YearMonth, CAST(sum(visits) AS BIGINT) AS MonthlyEncounters, count(who) AS UniquePatients, {kinds},
       CAST(sum(cost * {weight}) AS DECIMAL(25,2)) AS TotalClaims, {mean("hours", "timed")} AS AvgLengthOfStay,
       {mean("cost", "costed")} AS AvgCostPerEncounter, CAST(sum(owed * {visits}) AS DECIMAL(25,2)) AS CumulativeUnpaid,
       CAST(COALESCE(sum(open_bills), 0) AS BIGINT) AS ClaimsWithUnpaidBalance,
       round(CAST(sum(open_bills) AS DOUBLE) / NULLIF(sum(bills), 0) * 100, 2) AS UnpaidPercentage
FROM stays LEFT JOIN bills USING (who, month) GROUP BY dept, month"""


DEPARTMENT_MONTH_FIGURES = _department_months("1", "1")
DEPARTMENT_MONTH_FIGURES_FANOUT = _department_months("greatest(1, COALESCE(bills, 0))", "visits")

_CLAIMS_SUMMARY_CTE = """, summary AS (
  SELECT c.Id AS ClaimId, c.TOTAL_OUTSTANDING,
         date_diff('day', c.SERVICEDATE, DATE '2023-01-15') AS DaysOutstanding,
         CASE WHEN c.TOTAL_OUTSTANDING > 0 THEN 'Outstanding' ELSE 'Fully Paid / Settled' END AS ClaimStatus,
         CASE WHEN date_diff('day', c.SERVICEDATE, DATE '2023-01-15') <= 30 THEN '0-30 Days'
              WHEN date_diff('day', c.SERVICEDATE, DATE '2023-01-15') <= 60 THEN '31-60 Days'
              WHEN date_diff('day', c.SERVICEDATE, DATE '2023-01-15') <= 90 THEN '61-90 Days'
              ELSE '90+ Days' END AS AgingBucket
  FROM wh_claims c LEFT JOIN wh_patients p ON c.PATIENT_ID = p.Id
)"""

RECEIVABLES_BY_STATUS_AND_AGE = BASE + _CLAIMS_SUMMARY_CTE + """, g AS (
  SELECT ClaimStatus AS claim_status, AgingBucket AS aging_bucket, count(*) AS claims,
         CAST(sum(TOTAL_OUTSTANDING) AS DECIMAL(25,2)) AS balance, avg(DaysOutstanding) AS mean_days
  FROM summary GROUP BY ALL
)
SELECT claim_status, aging_bucket, claims, balance,
       CASE WHEN sum(balance) OVER () <> 0 THEN CAST(balance AS DOUBLE) / CAST(sum(balance) OVER () AS DOUBLE) END
         AS balance_share, mean_days
FROM g"""

_PATIENT_ACTIVITY_CTE = """, enc AS (
  SELECT PATIENT_ID, count(*) AS n, count(*) FILTER (WHERE START >= TIMESTAMP '2022-01-15 00:00:00') AS recent
  FROM wh_encounters GROUP BY PATIENT_ID
), cats AS (
  SELECT PATIENT_ID, count(DISTINCT CLINICAL_CATEGORY) AS k,
         string_agg(DISTINCT CLINICAL_CATEGORY, '; ' ORDER BY CLINICAL_CATEGORY) AS list
  FROM wh_conditions GROUP BY PATIENT_ID
)"""

HIGH_RISK_LIVING_PATIENTS = BASE + _PATIENT_ACTIVITY_CTE + """
SELECT p.Id AS patient_id, p.AGE_GROUP AS age_group, c.k AS active_condition_count,
       e.recent AS encounters_last_year, c.list AS condition_list
FROM wh_patients p JOIN enc e ON e.PATIENT_ID = p.Id JOIN cats c ON c.PATIENT_ID = p.Id
WHERE NOT p.IS_DECEASED AND c.k >= 3 AND e.recent >= 2"""

MONTHLY_ADMISSIONS = BASE + """, months AS (
  SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
), counts AS (
  SELECT CAST(date_trunc('month', START) AS DATE) AS month_start, count(*) AS admissions
  FROM encounters_w WHERE ENCOUNTER_CATEGORY = 'Inpatient' GROUP BY 1
), filled AS (
  SELECT m.month_start, COALESCE(c.admissions, 0) AS admissions FROM months m LEFT JOIN counts c USING (month_start)
)
SELECT month_start, admissions, admissions - lag(admissions) OVER (ORDER BY month_start) AS change,
       CASE WHEN lag(admissions) OVER (ORDER BY month_start) <> 0
            THEN (admissions - lag(admissions) OVER (ORDER BY month_start)) * 100.0
                 / lag(admissions) OVER (ORDER BY month_start) END AS pct_change
FROM filled"""

PATIENT_MIX = BASE + """, seen AS (
  SELECT DISTINCT e.DEPARTMENT_ID, e.PATIENT_ID, p.AGE_GROUP, p.GENDER, p.RACE
  FROM encounters_w e JOIN patients_clean p ON p.Id = e.PATIENT_ID
), scoped AS (
  SELECT DISTINCT 'overall' AS scope, CAST(NULL AS VARCHAR) AS department_id, PATIENT_ID, AGE_GROUP, GENDER, RACE FROM seen
  UNION ALL SELECT 'department', DEPARTMENT_ID, PATIENT_ID, AGE_GROUP, GENDER, RACE FROM seen
), long AS (
  SELECT scope, department_id, 'age_group' AS dimension, AGE_GROUP AS value, PATIENT_ID FROM scoped
  UNION ALL SELECT scope, department_id, 'gender', GENDER, PATIENT_ID FROM scoped
  UNION ALL SELECT scope, department_id, 'race', RACE, PATIENT_ID FROM scoped
), g AS (
  SELECT scope, department_id, dimension, value, count(DISTINCT PATIENT_ID) AS patients FROM long GROUP BY ALL
)
SELECT scope, department_id, dimension, value, patients,
       patients / sum(patients) OVER (PARTITION BY scope, department_id, dimension) AS share
FROM g"""

_ADMISSIONS_CTE = """, adm AS (
  SELECT Id, PATIENT_ID, START, STOP FROM encounters_clean WHERE ENCOUNTER_CATEGORY = 'Inpatient'
), flagged AS (
  SELECT a.*, EXISTS (SELECT 1 FROM adm b WHERE b.PATIENT_ID = a.PATIENT_ID AND b.START > a.STOP
                      AND epoch(b.START) - epoch(a.STOP) <= 2592000) AS readmitted
  FROM adm a
)"""

THIRTY_DAY_READMISSIONS = BASE + _ADMISSIONS_CTE + """
SELECT count(*) AS admissions, count(*) FILTER (WHERE readmitted) AS readmitted,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE readmitted) / count(*) END AS rate
FROM flagged"""

READMISSIONS_BY_CONDITION_CATEGORY = BASE + _ADMISSIONS_CTE + """, cats AS (
  SELECT DISTINCT ENCOUNTER_ID, CLINICAL_CATEGORY FROM conditions_clean WHERE ENCOUNTER_ID IS NOT NULL
)
SELECT c.CLINICAL_CATEGORY AS clinical_category, count(*) AS admissions,
       count(*) FILTER (WHERE f.readmitted) AS readmitted, count(*) FILTER (WHERE f.readmitted) / count(*) AS rate
FROM flagged f LEFT JOIN cats c ON c.ENCOUNTER_ID = f.Id
GROUP BY c.CLINICAL_CATEGORY"""

INPATIENT_EPISODES = BASE + """, adm AS (
  SELECT Id, PATIENT_ID, START, STOP FROM encounters_clean
  WHERE ENCOUNTER_CATEGORY = 'Inpatient' AND START IS NOT NULL AND STOP IS NOT NULL
), ordered AS (
  SELECT *, max(STOP) OVER (PARTITION BY PATIENT_ID ORDER BY START, Id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_stop
  FROM adm
), flagged AS (
  SELECT *, sum(CASE WHEN prev_stop IS NULL OR START > prev_stop + INTERVAL 30 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY PATIENT_ID ORDER BY START, Id ROWS UNBOUNDED PRECEDING) AS episode
  FROM ordered
)
SELECT PATIENT_ID AS patient_id, arg_min(Id, (START, Id)) AS first_encounter_id, min(START) AS episode_start,
       max(STOP) AS episode_end, count(*) AS stays, count(*) - 1 AS readmissions
FROM flagged GROUP BY PATIENT_ID, episode"""

MORTALITY_BY_AGE_AND_GENDER = BASE + """
SELECT AGE_GROUP AS age_group, GENDER AS gender, count(*) AS patients, count(*) FILTER (WHERE IS_DECEASED) AS deceased,
       count(*) FILTER (WHERE IS_DECEASED) / count(*) AS mortality_rate
FROM patients_clean GROUP BY ALL"""

INPATIENT_LENGTH_OF_STAY = BASE + """
SELECT DEPARTMENT_ID AS department_id, ENCOUNTER_YEAR AS year, count(*) AS admissions,
       avg(ENCOUNTER_DURATION_HOURS) / 24 AS mean_los_days, max(ENCOUNTER_DURATION_HOURS) / 24 AS max_los_days
FROM encounters_w WHERE ENCOUNTER_CATEGORY = 'Inpatient' GROUP BY ALL"""

PAYER_BILLING_MIX = BASE + """, g AS (
  SELECT PAYER_ID AS payer_id, count(*) AS encounters, CAST(sum(TOTAL_CLAIM_COST) AS DECIMAL(25,2)) AS billed,
         CAST(sum(PAYER_COVERAGE) AS DECIMAL(25,2)) AS covered
  FROM encounters_w GROUP BY PAYER_ID
)
SELECT g.payer_id, p.NAME AS payer_name, encounters, billed, covered,
       CASE WHEN billed <> 0 THEN CAST(covered AS DOUBLE) / CAST(billed AS DOUBLE) END AS coverage_ratio,
       CASE WHEN sum(billed) OVER () <> 0 THEN CAST(billed AS DOUBLE) / CAST(sum(billed) OVER () AS DOUBLE) END
         AS billed_share
FROM g LEFT JOIN payers_clean p ON p.Id = g.payer_id"""

PAYER_COLLECTION_RATE = BASE + """, lines AS (
  SELECT t.*, c.PAYER_ID FROM claims_transactions_w t LEFT JOIN claims_clean c ON c.Id = t.CLAIM_ID
)
SELECT PAYER_ID AS payer_id, count(DISTINCT CLAIM_ID) AS claims,
       CAST(sum(CASE WHEN TYPE = 'CHARGE' THEN AMOUNT ELSE 0 END) AS DECIMAL(25,2)) AS charges,
       CAST(sum(PAYMENTS) AS DECIMAL(25,2)) AS payments,
       CASE WHEN sum(CASE WHEN TYPE = 'CHARGE' THEN AMOUNT ELSE 0 END) <> 0
            THEN CAST(sum(PAYMENTS) AS DOUBLE) / CAST(sum(CASE WHEN TYPE = 'CHARGE' THEN AMOUNT ELSE 0 END) AS DOUBLE)
       END AS collection_rate
FROM lines GROUP BY PAYER_ID"""

PAYMENTS_BY_DELAY = BASE + """, lines AS (
  SELECT c.PAYER_ID, CAST(date_trunc('month', t.FROMDATE) AS DATE) AS service_month, t.TYPE, t.AMOUNT, t.PAYMENTS,
         COALESCE(date_diff('day', CAST(t.FROMDATE AS DATE), CAST(t.TODATE AS DATE)), 1000) AS days
  FROM claims_transactions_w t LEFT JOIN claims_clean c ON c.Id = t.CLAIM_ID
), delays(bucket, low, high) AS (
  VALUES ('0-30 Days', -1000000, 30), ('31-60 Days', 31, 60), ('61-90 Days', 61, 90), ('90+ Days', 91, 1000000)
), sums AS (
  SELECT PAYER_ID AS payer_id, service_month, bucket,
         sum(CASE WHEN TYPE = 'CHARGE' THEN AMOUNT ELSE 0 END) AS charges,
         sum(CASE WHEN days BETWEEN low AND high THEN PAYMENTS ELSE 0 END) AS payments,
         sum(CASE WHEN days <= high THEN PAYMENTS ELSE 0 END) AS cumulative_payments
  FROM lines, delays GROUP BY ALL
)
SELECT payer_id, service_month, bucket, CAST(charges AS DECIMAL(25,2)) AS charges, CAST(payments AS DECIMAL(25,2)) AS payments,
       CAST(cumulative_payments AS DECIMAL(25,2)) AS cumulative_payments,
       CASE WHEN charges <> 0 THEN CAST(cumulative_payments AS DOUBLE) / CAST(charges AS DOUBLE) END AS collected_share
FROM sums"""

CONDITIONS_OF_THE_SAME_PATIENTS = BASE + """, had AS (
  SELECT DISTINCT PATIENT_ID, CONDITION_NAME FROM conditions_clean WHERE CONDITION_NAME IS NOT NULL
), per_name AS (SELECT CONDITION_NAME, count(*) AS n FROM had GROUP BY CONDITION_NAME)
SELECT a.CONDITION_NAME AS condition_a, b.CONDITION_NAME AS condition_b, count(*) AS patients,
       any_value(x.n) AS patients_a, any_value(y.n) AS patients_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT PATIENT_ID) FROM had) / (any_value(x.n) * any_value(y.n)) AS lift
FROM had a JOIN had b ON a.PATIENT_ID = b.PATIENT_ID AND a.CONDITION_NAME < b.CONDITION_NAME
JOIN per_name x ON x.CONDITION_NAME = a.CONDITION_NAME JOIN per_name y ON y.CONDITION_NAME = b.CONDITION_NAME
GROUP BY ALL"""

DEPARTMENT_COST_AND_CLAIMS = BASE + """, enc AS (
  SELECT DEPARTMENT_ID, count(*) AS n, sum(TOTAL_CLAIM_COST) AS cost FROM encounters_w GROUP BY DEPARTMENT_ID
), matched AS (
  SELECT DISTINCT e.DEPARTMENT_ID, c.Id, c.HAS_OUTSTANDING_BALANCE, c.TOTAL_OUTSTANDING
  FROM encounters_w e JOIN claims_w c ON c.PATIENT_ID = e.PATIENT_ID
   AND year(c.SERVICEDATE) = year(e.START) AND month(c.SERVICEDATE) = month(e.START)
), cl AS (
  SELECT DEPARTMENT_ID, count(*) AS claims, count(*) FILTER (WHERE HAS_OUTSTANDING_BALANCE) AS unpaid,
         sum(TOTAL_OUTSTANDING) FILTER (WHERE HAS_OUTSTANDING_BALANCE) AS balance
  FROM matched GROUP BY DEPARTMENT_ID
)
SELECT e.DEPARTMENT_ID AS department_id, e.n AS encounters, CAST(e.cost AS DECIMAL(25,2)) AS encounter_cost,
       COALESCE(c.claims, 0) AS claims, COALESCE(c.unpaid, 0) AS unpaid_claims,
       CAST(c.balance AS DECIMAL(25,2)) AS unpaid_balance
FROM enc e LEFT JOIN cl c ON e.DEPARTMENT_ID IS NOT DISTINCT FROM c.DEPARTMENT_ID"""

DEPARTMENT_PROCEDURE_COST = BASE + """
SELECT e.DEPARTMENT_ID AS department_id, count(*) AS procedures, CAST(sum(p.BASE_COST) AS DECIMAL(25,2)) AS base_cost,
       avg(p.PROCEDURE_DURATION_HOURS) AS mean_hours
FROM procedures_w p LEFT JOIN encounters_w e ON e.Id = p.ENCOUNTER_ID
GROUP BY e.DEPARTMENT_ID"""

DAILY_INPATIENT_CENSUS = BASE + """, stays AS (
  SELECT DEPARTMENT_ID, CAST(START AS DATE) AS first_day,
         unnest(generate_series(CAST(START AS DATE), CAST(STOP AS DATE), INTERVAL 1 DAY)) AS d
  FROM encounters_w WHERE ENCOUNTER_CATEGORY = 'Inpatient'
)
SELECT DEPARTMENT_ID AS department_id, CAST(d AS DATE) AS census_date, count(*) AS census,
       count(*) FILTER (WHERE CAST(d AS DATE) = first_day) AS admissions
FROM stays GROUP BY ALL"""


def _scorecard(key: str, alias: str, dim: str) -> str:
    return BASE + f"""
SELECT e.{key} AS {alias}, d.NAME AS name, count(*) AS encounters, count(DISTINCT e.PATIENT_ID) AS patients,
       avg(e.ENCOUNTER_DURATION_HOURS) AS mean_hours, CAST(sum(e.TOTAL_CLAIM_COST) AS DECIMAL(25,2)) AS total_cost,
       avg(CAST(e.TOTAL_CLAIM_COST AS DOUBLE)) AS mean_cost
FROM encounters_w e LEFT JOIN {dim} d ON d.Id = e.{key}
GROUP BY e.{key}, d.NAME"""


PROVIDER_SCORECARD = _scorecard("PROVIDER_ID", "provider_id", "providers_clean")
ORGANIZATION_SCORECARD = _scorecard("ORGANIZATION_ID", "organization_id", "organizations_clean")

UTILIZATION_AND_COST = BASE + """
SELECT ENCOUNTER_CATEGORY AS encounter_category, ENCOUNTER_YEAR AS year, count(*) AS encounters,
       count(DISTINCT PATIENT_ID) AS patients, CAST(sum(TOTAL_CLAIM_COST) AS DECIMAL(25,2)) AS total_cost,
       CAST(sum(PAYER_COVERAGE) AS DECIMAL(25,2)) AS payer_part,
       CAST(sum(PATIENT_RESPONSIBILITY) AS DECIMAL(25,2)) AS patient_part
FROM encounters_w GROUP BY ALL"""

CONDITION_BURDEN_BY_YEAR = BASE + """
SELECT CLINICAL_CATEGORY AS clinical_category, CAST(year(START) AS INTEGER) AS start_year, count(*) AS records,
       count(DISTINCT PATIENT_ID) AS patients, count(*) FILTER (WHERE STOP IS NULL) AS active_records
FROM conditions_clean GROUP BY ALL"""

CONDITION_NAMES_WITH_OVERRIDES = BASE + """, overrides(name, category) AS (
  VALUES ('Accidental fall', 'Musculoskeletal / Injury'), ('Respiratory distress', 'Respiratory'),
         ('Chronic low back pain', 'Musculoskeletal / Injury')
), names AS (
  SELECT CONDITION_NAME, any_value(CLINICAL_CATEGORY) AS keyword_category, count(*) AS rows
  FROM conditions_clean WHERE CONDITION_NAME IS NOT NULL GROUP BY CONDITION_NAME
)
SELECT n.CONDITION_NAME AS condition_name, n.keyword_category, COALESCE(o.category, n.keyword_category) AS category,
       o.category IS NOT NULL AS overridden, n.rows
FROM names n LEFT JOIN overrides o ON o.name = n.CONDITION_NAME"""

CLAIM_LEDGER_MATCH = BASE + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CLAIM_ID ORDER BY TODATE DESC NULLS LAST,
           TRY_CAST(CHARGEID AS BIGINT) DESC NULLS LAST, ID DESC NULLS LAST) AS rk
  FROM claims_transactions_clean
), per_claim AS (
  SELECT CLAIM_ID, count(*) AS lines, sum(CASE WHEN TYPE = 'CHARGE' THEN AMOUNT ELSE 0 END) AS charges,
         sum(PAYMENTS) AS payments, sum(ADJUSTMENTS) AS adjustments, sum(TRANSFERS) AS transfers,
         max(OUTSTANDING) FILTER (WHERE rk = 1) AS ledger_outstanding
  FROM ranked GROUP BY CLAIM_ID
)
SELECT c.Id AS claim_id, COALESCE(l.lines, 0) AS lines, CAST(l.charges AS DECIMAL(25,2)) AS charges,
       CAST(l.payments AS DECIMAL(25,2)) AS payments, CAST(l.adjustments AS DECIMAL(25,2)) AS adjustments,
       CAST(l.transfers AS DECIMAL(25,2)) AS transfers, CAST(l.ledger_outstanding AS DECIMAL(15,2)) AS ledger_outstanding,
       c.TOTAL_OUTSTANDING AS claim_outstanding,
       COALESCE(l.ledger_outstanding = c.TOTAL_OUTSTANDING, false) AS matches
FROM claims_clean c LEFT JOIN per_claim l ON l.CLAIM_ID = c.Id"""

LEDGER_LINES_BY_TYPE_AND_YEAR = BASE + """
SELECT TYPE AS type, CAST(year(FROMDATE) AS INTEGER) AS year, count(*) AS lines,
       CAST(sum(AMOUNT) AS DECIMAL(25,2)) AS amount, CAST(sum(PAYMENTS) AS DECIMAL(25,2)) AS payments,
       CAST(sum(ADJUSTMENTS) AS DECIMAL(25,2)) AS adjustments, CAST(sum(TRANSFERS) AS DECIMAL(25,2)) AS transfers,
       count(DISTINCT PLACEOFSERVICE) AS places
FROM claims_transactions_clean GROUP BY ALL"""

CLAIM_STATUS_BY_PARTY = BASE + """, long AS (
  SELECT 'primary' AS party, STATUS1 AS status, OUTSTANDING1 AS balance FROM claims_clean
  UNION ALL SELECT 'secondary', STATUS2, OUTSTANDING2 FROM claims_clean
  UNION ALL SELECT 'patient', STATUSP, OUTSTANDINGP FROM claims_clean
)
SELECT party, status, count(*) AS claims, CAST(sum(balance) AS DECIMAL(25,2)) AS balance,
       count(*) FILTER (WHERE balance > 0) AS with_balance
FROM long GROUP BY ALL"""

ADMISSIONS_FACT = BASE + """
SELECT e.Id AS encounter_id, e.PATIENT_ID AS patient_id, e.PROVIDER_ID AS provider_id,
       e.ORGANIZATION_ID AS organization_id, e.PAYER_ID AS payer_id, e.DEPARTMENT_ID AS department_id,
       CAST(e.START AS DATE) AS admission_date, CAST(e.STOP AS DATE) AS discharge_date,
       e.ENCOUNTER_CATEGORY AS encounter_category, COALESCE(e.ENCOUNTER_CATEGORY = 'Inpatient', false) AS is_admission,
       e.ENCOUNTER_DURATION_HOURS AS duration_hours, e.TOTAL_CLAIM_COST AS total_claim_cost,
       e.PAYER_COVERAGE AS payer_coverage, e.PATIENT_RESPONSIBILITY AS patient_responsibility,
       EXISTS (SELECT 1 FROM patients_clean d WHERE d.Id = e.PATIENT_ID) AS patient_found,
       EXISTS (SELECT 1 FROM providers_clean d WHERE d.Id = e.PROVIDER_ID) AS provider_found,
       EXISTS (SELECT 1 FROM organizations_clean d WHERE d.Id = e.ORGANIZATION_ID) AS organization_found,
       EXISTS (SELECT 1 FROM payers_clean d WHERE d.Id = e.PAYER_ID) AS payer_found
FROM encounters_w e"""

DAILY_ADMISSIONS_DISCHARGES_DEATHS = BASE + """, days AS (
  SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2022-12-31', INTERVAL 1 DAY)) AS DATE) AS date_key
), adm AS (SELECT * FROM encounters_w WHERE ENCOUNTER_CATEGORY = 'Inpatient')
SELECT d.date_key,
       (SELECT count(*) FROM adm WHERE CAST(START AS DATE) = d.date_key) AS admissions,
       (SELECT count(*) FROM adm WHERE CAST(STOP AS DATE) = d.date_key) AS discharges,
       (SELECT count(*) FROM patients_clean WHERE DEATHDATE = d.date_key) AS deaths
FROM days d"""

LAYER_ROW_COUNTS = BASE + """
SELECT 'bronze' AS layer, 'patients' AS "table", count(*) AS rows FROM patients
UNION ALL SELECT 'bronze', 'providers', count(*) FROM providers
UNION ALL SELECT 'bronze', 'organizations', count(*) FROM organizations
UNION ALL SELECT 'bronze', 'payers', count(*) FROM payers
UNION ALL SELECT 'bronze', 'encounters', count(*) FROM encounters
UNION ALL SELECT 'bronze', 'conditions', count(*) FROM conditions
UNION ALL SELECT 'bronze', 'procedures', count(*) FROM procedures
UNION ALL SELECT 'bronze', 'claims', count(*) FROM claims
UNION ALL SELECT 'bronze', 'claims_transactions', count(*) FROM claims_transactions
UNION ALL SELECT 'silver', 'patients', count(*) FROM (SELECT DISTINCT * FROM patients_clean)
UNION ALL SELECT 'silver', 'providers', count(*) FROM (SELECT DISTINCT * FROM providers_clean)
UNION ALL SELECT 'silver', 'organizations', count(*) FROM (SELECT DISTINCT * FROM organizations_clean)
UNION ALL SELECT 'silver', 'payers', count(*) FROM (SELECT DISTINCT * FROM payers_clean)
UNION ALL SELECT 'silver', 'encounters', count(*) FROM (SELECT DISTINCT * FROM encounters_clean)
UNION ALL SELECT 'silver', 'conditions', count(*) FROM (SELECT DISTINCT * FROM conditions_clean)
UNION ALL SELECT 'silver', 'procedures', count(*) FROM (SELECT DISTINCT * FROM procedures_clean)
UNION ALL SELECT 'silver', 'claims', count(*) FROM (SELECT DISTINCT * FROM claims_clean)
UNION ALL SELECT 'silver', 'claims_transactions', count(*) FROM (SELECT DISTINCT * FROM claims_transactions_clean)
UNION ALL SELECT 'gold', 'fact_admissions', count(*) FROM (SELECT DISTINCT * FROM encounters_w)
UNION ALL SELECT 'gold', 'dim_patient', count(*) FROM (SELECT DISTINCT * FROM patients_clean)
UNION ALL SELECT 'gold', 'dim_provider', count(*) FROM (SELECT DISTINCT * FROM providers_clean)
UNION ALL SELECT 'gold', 'dim_organization', count(*) FROM (SELECT DISTINCT * FROM organizations_clean)
UNION ALL SELECT 'gold', 'dim_payer', count(*) FROM (SELECT DISTINCT * FROM payers_clean)
UNION ALL SELECT 'gold', 'dim_date', CAST(date_diff('day', DATE '2020-01-01', DATE '2022-12-31') + 1 AS BIGINT)"""

LATEST_BILLED_CLAIMS = BASE + """
SELECT Id, PATIENT_ID, SERVICEDATE, LASTBILLEDDATE1, STATUS1, STATUS2, STATUSP, TOTAL_OUTSTANDING,
       HAS_OUTSTANDING_BALANCE
FROM claims_clean"""

ACCEPTED_ENCOUNTERS = BASE + """
SELECT * FROM encounters_clean
WHERE Id IS NOT NULL AND START IS NOT NULL AND STOP IS NOT NULL AND STOP >= START
  AND ENCOUNTER_CATEGORY IS NOT NULL AND TOTAL_CLAIM_COST >= 0 AND PAYER_COVERAGE >= 0"""

READMISSION_ALERTS = BASE + """, stays AS (
  SELECT * FROM encounters_clean
  WHERE ENCOUNTER_CATEGORY = 'Inpatient' AND STOP >= START AND Id IS NOT NULL AND TOTAL_CLAIM_COST >= 0 AND PAYER_COVERAGE >= 0
)
SELECT a.Id AS encounter_id, a.PATIENT_ID AS patient_id, a.DEPARTMENT_ID AS department_id, a.START AS admitted_at,
       b.Id AS previous_encounter_id, CAST(floor((epoch(a.START) - epoch(b.STOP)) / 86400) AS INTEGER) AS days_since_discharge
FROM stays a JOIN stays b ON b.PATIENT_ID = a.PATIENT_ID AND b.STOP < a.START AND a.START <= b.STOP + INTERVAL 2592000 SECOND
QUALIFY row_number() OVER (PARTITION BY a.Id ORDER BY b.STOP DESC, b.Id DESC) = 1"""


def _column_contents(table: str, column: str) -> str:
    filled = f"FILTER ({column} IS NOT NULL AND {column} NOT IN {_MISSING})"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) {filled} AS filled, "
            f"CAST(COALESCE(sum(length({column})) {filled}, 0) AS BIGINT) AS characters, "
            f"CAST(COALESCE(sum(length({column}) - length(replace({column}, chr(10), ''))) {filled}, 0) AS BIGINT) AS line_breaks FROM {table}")


_SIDE_COLUMNS = {
    "visit_clearances": ["ENCOUNTER_ID", "CHECKED_AT", "ELIGIBILITY", "PAYMENT_ON_FILE", "OLD_BALANCE", "REMINDERS", "NOTE"],
    "discharge_checks": ["ENCOUNTER_ID", "CHECKED_AT", "LIVING", "MEDICINES", "MOBILITY", "FOLLOW_UP"],
    "diagnosis_names": ["CODE", "DESCRIPTION"],
}

COLUMN_CONTENTS = "\nUNION ALL\n".join(
    _column_contents(t, c) for t, columns in {**_RAW_COLUMNS, **_SIDE_COLUMNS}.items() for c in columns)

DAILY_ADMISSIONS_BY_DEPARTMENT = BASE + """
SELECT CAST(START AS DATE) AS admit_date, DEPARTMENT_ID AS department_id, count(*) AS admissions,
       CAST(sum(TOTAL_CLAIM_COST) AS DECIMAL(25,2)) AS cost, count(DISTINCT PATIENT_ID) AS patients
FROM encounters_clean WHERE ENCOUNTER_CATEGORY = 'Inpatient' GROUP BY ALL"""

CLAIM_BALANCE_STATE = BASE + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CLAIM_ID ORDER BY TODATE DESC NULLS LAST,
           TRY_CAST(CHARGEID AS BIGINT) DESC NULLS LAST, ID DESC NULLS LAST) AS rk
  FROM claims_transactions_clean
)
SELECT CLAIM_ID AS claim_id, count(*) AS lines,
       CAST(sum(CASE WHEN TYPE = 'CHARGE' THEN AMOUNT ELSE 0 END) AS DECIMAL(25,2)) AS charges,
       CAST(sum(PAYMENTS) AS DECIMAL(25,2)) AS payments, max(ID) FILTER (WHERE rk = 1) AS last_line_id,
       CAST(max(OUTSTANDING) FILTER (WHERE rk = 1) AS DECIMAL(15,2)) AS outstanding
FROM ranked GROUP BY CLAIM_ID"""

REVENUE_LOST_BEFORE_PAYMENT = BASE + """, visits AS (
  SELECT * FROM encounters_w
), bills AS (
  SELECT v.Id, c.Id AS claim, c.TOTAL_OUTSTANDING FROM visits v JOIN claims_clean c ON c.APPOINTMENTID = v.Id
), balances AS (
  SELECT Id, sum(TOTAL_OUTSTANDING) AS open_balance FROM bills GROUP BY Id
), lines AS (
  SELECT b.Id, sum(t.AMOUNT) FILTER (t.TYPE = 'CHARGE') AS charges, sum(t.PAYMENTS) AS payments, sum(t.ADJUSTMENTS) AS adjustments
  FROM bills b JOIN claims_transactions_clean t ON t.CLAIM_ID = b.claim GROUP BY b.Id
)
SELECT DEPARTMENT_ID AS department_id, PAYER_ID AS payer_id, count(*) AS encounters, COALESCE(sum(TOTAL_CLAIM_COST), 0) AS cost,
       count(*) FILTER (b.Id IS NULL) AS unbilled_encounters, COALESCE(sum(TOTAL_CLAIM_COST) FILTER (b.Id IS NULL), 0) AS unbilled_cost,
       COALESCE(sum(charges), 0) AS charges, COALESCE(sum(payments), 0) AS payments, COALESCE(sum(adjustments), 0) AS adjustments,
       COALESCE(sum(open_balance), 0) AS open_balance,
       CASE WHEN sum(TOTAL_CLAIM_COST) <> 0 THEN CAST(COALESCE(sum(payments), 0) AS DOUBLE) / CAST(sum(TOTAL_CLAIM_COST) AS DOUBLE) END AS collected_share
FROM visits v LEFT JOIN balances b ON b.Id = v.Id LEFT JOIN lines l ON l.Id = v.Id GROUP BY ALL"""

# Exact numbers; the job estimates them where more than 4,096 patients were seen.
PATIENTS_OF_TWO_DEPARTMENTS = BASE + """, periods(period_start, period_end) AS (
  VALUES (DATE '2020-01-01', DATE '2022-12-31'), (DATE '2021-03-15', DATE '2021-09-10'), (DATE '2022-02-01', DATE '2022-02-28')
), seen AS (
  SELECT DISTINCT period_start, period_end, COALESCE(DEPARTMENT_ID, '') AS department, PATIENT_ID
  FROM encounters_clean JOIN periods ON CAST(START AS DATE) BETWEEN period_start AND period_end
), sizes AS (
  SELECT period_start, period_end, department, count(*) AS patients FROM seen GROUP BY ALL
), both_seen AS (
  SELECT a.period_start, a.period_end, a.department AS department_a, b.department AS department_b, count(*) AS shared
  FROM seen a JOIN seen b ON a.period_start = b.period_start AND a.period_end = b.period_end AND a.PATIENT_ID = b.PATIENT_ID
    AND a.department < b.department GROUP BY ALL
)
SELECT a.period_start, a.period_end, nullif(a.department, '') AS department_a, b.department AS department_b,
       a.patients AS est_patients_a, b.patients AS est_patients_b, COALESCE(s.shared, 0) AS est_shared
FROM sizes a JOIN sizes b ON a.period_start = b.period_start AND a.period_end = b.period_end AND a.department < b.department
LEFT JOIN both_seen s ON s.period_start = a.period_start AND s.period_end = a.period_end AND s.department_a = a.department AND s.department_b = b.department"""

PAYER_AGING = BASE + """, aged AS (
  SELECT PAYER_ID, TOTAL_OUTSTANDING, HAS_OUTSTANDING_BALANCE,
         date_diff('day', CAST(SERVICEDATE AS DATE), DATE '2023-01-15') AS d
  FROM claims_w
)
SELECT a.PAYER_ID AS payer_id, p.NAME AS payer_name,
       CASE WHEN d <= 30 THEN '0-30 Days' WHEN d <= 60 THEN '31-60 Days' WHEN d <= 90 THEN '61-90 Days'
            ELSE '90+ Days' END AS aging_bucket,
       count(*) AS claims, count(*) FILTER (WHERE HAS_OUTSTANDING_BALANCE) AS claims_with_balance,
       CAST(sum(TOTAL_OUTSTANDING) AS DECIMAL(25,2)) AS balance
FROM aged a LEFT JOIN payers_clean p ON p.Id = a.PAYER_ID
GROUP BY ALL"""

READMISSIONS_BY_PAYER = BASE + _ADMISSIONS_CTE + """
SELECT e.PAYER_ID AS payer_id, p.NAME AS payer_name, count(*) AS admissions,
       count(*) FILTER (WHERE f.readmitted) AS readmitted, count(*) FILTER (WHERE f.readmitted) / count(*) AS rate
FROM flagged f JOIN encounters_clean e ON e.Id = f.Id LEFT JOIN payers_clean p ON p.Id = e.PAYER_ID
GROUP BY ALL"""

# Query name -> reference SQL.
QUERIES: dict[str, str] = {
    "clean_patients": CLEAN_PATIENTS,
    "clean_providers": CLEAN_PROVIDERS,
    "clean_organizations": CLEAN_ORGANIZATIONS,
    "clean_payers": CLEAN_PAYERS,
    "clean_encounters": CLEAN_ENCOUNTERS,
    "clean_conditions": CLEAN_CONDITIONS,
    "clean_conditions_v2": CLEAN_CONDITIONS_V2,
    "clean_procedures": CLEAN_PROCEDURES,
    "clean_procedures_v2": CLEAN_PROCEDURES_V2,
    "clean_claims": CLEAN_CLAIMS,
    "clean_claims_transactions": CLEAN_CLAIMS_TRANSACTIONS,
    "clean_raw_tables": ROWS_PER_OUTPUT,
    "window_facts": WINDOW_RETENTION,
    "profile_raw_tables": RAW_TABLE_PROFILES,
    "cleaning_gates": GATE_VIOLATIONS,
    "column_stats": CLEANING_COLUMN_STATS,
    "unclassified_share": UNCLASSIFIED_SHARE_BY_RULE_SET,
    "outstanding_balance_share": CLAIMS_WITH_BALANCE_SHARE,
    "date_parse_report": DATE_TEXT_REPORT,
    "amount_parse_report": AMOUNT_TEXT_REPORT,
    "load_warehouse": WAREHOUSE_LOAD_COUNTS,
    "load_rejects": WAREHOUSE_REJECT_REASONS,
    "reconcile_load": LOAD_RECONCILIATION,
    "audit_summary": AUDIT_CHECK_TOTALS,
    "check_keys": WAREHOUSE_KEY_CHECKS,
    "orphan_rows": MISSING_PARENT_KEYS,
    "department_performance": DEPARTMENT_MONTH_FIGURES,
    "department_performance_fanout": DEPARTMENT_MONTH_FIGURES_FANOUT,
    "receivables_aging": RECEIVABLES_BY_STATUS_AND_AGE,
    "high_risk_patients": HIGH_RISK_LIVING_PATIENTS,
    "admission_trend": MONTHLY_ADMISSIONS,
    "demographic_mix": PATIENT_MIX,
    "readmissions_30d": THIRTY_DAY_READMISSIONS,
    "readmissions_by_category": READMISSIONS_BY_CONDITION_CATEGORY,
    "stay_episodes": INPATIENT_EPISODES,
    "mortality_by_cohort": MORTALITY_BY_AGE_AND_GENDER,
    "length_of_stay": INPATIENT_LENGTH_OF_STAY,
    "payer_mix": PAYER_BILLING_MIX,
    "collection_rate": PAYER_COLLECTION_RATE,
    "collection_curve": PAYMENTS_BY_DELAY,
    "condition_pairs": CONDITIONS_OF_THE_SAME_PATIENTS,
    "department_revenue": DEPARTMENT_COST_AND_CLAIMS,
    "department_procedures": DEPARTMENT_PROCEDURE_COST,
    "inpatient_census": DAILY_INPATIENT_CENSUS,
    "provider_scorecard": PROVIDER_SCORECARD,
    "organization_scorecard": ORGANIZATION_SCORECARD,
    "utilization_cost": UTILIZATION_AND_COST,
    "condition_burden": CONDITION_BURDEN_BY_YEAR,
    "classify_with_overrides": CONDITION_NAMES_WITH_OVERRIDES,
    "claim_ledger_reconciliation": CLAIM_LEDGER_MATCH,
    "transaction_type_summary": LEDGER_LINES_BY_TYPE_AND_YEAR,
    "claim_status_mix": CLAIM_STATUS_BY_PARTY,
    "import_csv_exports": COLUMN_CONTENTS,
    "revenue_leakage": REVENUE_LOST_BEFORE_PAYMENT,
    "shared_patients": PATIENTS_OF_TWO_DEPARTMENTS,
    "payer_aging": PAYER_AGING,
    "readmissions_by_payer": READMISSIONS_BY_PAYER,
}
