"""Clinical lookups: encounter categories, clinical categories, ages.

The lookup values below are the published category rules, stated plainly and
in their natural order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.columns import col_of

# Encounter class (exact, case-sensitive) to the nine standard categories.
ENCOUNTER_CATEGORY_MAP: dict[str, str] = {
    "ambulatory": "Outpatient",
    "outpatient": "Outpatient",
    "wellness": "Preventive",
    "urgentcare": "Urgent Care",
    "emergency": "Emergency",
    "inpatient": "Inpatient",
    "home": "Home Care",
    "snf": "Skilled Nursing",
    "virtual": "Telehealth",
    "hospice": "Hospice",
}

UNCLASSIFIED = "Unclassified"
INPATIENT = "Inpatient"

# Clinical categories in priority order with their v1 keywords (152 in all).
# A condition takes the first category having a keyword inside its lower-cased
# name, ignoring word boundaries.
KEYWORDS_V1: dict[str, list[str]] = {
    "Dental": ["gingiv", "dental", "tooth", "teeth", "caries", "molar", "torus"],
    "Cardiovascular": ["myocardial infarction", "heart failure", "heart disease", "ischemic heart",
                       "hypertension", "coronary", "atrial fibrillation", "aortic valve",
                       "mitral valve", "pulmonic valve", "tricuspid valve", "pulmonary embolism",
                       "deep venous thrombosis", "preinfarction"],
    "Respiratory": ["sinusitis", "bronchitis", "pharyngitis", "pneumonia", "asthma", "otitis",
                    "wheezing", "sleep apnea", "emphysema", "hypoxemia", "rhinitis", "sore throat",
                    "nasal congestion", "sputum"],
    "Metabolic / Endocrine": ["diabetes", "obesity", "body mass index", "hyperlipidemia",
                              "hypertriglyceridemia", "hyperglycemia", "metabolic syndrome"],
    "Musculoskeletal / Injury": ["fracture", "sprain", "injury", "laceration", "scoliosis",
                                 "burn", "concussion", "bullet wound", "meniscus", "patellar",
                                 "osteoporosis", "fibromyalgia"],
    "Genitourinary": ["kidney", "renal", "cystitis", "urinary", "bladder", "pyelonephritis",
                      "retention of urine"],
    "Neurological": ["neurolog", "seizure", "migraine", "epilepsy", "alzheimer", "cerebral palsy",
                     "cerebrovascular", "stroke", "dementia", "spasticity", "intellectual disability",
                     "spina bifida"],
    "Women's Health": ["pregnan", "miscarriage", "prenatal", "postnatal", "postpartum",
                       "pre-eclampsia", "blighted ovum", "tubal ligation", "sterilization"],
    "Infectious Disease": ["infection", "infective", "viral", "bacterial", "coronavirus",
                           "streptococcal", "sepsis", "immune deficiency", "hepatitis"],
    "Mental / Behavioral": ["stress", "anxiety", "depress", "alcoholism", "drug abuse",
                            "opioid abuse", "misuses drugs", "smokes tobacco", "dependent drug"],
    "Oncology": ["cancer", "carcinoma", "leukemia", "lymphoma", "melanoma", "neoplasm", "myeloma"],
    "Hematologic": ["anemia", "coagulation disorder", "neutropenia"],
    "Gastrointestinal": ["appendic", "vomiting", "nausea", "gastro", "diarrhea", "bowel",
                         "bleeding from anus", "polyp of colon"],
    "Dermatological": ["dermatitis", "eczema", "rash", "allergic reaction"],
    "Symptoms": ["fever", "cough", "headache", "fatigue", "chill", "dyspnea", "pain",
                 "dystonia", "excessive salivation", "loss of taste", "shock"],
    "Social / SDOH": ["unemployed", "employment", "education", "social isolation",
                      "limited social contact", "intimate partner abuse", "not in labor force",
                      "homeless", "transport problem", "housing unsatisfactory", "refugee",
                      "criminal record", "military service", "risk activity", "social migrant",
                      "violence in the environment", "lack of access to transportation"],
    "Care / Administrative": ["medication review"],
    "Care / End-of-Life": ["hospice"],
}

# The smaller v2 keyword set (76 keywords), same categories and order;
# "myocardial", "coagulation" and "housing" are its broader stems.
KEYWORDS_V2: dict[str, list[str]] = {
    "Dental": ["gingiv", "dental", "tooth", "teeth", "caries", "molar"],
    "Cardiovascular": ["myocardial", "heart failure", "heart disease", "hypertension", "coronary"],
    "Respiratory": ["sinusitis", "bronchitis", "pneumonia", "asthma", "emphysema"],
    "Metabolic / Endocrine": ["diabetes", "obesity", "hyperlipidemia", "metabolic syndrome"],
    "Musculoskeletal / Injury": ["fracture", "sprain", "injury", "laceration", "burn"],
    "Genitourinary": ["kidney", "renal", "cystitis", "urinary", "bladder"],
    "Neurological": ["seizure", "migraine", "epilepsy", "stroke", "dementia"],
    "Women's Health": ["pregnan", "miscarriage", "prenatal", "postpartum"],
    "Infectious Disease": ["infection", "viral", "bacterial", "coronavirus", "sepsis"],
    "Mental / Behavioral": ["stress", "anxiety", "depress", "alcoholism", "drug abuse"],
    "Oncology": ["cancer", "carcinoma", "leukemia", "lymphoma", "melanoma"],
    "Hematologic": ["anemia", "coagulation", "neutropenia"],
    "Gastrointestinal": ["appendic", "vomiting", "nausea", "gastro", "diarrhea"],
    "Dermatological": ["dermatitis", "eczema", "rash"],
    "Symptoms": ["fever", "cough", "headache", "fatigue", "dyspnea"],
    "Social / SDOH": ["unemployed", "homeless", "social isolation", "housing"],
    "Care / Administrative": ["medication review"],
    "Care / End-of-Life": ["hospice"],
}

RULE_SETS: dict[str, dict[str, list[str]]] = {"v1": KEYWORDS_V1, "v2": KEYWORDS_V2}

# Age groups: right-closed bins over whole years, 0 included, 120 the last edge.
AGE_GROUPS: list[tuple[int, int, str]] = [
    (0, 17, "0-17"),
    (18, 34, "18-34"),
    (35, 49, "35-49"),
    (50, 64, "50-64"),
    (65, 79, "65-79"),
    (80, 120, "80+"),
]


def encounter_category(c) -> Column:
    """Map an encounter class exactly (case-sensitive); anything else is null."""
    pairs = []
    for key, label in ENCOUNTER_CATEGORY_MAP.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def _sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def category_case_sql(column_sql: str, rules: dict[str, list[str]]) -> str:
    """The ordered keyword rules as one SQL ``CASE`` over ``lower(column)``."""
    lowered = f"lower({column_sql})"
    branches = []
    for category, keywords in rules.items():
        test = " OR ".join(f"contains({lowered}, {_sql_text(kw)})" for kw in keywords)
        branches.append(f"WHEN {test} THEN {_sql_text(category)}")
    return f"coalesce(CASE {' '.join(branches)} ELSE {_sql_text(UNCLASSIFIED)} END, {_sql_text(UNCLASSIFIED)})"


def clinical_category(name, rule_set: str | dict[str, list[str]] = "v1") -> Column:
    """First category whose keyword is a substring of the lower-cased name.

    Null names and names matching no keyword are ``Unclassified``.  The rules
    are one ordered ``CASE WHEN`` of ``contains`` tests, evaluated in the JVM
    and handed over as a single SQL expression, so building the plan costs
    one call however many keywords there are.
    """
    rules = RULE_SETS[rule_set] if isinstance(rule_set, str) else rule_set
    if isinstance(name, str):
        return F.expr(category_case_sql(f"`{name}`", rules))
    lowered = F.lower(name)
    expr = None
    for category, keywords in rules.items():
        test = None
        for kw in keywords:
            hit = lowered.contains(kw)
            test = hit if test is None else (test | hit)
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    return F.coalesce(expr.otherwise(F.lit(UNCLASSIFIED)), F.lit(UNCLASSIFIED))


def age_at(birth_ts, reference_date: dt.date) -> Column:
    """Whole years at ``reference_date``: whole days ÷ 365.25, truncated toward zero.

    Null when the birth time is null or the result is negative, so a birth up
    to 365 days after the reference date still gives 0.
    """
    ref_seconds = int(dt.datetime(reference_date.year, reference_date.month, reference_date.day,
                                  tzinfo=dt.timezone.utc).timestamp())
    whole_days = F.floor((F.lit(ref_seconds) - F.unix_seconds(col_of(birth_ts))) / F.lit(86400))
    years = (whole_days / F.lit(365.25)).cast("int")
    return F.when(years >= 0, years)


def age_group(age) -> Column:
    """Age-group label for a whole-year age; null below 0 or above 120."""
    age = col_of(age)
    expr = None
    for lo, hi, label in AGE_GROUPS:
        test = (age >= lo) & (age <= hi)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def is_admission(category) -> Column:
    """An admission is an encounter of category ``Inpatient``."""
    return col_of(category) == F.lit(INPATIENT)
