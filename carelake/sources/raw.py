"""Readers for the raw hospital exports.

A raw table is read whole, every column as text, by header name.  Parquet
exports are read as they are; headed CSV exports are parsed with quote
escaping and the reader's missing-value tokens turned into nulls, so digit
codes such as ZIP ``02134`` keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import MISSING_TOKENS
from carelake.sources.paths import path_exists

RAW_TABLES = (
    "patients",
    "providers",
    "organizations",
    "payers",
    "encounters",
    "conditions",
    "procedures",
    "claims",
    "claims_transactions",
)
# Tables that come with the exports but aren't cleaned.
SIDE_TABLES = ("visit_clearances", "discharge_checks", "diagnosis_names")
DIMENSIONS = ("patients", "providers", "organizations", "payers")
FACTS = ("encounters", "conditions", "procedures", "claims", "claims_transactions")

# Columns each raw table is expected to carry, in export order.  Columns that
# an export lacks are added as nulls; extra columns pass through.
RAW_COLUMNS: dict[str, list[str]] = {
    "patients": ["Id", "BIRTHDATE", "DEATHDATE", "FIRST", "LAST", "MARITAL", "RACE", "ETHNICITY",
                 "GENDER", "ADDRESS", "CITY", "STATE", "COUNTY", "FIPS", "ZIP", "LAT", "LON",
                 "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME"],
    "providers": ["Id", "ORGANIZATION_ID", "NAME", "GENDER", "SPECIALITY", "ZIP", "LAT", "LON",
                  "ENCOUNTERS", "PROCEDURES"],
    "organizations": ["Id", "NAME", "ADDRESS", "CITY", "STATE", "ZIP", "LAT", "LON", "PHONE",
                      "REVENUE", "UTILIZATION"],
    "payers": ["Id", "NAME", "OWNERSHIP", "AMOUNT_COVERED", "AMOUNT_UNCOVERED",
               "STATE_HEADQUARTERED"],
    "encounters": ["Id", "START", "STOP", "PATIENT_ID", "ORGANIZATION_ID", "PROVIDER_ID",
                   "PAYER_ID", "DEPARTMENT_ID", "ENCOUNTERCLASS", "CODE", "DESCRIPTION",
                   "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE",
                   "REASONDESCRIPTION"],
    "conditions": ["START", "STOP", "PATIENT_ID", "ENCOUNTER_ID", "CODE", "DESCRIPTION"],
    "procedures": ["START", "STOP", "PATIENT_ID", "ENCOUNTER_ID", "CODE", "DESCRIPTION",
                   "BASE_COST", "REASONDESCRIPTION"],
    "claims": ["Id", "PATIENT_ID", "PROVIDER_ID", "PAYER_ID", "APPOINTMENTID", "DEPARTMENT_ID",
               "CURRENTILLNESSDATE", "SERVICEDATE", "LASTBILLEDDATE1", "LASTBILLEDDATE2",
               "LASTBILLEDDATEP", "STATUS1", "STATUS2", "STATUSP", "OUTSTANDING1",
               "OUTSTANDING2", "OUTSTANDINGP"],
    "claims_transactions": ["ID", "CLAIM_ID", "CHARGEID", "PATIENT_ID", "TYPE", "AMOUNT",
                            "METHOD", "FROMDATE", "TODATE", "PLACEOFSERVICE", "PROCEDURECODE",
                            "DEPARTMENT_ID", "NOTES", "UNITS", "PAYMENTS", "ADJUSTMENTS",
                            "TRANSFERS", "OUTSTANDING", "PROVIDER_ID"],
}


def _resolve(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    base = source_dir.rstrip("/")
    for fmt, suffix in (("parquet", ".parquet"), ("csv", ".csv")):
        path = f"{base}/{name}{suffix}"
        if path_exists(spark, path):
            return fmt, path
    return "parquet", f"{base}/{name}"


def has_raw_table(spark: SparkSession, source_dir: str, name: str) -> bool:
    """Whether a folder holds a table."""
    return path_exists(spark, _resolve(spark, source_dir, name)[1])


def conform_text(df: DataFrame, name: str) -> DataFrame:
    """Cast every column to text and add expected columns the export lacks."""
    present = set(df.columns)
    missing = [c for c in RAW_COLUMNS.get(name, []) if c not in present]
    if not missing and all(t == "string" for _, t in df.dtypes):
        return df
    cols = [F.col(c).cast("string").alias(c) for c in df.columns]
    cols += [F.lit(None).cast("string").alias(c) for c in missing]
    return df.select(*cols)


def read_csv_cells(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read headed CSV exports: quoted fields, doubled quotes, line breaks in quotes, every column text.

    A file whose fields may hold line breaks can't be split, so each file is one
    task: deliver large exports as a folder of many files.

    The header decides column names (not positions).  ``line_sep`` is what ends a record;
    without it the reader guesses, and takes a carriage return inside a field for the end of
    one where that is the first it meets.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
    )
    return (reader.option("lineSep", line_sep) if line_sep else reader).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV exports with the reader's missing-value tokens turned into nulls."""
    df = read_csv_cells(spark, path)
    return df.select(
        *[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in df.columns]
    )


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``source_dir`` (``<name>.parquet`` or ``<name>.csv``)."""
    fmt, path = _resolve(spark, source_dir, name)
    if fmt == "csv":
        df = read_csv_text(spark, path)
    else:
        df = spark.read.parquet(path)
    return conform_text(df, name)
