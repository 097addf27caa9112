"""Typed warehouse tables: conform by column name, default, stamp and split rejects.

A cleaned table is cast to a warehouse table's columns and types by name
(extra columns drop, absent ones are null), money, rate and flag columns
default to zero when null, and every row gets the load stamp.  Rows that
break a not-null or length constraint are diverted, with every reason they
break, instead of failing the load.  Foreign keys are reported, not enforced.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MONEY = "decimal(15,2)"


@dataclass(frozen=True)
class WColumn:
    name: str
    type: str = "string"
    not_null: bool = False
    max_len: int | None = None
    default: object = None
    source: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    source: str
    key: str | None
    columns: list[WColumn] = field(default_factory=list)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns] + ["LoadedAt"]


def _s(name, n, not_null=False, source=None):
    return WColumn(name, "string", not_null, n, None, source)


def _m(name):
    return WColumn(name, MONEY, default=0)


# The five warehouse tables: columns in order, types, not-null, length limits
# and defaults.  Each table also ends with ``LoadedAt``, the load time.
WAREHOUSE: dict[str, TableSpec] = {
    "Patients": TableSpec("Patients", "patients", "Id", [
        _s("Id", 36, True), WColumn("BIRTHDATE", "date", True), WColumn("DEATHDATE", "date"),
        _s("MARITAL", 50), _s("RACE", 100), _s("ETHNICITY", 100), _s("GENDER", 10, True),
        _s("CITY", 100), _s("STATE", 50), _s("COUNTY", 100), _s("FIPS", 10), _s("ZIP", 10),
        WColumn("LAT", "double"), WColumn("LON", "double"),
        _m("HEALTHCARE_EXPENSES"), _m("HEALTHCARE_COVERAGE"), _m("INCOME"),
        WColumn("IS_DECEASED", "boolean", default=False), WColumn("AGE", "int"), _s("AGE_GROUP", 20),
    ]),
    "Encounters": TableSpec("Encounters", "encounters", "Id", [
        _s("Id", 36, True), _s("PATIENT_ID", 36, True),
        WColumn("START", "timestamp", True), WColumn("STOP", "timestamp", True),
        _s("ENCOUNTER_CLASS", 50, source="ENCOUNTERCLASS"), _s("ENCOUNTER_CATEGORY", 50),
        WColumn("ENCOUNTER_DURATION_HOURS", "decimal(10,2)"), WColumn("ENCOUNTER_YEAR", "int"),
        WColumn("ENCOUNTER_MONTH", "int"), _s("ENCOUNTER_MONTH_NAME", 20),
        _m("TOTAL_CLAIM_COST"), _m("PAYER_COVERAGE"), _m("PATIENT_RESPONSIBILITY"),
        WColumn("PAYER_COVERAGE_RATE", "decimal(5,4)", default=0),
        _s("PROVIDER_ID", 36), _s("ORGANIZATION_ID", 36), _s("DEPARTMENT_ID", 50),
    ]),
    "Conditions": TableSpec("Conditions", "conditions", None, [
        _s("PATIENT_ID", 36, True), _s("ENCOUNTER_ID", 36), _s("DESCRIPTION", 500, True),
        _s("CONDITION_NAME", 500), _s("CLINICAL_CATEGORY", 100),
        WColumn("START", "timestamp", True), WColumn("STOP", "timestamp"),
    ]),
    "Procedures": TableSpec("Procedures", "procedures", None, [
        _s("PATIENT_ID", 36, True), _s("ENCOUNTER_ID", 36), _s("DESCRIPTION", 500, True),
        _m("BASE_COST"), WColumn("START", "timestamp", True), WColumn("STOP", "timestamp"),
        WColumn("PROCEDURE_DURATION_HOURS", "decimal(10,2)"),
    ]),
    "Claims": TableSpec("Claims", "claims", "Id", [
        _s("Id", 36, True), _s("PATIENT_ID", 36, True),
        WColumn("CURRENTILLNESSDATE", "date"), WColumn("SERVICEDATE", "date", True),
        WColumn("LASTBILLEDDATE1", "date"), WColumn("LASTBILLEDDATE2", "date"),
        WColumn("LASTBILLEDDATEP", "date"),
        _s("STATUS1", 50), _s("STATUS2", 50), _s("STATUSP", 50),
        _m("OUTSTANDING1"), _m("OUTSTANDING2"), _m("OUTSTANDINGP"), _m("TOTAL_OUTSTANDING"),
        WColumn("HAS_OUTSTANDING_BALANCE", "boolean", default=False), _s("STATUS", 50),
    ]),
}

WAREHOUSE_ORDER = ["Patients", "Encounters", "Conditions", "Procedures", "Claims"]

PATIENT_PARTS = 32


def patient_part(patient_id: str) -> Column:
    """The part of a stored table that a patient's row is in."""
    return F.lpad(F.pmod(F.xxhash64(patient_id), PATIENT_PARTS).cast("string"), 3, "0")


def month_part(time: str) -> Column:
    """The part of a stored table that a row of some month is in."""
    return F.date_format(time, "yyyy-MM")


def part_of(table: str) -> Column:
    """How a stored table is divided: patients evenly, facts by month, as deliveries mostly touch a few months."""
    return patient_part("Id") if table == "Patients" else month_part("SERVICEDATE" if table == "Claims" else "START")


def _value_sql(df: DataFrame, col: WColumn) -> str:
    src = col.source or col.name
    if src in df.columns:
        v = f"to_date(`{src}`)" if col.type == "date" else f"try_cast(`{src}` AS {col.type})"
    else:
        v = f"CAST(NULL AS {col.type})"
    if col.default is not None:
        default = "false" if col.default is False else str(col.default)
        v = f"coalesce({v}, CAST({default} AS {col.type}))"
    return f"{v} AS `{col.name}`"


def _reasons_sql(spec: TableSpec) -> str:
    checks = []
    for c in spec.columns:
        if c.not_null:
            checks.append(f"CASE WHEN `{c.name}` IS NULL THEN 'not_null:{c.name}' END")
        if c.max_len is not None:
            checks.append(f"CASE WHEN length(`{c.name}`) > {c.max_len} THEN 'too_long:{c.name}' END")
    if not checks:
        return "CAST(array() AS array<string>) AS _reasons"
    return f"filter(array({', '.join(checks)}), r -> r IS NOT NULL) AS _reasons"


def conform(df: DataFrame, spec: TableSpec, loaded_at: dt.datetime) -> DataFrame:
    """Cast ``df`` to the warehouse table by column name, with defaults and load stamp.

    Adds ``_reasons``: the constraints each row breaks (empty when it loads).
    The projection is handed to Spark as SQL expressions in one call.
    """
    stamp = loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    typed = df.selectExpr(*[_value_sql(df, c) for c in spec.columns], f"TIMESTAMP '{stamp}' AS LoadedAt")
    return typed.selectExpr("*", _reasons_sql(spec))


def loaded_rows(conformed: DataFrame) -> DataFrame:
    """Rows that satisfy every constraint, in warehouse column order."""
    return conformed.filter(F.size("_reasons") == 0).drop("_reasons")


def rejected_rows(conformed: DataFrame, spec: TableSpec, more: list[str] | None = None) -> DataFrame:
    """Rows that break a constraint, with table name, record id and reasons, and ``more`` columns as they are."""
    record_id = F.col(spec.key) if spec.key else F.lit(None).cast("string")
    return conformed.filter(F.size("_reasons") > 0).select(
        F.lit(spec.name).alias("table_name"),
        record_id.alias("record_id"),
        F.col("_reasons").alias("reasons"),
        *[F.col(c) for c in [*spec.column_names, *(more or [])]],
    )


def reject_reasons(rejected: DataFrame) -> DataFrame:
    """One row per rejected row and broken constraint."""
    return rejected.select("table_name", "record_id", F.explode("reasons").alias("reason"))
