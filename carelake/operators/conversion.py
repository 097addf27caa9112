"""Raw values that the type of their warehouse column can't hold.

Cleaning turns unreadable text into null and the load turns null money into zero;
this lists every such cell with its text, so that nothing gets lost unseen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import is_decimal_text, parse_double, parse_money, parse_time
from carelake.operators.cleaning import CLAIM_BALANCE_COLUMNS, CLAIM_TIME_COLUMNS, clean_encounters

# Warehouse table: its typed columns by kind.
TYPED_COLUMNS: dict[str, dict[str, list[str]]] = {
    "Patients": {"time": ["BIRTHDATE", "DEATHDATE"], "number": ["LAT", "LON"],
                 "money": ["HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME"]},
    "Encounters": {"time": ["START", "STOP"], "money": ["TOTAL_CLAIM_COST", "PAYER_COVERAGE"]},
    "Conditions": {"time": ["START", "STOP"]},
    "Procedures": {"time": ["START", "STOP"], "money": ["BASE_COST"]},
    "Claims": {"time": CLAIM_TIME_COLUMNS, "money": CLAIM_BALANCE_COLUMNS},
}


def _reason(column: str, kind: str):
    """Why a cell's text can't be held; null if it can."""
    given = F.col(column) != ""
    if kind == "money":
        return F.when(given & parse_money(column).isNull(), F.when(is_decimal_text(column), "too_large").otherwise("unreadable"))
    return F.when(given & (parse_time if kind == "time" else parse_double)(column).isNull(), "unreadable")


def conversion_errors(raw: DataFrame, table: str, key: str | None) -> DataFrame:
    """One row per cell of a raw table that its warehouse column can't hold.

    Encounters also list coverage rates beyond their column's range, which have no raw text.
    """
    columns = {c: kind for kind, names in TYPED_COLUMNS[table].items() for c in names}
    rows = raw.select(*([key] if key else []), *columns)
    cells = [(c, F.col(c), _reason(c, kind)) for c, kind in columns.items()]
    if table == "Encounters":
        rate = clean_encounters(raw.withColumns({f"_{c}": F.col(c) for c in columns}))
        rows = rate.select(key, "PAYER_COVERAGE_RATE", *[F.col(f"_{c}").alias(c) for c in columns])
        beyond = F.col("PAYER_COVERAGE_RATE").isNotNull() & F.expr("try_cast(PAYER_COVERAGE_RATE AS decimal(5,4)) IS NULL")
        cells.append(("PAYER_COVERAGE_RATE", F.lit(None).cast("string"), F.when(beyond, "too_large")))
    found = F.array(*[F.struct(F.lit(c).alias("column_name"), value.alias("value"), reason.alias("reason")) for c, value, reason in cells])
    return rows.select(
        F.lit(table).alias("table_name"), (F.col(key) if key else F.lit(None)).cast("string").alias("record_id"),
        F.inline(F.filter(found, lambda cell: cell["reason"].isNotNull())))
