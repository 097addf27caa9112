"""Monthly admissions expected in the year after a date, per department.

Most departments have too few admissions for a forecast of their own, so three parts are
estimated where there is enough to count:

* **Level**: all admissions of the last year, moved on by half of the yearly growth over the
  two years before.  Half, because growth seldom goes on unchanged.
* **Share**: a department's part of all admissions, where a year counts half as much as the
  one after it.
* **Season**: a department's admissions by month of the year.  To its own it adds
  ``borrowed`` admissions that are spread like those of all departments, so a small
  department follows the whole and a large one its own pattern.

A forecast is their product; over all departments and months, forecasts add up to the level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.clinical import is_admission

BORROWED = 120


def admission_forecast(encounters: DataFrame, year: int, borrowed: float = BORROWED) -> DataFrame:
    """Twelve rows per department with an admission before ``year``; later admissions aren't read."""
    before = encounters.filter(is_admission(F.col("ENCOUNTER_CATEGORY")) & (F.col("START") < F.lit(f"{year}-01-01").cast("timestamp")))
    age = F.lit(year - 1) - F.year("START")
    counts = before.groupBy(F.col("DEPARTMENT_ID").alias("department_id"), F.month("START").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.lit(0.5), age)).alias("recent"),
        *[F.count_if(age == a).alias(f"year{a}") for a in range(3)])
    months = F.sequence(F.lit(1), F.lit(12))
    departments = counts.groupBy("department_id").agg(
        F.sum("n").alias("own"), F.sum("recent").alias("share"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("n", F.col("year0").alias("last_year"))))).alias("by_month")) \
        .select("*", F.explode(months).alias("month"))
    growth = F.sqrt(F.sum("year0") / F.sum("year2"))
    whole = counts.agg(F.sum("n").alias("all"), F.sum("recent").alias("all_recent"), F.sum("year0").alias("level"),
                       F.when((F.sum("year0") > 0) & (F.sum("year2") > 0), F.sqrt(growth)).otherwise(1.0).alias("growth"),
                       *[F.sum(F.when(F.col("month") == m, F.col("n")).otherwise(0)).alias(f"m{m}") for m in range(1, 13)]) \
        .select("all", "all_recent", (F.col("level") * F.col("growth")).alias("level"), F.array(*[f"m{m}" for m in range(1, 13)]).alias("season"))
    month = F.coalesce(F.col("by_month")[F.col("month")]["n"], F.lit(0))
    season = F.element_at("season", F.col("month")) / F.col("all")
    return departments.crossJoin(whole).select(  # the whole is one row
        "department_id", F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
        F.coalesce(F.col("by_month")[F.col("month")]["last_year"], F.lit(0)).cast("bigint").alias("last_year"),
        (F.col("level") * F.col("share") / F.col("all_recent") * (month + borrowed * season) / (F.col("own") + borrowed)).alias("forecast"))
