"""Patients that departments have in common, from a summary per department and day.

A summary is a theta sketch: a bounded sample of patient hashes that estimates how many different
patients were seen.  Sketches of several days merge into one for a period, and those of two
departments intersect, so any period is answered without reading an encounter again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SIZE = 12


def daily_summaries(encounters: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """One sketch of up to ``2 ** log_size`` patients per department and UTC date; exact while it isn't full."""
    return encounters.filter(F.col("START").isNotNull()).groupBy(F.to_date("START").alias("day"), F.col("DEPARTMENT_ID").alias("department")) \
        .agg(F.theta_sketch_agg("PATIENT_ID", log_size).alias("patients"))


def shared_patients(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]], log_size: int = LOG_SIZE) -> DataFrame:
    """Estimated patients of every two departments seen in a period, and how many were seen in both.

    The standard error is about ``2 ** (-log_size / 2)`` of the patients seen in either.
    """
    wanted = F.filter(F.array(*[F.struct(F.lit(a).alias("period_start"), F.lit(b).alias("period_end")) for a, b in periods]),
                      lambda p: F.col("day").between(p["period_start"], p["period_end"]))
    # A row per period and department.
    merged = summaries.select("department", "patients", F.inline(wanted)).groupBy("period_start", "period_end", "department") \
        .agg(F.theta_union_agg("patients", log_size).alias("patients"))
    a, b = (merged.select("period_start", "period_end", F.col("department").alias(f"department_{x}"), F.col("patients").alias(f"_{x}")) for x in "ab")
    ordered = (F.col("department_a") < F.col("department_b")) | (F.col("department_a").isNull() & F.col("department_b").isNotNull())
    return a.join(b, ["period_start", "period_end"]).filter(ordered).select(
        "period_start", "period_end", "department_a", "department_b",
        *[F.theta_sketch_estimate(f"_{x}").cast("bigint").alias(f"est_patients_{x}") for x in "ab"],
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("bigint").alias("est_shared"))
