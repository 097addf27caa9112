"""Readmission alerts that stay right when earlier stays arrive late.

Time is cut into periods as long as the alert's reach.  A discharge can only matter to
admissions of its own period and the next, so every stay is filed under its patient and
those periods, and under the period of its own admission.  The stream keeps one small list
per patient and period.  When a stay arrives, the lists it joins are judged again as a
whole, so it gets its own alert and corrects those of later admissions, however late it
comes and in whatever order.  A patient's long history is never read as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.episodes import DAY_MICROS, admissions

ALERTS = ("encounter_id string, patient_id string, department_id string, admitted_at timestamp, "
          "previous_encounter_id string, days_since_discharge int")


def stays_by_period(encounters: DataFrame, days: int = 30) -> DataFrame:
    """One list of stays per patient and period, as a batch or as a stream's state."""
    def period(time):
        return F.floor(F.unix_micros(time) / F.lit(days * DAY_MICROS))

    periods = F.array_distinct(F.array(period(F.col("START")), period(F.col("STOP")), period(F.col("STOP")) + 1))
    stays = admissions(encounters, "DEPARTMENT_ID").select(
        F.explode(periods).alias("period"), "PATIENT_ID", F.struct("Id", "DEPARTMENT_ID", "START", "STOP").alias("stay"))
    return stays.groupBy("PATIENT_ID", "period").agg(F.collect_list("stay").alias("stays"))


def alerts(lists: DataFrame, days: int = 30) -> DataFrame:
    """The alerts of the admissions in some lists: the latest discharge before each, if it is near enough."""
    reach = days * DAY_MICROS
    events = lists.select("PATIENT_ID", "period", F.explode("stays").alias("stay")).select("*", F.explode(F.array(
        F.struct(F.unix_micros("stay.START").alias("at"), F.lit(True).alias("admitted")),
        F.struct(F.unix_micros("stay.STOP").alias("at"), F.lit(False).alias("admitted")))).alias("event"))
    earlier = Window.partitionBy("PATIENT_ID", "period").orderBy("event.at").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(~F.col("event.admitted"), F.struct("event.at", "stay.Id"))).over(earlier)
    since = F.col("event.at") - F.col("last.at")
    return events.withColumn("last", last) \
        .filter(F.col("event.admitted") & (F.floor(F.col("event.at") / F.lit(reach)) == F.col("period")) & (since <= reach)).select(
        F.col("stay.Id").alias("encounter_id"), F.col("PATIENT_ID").alias("patient_id"), F.col("stay.DEPARTMENT_ID").alias("department_id"),
        F.col("stay.START").alias("admitted_at"), F.col("last.Id").alias("previous_encounter_id"),
        F.floor(since / F.lit(DAY_MICROS)).cast("int").alias("days_since_discharge"))
