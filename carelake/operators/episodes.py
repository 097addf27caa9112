"""Readmissions and episodes of care over inpatient stays.

Both questions are time-range questions within a patient.  Neither uses a
window over a whole patient (a patient with a very long history would land in
one task) nor a self-join that pairs every stay with every other:

* **Readmission** asks whether another admission starts in
  ``(stop, stop + gap]``.  Time is cut into buckets one gap wide; a stay's
  discharge in bucket *b* can only be followed within the gap by a start in
  bucket *b* or *b + 1*, so each start is also copied into the bucket before
  its own.  A running minimum over ``(patient, bucket)`` ordered by time
  (descending) then gives the first start after each discharge.
* **Episodes** are the connected groups of the closed intervals
  ``[start, stop + gap]``.  Interval union is associative, so stays are first
  merged inside ``(patient, month of start)`` chunks, and the chunks' merged
  intervals are merged again per patient.  A patient has at most one merged
  interval per gap of calendar time, so the second pass stays small however
  many stays a patient has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.clinical import is_admission

DAY_MICROS = 86_400 * 1_000_000


def admissions(encounters: DataFrame, *more: str) -> DataFrame:
    """Inpatient stays: ``Id, PATIENT_ID, START, STOP`` and ``more`` columns."""
    return encounters.filter(is_admission(F.col("ENCOUNTER_CATEGORY"))).select(
        "Id", "PATIENT_ID", "START", "STOP", *more)


def readmission_flags(encounters: DataFrame, days: int = 30, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each admission with ``readmitted``: another admission starts after its stop within ``days``.

    Overlapping stays do not count (their start is not after the stop).  Columns
    named in ``carry`` come along.
    """
    gap = days * DAY_MICROS

    def event(time, shift: int, stay):
        """A discharge holds its stay, a start doesn't."""
        micros = F.unix_micros(time)
        return F.struct((F.floor(micros / F.lit(gap)) + shift).alias("_b"), micros.alias("_t"), stay.alias("_stay"))

    stay = F.struct("Id", "START", "STOP", *carry)
    start = F.when(F.lit(False), stay)
    events = admissions(encounters, *carry).select("PATIENT_ID", F.inline(F.array(
        event(F.col("STOP"), 0, F.when(F.lit(True), stay)), event(F.col("START"), 0, start), event(F.col("START"), -1, start))))
    later_first = Window.partitionBy("PATIENT_ID", "_b").orderBy(F.col("_t").desc(), F.col("_stay").isNull().asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.min(F.when(F.col("_stay").isNull(), F.col("_t"))).over(later_first)
    return events.withColumn("_next", following).filter(F.col("_stay").isNotNull()).select(
        "PATIENT_ID", "_stay.*", F.coalesce(F.col("_next") - F.col("_t") <= F.lit(gap), F.lit(False)).alias("readmitted"))


def readmission_rate(flags: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    r = F.count_if(F.col("readmitted"))
    return flags.agg(n.cast("bigint").alias("admissions"), r.cast("bigint").alias("readmitted"),
                     F.try_divide(r.cast("double"), n).alias("rate"))


def readmissions_by_category(flags: DataFrame, conditions: DataFrame) -> DataFrame:
    """Readmission rate by the clinical categories of each admission's conditions.

    An admission counts once in each distinct category it has, and once under
    a null category when it has none; the fan-out per admission is bounded by
    the number of categories.
    """
    cats = conditions.select(F.col("ENCOUNTER_ID").alias("Id"), F.col("CLINICAL_CATEGORY")) \
        .filter(F.col("Id").isNotNull()).distinct()
    joined = flags.join(cats, "Id", "left")
    n = F.count(F.lit(1))
    r = F.count_if(F.col("readmitted"))
    return joined.groupBy(F.col("CLINICAL_CATEGORY").alias("clinical_category")).agg(
        n.cast("bigint").alias("admissions"), r.cast("bigint").alias("readmitted"),
        F.try_divide(r.cast("double"), n).alias("rate"))


def _merge_pass(intervals: DataFrame, part_cols: list[str]) -> DataFrame:
    """Merge intervals ``[_s, _e]`` (micros; ``_e`` already extended by the gap) within partitions.

    Rows are ordered by ``(_s, _first_id)``; a row opens a new group when its
    start is after the largest end seen so far in the partition.
    """
    order = Window.partitionBy(*part_cols).orderBy("_s", "_first_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = intervals.withColumn("_prev_end", F.max("_e").over(before)).withColumn(
        "_new", F.when(F.col("_prev_end").isNull() | (F.col("_s") > F.col("_prev_end")), 1).otherwise(0))
    grouped = flagged.withColumn("_grp", F.sum("_new").over(running))
    return grouped.groupBy(*part_cols, "_grp").agg(
        F.min("_s").alias("_s"),
        F.max("_e").alias("_e"),
        F.min_by("_first_id", F.struct("_s", "_first_id")).alias("_first_id"),
        F.sum("_stays").alias("_stays"),
    ).drop("_grp")


def stay_episodes(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Chain each patient's inpatient stays into episodes of care.

    A stay continues the current episode when its start is at most ``days``
    after the latest discharge so far in the episode (overlaps included);
    otherwise it opens a new one.  One row per episode.
    """
    gap = days * DAY_MICROS
    adm = admissions(encounters).filter(F.col("START").isNotNull() & F.col("STOP").isNotNull())
    intervals = adm.select(
        "PATIENT_ID",
        F.date_trunc("month", "START").alias("_chunk"),
        F.unix_micros("START").alias("_s"),
        (F.unix_micros("STOP") + F.lit(gap)).alias("_e"),
        F.col("Id").alias("_first_id"),
        F.lit(1).cast("long").alias("_stays"),
    )
    local = _merge_pass(intervals, ["PATIENT_ID", "_chunk"]).drop("_chunk")
    merged = _merge_pass(local, ["PATIENT_ID"])
    return merged.select(
        F.col("PATIENT_ID").alias("patient_id"),
        F.col("_first_id").alias("first_encounter_id"),
        F.timestamp_micros("_s").alias("episode_start"),
        F.timestamp_micros(F.col("_e") - F.lit(gap)).alias("episode_end"),
        F.col("_stays").cast("bigint").alias("stays"),
        (F.col("_stays") - 1).cast("bigint").alias("readmissions"),
    )
