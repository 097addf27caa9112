"""Each cleaning gate fails on a planted defect, and a failed gate writes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from rawdata import copy_tables

from carelake.operators.quality import GateError
from carelake.operators.cleaning import clean_procedures
from carelake.plans import cleaning_jobs


def _dup_first(df):
    return df.unionByName(df.limit(1))


def test_duplicate_patient_id_fails_and_writes_nothing(spark, data_dir, out_dir):
    src = copy_tables(spark, f"{data_dir}/sf0.001", f"{out_dir}/raw", {"patients": _dup_first})
    with pytest.raises(GateError) as err:
        cleaning_jobs.clean_patients(spark, src, out_dir=f"{out_dir}/out")
    assert ("patients", "unique_id", 1) in err.value.failures
    assert not os.path.exists(f"{out_dir}/out")


def test_gate_report_counts_planted_defects(spark, data_dir, out_dir):
    some = F.crc32("PATIENT_ID") % 5 == 0

    def null_cost(df):
        return df.withColumn("BASE_COST", F.when(some, F.lit(None))
                             .otherwise(F.col("BASE_COST")))

    def unmapped(df):
        return df.withColumn("ENCOUNTERCLASS", F.when(F.col("ENCOUNTERCLASS") == "snf", F.lit("Inpatient"))
                             .otherwise(F.col("ENCOUNTERCLASS")))

    src = copy_tables(spark, f"{data_dir}/sf0.001", f"{out_dir}/raw",
                      {"procedures": null_cost, "encounters": unmapped})
    report = {(r.table_name, r.gate): r.violations for r in cleaning_jobs.cleaning_gates(spark, src).collect()}
    snf = spark.read.parquet(f"{data_dir}/sf0.001/encounters.parquet").filter("ENCOUNTERCLASS = 'snf'").count()
    assert report[("encounters", "category_mapped")] == snf
    kept = clean_procedures(spark.read.parquet(f"{data_dir}/sf0.001/procedures.parquet")).filter(some).count()
    assert report[("procedures", "base_cost_non_negative")] == kept > 0
    assert sum(v for (t, g), v in report.items() if t in {"patients", "payers", "claims"}) == 0
