"""Readmission alerts over many late batches, and forecasts that only the past decides."""

from __future__ import annotations
from pyspark.sql import functions as F

from carelake.operators.cleaning import clean_encounters
from carelake.operators.forecast import admission_forecast
from carelake.plans.common import cleaned


def test_forecast_is_near_the_year_and_blind_to_it(spark, data_dir):
    visits = cleaned(spark, f"{data_dir}/sf0.1", "encounters").select("DEPARTMENT_ID", "START", "ENCOUNTER_CATEGORY").persist()
    for year in (2022, 2023):
        rows = admission_forecast(visits, year).collect()
        real = {(r[0], r[1]): r[2] for r in visits.filter((F.year("START") == year) & (F.col("ENCOUNTER_CATEGORY") == "Inpatient"))
                .groupBy("DEPARTMENT_ID", F.month("START")).count().collect()}
        total = sum(real.values())
        assert total >= 200 and abs(sum(r.forecast for r in rows) - total) < 0.15 * total
        # Nearer month by month than the year before.
        miss = [sum(abs(value(r) - real.get((r.department_id, r.month_start.month), 0)) for r in rows) for value in (lambda r: r.forecast, lambda r: r.last_year)]
        assert miss[0] < miss[1]
    before = visits.filter("START < '2023-01-01'")
    assert sorted(map(str, admission_forecast(before.union(before.withColumn("START", F.lit("2023-01-01").cast("timestamp"))), 2023).collect())) \
        == sorted(map(str, rows))


def test_forecast_of_single_admissions(spark):
    # Visits made up for the test: one admission long ago, none at all in the last years.
    visits = clean_encounters(spark.createDataFrame(
        [("a", "2016-05-01T00:00:00Z", None, "inpatient"), ("b", "2022-05-01T00:00:00Z", "D", "wellness")], "Id string, START string, DEPARTMENT_ID string, ENCOUNTERCLASS string")
        .selectExpr("*", "START AS STOP", "'1.00' AS TOTAL_CLAIM_COST", "'0.00' AS PAYER_COVERAGE"))
    rows = admission_forecast(visits, 2023).collect()
    assert len(rows) == 12 and all((r.department_id, r.last_year, r.forecast) == (None, 0, 0.0) for r in rows)
