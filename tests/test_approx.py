"""Approximate reports stay within their stated error, checked against exact counts and ranks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from carelake.operators.kpis import approx_unique_patients
from carelake.operators.shared_patients import daily_summaries, shared_patients
from carelake.plans import report_jobs
from carelake.plans.common import windowed


def test_unique_patients_exact_when_small_and_within_ten_percent(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    got = report_jobs.approx_unique_patients(spark, src)
    enc = windowed(spark, src, "encounters")
    exact = enc.groupBy(F.col("DEPARTMENT_ID").alias("department_id"),
                        F.make_date(F.year("START"), F.month("START"), F.lit(1)).alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("PATIENT_ID").alias("exact"))
    rows = got.join(exact, [got["department_id"].eqNullSafe(exact["department_id"]),
                            got["month_start"] == exact["month_start"]]).collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert r.encounters == r.n
        if r.exact < 100:
            assert r.est_patients == r.exact
        else:
            assert abs(r.est_patients - r.exact) <= 0.1 * r.exact


def test_cost_percentiles_are_actual_costs_near_the_exact_rank(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    got = {r.encounter_category: r for r in report_jobs.approx_cost_percentiles(spark, src).collect()}
    enc = windowed(spark, src, "encounters").select("ENCOUNTER_CATEGORY",
                                                     F.col("TOTAL_CLAIM_COST").cast("double").alias("c"))
    costs: dict[str, list[float]] = {}
    for r in enc.collect():
        costs.setdefault(r.ENCOUNTER_CATEGORY, []).append(r.c)
    assert set(got) == set(costs)
    for cat, values in costs.items():
        values.sort()
        n = len(values)
        assert got[cat].encounters == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n


def test_sketches_of_many_patients_stay_near_the_exact_numbers(spark):
    # Visits made up for the test: 50,000 patients in one department, 30,000 in another, 20,000 of them in both.
    visits = spark.range(100_000).selectExpr(
        "concat('p', if(id < 50000, id, if(id < 80000, id - 20000, id % 50000))) AS PATIENT_ID", "if(id BETWEEN 50000 AND 79999, 'B', 'A') AS DEPARTMENT_ID",
        "timestamp_seconds(1600000000 + id % 10 * 86400) AS START", "'Outpatient' AS ENCOUNTER_CATEGORY")
    estimates = {r.department_id: r.est_patients for r in approx_unique_patients(visits.withColumn("START", F.lit("2020-09-20").cast("timestamp"))).collect()}
    period = visits.agg(F.to_date(F.min("START")), F.to_date(F.max("START"))).first()
    both, = shared_patients(daily_summaries(visits), [tuple(period)]).collect()
    assert (both.department_a, both.department_b) == ("A", "B")
    for a, b in ((estimates["A"], estimates["B"]), (both.est_patients_a, both.est_patients_b)):
        assert 0 < abs(a - 50_000) < 5_000 and 0 < abs(b - 30_000) < 3_000
    assert abs(both.est_shared - 20_000) < 6_000
