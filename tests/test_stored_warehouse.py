"""Audit, views and conversion report over a warehouse that was stored."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F
from rawdata import copy_tables

from carelake.config import DEFAULT_CONFIG
from carelake.operators.cleaning import clean_conditions
from carelake.plans import view_jobs, warehouse_jobs
from carelake.sources import versions


def test_dashboard_reads_the_stored_tables_and_damage_shows(spark, data_dir, out_dir):
    source = f"{data_dir}/sf0.001"
    first = {r.view_name: r for r in view_jobs.refresh_dashboard(spark, source, out_dir).collect()}
    root = warehouse_jobs.warehouse_path(spark, source, out_dir)
    stored = versions.latest(spark, root)
    claims = stored.read(spark, "Claims")
    stamps = {r[0] for r in claims.select("LoadedAt").distinct().collect()}
    shown = spark.table("vw_ClaimsSummary")
    assert {r[0] for r in shown.select("LoadedAt").distinct().collect()} == stamps and len(stamps) == 1
    assert first["vw_ClaimsSummary"].rows == claims.count() == shown.count()
    assert first["vw_ClaimsSummary"].control_total == claims.agg(F.sum("TOTAL_OUTSTANDING")).first()[0]
    before = {(r.CheckNumber, r.TableName): r.Status for r in warehouse_jobs.audit_warehouse(spark, source, warehouse_dir=root).collect()}
    assert sum(s == "FAIL" for s in before.values()) == first["vw_ClaimsSummary"].failed_checks
    # Damage made up for the test: one claim twice.
    part = min(stored.parts["Claims"])
    stored.read(spark, "Claims", [part]).limit(1).write.mode("append").parquet(f"{root}/{stored.parts['Claims'][part]}")
    after = {(r.CheckNumber, r.TableName): r.Status for r in warehouse_jobs.audit_warehouse(spark, source, warehouse_dir=root).collect()}
    assert before[2, "Claims"] == "PASS" and after[2, "Claims"] == "FAIL"
    again = {r.view_name: r for r in view_jobs.refresh_dashboard(spark, source, out_dir).collect()}
    assert again == first


def test_values_that_do_not_fit_are_listed(spark, data_dir, out_dir):
    # Deliberately bad values, made up for the test.
    def spoil(df):
        low = F.col("Id") == df.agg(F.min("Id")).first()[0]
        return df.withColumns({"START": F.when(low, "2020-02-31").otherwise(F.col("START")),
                               "TOTAL_CLAIM_COST": F.when(low, "0.01").otherwise(F.col("TOTAL_CLAIM_COST")),
                               "PAYER_COVERAGE": F.when(low, "99999999999999.00").otherwise(F.col("PAYER_COVERAGE"))})

    def rate(df):
        return spoil(df).withColumn("PAYER_COVERAGE", F.when(F.col("START") == "2020-02-31", "12").otherwise(F.col("PAYER_COVERAGE")))

    for name, change, wanted in (
            ("a", spoil, {("START", "2020-02-31", "unreadable"), ("PAYER_COVERAGE", "99999999999999.00", "too_large")}),
            ("b", rate, {("START", "2020-02-31", "unreadable"), ("PAYER_COVERAGE_RATE", None, "too_large")})):
        source = copy_tables(spark, f"{data_dir}/sf0.001", f"{out_dir}/{name}", {"encounters": change})
        rows = warehouse_jobs.load_conversion_errors(spark, source, out_dir).filter("table_name = 'Encounters'").collect()
        first = min(r.Id for r in spark.read.parquet(f"{source}/encounters.parquet").select("Id").collect())
        assert {(r.column_name, r.value, r.reason) for r in rows if r.record_id == first} == wanted


def test_overrides_win_while_cleaning(spark):
    # Conditions made up for the test.
    raw = spark.createDataFrame([("1", "Diabetes (disorder)", "2020-01-01", None), ("2", None, None, None)],
                                "PATIENT_ID string, DESCRIPTION string, START string, STOP string")
    config = replace(DEFAULT_CONFIG, condition_overrides=(("Diabetes", "Chosen"),))
    assert [r.CLINICAL_CATEGORY for r in clean_conditions(raw, config).orderBy("PATIENT_ID").collect()] == ["Chosen", "Unclassified"]


def test_collection_curve_by_hand(spark):
    from carelake.operators.kpis import collection_curve

    # Ledger lines made up for the test: 100 charged, 30 paid after 10 days, 20 after 70, 10 without an end date.
    lines = spark.sql("""SELECT 'c' AS CLAIM_ID, timestamp(f) AS FROMDATE, timestamp(t) AS TODATE, k AS TYPE,
        CAST(a AS decimal(15,2)) AS AMOUNT, CAST(p AS decimal(15,2)) AS PAYMENTS FROM VALUES
        ('2021-03-05', '2021-03-05', 'CHARGE', 100, 0), ('2021-03-05', '2021-03-15', 'PAYMENT', 0, 30),
        ('2021-03-01', '2021-05-10', 'PAYMENT', 0, 20), ('2021-03-01', null, 'PAYMENT', 0, 10) AS x(f, t, k, a, p)""")
    claims = spark.createDataFrame([("c", "p")], "Id string, PAYER_ID string")
    rows = {r.bucket: r for r in collection_curve(lines, claims).collect()}
    assert [rows[b].payments for b in ("0-30 Days", "31-60 Days", "61-90 Days", "90+ Days")] == [Decimal(x) for x in (30, 0, 20, 10)]
    assert [rows[b].collected_share for b in sorted(rows)] == [0.3, 0.3, 0.5, 0.6]
