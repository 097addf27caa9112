"""Hand-worked cases of the patient and department views, in both fan-out modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carelake.operators.views import department_performance, patient_overview

AS_OF = dt.datetime(2023, 1, 15)
STAMP = dt.datetime(2023, 1, 15, 1)


def _patients(spark):
    # Two made-up patients: one with activity, one without.
    rows = [("p1", dt.date(1980, 5, 1), None, "F", "white", "nonhispanic", 42, "35-49", "Town", "ST", "00001",
             False, Decimal("1.00"), Decimal("2.00"), Decimal("3.00"), STAMP),
            ("p2", dt.date(1990, 1, 1), None, "M", "white", "nonhispanic", 32, "18-34", "Town", "ST", "00002",
             False, Decimal("1.00"), Decimal("2.00"), Decimal("3.00"), STAMP)]
    return spark.createDataFrame(rows, "Id string, BIRTHDATE date, DEATHDATE date, GENDER string, RACE string, "
                                       "ETHNICITY string, AGE int, AGE_GROUP string, CITY string, STATE string, "
                                       "ZIP string, IS_DECEASED boolean, HEALTHCARE_EXPENSES decimal(15,2), "
                                       "HEALTHCARE_COVERAGE decimal(15,2), INCOME decimal(15,2), LoadedAt timestamp")


def _encounters(spark, dept="D1"):
    rows = [("e1", "p1", dt.datetime(2022, 3, 1, 8), dt.datetime(2022, 3, 1, 10), Decimal("100.00"),
             Decimal("10.00"), Decimal("2.00"), "Outpatient", dept),
            ("e2", "p1", dt.datetime(2022, 3, 5, 8), dt.datetime(2022, 3, 5, 9), Decimal("50.00"),
             Decimal("5.00"), Decimal("1.00"), "Emergency", dept)]
    return spark.createDataFrame(rows, "Id string, PATIENT_ID string, START timestamp, STOP timestamp, "
                                       "TOTAL_CLAIM_COST decimal(15,2), PATIENT_RESPONSIBILITY decimal(15,2), "
                                       "ENCOUNTER_DURATION_HOURS decimal(10,2), ENCOUNTER_CATEGORY string, "
                                       "DEPARTMENT_ID string")


def _conditions(spark):
    rows = [("p1", "Respiratory"), ("p1", "Respiratory"), ("p1", "Dental")]
    return spark.createDataFrame(rows, "PATIENT_ID string, CLINICAL_CATEGORY string")


def test_patient_overview_counts_each_row_once_and_fanout_weights_costs(spark):
    plain = {r.PATIENT_ID: r for r in patient_overview(_patients(spark), _encounters(spark), _conditions(spark),
                                                      AS_OF).collect()}
    fan = {r.PATIENT_ID: r for r in patient_overview(_patients(spark), _encounters(spark), _conditions(spark),
                                                    AS_OF, fanout=True).collect()}
    p1 = plain["p1"]
    assert (p1.TotalEncounters, p1.ActiveConditionCount, p1.ConditionList) == (2, 2, "Dental; Respiratory")
    assert p1.TotalClaimCost == Decimal("150.00") and fan["p1"].TotalClaimCost == Decimal("450.00")
    assert p1.TotalPatientResponsibility == Decimal("15.00") and fan["p1"].TotalPatientResponsibility == Decimal("45.00")
    assert p1.EncountersLastYear == 2 and p1.AvgLengthOfStay == 1.5
    p2 = plain["p2"]
    assert (p2.TotalEncounters, p2.ActiveConditionCount) == (0, 0)
    assert p2.TotalClaimCost is None and p2.ConditionList is None and p2.AvgLengthOfStay is None
    assert fan["p2"].TotalClaimCost is None


def _claims(spark):
    rows = [("c1", "p1", dt.date(2022, 3, 20), Decimal("40.00"), True),
            ("c2", "p1", dt.date(2022, 3, 21), Decimal("0.00"), False),
            ("c3", "p1", dt.date(2022, 3, 22), Decimal("0.00"), False)]
    return spark.createDataFrame(rows, "Id string, PATIENT_ID string, SERVICEDATE date, "
                                       "TOTAL_OUTSTANDING decimal(15,2), HAS_OUTSTANDING_BALANCE boolean")


def test_department_month_plain_and_fanout(spark):
    plain = department_performance(_encounters(spark), _claims(spark)).first()
    fan = department_performance(_encounters(spark), _claims(spark), fanout=True).first()
    assert plain.TotalClaims == Decimal("150.00") and fan.TotalClaims == Decimal("450.00")
    assert plain.CumulativeUnpaid == Decimal("40.00") and fan.CumulativeUnpaid == Decimal("80.00")
    assert plain.AvgCostPerEncounter == 75.0 and fan.AvgCostPerEncounter == 75.0
    assert plain.UnpaidPercentage == 33.33 and fan.UnpaidPercentage == 33.33
    assert (plain.MonthlyEncounters, plain.UniquePatients, plain.EmergencyEncounters) == (2, 1, 1)


def test_department_month_without_claims(spark):
    none = spark.createDataFrame([], _claims(spark).schema)
    row = department_performance(_encounters(spark), none).first()
    assert row.ClaimsWithUnpaidBalance == 0 and row.CumulativeUnpaid is None and row.UnpaidPercentage is None


def test_views_are_queryable_with_sql(spark, data_dir):
    from carelake.plans.view_jobs import register_views

    names = register_views(spark, f"{data_dir}/sf0.001")
    assert names == ["vw_ClaimsSummary", "vw_PatientOverview", "vw_DepartmentalPerformance"]
    n = spark.sql("SELECT count(*) FROM vw_ClaimsSummary WHERE AgingBucket = '90+ Days'").first()[0]
    assert n > 0


def test_census_occupancy_uses_supplied_beds(spark):
    from carelake.operators.kpis import inpatient_census

    enc = spark.createDataFrame(
        [("e1", dt.datetime(2022, 1, 1, 10), dt.datetime(2022, 1, 3, 9), "Inpatient", "D1"),
         ("e2", dt.datetime(2022, 1, 2, 10), dt.datetime(2022, 1, 2, 12), "Inpatient", "D1")],
        "Id string, START timestamp, STOP timestamp, ENCOUNTER_CATEGORY string, DEPARTMENT_ID string")
    beds = spark.createDataFrame([("D1", 4)], "department_id string, beds int")
    got = {r.census_date.day: (r.census, r.admissions, r.occupancy)
           for r in inpatient_census(enc, beds).collect()}
    assert got == {1: (1, 1, 0.25), 2: (2, 1, 0.5), 3: (1, 0, 0.25)}
