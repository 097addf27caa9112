"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions.calendar import aging_bucket, hours_between, in_window, year_gap
from carelake.functions.clinical import age_at, age_group, clinical_category, encounter_category
from carelake.functions.parsing import (
    half_even,
    normalize_code,
    parse_lenient_amount,
    parse_money,
    parse_time,
    strip_qualifier,
)

REF = dt.date(2022, 12, 31)


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_age_and_group_at_reference_date(spark):
    births = ["2004-12-31", "2004-12-30", "2023-12-31", "2024-01-01", "1984-02-30", "1943-06-01", "1942-06-01",
              "1902-06-01", "1901-06-01", None]
    age = age_at(parse_time("v"), REF)
    got = one(spark, F.struct(age.alias("a"), age_group(age).alias("g")), births)
    assert [(r.a, r.g) for r in got] == [
        (17, "0-17"), (18, "18-34"), (0, "0-17"), (None, None), (None, None), (79, "65-79"), (80, "80+"),
        (120, "80+"), (121, None), (None, None)]


def test_time_parse_accepts_two_layouts_and_rejects_impossible_dates(spark):
    got = one(spark, parse_time("v"), ["2020-01-01T00:00:00Z", "2020-02-29", "2019-02-29", "unknown", "", None,
                                        "2020-06-31T10:00:00Z", " 2020-01-01"])
    assert got == [dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 29), None, None, None, None, None, None]


def test_encounter_hours_round_half_even(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 0, 0, 0), dt.datetime(2020, 1, 1, 0, 7, 30))], "a timestamp, b timestamp")
    assert df.select(half_even(hours_between("a", "b"), 2)).first()[0] == 0.12


def test_year_gap_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31), dt.date(2001, 1, 1))], "a date, b date")
    assert df.select(year_gap(F.col("a"), F.col("b"))).first()[0] == 1


def test_lenient_amounts(spark):
    got = one(spark, parse_lenient_amount("v"), ["abc", "", None, "1e2", "0.125", " 45.00 ", "\t3.5", "1,204.50",
                                                 "-", "NaN", "Infinity", "-12.00"])
    assert [str(x) for x in got] == ["0.00", "0.00", "0.00", "100.00", "0.12", "45.00", "3.50", "0.00", "0.00",
                                     "0.00", "0.00", "-12.00"]


def test_money_text(spark):
    got = one(spark, parse_money("v"), ["1234.50", "-12.00", " 7.10 ", "abc", "", None, "1e2"])
    assert [None if x is None else str(x) for x in got] == ["1234.50", "-12.00", "7.10", None, None, None, None]


def test_strip_qualifier(spark):
    got = one(spark, strip_qualifier("v"), ["a (b) (c)", "a (b) ", "a (b (c))", "\tAcute bronchitis (disorder)", None])
    assert got == ["a (b)", "a (b)", "a (b (c))", "Acute bronchitis", None]


def test_normalize_code(spark):
    assert one(spark, normalize_code("v"), ["\tclosed ", " BILLED\t", None]) == ["CLOSED", "BILLED", None]


def test_encounter_category_is_exact(spark):
    assert one(spark, encounter_category("v"), ["snf", "Inpatient", "ambulatory", None]) == [
        "Skilled Nursing", None, "Outpatient", None]


def test_keyword_rules_both_sets(spark):
    names = ["Viral sinusitis", "Accidental fall", "Respiratory distress", "Chronic low back pain",
             "Housing instability", None, "Ångest (ÅNGEST)"]
    v1 = one(spark, clinical_category("v", "v1"), names)
    v2 = one(spark, clinical_category("v", "v2"), names)
    assert v1 == ["Respiratory", "Dental", "Mental / Behavioral", "Symptoms", "Unclassified", "Unclassified",
                  "Unclassified"]
    assert v2 == ["Respiratory", "Dental", "Mental / Behavioral", "Unclassified", "Social / SDOH", "Unclassified",
                  "Unclassified"]


def test_window_edges(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1),), (dt.datetime(2022, 12, 31, 23, 59, 59),),
         (dt.datetime(2022, 12, 31, 23, 59, 59, 500000),), (None,)], "t timestamp")
    got = [r[0] for r in df.select(in_window("t", dt.datetime(2020, 1, 1), dt.datetime(2022, 12, 31, 23, 59, 59)))
           .collect()]
    assert got == [True, True, False, False]


def test_aging_buckets(spark):
    as_of = dt.date(2023, 1, 15)
    service = ["2023-01-20", "2022-12-16", "2022-12-15", "2022-11-16", "2022-11-15", "2022-10-17", "2022-10-16"]
    days = F.datediff(F.lit(as_of.isoformat()).cast("date"), F.col("v").cast("date"))
    assert one(spark, aging_bucket(days), service) == [
        "0-30 Days", "0-30 Days", "31-60 Days", "31-60 Days", "61-90 Days", "61-90 Days", "90+ Days"]
