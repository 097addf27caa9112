"""Readmission risk: a logistic model scoring each inpatient admission.

Features come from Spark joins and aggregations: patient age and gender, the
admission's length, cost and condition categories, and the patient's number
of earlier admissions.  The label is the 30-day readmission flag.  Training
uses admissions that started before ``split_at``; later ones are held out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.calendar import ts_literal
from carelake.functions.clinical import KEYWORDS_V1, UNCLASSIFIED
from carelake.operators.episodes import readmission_flags

CATEGORIES = list(KEYWORDS_V1) + [UNCLASSIFIED]


def _category_column(category: str) -> str:
    return "cat_" + "".join(ch if ch.isalnum() else "_" for ch in category.lower())


def prior_admissions(admissions: DataFrame) -> DataFrame:
    """Add ``prior_admissions``: the patient's admissions that started earlier.

    Counted in two levels so no window spans a whole patient: the rank within
    (patient, year), plus the patient's admissions in earlier years from a
    running sum over per-year counts (one row per patient and year).
    """
    dated = admissions.withColumn("_year", F.year("START"))
    within = dated.withColumn("_rank", F.row_number().over(
        Window.partitionBy("PATIENT_ID", "_year").orderBy("START", "Id")) - 1)
    per_year = dated.groupBy("PATIENT_ID", "_year").agg(F.count(F.lit(1)).alias("_n"))
    earlier = per_year.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy("PATIENT_ID").orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_n")
    return within.join(earlier, ["PATIENT_ID", "_year"], "left").withColumn(
        "prior_admissions", F.col("_rank") + F.col("_before")).drop("_year", "_rank", "_before")


def admission_features(encounters: DataFrame, patients: DataFrame, conditions: DataFrame,
                       days: int = 30) -> DataFrame:
    """One row per admission with features and the ``label`` (1.0 when readmitted)."""
    flags = readmission_flags(encounters, days)
    stays = encounters.select("Id", "ENCOUNTER_DURATION_HOURS", F.col("TOTAL_CLAIM_COST").cast("double")
                              .alias("cost"))
    base = prior_admissions(flags).join(stays, "Id", "left")
    cats = (conditions.filter(F.col("ENCOUNTER_ID").isNotNull())
            .select(F.col("ENCOUNTER_ID").alias("Id"), "CLINICAL_CATEGORY").distinct()
            .groupBy("Id").pivot("CLINICAL_CATEGORY", CATEGORIES).agg(F.count(F.lit(1))))
    cats = cats.select("Id", *[F.col(c).alias(_category_column(c)) for c in CATEGORIES])
    demo = patients.select(F.col("Id").alias("PATIENT_ID"), "AGE", "GENDER")
    joined = base.join(cats, "Id", "left").join(demo, "PATIENT_ID", "left")
    cat_cols = [_category_column(c) for c in CATEGORIES]
    return joined.select(
        F.col("Id").alias("encounter_id"), F.col("PATIENT_ID").alias("patient_id"), "START",
        F.coalesce(F.col("AGE").cast("double"), F.lit(-1.0)).alias("age"),
        F.coalesce(F.col("GENDER"), F.lit("unknown")).alias("gender"),
        F.coalesce(F.col("ENCOUNTER_DURATION_HOURS"), F.lit(0.0)).alias("hours"),
        F.log1p(F.greatest(F.coalesce(F.col("cost"), F.lit(0.0)), F.lit(0.0))).alias("log_cost"),
        F.col("prior_admissions").cast("double").alias("prior_admissions"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in cat_cols],
        F.col("readmitted").cast("double").alias("label"),
    )


def risk_pipeline(feature_cols: list[str]) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="gender", outputCol="gender_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["gender_idx"], outputCols=["gender_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["gender_vec", *feature_cols], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_and_score(features: DataFrame, split_at: dt.datetime) -> DataFrame:
    """Fit on admissions before ``split_at`` and score every admission."""
    numeric = ["age", "hours", "log_cost", "prior_admissions",
               *[_category_column(c) for c in CATEGORIES]]
    labelled = features.withColumn(
        "split", F.when(F.col("START") < ts_literal(split_at), F.lit("train")).otherwise(F.lit("test")))
    model = risk_pipeline(numeric).fit(labelled.filter(F.col("split") == "train"))
    scored = model.transform(labelled)
    return scored.select(
        "encounter_id", "patient_id", F.col("START").alias("admission_start"), "split",
        F.col("label").cast("int").alias("readmitted"),
        vector_to_array("probability")[1].alias("risk"))
