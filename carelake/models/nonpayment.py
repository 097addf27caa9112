"""Claim non-payment: predict which claims keep an outstanding balance.

Features join each claim to its encounter (by appointment id) and patient:
payer, department, encounter category, log cost, patient age and gender.
Claims serviced before ``split_at`` train a logistic model; later ones are
held out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.calendar import ts_literal

CATEGORICAL = ["payer", "department", "category", "gender"]


def claim_features(claims: DataFrame, encounters: DataFrame, patients: DataFrame) -> DataFrame:
    enc = encounters.select(F.col("Id").alias("APPOINTMENTID"), F.col("ENCOUNTER_CATEGORY").alias("category"),
                            F.col("TOTAL_CLAIM_COST").cast("double").alias("cost"))
    demo = patients.select(F.col("Id").alias("PATIENT_ID"), "AGE", "GENDER")
    joined = claims.join(enc, "APPOINTMENTID", "left").join(demo, "PATIENT_ID", "left")
    return joined.select(
        F.col("Id").alias("claim_id"), "SERVICEDATE",
        F.coalesce(F.col("PAYER_ID"), F.lit("none")).alias("payer"),
        F.coalesce(F.col("DEPARTMENT_ID"), F.lit("none")).alias("department"),
        F.coalesce(F.col("category"), F.lit("none")).alias("category"),
        F.coalesce(F.col("GENDER"), F.lit("unknown")).alias("gender"),
        F.log1p(F.greatest(F.coalesce(F.col("cost"), F.lit(0.0)), F.lit(0.0))).alias("log_cost"),
        F.coalesce(F.col("AGE").cast("double"), F.lit(-1.0)).alias("age"),
        F.col("HAS_OUTSTANDING_BALANCE").cast("double").alias("label"),
    )


def nonpayment_pipeline() -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vec, "log_cost", "age"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def train_and_score(features: DataFrame, split_at: dt.datetime) -> DataFrame:
    labelled = features.withColumn(
        "split", F.when(F.col("SERVICEDATE") < ts_literal(split_at), F.lit("train")).otherwise(F.lit("test")))
    model = nonpayment_pipeline().fit(labelled.filter(F.col("split") == "train"))
    return model.transform(labelled).select(
        "claim_id", F.col("SERVICEDATE").alias("service_date"), "split",
        F.col("label").cast("boolean").alias("has_outstanding_balance"),
        vector_to_array("probability")[1].alias("p_outstanding"))
