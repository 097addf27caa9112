"""Model jobs: readmission risk, clinical categories of conditions and of the diagnosis catalog, claim non-payment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.config import DEFAULT_CONFIG, PipelineConfig
from carelake.functions.clinical import RULE_SETS
from carelake.functions.parsing import strip_qualifier
from carelake.models import categories, diagnosis_words, nonpayment, readmission
from carelake.plans.common import cleaned, raw
from carelake.session import ensure_utc

# Admissions and claims starting before this instant train the models; later ones are held out.
MODEL_SPLIT_AT = dt.datetime(2022, 1, 1)

# Session settings carried into the model session.
_CARRIED = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.files.maxPartitionBytes")


def _model_session(spark: SparkSession) -> SparkSession:
    """A fresh session on the same cluster for model fitting.

    Model fitting ships closures that hold the session; a session that has
    already gathered write metrics through ``Observation`` can no longer be
    shipped, so models run in their own session with the caller's settings.
    """
    session = spark.newSession()
    for key in _CARRIED:
        value = spark.conf.get(key, None)
        if value is not None:
            session.conf.set(key, value)
    ensure_utc(session)
    return session


def readmission_risk_model(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                           split_at: dt.datetime = MODEL_SPLIT_AT) -> DataFrame:
    """Every inpatient admission (full history) with its modelled 30-day readmission risk."""
    spark = _model_session(spark)
    features = readmission.admission_features(
        cleaned(spark, source_dir, "encounters", config), cleaned(spark, source_dir, "patients", config),
        cleaned(spark, source_dir, "conditions", config), config.readmission_days)
    return readmission.train_and_score(features, split_at)


def condition_category_model(spark: SparkSession, source_dir: str,
                             config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Suggested clinical categories for every distinct condition name, learned from the rules."""
    spark = _model_session(spark)
    names = categories.name_table(cleaned(spark, source_dir, "conditions", config), config.rule_set)
    return categories.suggest_categories(names)


def claim_nonpayment_model(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG,
                           split_at: dt.datetime = MODEL_SPLIT_AT) -> DataFrame:
    """Every claim with its modelled probability of keeping an outstanding balance."""
    spark = _model_session(spark)
    features = nonpayment.claim_features(
        cleaned(spark, source_dir, "claims", config), cleaned(spark, source_dir, "encounters", config),
        cleaned(spark, source_dir, "patients", config))
    return nonpayment.train_and_score(features, split_at)


def categorize_diagnosis_catalog(spark: SparkSession, source_dir: str, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every code of the diagnosis catalog with a clinical category, suggested by the name's other words where no keyword fits."""
    names = raw(spark, source_dir, "diagnosis_names").select(F.col("CODE").alias("code"), strip_qualifier("DESCRIPTION").alias("condition_name"))
    return diagnosis_words.categorize_names(names, RULE_SETS[config.rule_set]).select(
        "code", "condition_name", "keyword_category", "held_out", "suggested_category", "category")
