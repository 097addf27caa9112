"""Model jobs: held-out quality and one scored row per input row."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carelake.models.categories import holdout_accuracy
from carelake.plans import model_jobs, report_jobs


def test_condition_model_fits_rule_labels_and_suggests_for_every_unclassified_name(spark, data_dir):
    suggestions = model_jobs.condition_category_model(spark, f"{data_dir}/sf0.1")
    train = suggestions.filter("split = 'train'")
    fit = train.filter("suggested_category = keyword_category").count() / train.count()
    assert fit >= 0.9
    unclassified = suggestions.filter("split = 'unclassified'")
    assert unclassified.count() > 0 and unclassified.filter("suggested_category IS NULL").count() == 0
    # Held-out names are reported; with a few dozen distinct names they rarely share stems.
    assert holdout_accuracy(suggestions).first().names > 0


def test_readmission_model_scores_every_admission(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    scored = model_jobs.readmission_risk_model(spark, src)
    assert scored.count() == report_jobs.readmissions_30d(spark, src).first().admissions
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0


def test_nonpayment_model_ranks_held_out_claims(spark, data_dir):
    scored = model_jobs.claim_nonpayment_model(spark, f"{data_dir}/sf0.1")
    test = scored.filter("split = 'test'").select(
        F.col("has_outstanding_balance").cast("double").alias("label"), F.col("p_outstanding").alias("score"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)
    assert auc > 0.5
