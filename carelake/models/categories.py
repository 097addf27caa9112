"""Condition-category suggestions learned from the keyword rules.

Distinct condition names that the keyword rules place in a category are the
training set; a multinomial logistic model over TF-IDF weighted character
n-grams of the lower-cased name (the rules themselves match word stems, so
substrings carry the signal) then suggests a category for the names the
rules leave ``Unclassified``.  A seeded fifth of the classified names is held
out to measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.clinical import UNCLASSIFIED, clinical_category


def name_table(conditions: DataFrame, rule_set: str = "v1") -> DataFrame:
    """Distinct non-null condition names with row counts and their keyword category."""
    names = conditions.filter(F.col("CONDITION_NAME").isNotNull()).groupBy(
        F.col("CONDITION_NAME").alias("condition_name")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return names.withColumn("keyword_category", clinical_category("condition_name", rule_set))


def char_ngrams(name, sizes: tuple[int, ...] = (3, 4, 5)):
    """Character n-grams of `` name `` (lower-cased, padded with spaces) as an array column."""
    text = F.concat(F.lit(" "), F.lower(name), F.lit(" "))
    grams = [F.expr(f"transform(sequence(1, greatest(length(_t) - {n} + 1, 1)), i -> substring(_t, i, {n}))")
             .alias(f"_g{n}") for n in sizes]
    return text, grams


def with_ngrams(df, col: str = "condition_name", sizes: tuple[int, ...] = (3, 4, 5)):
    text, grams = char_ngrams(F.col(col), sizes)
    staged = df.withColumn("_t", text).select("*", *grams)
    return staged.withColumn("tokens", F.flatten(F.array(*[F.col(f"_g{n}") for n in sizes]))) \
        .drop("_t", *[f"_g{n}" for n in sizes])


def suggest_categories(names: DataFrame, seed: int = 42, holdout: float = 0.2) -> DataFrame:
    """Every distinct name with the model's suggested category and its probability.

    ``split`` is ``train`` or ``test`` for classified names and
    ``unclassified`` for names the rules could not place.
    """
    classified = names.filter(F.col("keyword_category") != UNCLASSIFIED)
    train, test = classified.randomSplit([1.0 - holdout, holdout], seed=seed)
    indexer = StringIndexer(inputCol="keyword_category", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        indexer,
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=200,
                           regParam=0.01),
        IndexToString(inputCol="prediction", outputCol="suggested_category", labels=indexer.labels),
    ])
    model = pipeline.fit(with_ngrams(train))
    parts = (train.withColumn("split", F.lit("train")),
             test.withColumn("split", F.lit("test")),
             names.filter(F.col("keyword_category") == UNCLASSIFIED).withColumn("split", F.lit("unclassified")))
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    scored = model.transform(with_ngrams(everything))
    return scored.select(
        "condition_name", "rows", "keyword_category", "split", "suggested_category",
        F.array_max(vector_to_array("probability")).alias("confidence"))


def holdout_accuracy(suggestions: DataFrame) -> DataFrame:
    """Share of held-out classified names whose suggestion equals the keyword category."""
    test = suggestions.filter(F.col("split") == "test")
    hit = F.count_if(F.col("suggested_category") == F.col("keyword_category"))
    return test.agg(F.count(F.lit(1)).alias("names"), F.try_divide(hit.cast("double"),
                                                                    F.count(F.lit(1))).alias("accuracy"))
