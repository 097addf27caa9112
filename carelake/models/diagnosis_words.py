"""Clinical categories for names that hold none of the keywords, learned from those that do.

The keyword rules name a category for many diagnoses.  The other words of those diagnoses, such as the
site they affect, tell categories apart as well: a naive Bayes model counts in how many names of each
category a word occurs, and gives a name the category under which its words are most likely.  Words
that any keyword touches don't count, so names with and without keywords are judged alike, and held-out
names with a keyword show how well names without one fare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.clinical import KEYWORDS_V1, UNCLASSIFIED, clinical_category

SMOOTHING = 1.0


def plain_words(name: Column, keywords: list[str]) -> Column:
    """The distinct lower-case words of a name that no keyword reaches into, even in part."""
    lowered = F.lower(name)
    # White space is one character each, so words keep their places.
    spaced = F.split(F.regexp_replace(lowered, r"(?U)\s", " "), " ")
    placed = F.aggregate(spaced, F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<word:string,at:int>>").alias("words")), lambda seen, w: F.struct(
        (seen["at"] + F.char_length(w) + 1).alias("at"), F.array_append(seen["words"], F.struct(w.alias("word"), seen["at"].alias("at"))).alias("words")))

    def touched(w: Column) -> Column:
        # A keyword overlaps the word if it begins at most its own length before it and not behind it.
        def reaches(k: Column) -> Column:
            first = F.greatest(F.lit(1), w["at"] - F.char_length(k) + 1)
            return F.call_function("locate", k, lowered, first).between(1, w["at"] + F.char_length(w["word"]) - 1)

        return F.exists(F.array(*map(F.lit, keywords)), reaches)

    return F.array_distinct(F.transform(F.filter(placed["words"], lambda w: (w["word"] != "") & ~touched(w)), lambda w: w["word"]))


def word_weights(examples: DataFrame, categories: list[str], smoothing: float = SMOOTHING) -> tuple[DataFrame, DataFrame]:
    """From names with their ``category`` and ``words``: one row of log chances by category, and a row of log weights per word."""
    names = examples.agg(F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("category") == c).alias(f"n{i}") for i, c in enumerate(categories)])
    chances = names.select(*[F.log(F.col(f"n{i}") / F.col("all")).alias(f"p{i}") for i in range(len(categories))])
    words = examples.select("category", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("category") == c).alias(f"w{i}") for i, c in enumerate(categories)])
    weights = words.crossJoin(names).select("word", *[  # names is one row
        F.log((F.col(f"w{i}") + smoothing * F.col(f"n{i}") / F.col("all")) / (F.col(f"n{i}") + smoothing)).alias(f"w{i}") for i in range(len(categories))])
    return chances, weights


def suggest(names: DataFrame, chances: DataFrame, weights: DataFrame, categories: list[str]) -> DataFrame:
    """Every ``name`` with the likeliest category for its ``words``.  Unknown words count nothing; without any, the commonest category wins."""
    summed = names.select("name", F.explode_outer("words").alias("word")).join(weights, "word", "left").groupBy("name").agg(
        *[F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"w{i}") for i in range(len(categories))])
    # Rounded, so that the order in which weights are added can't decide between equal categories.
    scores = [F.when(F.col(f"p{i}").isNotNull(), F.struct(F.round(F.col(f"w{i}") + F.col(f"p{i}"), 9).alias("score"), F.lit(-i).alias("place"), F.lit(c).alias("category")))
              for i, c in enumerate(categories)]
    return summed.crossJoin(chances).select("name", F.array_max(F.array(*scores))["category"].alias("suggested_category"))


def categorize_names(catalog: DataFrame, rules: dict[str, list[str]] = KEYWORDS_V1) -> DataFrame:
    """Add to ``condition_name`` its keyword category, whether it was held out from learning, a suggestion, and the category to use.

    Classified names whose length is a multiple of five are held out.  Each different name counts once.
    """
    categories, keywords = list(rules), [k for words in rules.values() for k in words]
    name = F.col("condition_name")
    known = catalog.withColumn("keyword_category", clinical_category("condition_name", rules)) \
        .withColumn("held_out", F.coalesce((F.col("keyword_category") != UNCLASSIFIED) & (F.char_length(name) % 5 == 0), F.lit(False)))
    names = known.filter(name.isNotNull()).groupBy(name.alias("name")).agg(
        F.first("keyword_category").alias("category"), F.first("held_out").alias("held_out")).withColumn("words", plain_words(F.col("name"), keywords))
    chances, weights = word_weights(names.filter((F.col("category") != UNCLASSIFIED) & ~F.col("held_out")), categories)
    suggested = suggest(names, chances, weights, categories)
    return known.join(suggested, name == F.col("name"), "left").drop("name").withColumn("category", F.when(
        F.col("keyword_category") == UNCLASSIFIED, F.coalesce("suggested_category", F.lit(UNCLASSIFIED))).otherwise(F.col("keyword_category")))
