"""Categories of diagnosis names: learned words against a plain-Python version, and accuracy on held-out names."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache

from pyspark.sql import functions as F

from carelake.functions.clinical import KEYWORDS_V1
from carelake.models.diagnosis_words import plain_words
from carelake.plans.model_jobs import categorize_diagnosis_catalog

KEYWORDS = [k for words in KEYWORDS_V1.values() for k in words]


@cache
def words_of(name):
    lowered = name.lower()
    reached = {i for k in KEYWORDS for m in re.finditer(f"(?={re.escape(k)})", lowered) for i in range(m.start(), m.start() + len(k))}
    return {m[0] for m in re.finditer(r"\S+", lowered) if not reached & set(range(*m.span()))}


def test_words_that_keywords_reach_into_do_not_count(spark):
    # Names made up for the test; keywords stand alone, inside words, across words and over each other.
    names = ["Chronic ischemic heart disease of left side", "Gastroenteritis, acute", " heart  failure heart failure", "MIGRAINE\tof HEAD", "", "of of the",
             "Unheart failures near lung", "Fièvre é 🙂 heart disease 🙂x"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select("n", plain_words(F.col("n"), KEYWORDS).alias("w")).collect()
    assert {r.n: set(r.w) for r in got} == {n: words_of(n) for n in names}


def test_catalog_gets_the_likeliest_category_and_held_out_names_are_mostly_right(spark, data_dir):
    rows = categorize_diagnosis_catalog(spark, f"{data_dir}/sf0.001").collect()
    codes = spark.read.parquet(f"{data_dir}/sf0.001/diagnosis_names.parquet").count()
    assert len(rows) == len({r.code for r in rows}) == codes
    names = {r.condition_name: r for r in rows if r.condition_name is not None}
    assert all(r.held_out == (r.keyword_category != "Unclassified" and len(n) % 5 == 0) for n, r in names.items())
    known = [r for r in names.values() if r.keyword_category != "Unclassified" and not r.held_out]
    per_category, per_word = Counter(r.keyword_category for r in known), defaultdict(Counter)
    for r in known:
        for w in words_of(r.condition_name):
            per_word[w][r.keyword_category] += 1

    def score(name, category):
        n = per_category[category]
        share = n / len(known)
        return math.log(share) + sum(math.log((per_word[w][category] + share) / (n + 1)) for w in words_of(name) if w in per_word)

    for name, r in names.items():
        scores = {c: score(name, c) for c in per_category}
        assert scores[r.suggested_category] > max(scores.values()) - 1e-6
        assert r.category == (r.suggested_category if r.keyword_category == "Unclassified" else r.keyword_category)
    held_out = [r for r in names.values() if r.held_out]
    assert len(held_out) > 100 and sum(r.suggested_category == r.keyword_category for r in held_out) > 0.9 * len(held_out)
    assert {(r.suggested_category, r.category, r.held_out) for r in rows if r.condition_name is None} <= {(None, "Unclassified", False)}
