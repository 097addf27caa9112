"""How filters interact: what each removes in every order in which they could be applied.

Documents are first counted by the set of filters they fail, one bit each; a few such
cells stand for the whole corpus.  A recursive query then builds all orders of the
filters: each level extends the orders of the level before by every unused filter and
carries the filters applied so far, again as bits.  Joined with the cells, a level gives
the figures of that step.  The recursion runs over cells and orders, never over
documents, so its size depends on the number of filters alone.

Defined results: null texts count as empty and null parts as the empty string.  A
document repeats another if its text equals that of a document with a smaller id; rows
with equal ids don't repeat each other, and a row without an id repeats nothing.  Where
``labels`` holds an id several times, the highest value counts.  An empty table has no parts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.staging import stage
from carelake.llm.text import words

ALL_ORDERS = """
WITH RECURSIVE steps (mask, filter_order, applied, bit, step) AS (
    SELECT explode(sequence(0, shiftleft(1, length({letters})) - 1)), '', 0, 0, 0
    UNION ALL
    SELECT mask, concat(filter_order, substring({letters}, place, 1)), applied | bit, shiftleft(1, place - 1), step + 1
    FROM steps LATERAL VIEW explode(sequence(1, length({letters}))) AS place
    WHERE step < length({letters}) AND (applied | bit) & shiftleft(1, place - 1) = 0
), figures AS (
    SELECT part, filter_order AS prefix, bit, step,
        sum(n) FILTER (WHERE mask & (applied | bit) = 0) AS kept,
        sum(n) FILTER (WHERE mask & applied = 0 AND mask & bit != 0) AS removed,
        sum(n) FILTER (WHERE mask & applied != 0 AND mask & bit != 0) AS redundant,
        sum(n) FILTER (WHERE mask = bit) AS unique_fails,
        sum(good) FILTER (WHERE mask & applied = 0 AND mask & bit != 0) AS good_lost,
        sum(toxic) FILTER (WHERE mask & applied = 0 AND mask & bit != 0) AS toxic_lost
    FROM steps JOIN {cells} USING (mask)
    WHERE step > 0
    GROUP BY part, filter_order, bit, step
), orders AS (
    SELECT DISTINCT filter_order, place AS step, left(filter_order, place) AS prefix
    FROM steps LATERAL VIEW explode(sequence(1, length({letters}))) AS place
    WHERE step = length({letters})
)
SELECT part, filter_order, step, coalesce(kept, 0) AS kept, coalesce(removed, 0) AS removed,
    coalesce(redundant, 0) AS redundant, coalesce(unique_fails, 0) AS unique_fails, coalesce(good_lost, 0) AS good_lost,
    coalesce(toxic_lost, 0) AS toxic_lost, coalesce(sum(removed) OVER (PARTITION BY part, bit), 0) AS shapley
FROM figures JOIN orders USING (prefix, step)
"""


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions on a text that make it fail: too few words, too few different words, too many capitals, table characters."""
    text = F.coalesce(text, F.lit(""))
    return {
        "A": F.size(words(text)) < 200,
        "B": 100 * F.size(F.array_distinct(words(text))) < 50 * F.size(words(text)),
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def mask_cells(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], key: str = "doc_id", text: str = "text",
               part: str = "lang") -> DataFrame:
    """Documents, good ones and toxic ones by part and ``mask``: a bit per failed filter, the highest for repeating an earlier text.

    Equal texts are counted together before they meet, so a text that makes up much of the corpus is no hot key.
    """
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    narrow = docs.select(F.col(key).alias("id"), F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"),
                         F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("said"))
    marked = labels.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    alike = ["said", "part", "mask", "good", "toxic"]
    by_id = narrow.join(marked, "id", "left").na.fill(0, ["good", "toxic"]).groupBy(*alike, "id").agg(F.count(F.lit(1)).alias("n"))
    by_text = by_id.groupBy(*alike).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("unnamed"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"))
    earliest = F.min("first.id").over(Window.partitionBy("said"))
    firsts = by_text.withColumn("firsts", F.col("unnamed") + F.when(F.col("first.id") == earliest, F.col("first.n")).otherwise(0))
    counted = firsts.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("firsts").alias("n")),
        F.struct((F.col("mask") + (1 << len(filters))).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))).alias("cell"))
    return counted.filter("cell.n > 0").groupBy("part", "cell.mask").agg(
        F.sum("cell.n").alias("n"), *[F.sum(F.col(c) * F.col("cell.n")).alias(c) for c in ("good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Per part, order of the filters A to E and step: what the step keeps and removes, and each filter's removals over all orders."""
    filters = text_filters(docs[text])
    # The query names the cells several times; stored, they are counted once.
    cells = stage(mask_cells(docs, labels, filters, key, text, part), "filter-cells")
    return docs.sparkSession.sql(ALL_ORDERS, cells=cells, letters="".join(filters) + "E")
