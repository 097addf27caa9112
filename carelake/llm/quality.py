"""Rule-based document quality as a short-circuit cascade.

Each rule rejects a document on one measure of its text.  A document is kept when
no rule rejects it, so the order of the rules never changes the verdict, only the
work: ``order_rules`` measures every rule's cost and rejection rate on a few rows
and puts the rule that rejects most per second first, and ``verdict`` evaluates a
rule only where all rules before it passed.

Null and empty texts have no words and are rejected by the word count.  Repeated
rows are judged alike.  Extra columns pass through.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import let, words

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_SYMBOLS_PER_WORD = 0.5
MAX_REPEATED_LINES = 0.5
WORD_LENGTHS = (2, 20)


@dataclass(frozen=True)
class Rule:
    """A named condition that rejects a document."""

    name: str
    rejects: Column


def repeated_words(tokens: Column) -> Column:
    """Words inside a three-word window that occurs twice or more in the text, the first occurrence included.

    Windows are compared by 64-bit hash.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
            lambda x: x["i"]))
        return let(twice, lambda at: F.size(F.array_distinct(F.concat(
            at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))

    windows = let(tokens, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2))))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, each as an expression over a text column."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.char_length(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words(text)).cast("long"),
    }


def base_failed(m: dict[str, Column]) -> Column:
    """Too short, or more than half of the words repeat."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 100 * MAX_REPEATED * m["n_words"])


def standard_rules(m: dict[str, Column]) -> list[Rule]:
    """The rules for prose, over measure expressions or columns that hold the measures."""
    return [
        Rule("repeated_words", m["n_repeat_words"] > MAX_REPEATED * m["n_words"]),
        Rule("repeated_lines", m["n_dup_lines"] > MAX_REPEATED_LINES * m["n_lines"]),
        Rule("word_length", ~m["word_chars"].between(WORD_LENGTHS[0] * m["n_words"], WORD_LENGTHS[1] * m["n_words"])),
        Rule("symbols", m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"]),
        Rule("too_short", m["n_words"] < MIN_WORDS),
    ]


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 1000) -> list[Rule]:
    """Rules by documents rejected per second, most first, measured on up to ``sample_rows`` rows.

    Only the verdicts of those rows reach the driver, and reading stops once there are enough of them.
    """
    def run(condition: Column) -> tuple[float, float]:
        began = time.perf_counter()
        found = docs.select(F.coalesce(condition, F.lit(False)).alias("rejected")).take(sample_rows)
        return time.perf_counter() - began, sum(r["rejected"] for r in found) / max(1, len(found))

    run(F.lit(False))
    idle, _ = run(F.lit(False))
    value = {}
    for rule in rules:
        seconds, rejected = run(rule.rejects)
        value[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -value[r.name])


def verdict(rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the row, or null; later rules aren't evaluated then."""
    found = F
    for rule in rules:
        found = found.when(rule.rejects, rule.name)
    return found.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no standard rule rejects, with their columns as they are."""
    rules = order_rules(docs, standard_rules(measures(docs[text])))
    return docs.filter(verdict(rules).isNull())


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's measures, the rule that rejects it if any, and whether it is kept."""
    measured = docs.select(F.col(key), *[c.alias(n) for n, c in measures(docs[text]).items()])
    columns = {n: F.col(n) for n in measured.columns if n != key}
    # Cost counts where measures are computed, so the order comes from the expressions over the text.
    order = [r.name for r in order_rules(docs, standard_rules(measures(docs[text])))]
    rules = sorted(standard_rules(columns), key=lambda r: order.index(r.name))
    return measured.select("*", base_failed(columns).alias("base_failed"), verdict(rules).alias("failed_rule")) \
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
