"""SimHash fingerprints of documents, and the search for similar ones.

Every different pair of neighbouring words votes on 128 bits: its hash says for each bit whether to
set or to clear it, and long words, which tell more about a text, have more weight (up to
24 characters, so that no blob outvotes the prose).  The majority makes the fingerprint.  Two fingerprints differ in a share of their bits that
follows the angle between the documents' weighted sets of pairs, so a few changed words change
a few bits, and unrelated texts differ in half of them.

Votes for two bits are summed in the halves of one 64-bit number.

To find all fingerprints within a radius, the bits are cut into two blocks more than the
radius.  Whatever bits differ, two blocks are equal.  There is one table for every choice of
two blocks, keyed by their bits; fingerprints meet where a key is equal, and every pair
counts in the first such table only.

Defined results: null and empty texts have the fingerprint 0.  Rows that share an id (or
have none) are one document, made of the pairs of all of them.  Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import let, words

BITS = 128
RADIUS = 6
MAX_WEIGHT = 24


def terms(text: Column) -> Column:
    """Every word with the next one, each pair once; the last word stands alone."""
    pairs = let(words(text), lambda w: F.zip_with(w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))
    return F.array_distinct(pairs)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint as two 64-bit halves, ``high`` and ``low``."""
    votes = docs.select(key, F.explode_outer(terms(F.col(text))).alias("term")) \
        .select(key, F.xxhash64("term").alias("high"), F.xxhash64("term", F.lit(1)).alias("low"), F.least(F.coalesce(F.char_length("term"), F.lit(0)), F.lit(MAX_WEIGHT)).cast("long").alias("weight"))
    # Bit i and bit i + 32 of a half are counted in one number.  A text's weights add up to less than 2^31.
    pair = 1 << 32 | 1
    summed = votes.groupBy(key).agg(
        F.sum("weight").alias("all"),
        *[F.sum(F.expr(f"(shiftright({half}, {i}) & {pair}L) * weight")).alias(f"{half}{i}") for half in ("high", "low") for i in range(32)])

    def half(name: str) -> Column:
        bits = [f"if(2 * (({name}{i % 32} {'>>> 32' if i > 31 else '& 4294967295L'})) > all, shiftleft(1L, {i}), 0L)" for i in range(64)]
        return F.coalesce(F.expr(" | ".join(bits)), F.lit(0).cast("long")).alias(name)

    return summed.select(key, half("high"), half("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint in 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in (high, low)]))


def differing_bits(a: str, b: str) -> Column:
    """In how many bits two fingerprints differ, given the prefixes of their columns."""
    return F.expr(f"bit_count({a}high ^ {b}high) + bit_count({a}low ^ {b}low)")


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of the angle between two documents: 1 for equal ones, 0 for unrelated ones."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * (3.141592653589793 / BITS)))


def _blocks(radius: int, prefix: str = "") -> list[str]:
    """The bits of a fingerprint in ``radius + 2`` blocks, as expressions."""
    bounds = [BITS * i // (radius + 2) for i in range(radius + 3)]

    def bits(a: int, b: int) -> str:
        if a < 64 < b:
            return f"shiftleft({bits(64, b)}, {64 - a}) | {bits(a, 64)}"
        half, a, b = ("low", a, b) if b <= 64 else ("high", a - 64, b - 64)
        return f"(shiftrightunsigned({prefix}{half}, {a}) & {(1 << b - a) - 1 if b - a < 64 else -1}L)"

    return [f"({bits(a, b)})" for a, b in zip(bounds, bounds[1:])]


def _keyed(prints: DataFrame, radius: int) -> DataFrame:
    """A row per table for every fingerprint: the number of the table and the bits of its two blocks."""
    blocks = _blocks(radius)
    tables = [f"struct({n} AS place, {blocks[i]} AS one, {blocks[j]} AS other)" for n, (i, j) in enumerate(combinations(range(len(blocks)), 2))]
    return prints.select("*", F.expr(f"inline(array({', '.join(tables)}))"))


def count_within(queries: DataFrame, prints: DataFrame, key: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """For every query, ``n_near``: how many documents have a fingerprint that differs in ``radius`` bits at most, itself included.

    Both tables hold ``high`` and ``low``.  Equal fingerprints are compared once.
    """
    if not 0 <= radius <= 14:
        raise ValueError("radius must be 0 to 14")
    known = _keyed(prints.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")), radius)
    wanted = _keyed(queries.select(F.col("high").alias("_high"), F.col("low").alias("_low")).distinct()
                    .select(F.col("_high").alias("high"), F.col("_low").alias("low")), radius) \
        .select("place", "one", "other", F.col("high").alias("_high"), F.col("low").alias("_low"))
    equal = [f"{a} = {b}" for a, b in zip(_blocks(radius), _blocks(radius, "_"))]
    first = "CASE " + " ".join(f"WHEN {equal[i]} AND {equal[j]} THEN {n}" for n, (i, j) in enumerate(combinations(range(len(equal)), 2))) + " END"
    near = known.join(wanted, ["place", "one", "other"]).filter((differing_bits("", "_") <= radius) & (F.expr(first) == F.col("place"))) \
        .groupBy(F.col("_high").alias("high"), F.col("_low").alias("low")).agg(F.sum("n").alias("n_near"))
    return queries.join(near, ["high", "low"]).select(key, "n_near")
