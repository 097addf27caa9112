"""Secrets in documents: known shapes by pattern, unknown ones by a randomness test battery.

Three kinds have a fixed shape: values assigned to a credential-like name, access
key ids and long hexadecimal runs.  Everything else that looks like an encoded key
is tested.  The encoding is inferred from the characters (hexadecimal, base 32,
base 36, base 64 or its URL form), and three tests ask whether the string could be
drawn evenly from that alphabet: chi-squared uniformity, runs above and below the
middle, and serial correlation of neighbours.

Ordinary identifiers fail these tests; keys pass them.  Since a corpus holds very
many strings, the dismissals are controlled together: within each class of length,
the Benjamini-Hochberg procedure dismisses strings so that at most ``rate`` of the
dismissed are expected to be random after all.  Short strings give weaker evidence,
so each class has its own threshold.

Null and empty texts have no spans.  Repeated rows get equal results.  Positions are
code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carelake.llm.staging import stage
from carelake.llm.text import let

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_RUN = "[0-9a-f]{32,}"
MIN_VALUE = 8
# Strings worth testing: at least 20 characters of some encoding, with both digits and letters.
ENCODED = "[A-Za-z0-9+/_-]{20,}+"

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "[0-9a-f]+": _DIGITS + "abcdef",
    "[0-9A-F]+": _DIGITS + "ABCDEF",
    "[A-Z2-7]+": _UPPER + "234567",
    "[0-9a-z]+": _DIGITS + _LOWER,
    "[0-9A-Za-z+/]+": _UPPER + _LOWER + _DIGITS + "+/",
    "[0-9A-Za-z_-]+": _UPPER + _LOWER + _DIGITS + "-_",
}
LENGTH_CLASSES = 8
_BINS_PER_DECADE = 10

_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("text", T.StringType())]))


def occurrences(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern as an array of (start, end, text)."""
    def place(hits: Column) -> Column:
        def step(gaps: Column) -> Column:
            begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))
            return F.aggregate(
                F.sequence(F.lit(0), F.size(hits) - 1), begin,
                lambda acc, i: let(acc["at"] + F.char_length(F.get(gaps, i)), lambda start: F.struct(
                    (start + F.char_length(F.get(hits, i))).alias("at"),
                    F.concat(acc["found"], F.array(F.struct(
                        start.alias("start"), (start + F.char_length(F.get(hits, i))).alias("end"),
                        F.get(hits, i).alias("text")))).alias("found"))))["found"]

        return let(F.split(text, pattern, -1), step)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda hits: F.when(F.size(hits) > 0, place(hits)).otherwise(F.array().cast(_SPAN)))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(690.0))))


def randomness(token: Column) -> Column:
    """Probability of test results this uneven if the token were drawn evenly from its alphabet.

    The smallest of the three tests' probabilities, times three.
    """
    def battery(alphabet: Column) -> Column:
        k, n = F.char_length(alphabet).cast("double"), F.char_length(token).cast("double")
        values = F.transform(F.filter(F.split(token, ""), lambda c: c != ""),
                             lambda c: (F.position(c, alphabet) - 1).cast("double"))
        squares = F.aggregate(F.filter(F.split(alphabet, ""), lambda c: c != ""), F.lit(0.0), lambda total, c: total + F.pow(
            n - F.char_length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
        uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

        def ordered(v: Column) -> Column:
            pairs = F.sequence(F.lit(1), F.size(v) - 1)
            turns = F.aggregate(pairs, F.lit(0.0), lambda s, i: s + F.when(
                (F.get(v, i) >= k / 2) != (F.get(v, i - 1) >= k / 2), 1.0).otherwise(0.0))
            runs = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
            middle = (k - 1) / 2
            products = F.aggregate(pairs, F.lit(0.0), lambda s, i: s + (F.get(v, i) - middle) * (F.get(v, i - 1) - middle))
            serial = F.abs(products) / ((k * k - 1) / 12) / F.sqrt(n - 1)
            return 3 * F.least(_upper_tail(uneven), 2 * _upper_tail(runs), 2 * _upper_tail(serial))

        return F.least(let(values, ordered), F.lit(1.0))

    encoding = F
    for pattern, alphabet in ENCODINGS.items():
        encoding = encoding.when(token.rlike(f"^{pattern}$"), F.lit(alphabet))
    return let(encoding.otherwise(F.lit(None)), lambda a: F.when(a.isNull(), 0.0).otherwise(battery(a)))


def _labelled(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _thresholds(tested: DataFrame, rate: float) -> dict[int, float]:
    """Per length class, the probability up to which strings are dismissed as not random.

    Probabilities are counted in logarithmic bins, so only one number per class leaves the cluster.
    """
    bins = tested.select(F.explode("tested").alias("t")).groupBy(
        F.col("t.length_class").alias("length_class"),
        F.floor(F.least(-F.log10(F.greatest("t.p", F.lit(1e-30))), F.lit(30.0)) * _BINS_PER_DECADE).alias("bin"),
    ).count()
    whole = Window.partitionBy("length_class")
    ranked = bins.select(
        "length_class", F.pow(F.lit(10.0), -F.col("bin") / _BINS_PER_DECADE).alias("p"),
        (F.sum("count").over(whole.orderBy(F.desc("bin"))) / F.sum("count").over(whole)).alias("share"))
    rows = ranked.filter(F.col("p") <= rate * F.col("share")).groupBy("length_class").agg(F.max("p").alias("p")).collect()
    return {r["length_class"]: r["p"] for r in rows}


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rate: float = 0.01) -> DataFrame:
    """Every document's secrets: ``base`` of the fixed shapes and ``random`` strings that pass the tests.

    Both are arrays of (start, order, end, kind).  Random strings that overlap a base span are left out.
    """
    body = F.coalesce(docs[text], F.lit(""))
    assigned = F.filter(occurrences(body, ASSIGNMENT),
                        lambda s: F.char_length(F.regexp_extract(s["text"], ASSIGNMENT, 2)) >= MIN_VALUE)
    found = docs.select(F.col(key), F.concat(
        _labelled(assigned, 0, "assign"), _labelled(occurrences(body, ACCESS_KEY), 1, "access"),
        _labelled(occurrences(body, HEX_RUN), 2, "hex")).alias("base"), occurrences(body, ENCODED).alias("encoded"))
    apart = F.filter("encoded", lambda e: e["text"].rlike("[0-9]") & e["text"].rlike("[A-Za-z]") & ~F.exists(
        "base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))
    tested = F.transform(apart, lambda e: F.struct(
        e["start"].alias("start"), e["end"].alias("end"),
        F.least(F.floor(F.log2(F.char_length(e["text"]) / 10.0)), F.lit(LENGTH_CLASSES)).cast("int").alias("length_class"),
        randomness(e["text"]).alias("p")))
    found = stage(found.select(key, "base", tested.alias("tested")), "secret-candidates")
    limits = _thresholds(found, rate)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,double>")
    random = F.filter("tested", lambda t: t["p"] > F.coalesce(F.try_element_at(limit, t["length_class"]), F.lit(0.0)))
    return found.select(key, "base", _labelled(random, 3, "random").alias("random"))


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many secrets of each fixed shape, a digest of those spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs, key, text).select(
        key, count("assign"), count("access"), count("hex"), F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.concat("base", "random")).alias("spans"), F.size("random").cast("long").alias("n_random"))
