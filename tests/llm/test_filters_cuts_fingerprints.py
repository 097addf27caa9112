"""Filter audit, fill-in-the-middle and fingerprints against plain-Python versions, on small texts that these tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm.fill_in_middle import fill_in_middle, restored, unit_marks
from carelake.llm.filter_audit import audit_filters
from carelake.llm.fingerprints import as_text, count_within, fingerprints, likeness

WORD = re.compile("[^\x20\x09-\x0D]+")


def texts(seed, count=120):
    """Texts that share words, characters of one to four bytes and markers; some are equal, some empty or missing."""
    rnd = random.Random(seed)
    parts = ["word", "Ab", "é", "漢字", "🙂", "x1", "<P>", " ", "  ", "\n", "#", "don't", "ß", "CAPITALS", "z" * 30]
    made = ["".join(rnd.choices(parts, [9, 5, 2, 2, 2, 3, 0.05, 9, 2, 2, 0.1, 2, 1, 0.3, 1], k=rnd.choice([0, 1, 3, 40, 400]))) for _ in range(count)]
    return made + made[:20] + [None, None, "", "a", "é", "🙂🙂", "🙂" * 5000 + "end" * 5000]


@pytest.mark.parametrize("seed", range(3))
def test_marks_are_the_ends_of_all_units(seed):
    said = [t or "" for t in texts(seed)]
    split = [re.findall("[A-Za-z]+|[^A-Za-z]", t, re.S) for t in said]
    bounds = np.cumsum([0, *[len(t.encode()) for t in said]])
    units, characters = unit_marks(np.frombuffer("".join(said).encode(), np.uint8), bounds)
    ends = np.cumsum([len(u.encode()) for s in split for u in s])
    assert (units.after(np.arange(1, len(ends) + 1)) == ends).all()
    assert np.diff(units.rank(bounds)).tolist() == list(map(len, split))
    assert np.diff(characters.rank(bounds)).tolist() == list(map(len, said))


def test_examples_follow_the_rule_and_can_be_undone(spark):
    docs = [*enumerate(texts(7)), (None, "no id here"), (3, "the same id again")]
    table = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, n long").repartition(3)
    rows = fill_in_middle(table).withColumn("back", restored(F.col("output"), F.col("form"))).collect()

    def want(key, text):
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
        digits = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digits[i:i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted(h % (len(units) + 1) for h in (h1, h2))
        before, middle, after = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            return key, len(units), "plain", None, None, text, text
        spm = h4 % 100 < 20
        output = f"<S>{after}<P>{before}<M>{middle}" if spm else f"<P>{before}<S>{after}<M>{middle}"
        return key, len(units), "spm" if spm else "psm", len(before), len(middle), output, text

    assert Counter(map(tuple, rows)) == Counter(want(*d) for d in docs)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def fails(text):
    text = text or ""
    w = WORD.findall(text)
    return {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text))}


def test_filter_orders_equal_filtering_one_by_one(spark):
    rnd = random.Random(2)
    long = [" ".join(f"w{rnd.randrange(900)}" for _ in range(rnd.choice([150, 250]))) + rnd.choice(["", "", "#", "A" * 99]) for _ in range(40)]
    said = texts(1, 40) + long + long[:15]
    docs = [(i, t, rnd.choice(["en", "de", "", None])) for i, t in enumerate(said)] + [(2, said[2], "en"), (None, long[0], "en")]
    rnd.shuffle(docs)
    labels = [(i, rnd.randrange(2), rnd.randrange(2)) for i in range(0, len(said), 2)] + [(None, 1, 1), (4, 0, 0), (6, None, None)]
    first, good, toxic = {}, {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    for i, t, _ in docs:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    want = {}
    failed = [(lang or "", i, fails(t) | {"E": i is not None and i > first[t or ""]}) for i, t, lang in docs]
    for part in {lang for lang, _, _ in failed}:
        own, total = [(i, f) for lang, i, f in failed if lang == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                total[letter] += len(gone)
                failing = [f for _, f in own if f[letter]]
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(f.values()) == 1 for f in failing),
                                                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(total[order[step - 1]])
    rows = audit_filters(spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("part", F.lit(1)).repartition(3),
                         spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == len(want) and {(r[0], r[1], r[2]): list(r[3:]) for r in rows} == want


def test_fingerprints_follow_edits_and_all_near_ones_are_found(spark):
    rnd = random.Random(3)
    base = [" ".join(f"word{rnd.randrange(5000)}" for _ in range(300)) for _ in range(30)]
    near = [" ".join(w if rnd.random() > 0.01 else "edit" for w in t.split()) for t in base for _ in range(4)]
    said = base + near + base[:5] + [None, "", "one", "one"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(said)], "doc_id long, text string, high string").repartition(3)
    prints = fingerprints(docs.drop("high"))
    rows = {r.doc_id: r for r in prints.select("*", as_text(F.col("high"), F.col("low")).alias("code")).collect()}
    assert len(rows) == len(said) and all(len(r.code) == 32 for r in rows.values())
    assert all(rows[i].code == rows[150 + i].code for i in range(5)) and rows[155].code == rows[156].code == "0" * 32
    bits = {i: int(r.code, 16) for i, r in rows.items()}
    for radius in (0, 3, 6, 9):
        found = {r.doc_id: r.n_near for r in count_within(prints.filter("doc_id % 3 = 0"), prints, radius=radius).collect()}
        assert found == {i: sum((bits[i] ^ b).bit_count() <= radius for b in bits.values()) for i in bits if i % 3 == 0}
    pairs = prints.toDF("doc_id", "ahigh", "alow").crossJoin(prints.toDF("other", "bhigh", "blow")).select("doc_id", "other", likeness("a", "b").alias("s"))
    alike = {(r.doc_id, r.other): r.s for r in pairs.filter("doc_id < 30 and other < 150").collect()}
    assert all((s > 0.7) == (b == a or b >= 30 and (b - 30) // 4 == a) for (a, b), s in alike.items())


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fill_in_middle(docs).count() == audit_filters(docs, labels).count() == fingerprints(docs).count() == 0
