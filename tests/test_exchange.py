"""Text survives the way through CSV files unchanged."""

from __future__ import annotations

import random

from carelake.plans.exchange_jobs import column_contents
from carelake.sources.raw import read_csv_cells
from carelake.sources.sinks import write_table


def test_any_text_returns_from_csv_as_it_left(spark, out_dir):
    # Made-up cells from all characters that CSV files treat specially.
    rnd = random.Random(1)
    marks = [" ", "\t", "\n", "\r", "\r\n", '"', '""', ",", "\\", "'", "#", ";", "0", "a", "é", "漢", "🙂", "NULL", " ", " "]
    cells = [None] + ["".join(rnd.choices(marks, k=n)) for n in (1, 1, 2, 3, 5, 9) for _ in range(120)] + [" x ", "007", "\r", "x" * 200_000]
    rows = [(str(i), c, rnd.choice(cells), None) for i, c in enumerate(cells)]
    df = spark.createDataFrame(rows, "id string, `a b` string, c string, d string").repartition(3)
    write_table(df, f"{out_dir}/csv", "csv", max_records=50)
    back = read_csv_cells(spark, f"{out_dir}/csv", "\n")
    assert back.columns == df.columns
    assert {tuple(r) for r in back.collect()} == set(rows)
    report = {r.column_name: r for r in column_contents(back, "t").collect()}
    filled = [c for c in cells if c is not None and c != "NULL"]
    assert (report["a b"].rows, report["a b"].filled) == (len(rows), len(filled))
    assert (report["a b"].characters, report["a b"].line_breaks) == (sum(map(len, filled)), sum(c.count("\n") for c in filled))
    assert (report["d"].filled, report["d"].characters, report["d"].line_breaks) == (0, 0, 0)
