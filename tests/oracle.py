"""Compare a Spark job's result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW = ["patients", "providers", "organizations", "payers", "encounters", "conditions", "procedures", "claims",
       "claims_transactions", "visit_clearances", "discharge_checks", "diagnosis_names"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = f"{source_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (decimal.Decimal, int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _exact(v):
    """The part of a value compared exactly: floats are compared with a tolerance instead."""
    v = _norm(v)
    return "<float>" if isinstance(v, float) else v


def _floats(row):
    return [v for v in map(_norm, row) if isinstance(v, float)]


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def _same(got: list[tuple], want: list[tuple]) -> tuple[list, list]:
    """Rows of ``got`` and ``want`` left unmatched, matching exact parts and close floats."""
    groups: dict = {}
    for r in want:
        groups.setdefault(tuple(map(_exact, r)), []).append(_floats(r))
    extra = []
    for r in got:
        cands = groups.get(tuple(map(_exact, r)), [])
        f = _floats(r)
        hit = next((i for i, c in enumerate(cands) if _close(f, c)), None)
        if hit is None:
            extra.append(tuple(map(_norm, r)))
        else:
            cands.pop(hit)
    lost = [(k, c) for k, v in groups.items() for c in v]
    return extra, lost


def compare(spark_df, source_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the job's rows and the reference rows (empty when equal).

    Rows compare as multisets: text, dates, integers and decimals exactly,
    floating-point values within a small tolerance.
    """
    cols, ref_rows = duckdb_rows(source_dir, sql)
    keep = [c for c in cols if c not in ignore]
    problems = []
    missing_cols = [c for c in keep if c not in spark_df.columns]
    if missing_cols:
        return [f"columns missing from job output: {missing_cols}"]
    got = [tuple(r[c] for c in keep) for r in spark_df.select(*keep).collect()]
    idx = [cols.index(c) for c in keep]
    want = [tuple(r[i] for i in idx) for r in ref_rows]
    extra, lost = _same(got, want)
    if extra or lost:
        extra, lost = extra[:5], lost[:5]
        problems.append(f"rows differ: job {len(got)} vs reference {len(want)}; "
                        f"only in job {extra}; only in reference {lost}; columns {keep}")
    return problems
