"""Readmissions, episodes and star joins on made-up tables where one patient or hospital holds much of all rows.

Results are checked against a brute-force pass in plain Python.
"""

from __future__ import annotations

import bisect
import datetime as dt
import random
from carelake.operators.episodes import readmission_flags, stay_episodes

DAY = dt.timedelta(days=1)


def _stays(seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2018, 1, 1)
    rows = []
    # One hot patient with many stays, some overlapping, some exactly 30 days apart.
    t = base
    for i in range(900):
        start = t + dt.timedelta(seconds=rnd.randint(0, 40 * 86400))
        stop = start + dt.timedelta(seconds=rnd.randint(0, 10 * 86400))
        rows.append((f"h{i:05d}", "hot", start, stop))
        t = start
    rows.append(("h-edge-a", "hot", t + 400 * DAY, t + 401 * DAY))
    rows.append(("h-edge-b", "hot", t + 431 * DAY, t + 432 * DAY))
    rows.append(("h-edge-c", "hot", t + 462 * DAY + dt.timedelta(seconds=1), t + 463 * DAY))
    rows.append(("h-same", "hot", t + 431 * DAY, t + 431 * DAY))
    for p in range(300):
        s = base + dt.timedelta(seconds=rnd.randint(0, 2000 * 86400))
        for k in range(rnd.randint(1, 6)):
            stop = s + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
            rows.append((f"p{p}-{k}", f"p{p}", s, stop))
            s = stop + dt.timedelta(seconds=rnd.randint(-86400, 60 * 86400))
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "Id string, PATIENT_ID string, START timestamp, STOP timestamp")
    return df.selectExpr("*", "'Inpatient' AS ENCOUNTER_CATEGORY")


def _brute_readmitted(rows):
    starts = {}
    for _, p, s, _ in rows:
        starts.setdefault(p, []).append(s)
    for v in starts.values():
        v.sort()
    out = {}
    for i, p, s, e in rows:
        lst = starts[p]
        j = bisect.bisect_right(lst, e)
        out[i] = j < len(lst) and lst[j] - e <= 30 * DAY
    return out


def _brute_episodes(rows):
    by_patient = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_patient.setdefault(r[1], []).append(r)
    episodes = {}
    for p, stays in by_patient.items():
        cur = None
        for i, _, s, e in stays:
            if cur is None or s > cur["end"] + 30 * DAY:
                cur = {"first": i, "start": s, "end": e, "stays": 0}
                episodes[i] = cur
            cur["end"] = max(cur["end"], e)
            cur["stays"] += 1
    return {k: (v["start"], v["end"], v["stays"]) for k, v in episodes.items()}


def test_readmissions_match_brute_force_with_a_hot_patient(spark):
    rows = _stays()
    got = {r.Id: r.readmitted for r in readmission_flags(_frame(spark, rows)).collect()}
    assert got == _brute_readmitted(rows)


def test_episodes_match_brute_force_with_a_hot_patient(spark):
    rows = _stays()
    got = {r.first_encounter_id: (r.episode_start, r.episode_end, r.stays)
           for r in stay_episodes(_frame(spark, rows)).collect()}
    assert got == _brute_episodes(rows)


def test_prior_admissions_match_a_running_count(spark):
    from carelake.models.readmission import prior_admissions

    rows = _stays()
    got = {r.Id: r.prior_admissions for r in prior_admissions(_frame(spark, rows)).collect()}
    want = {}
    by_patient = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want[r[0]] = by_patient.get(r[1], 0)
        by_patient[r[1]] = want[r[0]] + 1
    assert got == want
