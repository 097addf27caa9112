"""Deliveries to a stored warehouse: a halted one leaves the old version, and only touched parts are written anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators.quality import GateError
from carelake.plans import update_jobs
from carelake.plans.common import raw
from carelake.sources import versions


def test_a_halted_delivery_leaves_the_old_version_and_one_patient_touches_few_parts(spark, data_dir, out_dir, monkeypatch):
    tables = {n: raw(spark, f"{data_dir}/sf0.001", n) for n in ("patients", "encounters", "conditions", "procedures", "claims")}
    base = update_jobs.store_warehouse(spark, tables, out_dir)
    seen = base.read(spark, "Claims").groupBy("PATIENT_ID").count().orderBy("count", "PATIENT_ID").first().PATIENT_ID
    old = tables["patients"].filter(F.col("Id") == seen)
    # A correction made up for the test.
    new = old.withColumns({"GENDER": F.lit("X"), "CITY": F.lit(" New  town ")})
    with pytest.raises(GateError):
        update_jobs.update_warehouse(spark, out_dir, {"patients": (old.limit(0), new)}, "without the old row")
    with monkeypatch.context() as patch:
        patch.setattr(versions, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_jobs.update_warehouse(spark, out_dir, {"patients": (old, new)}, "correction")
    assert versions.latest(spark, out_dir) == base
    after = update_jobs.update_warehouse(spark, out_dir, {"patients": (old, new)}, "correction")
    changed = {t: sum(after.parts[t].get(p) != f for p, f in base.parts[t].items()) for t in base.parts}
    bills = after.read(spark, "vw_ClaimsSummary").filter(F.col("PATIENT_ID") == seen)
    months = bills.select(F.date_format("SERVICEDATE", "yyyy-MM")).distinct().count()
    assert {t: n for t, n in changed.items() if n} == {"Patients": 1, "vw_PatientOverview": 1, "vw_ClaimsSummary": months}
    assert {r.GENDER for r in bills.collect()} == {"X"}
    assert after.read(spark, "vw_PatientOverview").filter(F.col("PATIENT_ID") == seen).first().CITY == " New  town "
    stamps = [v.read(spark, "Patients").groupBy("LoadedAt").count().orderBy("LoadedAt").collect() for v in (base, after)]
    assert [r[0] for r in stamps[0]] == [stamps[1][0][0]] and stamps[1][1]["count"] == 1
